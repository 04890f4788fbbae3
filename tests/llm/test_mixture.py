"""Mixing sources: targets against step-by-step resharing, and what the sampling promises."""

import random

import pytest

from careledger.llm.mixture import mix_sources, source_targets


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cut at the limit, and share the rest again until nothing is above it."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": int(10 ** rng.uniform(0, 6)) for i in range(rng.randrange(2, 14))} | {None: 700, "": 0, "Ä": 5}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes))


def test_copies(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.lognormvariate(3, 1)), rng.choice(("a", "a", "a", "b", "c", None)), 1, "x") for i in range(6000)]
    rows += [(6000, None, "a", 1, "x"), (6001, " ", "blank", 1, "x"), (None, "w w", "b", 1, "x"), (6003, "w " * 40_000, "big", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target string")
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert len(found) == len(rows)
    by = {}
    for r in found:
        assert 0 <= r.copies <= 3 and r.size == len((dict((x[0], x[1]) for x in rows)[r.doc_id] or "").split())
        by.setdefault(r.source, []).append(r)
    targets = reshared({s: sum(r.size for r in own) for s, own in by.items()})
    for source, own in by.items():
        assert own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.copies * r.size for r in own) - targets[source]) <= max(0.01 * targets[source], max(r.size for r in own))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0

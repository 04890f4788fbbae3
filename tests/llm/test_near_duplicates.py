"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from careledger.llm import near_duplicates as nd
from careledger.llm.stages import components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def corpus():
    """Made-up texts: chains of edits, exact copies, texts of one word, blanks and nulls."""
    rng, rows = random.Random(5), []
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(rng.choice((1, 6, 40, 90)))]
        for _ in range(rng.randrange(1, 12)):
            rows.append(" ".join(words))
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = "Ünique" + str(rng.randrange(10**6))
    rows += [None, "", " \n\t", "a1", "A1", "a1 b", "a1 a1 a1 a1 a1", "x" * 50_000]
    ids = rng.sample(range(-50, 10**6), len(rows))
    return list(zip(ids, rows, strict=True))


@pytest.mark.parametrize(("size", "limit"), [(2, nd.GROUP_SHINGLES), (5, nd.GROUP_SHINGLES), (2, 150)])
def test_groups_equal_brute_force(spark, size, limit):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    found = nd.near_duplicates(docs, size, 80, limit).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, 80)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(100, 99)}

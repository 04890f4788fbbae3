"""Benchmark passages in documents against a brute-force search of every window."""

import random
import re

import pytest

from careledger.llm.decontamination import ITEM_BYTES, contamination


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    result = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for name, passage in items:
            w = words(passage)
            for at in range(max(len(w) - size, 0) + 1 if w else 0):
                window = w[at:at + size]
                for k in range(len(own) - len(window) + 1):
                    if own[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        found.add(name)
        result[i] = (len(own), sorted(hit), sorted(found - {None}))
    return result


@pytest.mark.parametrize("item_bytes", [ITEM_BYTES, 300])
def test_hits_equal_brute_force(spark, item_bytes):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(("Der", "ÉTÉ", "x1", "a", "b-c", "été")) for _ in range(n))
    items = [(i, text(rng.choice((2, 5, 9, 14)))) for i in range(12)] + [(3, "solo"), (None, "lost words"), (70, None), (71, "!")]
    items.append(items[0])
    docs = [(i, text(rng.choice((0, 1, 4, 30)))) for i in range(30)]
    docs += [(100 + i, f"{text(3)}. {t}! {text(2)}") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "SOLO"), (203, "the lost. Words"), (204, "solo " * 3000)]
    found = contamination(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"), 5, item_bytes).collect()
    assert {r.doc_id: (r.n_words, r.hits, r["items"]) for r in found} == brute_force(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 2, [], [])]
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0

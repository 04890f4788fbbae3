"""Removal of repeated byte strings against a search from every place."""

import random

import pyarrow as pa
import pytest

from careledger.llm import repeated_strings
from careledger.llm.repeated_strings import cut_repeated_strings


def brute_force(rows, length):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        found[doc_id] = (len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return found


def corpus():
    """Made-up texts that share passages and copies, with blanks, nulls and one repeated character."""
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.choice((15, 40, 120)))) for _ in range(12)]
    rows = ["".join(rng.choice(passages) if rng.random() < 0.5 else str(rng.random()) for _ in range(8)) for _ in range(60)]
    rows += [None, "", "a", "z" * 500, "z" * 90, rows[0], rows[0], passages[0] * 3]
    return list(zip(rng.sample(range(-50, 10**9), len(rows)), [x or None for x in rows], strict=True))


@pytest.mark.parametrize(("length", "bucket_bytes"), [(20, 1000), (37, 1 << 22), (10, 1 << 22)])
def test_kept_bytes_equal_brute_force(spark, length, bucket_bytes):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    found = cut_repeated_strings(docs, length, bucket_bytes).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == brute_force(rows, length)
    for r in found:
        assert sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_rows_that_repeat_an_id_are_no_copies(spark):
    docs = spark.createDataFrame([(1, "abcdefghij" * 3), (1, "abcdefghij" * 3)], "doc_id long, text string")
    assert [bytes(r.kept) for r in cut_repeated_strings(docs, 30).collect()] == [b"abcdefghij" * 3] * 2


def common_phrase():
    """Made-up texts with one phrase in ever new contexts, and some copies."""
    rng = random.Random(7)
    texts = [" ".join(f"{rng.randrange(10**5)} the same old phrase {rng.randrange(10**5)}" for _ in range(4)) for _ in range(150)]
    return list(enumerate(texts + texts[::10]))


def test_full_buckets_are_dealt_out_again(spark, monkeypatch):
    rows, sizes, compare = common_phrase(), [], repeated_strings.later_copies
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [t]}) for i, t in rows]
    pieces = list(repeated_strings._pieces(30, 1)(iter(batches)))
    monkeypatch.setattr(repeated_strings, "later_copies", lambda hashes, *at: sizes.append(len(hashes)) or compare(hashes, *at))
    found = pa.Table.from_batches(repeated_strings._copies(30, 1000)(iter(pieces)))
    assert max(sizes) <= 1000 < found.num_rows - found["window"].null_count
    monkeypatch.undo()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in cut_repeated_strings(docs, 30, 50).collect()}
    assert found == brute_force(rows, 30)


def test_empty_table(spark):
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Byte strings that occur earlier in the corpus, found one bucket of suffixes at a time.

A suffix counts by its first ``length`` bytes, its *window*.  The smallest hash of
the short grams inside a window decides its bucket, so equal windows meet in one
bucket, and consecutive windows mostly share theirs: they travel as one piece of
text.  Windows that repeat within a task never leave it, so a passage that very
many documents share reaches its bucket once per task.  A common phrase in many
contexts can still fill a bucket; its windows are then dealt out again by their own
hashes, so no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.stages import stored
from careledger.llm.text_arrays import (
    mix,
    pack,
    prefix_hashes,
    range_hashes,
    rolling_hashes,
    stretches,
    text_blocks,
    unpack,
)

LENGTH = 100
#: Bytes whose hashes choose the bucket of a window.
GRAM = 12
#: Text of about so many input bytes goes to one bucket; the windows' overlaps make it three times as long.
BUCKET_BYTES = 4 << 20

_PIECES = "bucket int, n int, docs binary, starts binary, windows binary, text binary"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def later_copies(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for every window that also stands at an earlier place (by document, then start)."""
    later = np.zeros(len(hashes), dtype=bool)
    if not len(hashes):
        return later
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = np.concatenate(([False], ordered[1:] == ordered[:-1], [False]))
    order = order[same[1:] | same[:-1]]
    order = order[np.lexsort((starts[order], docs[order], hashes[order]))]
    if len(order):
        heads = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
        first = order[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
        later[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return later


def _runs(breaks: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of runs of wanted places; ``breaks`` marks places that begin a new run."""
    begins = wanted & breaks
    begins[1:] |= wanted[1:] & ~wanted[:-1]
    ends = wanted.copy()
    ends[:-1] &= ~wanted[1:] | breaks[1:]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1 - first


def _pieces(length: int, buckets: int):
    """Pieces of text by bucket; rows without text hold windows already found to be later copies."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            if len(block.data) < length:
                continue
            sizes = np.diff(block.bounds)
            row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            docs = block.rows.column("doc_id").to_numpy()
            n = len(block.data) - length + 1
            within = row[:n] == row[length - 1:]
            row = row[:n]
            place = np.flatnonzero(within)
            later = np.zeros(n, dtype=bool)
            later[place] = later_copies(rolling_hashes(block.data, length)[place], docs[row[place]],
                                        place - block.bounds[row[place]])
            key = _smallest(rolling_hashes(block.data, min(GRAM, length)), length - min(GRAM, length) + 1)
            breaks = np.concatenate(([True], row[1:] != row[:-1]))
            first, windows = _runs(breaks, later)
            rows = [(int(docs[0] % buckets), docs[row[first]], first - block.bounds[row[first]], windows, None)]
            breaks[1:] |= key[1:] != key[:-1]
            first, windows = _runs(breaks, within & ~later)
            bucket = (mix(key[first]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, windows, bucket = first[order], windows[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            for at, count, own in zip(np.split(first, cuts), np.split(windows, cuts), np.split(bucket, cuts), strict=True):
                if len(at):
                    text = block.data[stretches(at, count + length - 1)]
                    rows.append((int(own[0]), docs[row[at]], at - block.bounds[row[at]], count, pack(text)))
            packed = [(b, len(d), pack(np.diff(d, prepend=0)), pack(s), pack(w), text) for b, d, s, w, text in rows]
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*packed, strict=True), kinds, strict=True)],
                                             ["bucket", "n", "docs", "starts", "windows", "text"])

    return cut


def _places(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """Later copies, or with ``hashes`` single windows still to be compared."""
    window = pa.nulls(len(docs), pa.int64()) if hashes is None else pa.array(hashes.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts), pa.array(ends), window], ["doc_id", "start", "end", "window"])


def _copies(length: int, most: int):
    """Stretches of later copies among the windows of one bucket; all its windows if there are more than ``most``."""

    def find(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, spans, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], [], 0
        for batch in pieces:
            for k in range(len(batch)):
                n, own, first, windows, text = (batch.column(c)[k].as_py() for c in ("n", "docs", "starts", "windows", "text"))
                own, first, windows = (unpack(x, n, np.int64) for x in (own, first, windows))
                own = np.cumsum(own)
                if text is None:
                    spans.append((own, first, first + windows + length - 1))
                    continue
                sizes = windows + length - 1
                data = unpack(text, int(sizes.sum()), np.uint8)
                at = stretches(np.cumsum(sizes) - sizes, windows)
                held.append((range_hashes(prefix_hashes(data), at, at + length), np.repeat(own, windows), stretches(first, windows)))
                size += len(at)
                if size > most:
                    for hashes, docs, starts in held:
                        yield _places(docs, starts, starts + length, hashes)
                    held = held[:1]
        hashes, docs, starts = map(np.concatenate, zip(*held, strict=True))
        later = later_copies(hashes, docs, starts)
        breaks = np.ones(len(docs), dtype=bool)
        breaks[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
        first, windows = _runs(breaks, later) if len(docs) else (docs, docs)
        spans.append((docs[first], starts[first], starts[first] + windows + length - 1))
        yield _places(*map(np.concatenate, zip(*spans, strict=True)))

    return find


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and cut them out."""
    for block in text_blocks(batches, "text"):
        sizes = np.diff(block.bounds)
        marks = np.zeros(len(block.data) + 1, dtype=np.int64)
        for name, step in (("starts", 1), ("ends", -1)):
            places = block.rows.column(name)
            row = np.repeat(np.arange(len(sizes)), places.value_lengths().to_numpy())
            np.add.at(marks, block.bounds[row] + np.minimum(places.flatten().to_numpy(), sizes[row]), step)
        gone = np.cumsum(marks[:-1]) > 0
        breaks = np.zeros(len(gone), dtype=bool)
        breaks[block.bounds[:-1][sizes > 0]] = True
        first, lengths = _runs(breaks, gone) if len(gone) else (np.zeros(0, np.int64),) * 2
        spans = np.searchsorted(first, block.bounds)
        begin = first - block.bounds[np.searchsorted(block.bounds, first, side="right") - 1]
        kept = np.concatenate(([0], np.cumsum(~gone)))[block.bounds]
        removed = pa.StructArray.from_arrays([pa.array(begin), pa.array(begin + lengths)], ["start", "end"])
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(spans, pa.int32()), removed),
             pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone])])
             .cast(pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def cut_repeated_strings(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Strings are judged on the input and never span two documents.
    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns ``doc_id, n_bytes, removed`` (array of ``start, end`` in UTF-8 bytes,
    merged and in order) and ``kept`` (the remaining bytes, which may begin or end
    inside a character) for every row.  A null text is an empty one.  Rows that
    repeat an id are taken as the same document and never count as each other's
    earlier copy.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // bucket_bytes + 1)
    found = stored(docs.where("doc_id is not null").mapInArrow(_pieces(length, buckets), _PIECES).groupBy("bucket").applyInArrow(
        _copies(length, 2 * bucket_bytes), "doc_id long, start long, end long, window long"), "repeated-strings")
    windows, place = found.where("window is not null"), F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, "window").where(place != F.col("first")).select("doc_id", "start", "end")
    spans = found.where("window is null").select("doc_id", "start", "end").union(later).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    none = F.array().cast("array<long>")
    return docs.join(spans, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends")).mapInArrow(
        _without, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeated_string_digest(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated strings leaves of the stored documents."""
    cut = cut_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))

"""Benchmark passages inside training documents, found by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words.  A document can
only contain a window if it contains the window's rarest word, so that one word
is its necessary prefix: document words are joined with the prefix words alone.
Positional and length bounds drop windows that would start before or end after
the document; the rest is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.text_arrays import ALNUM, lists, text_blocks, words_of

WINDOW = 13
#: Benchmark text that is sent to the executors at once; a larger benchmark is
#: matched in several passes over the documents.
ITEM_BYTES = 16 << 20
#: Candidate windows that are compared at once.
CANDIDATES = 200_000

_FILTER_BITS = 20
_FILTER = np.uint64((1 << _FILTER_BITS) - 1)


class Windows(NamedTuple):
    """Windows ordered by prefix word: its hash and place, all words (0 beyond the end), length, item."""

    prefix: np.ndarray
    offset: np.ndarray
    words: np.ndarray
    length: np.ndarray
    item: np.ndarray


def _vocabulary_filter(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _FILTER_BITS, dtype=bool)
    table[(hashes & _FILTER).astype(np.int64)] = True
    return table


def _known(hashes: np.ndarray, vocabulary: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes found in the sorted vocabulary, and where they stand there."""
    at = np.flatnonzero(table[(hashes & _FILTER).astype(np.int64)])
    place = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
    same = vocabulary[place] == hashes[at]
    return at[same], place[same]


def _item_words(items: pa.Table) -> list[np.ndarray]:
    """Word hashes of each item."""
    found = []
    for block in text_blocks(items.combine_chunks().to_batches(), "text"):
        words = words_of(block, ALNUM)
        found += np.split(words.hashes, words.firsts[1:-1])
    return found


def _windows(items: list[np.ndarray], counts: dict[int, int], size: int) -> Windows:
    rows = [(k, w[i:i + size]) for k, w in enumerate(items) if len(w) for i in range(max(len(w) - size, 0) + 1)]
    words = np.zeros((len(rows), size), dtype=np.uint64)
    length = np.array([len(w) for _, w in rows], dtype=np.int64)
    for row, (_, w) in zip(words, rows, strict=True):
        row[:len(w)] = w
    rarity = np.array([[(counts.get(int(x), 0), int(x)) for x in w] + [(2**62, 0)] * (size - len(w)) for _, w in rows],
                      dtype=[("count", np.int64), ("word", np.uint64)]).reshape(len(rows), size) if rows else None
    offset = np.argsort(rarity, axis=1, order=("count", "word"))[:, 0] if rows else length
    prefix = words[np.arange(len(rows)), offset]
    order = np.argsort(prefix, kind="stable")
    return Windows(prefix[order], offset[order], words[order], length[order],
                   np.array([k for k, _ in rows], dtype=np.int64)[order])


def _word_counts(vocabulary: np.ndarray):
    table = _vocabulary_filter(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for block in text_blocks(batches, "text"):
            _, place = _known(words_of(block, ALNUM).hashes, vocabulary, table)
            total += np.bincount(place, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "n"])

    return count


def _occurrences(words, windows: Windows, prefixes: np.ndarray, bounds: np.ndarray, table: np.ndarray):
    """First word and number of every window occurrence in a block."""
    at, place = _known(words.hashes, prefixes, table)
    fan = bounds[place + 1] - bounds[place]
    cuts = np.flatnonzero(np.diff(np.cumsum(fan) // CANDIDATES)) + 1
    for at, place, fan in zip(np.split(at, cuts), np.split(place, cuts), np.split(fan, cuts), strict=True):
        window = np.repeat(bounds[place] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
        here = np.repeat(at, fan)
        start = here - windows.offset[window]
        row = words.row[here]
        fits = (start >= words.firsts[row]) & (start + windows.length[window] <= words.firsts[row + 1])
        start, window = start[fits], window[fits]
        for k in range(windows.words.shape[1]):
            inside = k < windows.length[window]
            same = ~inside | (words.hashes[np.minimum(start + k, len(words.hashes) - 1)] == windows.words[window, k])
            start, window = start[same], window[same]
        yield start, window


def _matcher(windows: Windows, ids: pa.Array):
    prefixes, first = np.unique(windows.prefix, return_index=True)
    bounds = np.append(first, len(windows.prefix))
    table = _vocabulary_filter(prefixes)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = words_of(block, ALNUM)
            cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            pairs = [np.zeros((0, 2), dtype=np.int64)]
            if len(prefixes):
                for start, window in _occurrences(words, windows, prefixes, bounds, table):
                    np.add.at(cover, start, 1)
                    np.subtract.at(cover, start + windows.length[window], 1)
                    pairs.append(np.unique(np.stack((words.row[start], windows.item[window]), axis=1), axis=0))
            hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
            pairs = np.unique(np.concatenate(pairs), axis=0)
            rows = np.arange(len(block.bounds))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(words.firsts)),
                 lists(hit - words.firsts[words.row[hit]], np.searchsorted(words.row[hit], rows)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], rows), pa.int32()), ids.take(pa.array(pairs[:, 1])))], ["doc_id", "n_words", "hits", "items"])

    return match


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Words of each document that lie inside a benchmark passage, and the items they come from.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are lower-cased (A-Z) runs of
    letters, digits and non-ASCII characters.  A passage is ``window``
    consecutive words of an item, or the whole item if that is shorter.
    Returns ``doc_id, n_words, hits, items`` for every document: the positions
    of the hit words and the item ids, both distinct and in order.  Null and
    blank texts have no words; items without words occur nowhere; an item
    without id marks words but is not listed.
    """
    docs = docs.select("doc_id", "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // item_bytes + 1
    found = None
    for k in range(passes):
        items = benchmark.select("item_id", "text").where(
            F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        hashes = _item_words(items)
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        counts = {}
        if len(vocabulary):
            counts = {row.word % (1 << 64): row.n for row in docs.mapInArrow(_word_counts(vocabulary), "word long, n long")
                      .groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()}
        matched = docs.mapInArrow(
            _matcher(_windows(hashes, counts, window), items.column("item_id").combine_chunks()),
            f"doc_id long, n_words long, hits array<long>, items array<{benchmark.schema['item_id'].dataType.simpleString()}>")
        found = matched if found is None else found.union(matched)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_list("items"))))).alias("items"))


def is_contaminated(hits: str = "hits", n_words: str = "n_words"):
    """At least a twentieth of a document's words, and at least one, lie inside benchmark passages."""
    return (F.size(hits) > 0) & (20 * F.size(hits) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the stored documents, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))

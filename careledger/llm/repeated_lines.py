"""Runs of lines that occur earlier in the corpus, found by distributed prefix doubling.

Every line starts a suffix of its document's sequence of lines.  Step by step,
suffixes are named by their first 1, 2, 4, ... lines, each name made of two names
of the step before; suffixes whose name is unique drop out.  A run of lines also
stands earlier exactly if the names that cover it agree.  Tested are the shortest
runs with enough words from each line on and up to each line: together they cover
every longer repeated run from its first line to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.llm.stages import stored
from careledger.llm.text_arrays import lists, mix, string_hashes, text_blocks, words_of

#: Words from which a repeated run of lines is removed.
LEAST_WORDS = 30
#: What tells documents apart: equal rows are one document, other texts under the same id are not.
DOCUMENT = ("doc_id", "text_hash")


def _lines(least_words: int):
    """Lines with a word: place in the document, name, and lengths of the runs to test that start there.

    These are the shortest run with ``least_words`` words, and the longer ones
    that are the shortest up to their last line.  A line that is enough alone is
    also tested with the next one, so that blank lines between them count.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = words_of(block)
            breaks = np.unique(np.concatenate((block.bounds, np.flatnonzero(block.data == 10) + 1)))
            line, first = np.unique(np.searchsorted(breaks, words.starts, side="right") - 1, return_index=True)
            ends = breaks[np.minimum(line + 1, len(breaks) - 1)]
            ends = ends - (block.data[ends - 1] == 10) if len(line) else ends
            row = words.row[first]
            at = np.arange(len(line))
            bounds = np.append(first, len(words.row))
            last = np.searchsorted(bounds, first + least_words) - 1
            ahead = first + least_words <= words.firsts[row + 1]
            start = np.searchsorted(first, bounds[1:] - least_words, side="right") - 1
            behind = bounds[1:] - least_words >= words.firsts[row]
            behind[behind] = np.maximum(last, at + 1)[start[behind]] < at[behind]
            paired = ahead & (last == at) & (np.append(row[1:], -1)[:len(row)] == row)
            starts = np.concatenate((at[ahead], at[paired], start[behind]))
            needs = np.concatenate((last[ahead], at[paired] + 1, at[behind])) - starts + 1
            order = np.argsort(starts, kind="stable")
            names = string_hashes(block.data, breaks[line], ends)
            place = at - np.searchsorted(row, row)
            yield pa.RecordBatch.from_arrays(
                [*(block.rows.column(c).take(pa.array(row)) for c in DOCUMENT), pa.array(place),
                 lists(needs[order], np.searchsorted(starts[order], np.arange(len(line) + 1))), pa.array(mix(names).view(np.int64))],
                [*DOCUMENT, "line", "needs", "name"])

    return describe


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows whose name occurs more than once."""
    return rows.join(rows.groupBy("name").count().where("count > 1").select("name"), "name")


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines that also start earlier: ``doc_id, text_hash, line, need``, the first line and the number of lines.

    Lines are counted from 0 among those with a word.  Each run holds
    ``least_words`` and together they cover all longer ones; runs of one document
    may overlap.
    """
    names = stored(docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _lines(least_words), "doc_id long, text_hash long, line long, needs array<long>, name long"), "lines")
    blocks, reach = None, 1
    while True:
        names = _repeated(names)
        names = stored(names.dropDuplicates([*DOCUMENT, "line"]) if reach == 1 else names, "repeated-lines")
        ahead = names.select(*DOCUMENT, F.col("line").alias("ahead_line"), F.col("name").alias("ahead"))
        here = names.select(*DOCUMENT, "line", "name", F.explode("needs").alias("need")).where(
            F.col("need").between(reach, 2 * reach - 1))
        if reach > 1:
            here = here.withColumn("ahead_line", F.expr(f"line + need - {reach}")).join(ahead, [*DOCUMENT, "ahead_line"])
            here = here.withColumn("name", F.xxhash64("name", "ahead", "need"))
        here = here.select(*DOCUMENT, "line", "need", "name")
        blocks = here if blocks is None else blocks.union(here)
        if names.where(F.exists("needs", lambda need: need >= 2 * reach)).isEmpty():
            break
        names = names.withColumn("ahead_line", F.col("line") + reach).join(ahead, [*DOCUMENT, "ahead_line"]).select(
            *DOCUMENT, "line", "needs", F.xxhash64("name", "ahead").alias("name"))
        reach *= 2
    place = F.struct(*DOCUMENT, "line")
    first = blocks.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return blocks.join(first, "name").where(place != F.col("first")).select(*DOCUMENT, "line", "need")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the lines of all runs, and blank lines inside them."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, starts, needs in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "needs")), strict=True):
            lines = (text or "").split("\n")
            filled = [k for k, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
            gone = np.zeros(len(lines), dtype=bool)
            for start, need in zip(starts, needs, strict=True):
                if start + need <= len(filled):
                    gone[filled[start]:filled[start + need - 1] + 1] = True
            counts.append(len(filled))
            removed.append(int(gone[filled].sum()))
            texts.append(text if not gone.any() else "\n".join(x for x, g in zip(lines, gone, strict=True) if not g))
        at = batch.schema.get_field_index("text")
        kept = batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["starts", "needs"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                         [*kept.schema.names, "n_lines", "n_removed"])


def cut_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove later copies of repeated runs of lines that hold at least ``least_words`` words.

    A run is a later copy if the same lines also stand in a document with a
    smaller id, or further ahead in the same one; both are judged on the input.
    Every line of such a run goes, however few words the last ones hold.
    ``docs`` needs ``doc_id`` (integer) and ``text``.  Returns all rows and
    columns with the shortened ``text`` and, in place of any columns of these
    names, ``n_lines`` (lines with a word in the input) and ``n_removed``.  Null
    texts stay null; blank lines count only as part of the runs around them.
    Equal rows with the same id are one document and no copies of each other;
    different texts with the same id are documents of their own, in a fixed order.
    """
    docs = docs.drop("starts", "needs", "n_lines", "n_removed")
    runs = repeated_runs(docs, least_words).groupBy(*DOCUMENT).agg(
        F.collect_list("line").alias("starts"), F.collect_list("need").alias("needs"))
    none = F.array().cast("array<long>")
    result = StructType([*docs.schema.fields]).add("n_lines", "long").add("n_removed", "long")
    same = (docs["doc_id"] == runs["doc_id"]) & (F.xxhash64(docs["text"]) == runs["text_hash"])
    return docs.join(runs, same, "left").select(
        *(docs[c] for c in docs.columns), F.coalesce("starts", none).alias("starts"), F.coalesce("needs", none).alias("needs")).mapInArrow(
        _without, result)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without later copies of repeated line runs."""
    return cut_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

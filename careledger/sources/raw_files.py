"""Headed CSV files read as raw text rows, bound by header name.

Registry, master and financial files are headed CSV (UTF-8, often with a
byte-order mark, sometimes with quoted line breaks).  Files of one folder may
use different header layouts, and Spark's CSV reader would apply one file's
header to all of them by position.  Here each file is read once, by one task,
and its records become maps from header name to cell, whatever the layout.
"""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Cell texts that CSV exports commonly write for a missing value; pass them
#: as ``missing`` to read such cells as NULL.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")

#: Columns of a record, after those that name its file.
RECORD_COLUMNS = "row_no long, record map<string, string>, overlong boolean"

#: Records that a task holds at a time.
RECORDS_AT_ONCE = 10_000


def record_batches(data: BinaryIO, labels: dict[str, str], missing: Collection[str] = ()) -> Iterator[pa.RecordBatch]:
    """The records of one CSV file: the ``labels`` as columns, then ``RECORD_COLUMNS``."""
    csv.field_size_limit(2**31 - 1)
    rows = filter(None, csv.reader(io.TextIOWrapper(data, "utf-8-sig", "replace", newline="")))
    header = next(rows, [])
    named = [i for i, name in enumerate(header) if name.strip() and header.index(name) == i]
    absent = [""] * len(header)
    numbers = itertools.count(1)
    while part := list(itertools.islice(rows, RECORDS_AT_ONCE)):
        cells = [(row + absent)[i] for row in part for i in named]
        if missing:
            cells = [None if cell in missing else cell for cell in cells]
        records = pa.MapArray.from_arrays(pa.array(np.arange(len(part) + 1) * len(named), pa.int32()),
                                          pa.array([header[i] for i in named] * len(part), pa.string()),
                                          pa.array(cells, pa.string()))
        overlong = [any(row[len(header):]) for row in part]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([value] * len(part)) for value in labels.values()),
             pa.array(itertools.islice(numbers, len(part)), pa.int64()), records, pa.array(overlong)],
            [*labels, "row_no", "record", "overlong"])


def files_under(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """``path`` and ``content`` of the matching files below a folder."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(path).select("path", "content"))


def has_files(spark: SparkSession, path: str, glob: str = "*.csv") -> bool:
    """Whether a folder holds a matching file; one that does not exist holds none."""
    try:
        return not files_under(spark, path, glob).select("path").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_csv_records(spark: SparkSession, path: str, glob: str = "*.csv",
                     missing: tuple[str, ...] = ()) -> DataFrame:
    """One row per data record: ``source_file``, ``row_no``, ``record`` (header to cell), ``overlong``.

    ``source_file`` is the path below ``path``.  Blank cells, and cells a
    short record lacks, read as '' unless ``missing`` lists ''.  Blank lines
    are no records.  Columns with a blank header are left out; of columns with
    the same header the first counts.  ``overlong`` marks records with text
    past the last header, which usually means a stray comma; loads reject them.
    A file is held in memory whole and may have 2 GB.
    """
    below = f"/{path.rstrip('/').split(':', 1)[-1].lstrip('/')}/"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                name = file.as_py().split(below, 1)[-1]
                yield from record_batches(pa.BufferReader(content.as_buffer()), {"source_file": name}, missing)

    return files_under(spark, path, glob).mapInArrow(read, f"source_file string, {RECORD_COLUMNS}")


def rows_from_records(records: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Records in a raw-table layout: ``source_file``, ``row_no``, ``overlong`` and one column per header."""
    return records.select("source_file", "row_no", "overlong",
                          *[records["record"][h].alias(c) for h, c in headers.items()])


def read_csv_strings(spark: SparkSession, path: str, columns: list[str], glob: str = "*.csv",
                     missing: tuple[str, ...] = ()) -> DataFrame:
    """Headed CSV files as all-text columns named ``columns`` (bound by header name)."""
    return rows_from_records(read_csv_records(spark, path, glob, missing), {c: c for c in columns})

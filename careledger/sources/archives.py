"""Raw rows from landed release archives (ZIP files of CSV members).

A ZIP cannot be split, but its members can be parted without unpacking them.
One task per archive cuts out the CSV members as they are, still compressed;
they are then dealt over the cluster, and each is unpacked and parsed by a task
of its own.  Members not ending in ``.csv`` are skipped.  Cells stay text; the
header binds them by name.
"""

from __future__ import annotations

import gzip
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.sources.raw_files import RECORD_COLUMNS, files_under, record_batches

#: Registry release headers the loads use, and the raw column each fills.
REGISTRY_HEADERS = {
    "都道府県コード又は市区町村コード": "area_code",
    "法人の名称": "corporation_name",
    "法人番号": "corporation_id",
    "サービス種別": "service_type",
    "事業所の名称": "facility_name",
    "事業所番号": "facility_id",
    "事業所住所（市区町村）": "city",
    "事業所住所（番地以降）": "address",
    "緯度": "latitude",
    "経度": "longitude",
    "定員": "capacity",
}

#: A gzip file begins so; a deflated ZIP member, its checksum and its size make up the rest.
GZIP_START = b"\x1f\x8b\x08" + bytes(7)


def _as_gzip(archive: zipfile.ZipFile, member: zipfile.ZipInfo, data: memoryview) -> bytes:
    """A member as a gzip file; what is deflated already is copied."""
    if member.compress_type != zipfile.ZIP_DEFLATED or member.flag_bits & 1:
        return gzip.compress(archive.read(member), 1)
    # the header in front of the data is 30 bytes, a name and an extra field long
    start = member.header_offset + 30 + sum(struct.unpack_from("<HH", data, member.header_offset + 26))
    return b"".join((GZIP_START, data[start:start + member.compress_size],
                     struct.pack("<II", member.CRC, member.file_size % 2**32)))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            # the archive is read where it lies, not copied
            name, data = path.as_py().rsplit("/", 1)[-1], content.as_buffer()
            with zipfile.ZipFile(pa.BufferReader(data)) as archive:
                for member in archive.infolist():
                    if member.filename.endswith(".csv"):
                        yield pa.RecordBatch.from_pydict({
                            "archive": [name], "member": [member.filename], "packed": [_as_gzip(archive, member, memoryview(data))]})


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.select(["archive", "member"]).to_pylist()
        for row, packed in zip(labels, batch["packed"], strict=True):
            with gzip.open(pa.BufferReader(packed.as_buffer())) as data:
                yield from record_batches(data, row)


def read_zipped_csv(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per CSV record of every archive under ``path``; ``overlong`` marks text past the header."""
    members = files_under(spark, path, glob).mapInArrow(_members, "archive string, member string, packed binary")
    return (members.repartition(spark.sparkContext.defaultParallelism)
            .mapInArrow(_records, f"archive string, member string, {RECORD_COLUMNS}"))


def registry_rows_from_archives(rows: DataFrame) -> DataFrame:
    """Archive records in the raw registry layout (``source_file``, ``row_no``, cells).

    ``source_file`` is the archive name without ``.zip`` and the member, so
    files sort by release as the loads expect.  Absent headers read as NULL.
    """
    source = F.concat(F.regexp_replace("archive", r"\.zip$", ""), F.lit("/"), F.col("member"))
    return rows.select(source.alias("source_file"), "row_no", "overlong",
                       *[F.col("record")[h].alias(c) for h, c in REGISTRY_HEADERS.items()])

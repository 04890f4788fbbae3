"""Stored tables: declared schemas, typed scans and all-or-nothing writes.

Every table lives as ``<root>/<name>.parquet`` (a file or a folder of part
files).  Scans pass the declared schema, so no inference pass runs and
Catalyst prunes columns and pushes filters into the Parquet reader.
Zone-less timestamps are read as UTC instants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careledger.session import pin_utc

S, L, I, D, TS, B, DB = (T.StringType(), T.LongType(), T.IntegerType(),
                         T.DateType(), T.TimestampNTZType(), T.BooleanType(),
                         T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Declared schemas of the stored tables (as written; timestamps zone-less).
SCHEMAS: dict[str, T.StructType] = {
    "corporations": _schema(
        ("corporation_id", S), ("name", S), ("type", S), ("postal_code", S),
        ("prefecture", S), ("city", S), ("address", S),
        ("established_date", D), ("updated_at", TS)),
    "facilities": _schema(
        ("facility_id", S), ("corporation_id", S), ("name", S),
        ("service_type", S), ("service_detail", S), ("capacity", I),
        ("opened_date", D), ("postal_code", S), ("prefecture", S),
        ("city", S), ("address", S), ("management_type", S),
        ("match_status", S), ("updated_at", TS)),
    "corporation_financials": _schema(
        ("id", L), ("corporation_id", S), ("fiscal_year", I), ("revenue", L),
        ("ordinary_profit", L), ("net_assets", L), ("total_assets", L),
        ("employees", I), ("report_url", S), ("collected_at", TS),
        ("updated_at", TS)),
    "collection_logs": _schema(
        ("id", L), ("script_name", S), ("status", S),
        ("records_processed", I), ("error_message", S), ("started_at", TS),
        ("completed_at", TS), ("created_at", TS)),
    "api_keys": _schema(
        ("id", L), ("name", S), ("is_active", B), ("expires_at", TS),
        ("created_at", TS), ("last_used_at", TS), ("usage_count", I)),
    "request_log": _schema(("received_at", TS), ("instance", S), ("line", S)),
    "metric_samples": _schema(
        ("ts", TS), ("metric", S), ("instance", S), ("value", DB)),
    "release_pages": _schema(
        ("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "registry_rows": _schema(
        ("source_file", S), ("row_no", L), ("area_code", S),
        ("corporation_name", S), ("corporation_id", S), ("service_type", S),
        ("facility_name", S), ("facility_id", S), ("city", S),
        ("address", S), ("latitude", S), ("longitude", S), ("capacity", S)),
    "corporation_rows": _schema(
        ("source_file", S), ("row_no", L), ("corporation_id", S), ("name", S),
        ("type", S), ("postal_code", S), ("prefecture", S), ("city", S),
        ("address", S), ("established_date", S)),
    "financial_rows": _schema(
        ("source_file", S), ("row_no", L), ("corporation_id", S),
        ("fiscal_year", S), ("revenue", S), ("ordinary_profit", S),
        ("net_assets", S), ("total_assets", S), ("employees", S),
        ("report_url", S)),
    "facility_csv_rows": _schema(
        ("source_file", S), ("row_no", L), ("facility_id", S),
        ("facility_name", S), ("name", S), ("corporation_id", S),
        ("service_type", S), ("service_detail", S), ("capacity", S),
        ("opened_date", S), ("postal_code", S), ("prefecture", S),
        ("city", S), ("address", S), ("management_type", S)),
}

#: Tables copied by the snapshot export and checked for constraints.
STORED_TABLES = ("corporations", "facilities", "corporation_financials",
                 "collection_logs", "api_keys")


def folders(root: str | Sequence[str]) -> list[str]:
    """The folders of a root, newest first."""
    return [root] if isinstance(root, str) else list(root)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def as_utc(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamp columns into timestamps (UTC session)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast("timestamp").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written; other failures are raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, root: str | Sequence[str], name: str) -> DataFrame:
    """Typed scan of one stored table under ``root``.

    ``root`` is a folder, or several with the newest first: a table comes from
    the first folder that holds it.  So a job reads what the job before it
    wrote by taking that job's output folder in front of the stored tables.
    """
    pin_utc(spark)
    *newer, oldest = folders(root)
    for folder in newer:
        found = read_if_written(spark, table_path(folder, name), SCHEMAS.get(name))
        if found is not None:
            return as_utc(found)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return as_utc(reader.parquet(table_path(oldest, name)))


class Tables:
    """Lazy access to the tables under one root folder, or several (see :func:`read_table`)."""

    def __init__(self, spark: SparkSession, root: str | Sequence[str]):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                compression: str = "snappy", sort_within: list[str] | None = None) -> str:
    """Publish ``df`` at ``path`` all or nothing.

    Spark's file committer writes into a staging folder and moves the files
    into place at job commit; readers wait for the ``_SUCCESS`` marker.  A
    path is never overwritten while it is being read: merges write a new
    path and hand it on.
    """
    writer_df = df
    if sort_within:
        writer_df = writer_df.sortWithinPartitions(*sort_within)
    writer = writer_df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core before CPU-heavy row parsing.

    Parsing raw text cells costs far more than moving them.  A scan of few
    large files yields fewer partitions than the cluster has cores, and the
    parse would then run on a few cores; in that case the rows are
    redistributed round-robin first.  Scans of many files pass through
    unchanged, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    return df.repartition(cores) if parts < cores else df


def read_database_table(spark: SparkSession, url: str, table: str, key: str | None = None,
                        lower: int | None = None, upper: int | None = None,
                        partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table of an existing relational database over JDBC.

    With a numeric ``key`` and its bounds the read is split into
    ``partitions`` range queries that run in parallel; without them one
    task reads the whole table.  Columns and filters applied to the result
    are pushed into the database's queries.  Needs the database's JDBC
    driver on the classpath (not part of this library's tests).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if key is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", key).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()

"""Typed request events and their counts kept from arriving log lines, and the latest gauges.

The access log arrives as Parquet files of shipped lines (``received_at``,
``instance``, ``line``), in any order and at any delay.  The stream parses each
line once and appends it under the day of its event.  A line delivered again
carries the same text and so the same day: it is looked up among the lines kept
for that day, and left out.  So each batch also adds up its new events, and rates,
percentiles and idle periods come from these counts without reading old events.
No watermark decides which lines count.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careledger.operators import requests as req
from careledger.sources.tables import SCHEMAS, as_utc, write_table
from careledger.streaming.ingest import committed

_BATCH = "batch_id long, attempt string"
_EVENTS = ("line_id binary, ts timestamp, instance string, method string, path string, handler string, "
           f"status_code int, duration_ms double, key_id long, {_BATCH}, day date")
#: Counts kept per batch; those of all batches add up to those of the whole log.
COUNTS = {
    "request_counts": (req.request_counts, "ts timestamp, method string, handler string, status_code int, n long"),
    "duration_counts": (req.duration_counts, "pane timestamp, handler string, duration_ms double, n long"),
    "active_spans": (req.active_spans, "instance string, bucket long, first timestamp, last timestamp"),
}
_QUARANTINE = f"received_at timestamp, instance string, line string, {_BATCH}"


def request_events_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Typed events, their counts and quarantined lines, written per micro-batch.

    Each batch writes its tables under its batch id and a fresh attempt
    folder, then records the attempt in ``commits``; readers take the
    committed attempts, so a replayed batch is counted once.  Runs until the
    landed files are taken (``availableNow``).
    """
    reader = spark.readStream.schema(SCHEMAS["request_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = req.parse_lines(as_utc(reader.parquet(source_dir)))

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        folder = lambda table: f"{out_dir}/{table}/batch_id={batch_id}/attempt={attempt}"
        events = req.to_events(batch.withColumn("line_id", F.unhex(F.md5("line"))), keep=("line_id",))
        events = events.dropDuplicates(["instance", "line_id"]).withColumn("day", F.to_date("ts"))
        earlier = _committed(spark, out_dir, "events", _EVENTS, before=batch_id)
        if earlier is not None:
            days = [row.day for row in events.select("day").distinct().collect()]
            known = earlier.where(F.col("day").isin(days)).select("day", "instance", "line_id")
            events = events.join(known, ["day", "instance", "line_id"], "left_anti")
        write_table(events, folder("events"), partition_by=["day"])
        kept = spark.read.schema(_EVENTS).parquet(folder("events"))
        for table, (count, _) in COUNTS.items():
            write_table(count(kept), folder(table))
        write_table(req.quarantine(batch), folder("quarantine"))
        (spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"),
                               F.lit(attempt).alias("attempt"))
         .write.mode("append").parquet(f"{out_dir}/commits"))

    return (parsed.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def _committed(spark: SparkSession, out_dir: str, table: str, schema: str, before: int | None = None) -> DataFrame | None:
    """Rows of ``table`` in committed batches, or in those ``before`` one; None without any commit."""
    done = committed(spark, out_dir)
    if done is None:
        return None
    attempts = done.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    if before is not None:
        attempts = attempts.where(F.col("batch_id") < before)
    rows = spark.read.schema(schema).option("basePath", f"{out_dir}/{table}").parquet(f"{out_dir}/{table}")
    return rows.join(attempts, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def committed_events(spark: SparkSession, out_dir: str, since: dt.date | None = None) -> DataFrame:
    """Every event taken so far, once; ``since`` reads only the events of that day and later ones."""
    rows = _committed(spark, out_dir, "events", _EVENTS)
    if since is not None:
        rows = rows.where(F.col("day") >= F.lit(since))
    return rows.select(*req.EVENT_COLUMNS)


def committed_counts(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the tables of ``COUNTS`` over everything taken so far, for the operators that accept such counts."""
    return _committed(spark, out_dir, table, f"{COUNTS[table][1]}, {_BATCH}")


def committed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every unusable line taken so far, once, with its first arrival."""
    rows = _committed(spark, out_dir, "quarantine", _QUARANTINE)
    return rows.groupBy("instance", "line").agg(F.min("received_at").alias("received_at")).select(
        "received_at", "instance", "line")


def latest_gauges_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                         query_name: str = "latest_gauges",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Latest value per (instance, metric) of arriving samples, in update mode.

    Samples arrive out of order; the state keeps, per series, the sample
    with the greatest time (ties: greater value), so late samples never
    replace newer ones.  Results go to an in-memory table named
    ``query_name`` for dashboards; the state is one row per series.
    """
    reader = spark.readStream.schema(SCHEMAS["metric_samples"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    samples = as_utc(reader.parquet(source_dir)).where(F.col("value").isNotNull())
    latest = (samples.groupBy("instance", "metric")
              .agg(F.max(F.struct("ts", "value")).alias("s"))
              .select("instance", "metric", F.col("s.ts").alias("ts"), F.col("s.value").alias("value")))
    return (latest.writeStream.outputMode("update").format("memory").queryName(query_name)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())

"""Streams equal their batch forms; restarts neither lose nor repeat files."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from careledger.operators import monitoring as mon
from careledger.operators import requests as req
from careledger.plans import loads as L
from careledger.plans import operations
from careledger.sources.archives import read_zipped_csv, registry_rows_from_archives
from careledger.sources.tables import read_table
from careledger.streaming.ingest import facilities_after, run_registry_ingest
from careledger.streaming.requests import (
    committed_counts,
    committed_events,
    committed_quarantine,
    latest_gauges_stream,
    request_events_stream,
)

AS_OF = dt.datetime(2026, 4, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_registry_stream_equals_full_load_across_restarts(spark, odd_dir, scratch_dir):
    raw = read_table(spark, odd_dir, "registry_rows")
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    landing = os.path.join(scratch_dir, "landing")
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    # land the first half of the files, one landed file per two source files
    for i in range(0, len(first), 2):
        raw.where(F.col("source_file").isin(first[i:i + 2])).coalesce(1) \
            .write.mode("append").parquet(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    b1 = run_registry_ingest(spark, landing, odd_dir, out, ck, as_of=AS_OF, max_files_per_trigger=2)
    assert b1 >= 0
    from careledger.streaming.ingest import compact_facilities, corporations_after
    # fold the first batches' deltas into one table; later reads add newer deltas to it
    assert compact_facilities(spark, out, odd_dir) == b1
    # the rest lands; the restarted query takes only the new files
    for i in range(0, len(second), 3):
        raw.where(F.col("source_file").isin(second[i:i + 3])).coalesce(1) \
            .write.mode("append").parquet(landing)
    b2 = run_registry_ingest(spark, landing, odd_dir, out, ck, as_of=AS_OF, max_files_per_trigger=1)
    assert b2 > b1
    got = facilities_after(spark, out, odd_dir)
    want = L.registry_release_load(spark, odd_dir, as_of=AS_OF, out_dir=os.path.join(scratch_dir, "full"))
    assert _rows(got) == _rows(want)
    full_corp = spark.read.parquet(os.path.join(scratch_dir, "full", "corporations.parquet"))
    assert _rows(corporations_after(spark, out, odd_dir)) == _rows(full_corp)
    assert compact_facilities(spark, out, odd_dir) == b2
    assert _rows(facilities_after(spark, out, odd_dir)) == _rows(want)
    # nothing new: no batch, a 'skipped' event
    b3 = run_registry_ingest(spark, landing, odd_dir, out, ck, as_of=AS_OF)
    assert b3 == b2
    skipped = spark.read.parquet(os.path.join(out, "run_log_skipped"))
    assert [r.status for r in skipped.collect()] == ["skipped"]
    runs = spark.read.parquet(os.path.join(out, "run_log"))
    assert runs.where(F.col("status") == "success").count() == b2 + 1


def test_failed_batch_is_logged_and_taken_again(spark, odd_dir, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, name) for name in ("landing", "out", "ck"))
    spark.read.parquet(os.path.join(odd_dir, "registry_rows.parquet")).write.parquet(landing)
    # a root without corporations
    broken = os.path.join(scratch_dir, "broken")
    spark.read.parquet(os.path.join(odd_dir, "collection_logs.parquet")).write.parquet(f"{broken}/collection_logs.parquet")
    for _ in range(2):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            run_registry_ingest(spark, landing, broken, out, ck, as_of=AS_OF)
    failed = spark.read.parquet(os.path.join(out, "run_log_failed")).collect()
    assert [r.status for r in failed] == ["failed"] * 2 and len({r.id for r in failed}) == 2
    assert all("corporations.parquet" in r.error_message for r in failed)
    assert run_registry_ingest(spark, landing, odd_dir, out, ck, as_of=AS_OF) == 0


def test_archive_reader_keeps_csv_members(spark, scratch_dir):
    # a made-up archive: one CSV member with a quoted newline, one text member
    folder = os.path.join(scratch_dir, "archives")
    os.makedirs(folder)
    body = "﻿事業所番号,事業所の名称,定員\n0100000001,\"みなと\n第二\",２０\n0100000002,さくら,\n"
    with zipfile.ZipFile(os.path.join(folder, "release_202603_11.zip"), "w") as z:
        z.writestr("providers_11_00.csv", body)
        z.writestr("notes.txt", "not a table")
    rows = registry_rows_from_archives(read_zipped_csv(spark, folder)).orderBy("row_no").collect()
    assert [(r.source_file, r.row_no, r.facility_id, r.facility_name, r.capacity) for r in rows] == [
        ("release_202603_11/providers_11_00.csv", 1, "0100000001", "みなと\n第二", "２０"),
        ("release_202603_11/providers_11_00.csv", 2, "0100000002", "さくら", ""),
    ]
    assert rows[0].area_code is None


def test_late_and_repeated_lines_count_as_in_the_whole_log(spark, sf_small, scratch_dir):
    log = read_table(spark, sf_small, "request_log")
    landing, out, ck = (os.path.join(scratch_dir, name) for name in ("log", "events", "ck"))
    # the newest half lands first, so the other half is many hours late; then a tenth of all lines comes again
    middle = log.agg(F.expr("min(received_at) + (max(received_at) - min(received_at)) / 2")).first()[0]
    log.where(F.col("received_at") >= F.lit(middle)).coalesce(1).write.parquet(landing)
    request_events_stream(spark, landing, out, ck).awaitTermination()
    log.where(F.col("received_at") < F.lit(middle)).coalesce(1).write.mode("append").parquet(landing)
    again = log.where(F.crc32("line") % 10 == 0).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 3 DAYS"))
    again.coalesce(1).write.mode("append").parquet(landing)
    request_events_stream(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    request_events_stream(spark, landing, out, ck).awaitTermination()  # nothing new

    events = committed_events(spark, out)
    assert _rows(events) == _rows(operations.request_events(spark, sf_small))
    for metric in ("request_rate", "server_error_rate", "error_success_ratio", "latency_p95", "idle_periods"):
        want = _rows(getattr(operations, metric)(spark, sf_small))
        assert _rows(getattr(req, metric)(events)) == want, metric
        of_counts, table = {"latency_p95": (req.p95_of_counts, "duration_counts"), "idle_periods": (req.idle_between, "active_spans")}.get(
            metric, (getattr(req, metric), "request_counts"))
        assert _rows(of_counts(committed_counts(spark, out, table))) == want, metric
    bad = req.quarantine(req.parse_lines(log)).groupBy("instance", "line").agg(F.min("received_at").alias("received_at"))
    assert _rows(committed_quarantine(spark, out)) == _rows(bad.select("received_at", "instance", "line"))
    keys = mon.key_usage(events, read_table(spark, sf_small, "api_keys"))
    assert _rows(keys) == _rows(operations.key_usage(spark, sf_small, out_dir=os.path.join(scratch_dir, "keys")))
    last_day = events.agg(F.to_date(F.max("ts"))).first()[0]
    assert _rows(committed_events(spark, out, since=last_day)) == _rows(events.where(F.to_date("ts") == F.lit(last_day)))


def test_latest_gauges_stream_equals_batch(spark, sf_small, scratch_dir):
    samples = read_table(spark, sf_small, "metric_samples")
    folder = os.path.join(scratch_dir, "samples")
    # arrival out of time order: the later half of the day lands first
    mid = samples.agg(F.expr("min(ts) + (max(ts) - min(ts)) / 2")).first()[0]
    samples.where(F.col("ts") >= F.lit(mid)).coalesce(1).write.parquet(folder)
    samples.where(F.col("ts") < F.lit(mid)).coalesce(1).write.mode("append").parquet(folder)
    latest_gauges_stream(spark, folder, os.path.join(scratch_dir, "ck1"), "gauges_t",
                         max_files_per_trigger=1).awaitTermination()
    got = spark.table("gauges_t").groupBy("instance", "metric").agg(F.max(F.struct("ts", "value")).alias("s")) \
        .select("instance", "metric", "s.ts", "s.value")
    want = mon.latest_gauges(samples).where(F.col("metric") != "uptime_seconds")
    assert _rows(got) == _rows(want)


def test_financial_file_stream_equals_full_load(spark, odd_dir, scratch_dir):
    from careledger.streaming.ingest import run_file_ingest, table_after
    raw = read_table(spark, odd_dir, "financial_rows")
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    landing = os.path.join(scratch_dir, "fin")
    for f in files:  # one landed file per yearly file, in name order
        raw.where(F.col("source_file") == f).coalesce(1).write.mode("append").parquet(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    last = run_file_ingest(spark, "financial_rows", landing, odd_dir, out, ck, as_of=AS_OF,
                           max_files_per_trigger=1)
    assert last == len(files) - 1
    got = table_after(spark, out, "corporation_financials", odd_dir)
    want = L.financials_load(spark, odd_dir, as_of=AS_OF, out_dir=os.path.join(scratch_dir, "full"))
    assert _rows(got.drop("id")) == _rows(want.drop("id"))
    assert got.select("id").distinct().count() == got.count()


def test_facility_file_stream_equals_full_load(spark, odd_dir, scratch_dir):
    from careledger.streaming.ingest import run_file_ingest, table_after
    raw = read_table(spark, odd_dir, "facility_csv_rows")
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    landing = os.path.join(scratch_dir, "fac")
    for f in files:
        raw.where(F.col("source_file") == f).coalesce(1).write.mode("append").parquet(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run_file_ingest(spark, "facility_csv_rows", landing, odd_dir, out, ck, as_of=AS_OF, max_files_per_trigger=1)
    full = os.path.join(scratch_dir, "full")
    want = L.facility_csv_load(spark, odd_dir, as_of=AS_OF, out_dir=full)
    assert _rows(table_after(spark, out, "facilities", odd_dir)) == _rows(want)
    assert _rows(table_after(spark, out, "corporations", odd_dir)) == \
        _rows(spark.read.parquet(full + "/corporations.parquet"))

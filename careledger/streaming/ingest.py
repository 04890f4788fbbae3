"""Incremental registry ingest as a restartable Structured Streaming query.

Registry files land in a folder as Parquet files of raw rows (every cell
text, with ``source_file`` and ``row_no``).  A file stream picks up what has
landed at each trigger; ``foreachBatch`` writes the batch's winning row per
site (a delta), its stub corporations, rejects and run-log events under the
batch id and a fresh attempt folder, then a commit record.  A replayed batch
writes an equal second attempt, and readers take one committed attempt per
batch.  The stream checkpoint records which files were taken, so a restart
neither loses nor repeats a file.

Deltas keep the ordering key (source file, line) of their row; reading the
table takes, per site, the row with the greatest key over the stored table
and all deltas (merge on read).  Each batch costs what its own rows cost,
and the table equals one full load of every file seen, whatever the batch
sizes and even if files land out of name order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators import loads as ops
from careledger.plans.loads import next_event_id, run_event, write_counted
from careledger.sources.tables import SCHEMAS, Tables, as_utc, read_if_written, write_table

_ORDER = ["_src", "_row"]


def _path(out_dir: str, table: str, batch_id: int, attempt: str) -> str:
    return f"{out_dir}/{table}/batch_id={batch_id}/attempt={attempt}"


def _merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, out_dir: str,
                 as_of) -> None:
    """Write one batch's winning rows (deltas), rejects and run-log events.

    A batch reads nothing but its own rows and the stored corporations, so
    its cost follows the batch, not the table; the tables are assembled from
    the deltas when read (:func:`facilities_after`).
    """
    t = Tables(spark, root)
    # every attempt writes its own folders; nothing is overwritten or removed,
    # and the commit record names the attempt that finished
    attempt = uuid.uuid4().hex
    # the cells are parsed once; everything else reads the written copy
    stage = _path(out_dir, "stages", batch_id, attempt)
    tagged = ops.with_reject_reason(batch, "registry_rows")
    records = write_counted(ops.clean_registry_rows(tagged, as_of, keep=("_reason",)), stage)
    staged = as_utc(spark.read.parquet(stage))
    write_table(ops.rejects_of(staged, "registry_rows"), _path(out_dir, "rejects", batch_id, attempt))
    cleaned = staged.where(F.col("_reason").isNull()).drop("_reason")
    # facilities: the greatest (file, line) per site within the batch
    rows = (cleaned.drop("_corporation_name")
            .withColumnRenamed("source_file", "_src").withColumnRenamed("row_no", "_row"))
    write_table(_pick(rows.select(*ops.FACILITY_COLUMNS, *_ORDER), "facility_id", latest=True),
                _path(out_dir, "facility_deltas", batch_id, attempt))
    # stub corporations: the earliest (file, line) naming an unknown id
    stubs = ops.stub_corporations(cleaned, t.corporations, as_of, name_col="_corporation_name")
    first_rows = (cleaned.where(F.col("corporation_id").isNotNull() & (F.col("_corporation_name") != ""))
                  .groupBy("corporation_id")
                  .agg(F.min(F.struct("source_file", "row_no")).alias("k"))
                  .select("corporation_id", F.col("k.source_file").alias("_src"),
                          F.col("k.row_no").alias("_row")))
    write_table(stubs.join(first_rows, "corporation_id").select(*ops.CORPORATION_COLUMNS, *_ORDER),
                _path(out_dir, "stub_deltas", batch_id, attempt))
    events = _batch_events(t, "incremental_registry_ingest", batch_id, records, as_of)
    write_table(events, _path(out_dir, "run_log", batch_id, attempt))
    # the batch is complete: record it (a replay records a second, equal attempt)
    (spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))
     .write.mode("append").parquet(f"{out_dir}/commits"))


def _batch_events(t: Tables, script: str, batch_id: int, records: int, as_of) -> DataFrame:
    """A batch's 'running' and 'success' events.

    Of every four ids after the stored log's, two belong to a batch, the third to a
    trigger without files and the fourth to a batch that failed, so ids never repeat
    and replays keep theirs.
    """
    first = next_event_id(t.collection_logs) + 4 * batch_id
    return (run_event(t.spark, first, script, "running", as_of)
            .unionByName(run_event(t.spark, first + 1, script, "success", as_of, records=records))
            .withColumn("batch_id", F.lit(batch_id)))


def _log_skipped(t: Tables, out_dir: str, script: str, run_id: str, as_of) -> None:
    """Log a trigger that found no new file."""
    folder = f"{out_dir}/run_log_skipped"
    before = read_if_written(t.spark, folder)
    event_id = next_event_id(t.collection_logs) + 2 + 4 * (0 if before is None else before.count())
    write_table(run_event(t.spark, event_id, script, "skipped", as_of, records=0),
                f"{folder}/run={run_id}/attempt={uuid.uuid4().hex}")


@contextmanager
def _failure_logged(t: Tables, out_dir: str, script: str, batch_id: int, as_of) -> Iterator[None]:
    """Log a batch that fails; the stream stops, and a restart takes the batch again."""
    try:
        yield
    except Exception as error:
        folder = f"{out_dir}/run_log_failed"
        before = read_if_written(t.spark, folder)
        event_id = next_event_id(t.collection_logs) + 3 + 4 * (0 if before is None else before.count())
        write_table(run_event(t.spark, event_id, script, "failed", as_of, error=str(error)),
                    f"{folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
        raise


def _pick(df: DataFrame, key: str, latest: bool) -> DataFrame:
    """Per key, the row with the greatest (``latest``) or smallest (file, line).

    Stored rows carry no file and rank before every loaded row.
    """
    rest = [c for c in df.columns if c != key]
    order = F.struct(F.col("_src").isNotNull(), F.col("_src"), F.col("_row"))
    pick = F.max_by if latest else F.min_by
    return df.groupBy(key).agg(pick(F.struct(*rest), order).alias("r")).select(key, "r.*")


def _committed_rows(spark: SparkSession, out_dir: str, table: str, after: int = -1) -> DataFrame | None:
    done = committed(spark, out_dir)
    if done is None:
        return None
    commits = (done.where(F.col("batch_id") > after)
               .groupBy("batch_id").agg(F.min("attempt").alias("attempt")))
    rows = spark.read.option("basePath", f"{out_dir}/{table}").parquet(f"{out_dir}/{table}")
    return as_utc(rows.join(F.broadcast(commits), ["batch_id", "attempt"], "left_semi")
                  .drop("batch_id", "attempt"))


def run_registry_ingest(spark: SparkSession, landing_dir: str, root: str, out_dir: str,
                        checkpoint_dir: str, as_of=None, max_files_per_trigger: int | None = None) -> int:
    """Take every file landed so far (``availableNow``) and merge it.

    Returns the id of the last committed batch, or -1 when nothing has been
    taken yet.  A trigger that finds no new file logs a 'skipped' event.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    reader = spark.readStream.schema(SCHEMAS["registry_rows"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        with _failure_logged(Tables(spark, root), out_dir, "incremental_registry_ingest", batch_id, as_of):
            _merge_batch(spark, batch, batch_id, root, out_dir, as_of)

    before = last_batch(spark, out_dir)
    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = last_batch(spark, out_dir)
    if last == before:
        _log_skipped(Tables(spark, root), out_dir, "incremental_registry_ingest", str(query.runId), as_of)
    return last


def committed(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The commit records (batch id, attempt) under ``out_dir``; None before any."""
    return read_if_written(spark, f"{out_dir}/commits")


def last_batch(spark: SparkSession, out_dir: str) -> int:
    """Id of the newest committed batch under ``out_dir`` (-1: none yet)."""
    done = committed(spark, out_dir)
    if done is None:
        return -1
    row = done.agg(F.max("batch_id").alias("b")).first()
    return -1 if row is None or row.b is None else int(row.b)


def _latest_compaction(spark: SparkSession, out_dir: str):
    done = read_if_written(spark, f"{out_dir}/compactions")
    return None if done is None else done.orderBy(F.col("upto").desc(), "attempt").first()


def _facility_rows(spark: SparkSession, out_dir: str, root: str | None) -> DataFrame:
    """Rows to merge: the newest compaction (or the stored table) and later deltas."""
    comp = _latest_compaction(spark, out_dir)
    if comp is not None:
        base = as_utc(spark.read.parquet(f"{out_dir}/compacted/upto={comp.upto}/attempt={comp.attempt}"))
        after = comp.upto
    else:
        base, after = None, -1
        if root is not None:
            base = (Tables(spark, root).facilities.withColumn("_src", F.lit(None).cast("string"))
                    .withColumn("_row", F.lit(None).cast("long")))
    deltas = _committed_rows(spark, out_dir, "facility_deltas", after)
    parts = [p.select(*ops.FACILITY_COLUMNS, *_ORDER) for p in (base, deltas) if p is not None]
    if not parts:
        raise FileNotFoundError(f"no committed batch under {out_dir}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def facilities_after(spark: SparkSession, out_dir: str, root: str | None = None) -> DataFrame:
    """The facilities table after every committed batch.

    The stored facilities (from ``root``, when given) or the newest
    compaction, merged with the later committed deltas: per site the row
    from the greatest (file, line) wins, a stored row only when no batch
    touched the site.
    """
    return _pick(_facility_rows(spark, out_dir, root), "facility_id", latest=True) \
        .select(*ops.FACILITY_COLUMNS)


def compact_facilities(spark: SparkSession, out_dir: str, root: str) -> int:
    """Fold the committed deltas into one table, so reads stop growing with batches.

    Writes the merged rows (with their ordering keys) as of the newest
    committed batch under a fresh attempt folder and records it; later reads
    start from it and add only newer deltas.  Earlier deltas stay in place.
    Returns the batch id the compaction covers (-1: nothing to compact).
    """
    upto = last_batch(spark, out_dir)
    if upto < 0:
        return -1
    merged = _pick(_facility_rows(spark, out_dir, root), "facility_id", latest=True)
    attempt = uuid.uuid4().hex
    write_table(merged, f"{out_dir}/compacted/upto={upto}/attempt={attempt}")
    (spark.range(1).select(F.lit(upto).cast("long").alias("upto"), F.lit(attempt).alias("attempt"))
     .write.mode("append").parquet(f"{out_dir}/compactions"))
    return upto


def corporations_after(spark: SparkSession, out_dir: str, root: str) -> DataFrame:
    """Stored corporations plus the stubs the committed batches created."""
    base = (Tables(spark, root).corporations.withColumn("_src", F.lit(None).cast("string"))
            .withColumn("_row", F.lit(None).cast("long")))
    stubs = _committed_rows(spark, out_dir, "stub_deltas")
    rows = base.select(*ops.CORPORATION_COLUMNS, *_ORDER)
    if stubs is not None:
        rows = rows.unionByName(stubs.select(*ops.CORPORATION_COLUMNS, *_ORDER))
    return _pick(rows, "corporation_id", latest=False).select(*ops.CORPORATION_COLUMNS)


# ---------------------------------------------------------------- master, financial and facility files

def _merge_financial_rows(batch: DataFrame, state: dict, as_of):
    tagged = ops.with_reject_reason(batch, "financial_rows", state["corporations"])
    cells = ops.clean_financial_cells(tagged, keep=("_reason",))
    accepted = cells.where(F.col("_reason").isNull()).drop("_reason")
    merged = ops.merge_financials(state["corporation_financials"], ops.latest_financials(accepted), as_of)
    return {"corporation_financials": merged}, ops.rejects_of(cells, "financial_rows"), accepted


def _merge_facility_csv_rows(batch: DataFrame, state: dict, as_of):
    tagged = ops.with_reject_reason(batch, "facility_csv_rows")
    cells = ops.clean_facility_csv_cells(tagged, as_of, keep=("_reason",))
    kept = ops.first_in_file(cells.where(F.col("_reason").isNull()).drop("_reason"))
    stubs = ops.stub_corporations(kept, state["corporations"], as_of, name_col=None)
    facilities = ops.upsert_by_key(state["facilities"], ops.latest_per_facility(kept, first_in_file=True)
                                   .select(*ops.FACILITY_COLUMNS), "facility_id")
    return ({"corporations": state["corporations"].unionByName(stubs), "facilities": facilities},
            ops.rejects_of(cells, "facility_csv_rows"), kept)


def _merge_corporation_rows(batch: DataFrame, state: dict, as_of):
    tagged = ops.with_reject_reason(batch, "corporation_rows")
    cells = ops.clean_corporation_cells(tagged, keep=("_reason",))
    accepted = cells.where(F.col("_reason").isNull()).drop("_reason")
    merged = ops.upsert_by_key(state["corporations"], ops.latest_corporations(accepted, as_of),
                               "corporation_id")
    return {"corporations": merged}, ops.rejects_of(cells, "corporation_rows"), accepted


#: Raw file kinds the file stream can merge, and the merge each one runs.
FILE_MERGES = {
    "financial_rows": _merge_financial_rows,
    "facility_csv_rows": _merge_facility_csv_rows,
    "corporation_rows": _merge_corporation_rows,
}
_STATE_TABLES = ("corporations", "facilities", "corporation_financials")


def run_file_ingest(spark: SparkSession, kind: str, landing_dir: str, root: str, out_dir: str,
                    checkpoint_dir: str, as_of=None, max_files_per_trigger: int | None = None) -> int:
    """Merge newly landed master, financial or facility files, one trigger at a time.

    ``kind`` names the raw layout (``financial_rows``, ``facility_csv_rows``
    or ``corporation_rows``).  Each micro-batch applies the batch load's
    rules to the tables as the previous batch left them, so with files
    landing in name order the tables equal one full load of every file
    seen.  Each batch writes the tables it changes, its rejects and its
    run-log events under its id and a fresh attempt, then commits; a
    trigger without new files logs 'skipped'.  Returns the last committed
    batch id.
    """
    merge = FILE_MERGES[kind]
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    reader = spark.readStream.schema(SCHEMAS[kind])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def take(batch: DataFrame, batch_id: int) -> None:
        with _failure_logged(Tables(spark, root), out_dir, f"{kind}_ingest", batch_id, as_of):
            apply(batch, batch_id)

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        state = {name: _table_before(spark, out_dir, name, root, batch_id) for name in _STATE_TABLES}
        changed, rejects, accepted = merge(batch, state, as_of)
        for name, table in changed.items():
            write_table(table, _path(out_dir, name, batch_id, attempt))
        write_table(rejects, _path(out_dir, "rejects", batch_id, attempt))
        events = _batch_events(Tables(spark, root), f"{kind}_ingest", batch_id, accepted.count(), as_of)
        write_table(events, _path(out_dir, "run_log", batch_id, attempt))
        (spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"),
                               F.lit(attempt).alias("attempt"))
         .write.mode("append").parquet(f"{out_dir}/commits"))

    before = last_batch(spark, out_dir)
    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = last_batch(spark, out_dir)
    if last == before:
        _log_skipped(Tables(spark, root), out_dir, f"{kind}_ingest", str(query.runId), as_of)
    return last


def _table_before(spark: SparkSession, out_dir: str, name: str, root: str,
                  batch_id: int | None = None) -> DataFrame:
    """A table as the newest committed batch (before ``batch_id``, if given) left it.

    Every batch of a stream writes the same tables, so one that the newest
    batch did not write is still the stored one.
    """
    stored = Tables(spark, root)[name]
    done = committed(spark, out_dir)
    if done is None:
        return stored
    if batch_id is not None:
        done = done.where(F.col("batch_id") < batch_id)
    newest = done.orderBy(F.col("batch_id").desc(), "attempt").first()
    if newest is None:
        return stored
    written = read_if_written(spark, _path(out_dir, name, newest.batch_id, newest.attempt))
    return stored if written is None else as_utc(written).select(*stored.columns)


def table_after(spark: SparkSession, out_dir: str, name: str, root: str) -> DataFrame:
    """A table as the newest committed batch left it (the stored one if unchanged)."""
    return _table_before(spark, out_dir, name, root)

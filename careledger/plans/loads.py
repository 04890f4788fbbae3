"""File loads, maintenance jobs and ingest checks.

Loads read raw file rows (every cell text, with ``source_file`` and
``row_no``), split off rejected rows with a reason, clean and deduplicate
the rest, and merge them into the stored tables.  A merge never overwrites
its input: the new tables are written to a fresh folder (``out_dir``, by
default a new folder below ``spark.checkpoint.dir``) with Spark's
all-or-nothing file commit, corporations before facilities, and a copy of
the run log with the job's events appended.  The job returns the merged
table read back from its written files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from careledger.functions.cleansing import blank_to_null, decode_prefecture, is_blank, prefecture_decodes, strip_hyphens
from careledger.operators import loads as ops
from careledger.session import run_dir
from careledger.sources.archives import REGISTRY_HEADERS
from careledger.sources.raw_files import has_files, read_csv_records
from careledger.sources.tables import STORED_TABLES, SCHEMAS, Tables, as_utc, spread, write_table


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or run_dir(spark, job)).rstrip("/")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return as_utc(spark.read.parquet(path))


def run_event(spark: SparkSession, event_id: int, script_name: str, status: str, as_of,
              records: int | None = None, error: str | None = None) -> DataFrame:
    """One row of the run log: a load that is 'running', or ended in 'success', 'failed' or 'skipped'."""
    ts = F.lit(as_of).cast("timestamp")
    return spark.range(1).select(
        F.lit(event_id).cast("long").alias("id"), F.lit(script_name).alias("script_name"),
        F.lit(status).alias("status"), F.lit(records).cast("int").alias("records_processed"),
        F.lit(error).cast("string").alias("error_message"), ts.alias("started_at"),
        (F.lit(None).cast("timestamp") if status == "running" else ts).alias("completed_at"),
        ts.alias("created_at"))


def next_event_id(logs: DataFrame) -> int:
    """The id after the largest in the run log."""
    return (logs.agg(F.max("id")).first()[0] or 0) + 1


@contextmanager
def logged(t: Tables, out: str, script: str, as_of) -> Iterator[dict[str, int]]:
    """Log a load: 'running' before its work, then 'success' with a row count, or 'failed' with the error.

    The load puts the number of rows into the yielded dict as ``records``.  The
    log is written to ``out`` as the stored one plus these events.
    """
    path = f"{out}/collection_logs.parquet"
    first = next_event_id(t.collection_logs)
    write_table(t.collection_logs.unionByName(run_event(t.spark, first, script, "running", as_of)), path)
    run: dict[str, int] = {}
    try:
        yield run
        end = run_event(t.spark, first + 1, script, "success", as_of, records=run["records"])
    except Exception as error:
        run_event(t.spark, first + 1, script, "failed", as_of, error=str(error)).write.mode("append").parquet(path)
        raise
    end.write.mode("append").parquet(path)


def log_skipped(t: Tables, out: str, script: str, as_of) -> None:
    """Log a load that found no files, with the stored events before it."""
    event = run_event(t.spark, next_event_id(t.collection_logs), script, "skipped", as_of, records=0)
    write_table(t.collection_logs.unionByName(event), f"{out}/collection_logs.parquet")


def write_counted(df: DataFrame, path: str) -> int:
    """Write rows and count, while they pass, those that no ``_reason`` rejects."""
    seen = Observation()
    accepted = F.col("_reason").isNull() if "_reason" in df.columns else F.lit(True)
    write_table(df.observe(seen, F.count_if(accepted).alias("accepted")), path)
    return seen.get["accepted"]


def _staged(spark: SparkSession, df: DataFrame, out: str, name: str):
    """Write the tagged and cleaned raw rows once; later steps read the copy.

    The raw scan and its per-cell parsing then run once per load instead of
    once per output table, and the written stage cuts the lineage, so a lost
    executor costs a re-read of the stage, not a re-parse of the files.
    Returns (accepted rows, rejects, number of accepted rows).
    """
    path = f"{out}/stage_{name}.parquet"
    records = write_counted(df, path)
    stage = _read(spark, path)
    return stage.where(F.col("_reason").isNull()).drop("_reason"), ops.rejects_of(stage, name), records


# ---------------------------------------------------------------- corporation master files

def corporation_master_load(spark: SparkSession, root: str, as_of=None,
                            out_dir: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Upsert corporation master files into corporations, last row winning.

    ``rows`` are raw master rows, by default the stored ``corporation_rows``.

    Rejected: a blank corporation id, or a blank name.  The last accepted
    row per id overwrites all seven attributes, a blank cell giving NULL;
    cells are kept as read except postal codes (hyphens removed) and the
    founding date (parsed).  Loading the same files twice gives the same
    table.  Writes rejects, corporations and the run log.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "corporation_master_load")
    t = Tables(spark, root)
    with logged(t, out, "corporation_master_load", as_of) as run:
        tagged = ops.with_reject_reason(spread(t.corporation_rows) if rows is None else rows, "corporation_rows")
        accepted, rejects, run["records"] = _staged(spark, ops.clean_corporation_cells(tagged, keep=("_reason",)),
                                    out, "corporation_rows")
        write_table(rejects, f"{out}/rejects.parquet")
        batch = ops.latest_corporations(accepted, as_of)
        merged = ops.upsert_by_key(t.corporations, batch, "corporation_id")
        write_table(merged, f"{out}/corporations.parquet", sort_within=["corporation_id"])
    return _read(spark, f"{out}/corporations.parquet")


def insert_corporations(spark: SparkSession, root: str, as_of=None,
                        out_dir: str | None = None) -> DataFrame:
    """Bulk-insert corporations from master files, refusing stored ids.

    Rows are cleaned and reduced as in :func:`corporation_master_load`;
    each remaining id is 'inserted' or, when already stored, 'refused'
    (stored rows never change).  Writes the corporations with the inserted
    rows added and returns the outcome per id.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "insert_corporations")
    t = Tables(spark, root)
    accepted, _ = ops.split_rejects(t.corporation_rows, "corporation_rows")
    batch = ops.clean_corporation_rows(accepted, as_of)
    stored = t.corporations
    flagged = batch.join(stored.select("corporation_id", F.lit(True).alias("_stored")),
                         "corporation_id", "left")
    outcome = flagged.withColumn("outcome", F.when(F.col("_stored"), F.lit("refused"))
                                 .otherwise(F.lit("inserted"))).drop("_stored")
    # the outcome (with the parsed rows) is written once and feeds the insert
    write_table(outcome, f"{out}/outcome.parquet")
    decided = _read(spark, f"{out}/outcome.parquet")
    inserted = decided.where(F.col("outcome") == "inserted")
    write_table(stored.unionByName(inserted.select(*stored.columns)),
                f"{out}/corporations.parquet", sort_within=["corporation_id"])
    return decided.select("corporation_id", "outcome")


def insert_requested_facilities(spark: SparkSession, root: str, as_of=None,
                                out_dir: str | None = None) -> DataFrame:
    """Insert the stored facility requests in the order of their ``insert_no``.

    A request is refused, with a reason, when it breaks the table's schema
    (id or name missing, a text too long, an unknown corporation) or when its
    id is stored or was inserted by an earlier request.  Inserted rows are
    'matched' and carry ``as_of``.  Writes the refusals and the facilities
    with the inserted rows added, and returns the latter.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "insert_facilities")
    t = Tables(spark, root)
    requests = t.facility_inserts
    stored_ids = t.facilities.select("facility_id", F.lit(True).alias("_stored")).distinct()
    owners = t.corporations.select("corporation_id", F.lit(True).alias("_owner")).distinct()
    too_long = [F.char_length(c) > _LIMITS[c] for c in requests.columns if c in _LIMITS]
    reason = (F.when(F.col("facility_id").isNull(), "missing_id").when(F.col("name").isNull(), "missing_name")
              .when(F.coalesce(F.greatest(*too_long), F.lit(False)), "text_too_long")
              .when(F.col("corporation_id").isNotNull() & F.col("_owner").isNull(), "unknown_corporation")
              .when(F.col("_stored"), "stored_id"))
    checked = (requests.join(stored_ids, "facility_id", "left").join(owners, "corporation_id", "left")
               .withColumn("reason", reason).drop("_stored", "_owner"))
    winners = (checked.where(F.col("reason").isNull()).groupBy("facility_id")
               .agg(F.min("insert_no").alias("_first")))
    repeated = F.col("reason").isNull() & (F.col("insert_no") > F.col("_first"))
    decided = (checked.join(winners, "facility_id", "left")
               .withColumn("reason", F.when(repeated, "inserted_before").otherwise(F.col("reason"))).drop("_first"))
    write_table(decided, f"{out}/decided.parquet")
    decided = _read(spark, f"{out}/decided.parquet")
    write_table(decided.where(F.col("reason").isNotNull()).select("insert_no", "facility_id", "reason"),
                f"{out}/refused.parquet")
    inserted = (decided.where(F.col("reason").isNull())
                .withColumn("match_status", F.lit("matched"))
                .withColumn("updated_at", F.lit(as_of).cast("timestamp")))
    stored = t.facilities
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema]
    write_table(stored.unionByName(inserted.select(*columns)), f"{out}/facilities.parquet",
                sort_within=["facility_id"])
    return _read(spark, f"{out}/facilities.parquet")


# ---------------------------------------------------------------- financial files

def financials_load(spark: SparkSession, root: str, as_of=None,
                    out_dir: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Upsert yearly financial files by (corporation, fiscal year).

    ``rows`` are raw financial rows, by default the stored ``financial_rows``.

    Rejected: blank corporation id, a fiscal year that is not all ASCII
    digits, an unknown corporation.  Amounts parse as decimal text
    truncated toward zero.  The last row per key wins; stored keys keep
    their id and collection time.  The table is written partitioned by
    fiscal year, so year filters prune whole folders.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "financials_load")
    t = Tables(spark, root)
    with logged(t, out, "financials_load", as_of) as run:
        tagged = ops.with_reject_reason(spread(t.financial_rows) if rows is None else rows,
                                        "financial_rows", t.corporations)
        accepted, rejects, run["records"] = _staged(spark, ops.clean_financial_cells(tagged, keep=("_reason",)),
                                    out, "financial_rows")
        write_table(rejects, f"{out}/rejects.parquet")
        batch = ops.latest_financials(accepted)
        merged = ops.merge_financials(t.corporation_financials, batch, as_of)
        # range partitioning keeps each year in few files without one task per year
        write_table(merged.repartitionByRange("fiscal_year", "corporation_id"),
                    f"{out}/corporation_financials.parquet",
                    partition_by=["fiscal_year"], sort_within=["corporation_id"])
    return _read(spark, f"{out}/corporation_financials.parquet").select(*ops.FINANCIAL_COLUMNS)


# ---------------------------------------------------------------- facility files

def facility_csv_load(spark: SparkSession, root: str, as_of=None,
                      out_dir: str | None = None) -> DataFrame:
    """Load the older facility files (both layouts) into facilities.

    Every cell is stripped; the name comes from ``facility_name`` or else
    ``name``.  Rows without a facility id are rejected.  Within a file the
    first row per site wins, a later file overwrites an earlier one.  A
    blank service type becomes the default, a blank corporation id makes
    the site 'unmatched'.  Unknown corporations get a stub (empty name,
    the prefecture of their first row).  Writes rejects, corporations,
    facilities and the run log.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "facility_csv_load")
    t = Tables(spark, root)
    with logged(t, out, "facility_csv_load", as_of) as run:
        rows = t.facility_csv_rows.withColumn("corporation_name", F.lit(""))
        run["records"] = _load_facility_rows(t, spread(rows), out, as_of)
    return _read(spark, f"{out}/facilities.parquet")


def _load_facility_rows(t: Tables, rows: DataFrame, out: str, as_of) -> int:
    """Merge facility rows into facilities and corporations below ``out``; returns how many counted."""
    tagged = ops.with_reject_reason(rows, "facility_csv_rows")
    cells = ops.clean_facility_csv_cells(tagged, as_of, keep=("_reason", "corporation_name"))
    accepted, rejects, _ = _staged(t.spark, cells, out, "facility_csv_rows")
    write_table(rejects, f"{out}/rejects.parquet")
    first = f"{out}/stage_first_in_file.parquet"
    records = write_counted(ops.first_in_file(accepted, keep=("corporation_name",)), first)
    kept = _read(t.spark, first)
    stubs = ops.stub_corporations(kept, t.corporations, as_of, name_col="corporation_name", blank_names=True)
    write_table(t.corporations.unionByName(stubs), f"{out}/corporations.parquet",
                sort_within=["corporation_id"])
    batch = ops.latest_per_facility(kept, first_in_file=True).select(*ops.FACILITY_COLUMNS)
    merged = ops.upsert_by_key(t.facilities, batch, "facility_id")
    write_table(merged, f"{out}/facilities.parquet", sort_within=["facility_id"])
    return records


def _facility_rows_of(records: DataFrame) -> DataFrame:
    """CSV records under registry or English headers as facility rows; the registry's cell counts unless blank."""
    registry = {column: header for header, column in REGISTRY_HEADERS.items()}

    def cell(column: str, *headers: str) -> Column:
        found = [blank_to_null(F.col("record")[h]) for h in (registry.get(column), column, *headers) if h]
        return F.coalesce(*found, F.lit(""))

    decoded = decode_prefecture(F.col("record")[registry["area_code"]])
    columns = ("facility_id", "corporation_id", "corporation_name", "service_type", "service_detail", "capacity",
               "opened_date", "postal_code", "city", "address", "management_type")
    return records.select(
        "source_file", "row_no", "overlong", *[cell(c).alias(c) for c in columns],
        cell("facility_name", "name").alias("facility_name"), F.lit("").alias("name"),
        F.when(decoded != "", decoded).otherwise(cell("prefecture")).alias("prefecture"))


def facility_folder_load(spark: SparkSession, root: str, folder: str, as_of=None,
                         out_dir: str | None = None) -> DataFrame:
    """Load a folder of facility CSV files, under registry or English headers, into facilities.

    Columns bind by header name in any order; where a file has both headers
    for a field, the English one counts only if the registry's is blank.  The
    rules are those of :func:`facility_csv_load`; stub corporations take the
    corporation name of their first row.  A folder without CSV files changes
    nothing and logs 'skipped'.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "facility_folder_load")
    t = Tables(spark, root)
    if not has_files(spark, folder):
        log_skipped(t, out, "facility_folder_load", as_of)
        return t.facilities
    with logged(t, out, "facility_folder_load", as_of) as run:
        run["records"] = _load_facility_rows(t, _facility_rows_of(read_csv_records(spark, folder)), out, as_of)
    return _read(spark, f"{out}/facilities.parquet")


def registry_release_load(spark: SparkSession, root: str, as_of=None,
                          out_dir: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Load registry release files into facilities (and stub corporations).

    ``rows`` are raw registry rows, by default the stored ``registry_rows``.
    Rows without a facility id are rejected.  The area code gives the
    prefecture, capacity must be digits only, a blank corporation id makes
    the site 'unmatched'.  The run log reports every accepted row, repeats
    included.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "registry_release_load")
    t = Tables(spark, root)
    with logged(t, out, "registry_release_load", as_of) as run:
        tagged = ops.with_reject_reason(spread(t.registry_rows) if rows is None else rows, "registry_rows")
        cleaned, rejects, run["records"] = _staged(spark, ops.clean_registry_rows(tagged, as_of, keep=("_reason",)),
                                   out, "registry_rows")
        write_table(rejects, f"{out}/rejects.parquet")
        stubs = ops.stub_corporations(cleaned, t.corporations, as_of, name_col="_corporation_name")
        batch = ops.latest_per_facility(cleaned.drop("_corporation_name"), first_in_file=False) \
            .select(*ops.FACILITY_COLUMNS)
        write_table(t.corporations.unionByName(stubs), f"{out}/corporations.parquet",
                    sort_within=["corporation_id"])
        merged = ops.upsert_by_key(t.facilities, batch, "facility_id")
        write_table(merged, f"{out}/facilities.parquet", sort_within=["facility_id"])
    return _read(spark, f"{out}/facilities.parquet")


# ---------------------------------------------------------------- checks over raw files

def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row the four loads reject, with the first failing reason."""
    t = Tables(spark, root)
    parts = [ops.split_rejects(t[name], name, t.corporations if name == "financial_rows" else None)[1]
             for name in ("registry_rows", "facility_csv_rows", "corporation_rows", "financial_rows")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_blank(c: str) -> str:
    return (f"coalesce(regexp_replace({c}, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'), '') = ''")


LOAD_REJECTS_SQL = """
SELECT 'registry_rows' AS source_table, source_file, row_no, 'blank_facility_id' AS reason
FROM registry_rows WHERE {fid}
UNION ALL
SELECT 'facility_csv_rows', source_file, row_no, 'blank_facility_id'
FROM facility_csv_rows WHERE {fid}
UNION ALL
SELECT 'corporation_rows', source_file, row_no,
       CASE WHEN {cid} THEN 'blank_corporation_id' ELSE 'blank_name' END
FROM corporation_rows WHERE {cid} OR {name}
UNION ALL
SELECT 'financial_rows', source_file, row_no,
       CASE WHEN {cid} THEN 'blank_corporation_id'
            WHEN TRY_CAST(fiscal_year AS INTEGER) IS NULL OR NOT regexp_full_match(coalesce(trim(fiscal_year), ''), '[0-9]+') THEN 'bad_fiscal_year'
            ELSE 'unknown_corporation' END
FROM financial_rows r
WHERE {cid} OR TRY_CAST(fiscal_year AS INTEGER) IS NULL OR NOT regexp_full_match(coalesce(trim(fiscal_year), ''), '[0-9]+')
   OR NOT EXISTS (SELECT 1 FROM corporations c WHERE c.corporation_id = trim(r.corporation_id))
""".format(fid=_sql_blank("facility_id"), cid=_sql_blank("corporation_id"), name=_sql_blank("name"))


def ingest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per registry file: rows, fill rate of both ids, share of known areas."""
    rows = Tables(spark, root).registry_rows

    def as_num(cond):
        return F.when(cond, 1.0).otherwise(0.0)

    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(as_num(~is_blank("facility_id"))).alias("facility_id_fill"),
        F.avg(as_num(~is_blank("corporation_id"))).alias("corporation_id_fill"),
        F.avg(as_num(prefecture_decodes("area_code"))).alias("prefecture_decoded"))


INGEST_PROFILE_SQL = """
SELECT source_file, count(*)::BIGINT AS rows,
       avg(CASE WHEN {fid} THEN 0.0 ELSE 1.0 END) AS facility_id_fill,
       avg(CASE WHEN {cid} THEN 0.0 ELSE 1.0 END) AS corporation_id_fill,
       avg(CASE WHEN TRY_CAST(substr(regexp_replace(coalesce(area_code, ''),
                 '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'), 1, 2) AS INTEGER) BETWEEN 1 AND 47
                 AND regexp_full_match(substr(regexp_replace(coalesce(area_code, ''),
                 '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'), 1, 2), '[0-9][0-9]')
                THEN 1.0 ELSE 0.0 END) AS prefecture_decoded
FROM registry_rows GROUP BY source_file
""".format(fid=_sql_blank("facility_id"), cid=_sql_blank("corporation_id"))


# ---------------------------------------------------------------- maintenance

def dormant_corporations(spark: SparkSession, root: str) -> DataFrame:
    """Ids of corporations that run no facility."""
    t = Tables(spark, root)
    return (t.corporations.select("corporation_id")
            .join(t.facilities.select("corporation_id").where(F.col("corporation_id").isNotNull()).distinct(),
                  "corporation_id", "left_anti"))


def cascade_delete(spark: SparkSession, root: str, ids, out_dir: str | None = None) -> DataFrame:
    """Delete corporations with their facilities and financial rows.

    ``ids`` is a list of corporation ids or a DataFrame of them (compared
    exactly), for instance :func:`dormant_corporations`.  Writes the
    three tables without the removed rows and returns, per table, the rows
    before, removed and after.
    """
    out = _out(spark, out_dir, "cascade_delete")
    t = Tables(spark, root)
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("corporation_id"))
    else:
        keys = spark.createDataFrame([(str(i),) for i in ids], "corporation_id string")
    write_table(keys.where(F.col("corporation_id").isNotNull()).distinct(), f"{out}/deleted_ids.parquet")
    keys = _read(spark, f"{out}/deleted_ids.parquet")
    results = []
    for name in ("corporations", "facilities", "corporation_financials"):
        table = t[name]
        kept = table.join(keys, "corporation_id", "left_anti").select(*table.columns)
        path = f"{out}/{name}.parquet"
        write_table(kept, path)
        before = table.agg(F.count(F.lit(1)).alias("rows_before"))
        after = _read(spark, path).agg(F.count(F.lit(1)).alias("rows_after"))
        results.append(before.crossJoin(after).select(
            F.lit(name).alias("table_name"), F.col("rows_before").cast("long"),
            (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_removed"),
            F.col("rows_after").cast("long")))
    return results[0].unionByName(results[1]).unionByName(results[2])


def patch_rows(spark: SparkSession, root: str, table: str = "corporations",
               patches: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Apply partial updates to corporations or facilities.

    ``patches`` holds the key column, ``set_fields`` (array of the column
    names supplied) and one column per patchable field.  Only supplied
    fields change; a supplied NULL clears the field; keys that are not
    stored do nothing, and a key patched twice is refused.  By default the patch set is the address hygiene
    rule: postal codes lose their hyphens, and addresses longer than the
    200 characters the schema allows are cleared.  Writes the patched table
    and returns it.
    """
    key = {"corporations": "corporation_id", "facilities": "facility_id"}[table]
    out = _out(spark, out_dir, "patch_rows")
    stored = Tables(spark, root)[table]
    if patches is None:
        patches = (stored.where(F.col("postal_code").contains("-") | (F.char_length("address") > 200))
                   .select(key,
                           F.array_compact(F.array(
                               F.when(F.col("postal_code").contains("-"), F.lit("postal_code")),
                               F.when(F.char_length("address") > 200, F.lit("address"))))
                           .alias("set_fields"),
                           strip_hyphens("postal_code").alias("postal_code"),
                           F.lit(None).cast("string").alias("address")))
    fields = [c for c in patches.columns if c not in (key, "set_fields") and c in stored.columns]
    if not patches.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).isEmpty():
        raise ValueError(f"patches hold a {key} more than once")
    p = patches.select(key, "set_fields", *[F.col(c).alias(f"_p_{c}") for c in fields])
    joined = stored.join(p, key, "left")
    patched = joined.select(*[
        F.when(F.array_contains(F.coalesce("set_fields", F.array().cast("array<string>")), c),
               F.col(f"_p_{c}").cast(stored.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in fields else F.col(c)
        for c in stored.columns])
    path = f"{out}/{table}.parquet"
    write_table(patched, path, sort_within=[key])
    return _read(spark, path)


_LIMITS = {"corporation_id": 13, "name": 200, "type": 20, "postal_code": 7, "prefecture": 10,
           "city": 50, "address": 200, "facility_id": 20, "service_type": 50,
           "service_detail": 100, "management_type": 30, "match_status": 20,
           "report_url": 500, "script_name": 100, "status": 20}
_KEYS = {"corporations": "corporation_id", "facilities": "facility_id",
         "corporation_financials": "id", "collection_logs": "id", "api_keys": "id"}
_NOT_NULL = {"corporations": ["name"], "facilities": ["name"],
             "corporation_financials": ["corporation_id", "fiscal_year"],
             "collection_logs": ["script_name", "status", "started_at", "created_at"],
             "api_keys": ["name", "is_active", "created_at"]}


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored tables checked against the source schema, one row per violation.

    Rules: 'primary_key' (a key value stored more than once), 'not_null',
    'foreign_key' (a corporation id that is not stored) and 'max_length'
    (text longer than its column allows, in characters).  Each table is
    scanned once for the row rules; duplicates and orphans use one
    aggregate and one anti join.
    """
    t = Tables(spark, root)
    parts = []
    for table, key in _KEYS.items():
        df = t[table]
        kv = F.col(key).cast("string")
        checks = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                     F.lit(c).alias("column_name")))
                  for c in _NOT_NULL[table]]
        for c in df.columns:
            if c in _LIMITS and isinstance(SCHEMAS[table][c].dataType, T.StringType):
                limit = 100 if (table == "api_keys" and c == "name") else _LIMITS[c]
                checks.append(F.when(F.char_length(c) > limit,
                                     F.struct(F.lit("max_length").alias("rule"),
                                              F.lit(c).alias("column_name"))))
        rows = (df.select(kv.alias("key_value"), F.explode(F.array_compact(F.array(*checks))).alias("v"))
                .select(F.lit(table).alias("table_name"), "key_value", "v.rule", "v.column_name"))
        dup = (df.groupBy(kv.alias("key_value")).count().where(F.col("count") > 1)
               .select(F.lit(table).alias("table_name"), "key_value",
                       F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name")))
        parts += [rows, dup]
        if table in ("facilities", "corporation_financials"):
            orphans = (df.where(F.col("corporation_id").isNotNull())
                       .join(t.corporations.select("corporation_id"), "corporation_id", "left_anti")
                       .select(F.lit(table).alias("table_name"), kv.alias("key_value"),
                               F.lit("foreign_key").alias("rule"),
                               F.lit("corporation_id").alias("column_name")))
            parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def snapshot_export(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write a compressed copy of every stored table under a stamped folder.

    The folder is named by ``as_of`` in UTC as ``yyyyMMdd_HHmmss`` below
    ``out_dir`` (default: below ``spark.checkpoint.dir``); an existing
    snapshot is never overwritten.  Returns the row count and path per
    table, counted from the written copies.
    """
    as_of = as_of or _now()
    base = _out(spark, out_dir, "snapshots") if out_dir is None else out_dir.rstrip("/")
    stamp = (as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of).strftime("%Y%m%d_%H%M%S")
    t = Tables(spark, root)
    parts = []
    for name in STORED_TABLES:
        path = f"{base}/{stamp}/{name}"
        write_table(t[name], path, compression="zstd")
        parts.append(_read(spark, path).agg(F.count(F.lit(1)).cast("long").alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_release(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Newest release month linked from the saved listing pages.

    Links look like ``/release/YYYYMM/``; without any, the month three
    months before ``as_of`` (default today).
    """
    pages = Tables(spark, root).release_pages
    found = (pages.select(F.explode(F.regexp_extract_all("html", F.lit(r"/release/(\d{6})/"), 1))
                          .alias("release"))
             .agg(F.max("release").alias("release")))
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return found.select(F.coalesce("release", F.date_format(F.add_months(day, -3), "yyyyMM"))
                        .alias("release"))


LATEST_RELEASE_SQL = """
SELECT coalesce(max(m), strftime(current_date - INTERVAL 3 MONTH, '%Y%m')) AS release
FROM (SELECT unnest(regexp_extract_all(html, '/release/([0-9]{6})/', 1)) AS m FROM release_pages)
"""


# ---------------------------------------------------------------- reference SQL of the loads
# Templates over the raw and stored tables; ``{as_of}`` is the load's time
# stamp as 'yyyy-MM-dd HH:mm:ss'.  Fresh financial ids are left out, since
# only their uniqueness is promised.

def _sql_strip(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')"


def _sql_null_blank(c: str) -> str:
    return f"CASE WHEN {_sql_strip(c)} = '' THEN NULL ELSE {c} END"


def _sql_date(c: str) -> str:
    s = _sql_strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"  THEN try(make_date(split_part({s}, '-', 1)::INT, split_part({s}, '-', 2)::INT, split_part({s}, '-', 3)::INT)) "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"  THEN try(make_date(split_part({s}, '/', 1)::INT, split_part({s}, '/', 2)::INT, split_part({s}, '/', 3)::INT)) "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}') "
            f"  THEN try(make_date(split_part({s}, '-', 1)::INT, split_part({s}, '-', 2)::INT, 1)) END")


def _sql_digits(c: str) -> str:
    return f"translate({_sql_strip(c)}, '０１２３４５６７８９', '0123456789')"


def _sql_amount(c: str, to: str = "BIGINT") -> str:
    s = _sql_digits(c)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN trunc({s}::DOUBLE)::{to} END")


def _sql_capacity(c: str) -> str:
    s = _sql_digits(c)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"


CORPORATION_MASTER_LOAD_SQL = """
WITH acc AS (
  SELECT *, {cid} AS cid,
         row_number() OVER (PARTITION BY {cid} ORDER BY source_file DESC, row_no DESC) AS rn
  FROM corporation_rows WHERE {cid} <> '' AND {name_ok}),
batch AS (
  SELECT cid AS corporation_id, {name} AS name, {type} AS type,
         replace({postal}, '-', '') AS postal_code, {pref} AS prefecture, {city} AS city,
         {addr} AS address, {date} AS established_date,
         TIMESTAMP '{{as_of}}' AS updated_at
  FROM acc WHERE rn = 1)
SELECT * FROM corporations WHERE corporation_id NOT IN (SELECT corporation_id FROM batch)
UNION ALL SELECT * FROM batch
""".format(cid=_sql_strip("corporation_id"), name_ok=f"{_sql_strip('name')} <> ''",
           name=_sql_null_blank("name"), type=_sql_null_blank("type"),
           postal=_sql_null_blank("postal_code"), pref=_sql_null_blank("prefecture"),
           city=_sql_null_blank("city"), addr=_sql_null_blank("address"),
           date=_sql_date("established_date"))

FINANCIALS_LOAD_SQL = """
WITH acc AS (
  SELECT *, {cid} AS cid, {fy}::INT AS fy,
         row_number() OVER (PARTITION BY {cid}, {fy}::INT ORDER BY source_file DESC, row_no DESC) AS rn
  FROM financial_rows
  WHERE {cid} <> '' AND regexp_full_match({fy}, '[0-9]+')
    AND {cid} IN (SELECT corporation_id FROM corporations)),
batch AS (
  SELECT cid AS corporation_id, fy AS fiscal_year, {rev} AS revenue, {prof} AS ordinary_profit,
         {net} AS net_assets, {tot} AS total_assets, {emp} AS employees, {url} AS report_url
  FROM acc WHERE rn = 1),
old AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY corporation_id, fiscal_year ORDER BY id) AS rn
                 FROM corporation_financials) WHERE rn = 1)
SELECT o.corporation_id, o.fiscal_year, o.revenue, o.ordinary_profit, o.net_assets, o.total_assets,
       o.employees, o.report_url, o.collected_at, o.updated_at
FROM old o WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.corporation_id = o.corporation_id
                                                   AND b.fiscal_year = o.fiscal_year)
UNION ALL
SELECT b.corporation_id, b.fiscal_year, b.revenue, b.ordinary_profit, b.net_assets, b.total_assets,
       b.employees, b.report_url,
       CASE WHEN o.id IS NULL THEN TIMESTAMP '{{as_of}}' ELSE o.collected_at END,
       TIMESTAMP '{{as_of}}'
FROM batch b LEFT JOIN old o ON o.corporation_id = b.corporation_id AND o.fiscal_year = b.fiscal_year
""".format(cid=_sql_strip("corporation_id"), fy=_sql_strip("fiscal_year"),
           rev=_sql_amount("revenue"), prof=_sql_amount("ordinary_profit"),
           net=_sql_amount("net_assets"), tot=_sql_amount("total_assets"),
           emp=_sql_amount("employees", "INTEGER"), url=_sql_null_blank("report_url"))

FACILITY_CSV_LOAD_SQL = """
WITH acc AS (
  SELECT *, {fid} AS fid,
         row_number() OVER (PARTITION BY source_file, {fid} ORDER BY row_no) AS rn_in_file
  FROM facility_csv_rows WHERE {fid} <> ''),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY fid ORDER BY source_file DESC) AS rn
  FROM acc WHERE rn_in_file = 1),
batch AS (
  SELECT fid AS facility_id, nullif({cid}, '') AS corporation_id,
         CASE WHEN {fname} <> '' THEN {fname} ELSE {name} END AS name,
         CASE WHEN {stype} = '' THEN '介護' ELSE {stype} END AS service_type,
         {detail} AS service_detail, {cap} AS capacity, {opened} AS opened_date,
         replace({postal}, '-', '') AS postal_code, {pref} AS prefecture, {city} AS city,
         {addr} AS address, {mgmt} AS management_type,
         CASE WHEN {cid} = '' THEN 'unmatched' ELSE 'matched' END AS match_status,
         TIMESTAMP '{{as_of}}' AS updated_at
  FROM firsts WHERE rn = 1)
SELECT * FROM facilities WHERE facility_id NOT IN (SELECT facility_id FROM batch)
UNION ALL SELECT * FROM batch
""".format(fid=_sql_strip("facility_id"), cid=_sql_strip("corporation_id"),
           fname=_sql_strip("facility_name"), name=_sql_strip("name"),
           stype=_sql_strip("service_type"), detail=_sql_strip("service_detail"),
           cap=_sql_capacity("capacity"), opened=_sql_date("opened_date"),
           postal=_sql_strip("postal_code"), pref=_sql_strip("prefecture"),
           city=_sql_strip("city"), addr=_sql_strip("address"),
           mgmt=_sql_strip("management_type"))

CASCADE_DELETE_SQL = """
WITH ids AS (SELECT corporation_id FROM corporations c
             WHERE NOT EXISTS (SELECT 1 FROM facilities f WHERE f.corporation_id = c.corporation_id)),
counts AS (
  SELECT 'corporations' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE corporation_id IN (SELECT corporation_id FROM ids)) AS rows_removed
  FROM corporations
  UNION ALL
  SELECT 'facilities', count(*), count(*) FILTER (WHERE corporation_id IN (SELECT corporation_id FROM ids))
  FROM facilities
  UNION ALL
  SELECT 'corporation_financials', count(*),
         count(*) FILTER (WHERE corporation_id IN (SELECT corporation_id FROM ids))
  FROM corporation_financials)
SELECT table_name, rows_before::BIGINT AS rows_before, rows_removed::BIGINT AS rows_removed,
       (rows_before - rows_removed)::BIGINT AS rows_after
FROM counts
"""

PATCH_ROWS_SQL = """
SELECT corporation_id, name, type,
       CASE WHEN postal_code LIKE '%-%' THEN replace(postal_code, '-', '') ELSE postal_code END AS postal_code,
       prefecture, city,
       CASE WHEN length(address) > 200 THEN NULL ELSE address END AS address,
       established_date, updated_at
FROM corporations
"""

INSERT_CORPORATIONS_SQL = """
SELECT DISTINCT {cid} AS corporation_id,
       CASE WHEN {cid} IN (SELECT corporation_id FROM corporations) THEN 'refused' ELSE 'inserted' END
         AS outcome
FROM corporation_rows WHERE {cid} <> '' AND {name_ok}
""".format(cid=_sql_strip("corporation_id"), name_ok=f"{_sql_strip('name')} <> ''")


def _violation_sql() -> str:
    parts = []
    for table, key in _KEYS.items():
        cols = [c for c, f in ((f.name, f) for f in SCHEMAS[table].fields)]
        kv = f"CAST({key} AS VARCHAR)"
        parts.append(f"SELECT '{table}', {kv}, 'primary_key', '{key}' FROM {table} "
                     f"GROUP BY {key} HAVING count(*) > 1")
        for c in _NOT_NULL[table]:
            parts.append(f"SELECT '{table}', {kv}, 'not_null', '{c}' FROM {table} WHERE {c} IS NULL")
        for c in cols:
            if c in _LIMITS and isinstance(SCHEMAS[table][c].dataType, T.StringType):
                limit = 100 if (table == "api_keys" and c == "name") else _LIMITS[c]
                parts.append(f"SELECT '{table}', {kv}, 'max_length', '{c}' FROM {table} "
                             f"WHERE length({c}) > {limit}")
        if table in ("facilities", "corporation_financials"):
            parts.append(f"SELECT '{table}', {kv}, 'foreign_key', 'corporation_id' FROM {table} t "
                         f"WHERE corporation_id IS NOT NULL AND NOT EXISTS "
                         f"(SELECT 1 FROM corporations c WHERE c.corporation_id = t.corporation_id)")
    return ("SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) +
            "\n) v(table_name, key_value, rule, column_name)")


CONSTRAINT_VIOLATIONS_SQL = _violation_sql()


def insert_facilities(spark: SparkSession, root: str, rows: DataFrame, as_of=None,
                      out_dir: str | None = None) -> DataFrame:
    """Bulk-insert facility rows, refusing facility ids already stored.

    ``rows`` carries any of the facility columns; absent ones take the
    table's defaults (``match_status`` 'matched' when an owner is given,
    'unmatched' otherwise; ``updated_at`` ``as_of``).  Writes the facilities
    with the inserted rows added and returns the outcome per id.
    """
    as_of = as_of or _now()
    out = _out(spark, out_dir, "insert_facilities")
    stored = Tables(spark, root).facilities
    if "match_status" not in rows.columns:
        status = F.lit("unmatched")
        if "corporation_id" in rows.columns:
            status = F.when(F.col("corporation_id").isNotNull(), F.lit("matched")).otherwise(status)
        rows = rows.withColumn("match_status", status)
    if "updated_at" not in rows.columns:
        rows = rows.withColumn("updated_at", F.lit(as_of).cast("timestamp"))
    table, outcome = ops.insert_rows(stored, rows, "facility_id")
    write_table(outcome, f"{out}/outcome.parquet")
    write_table(table, f"{out}/facilities.parquet", sort_within=["facility_id"])
    return _read(spark, f"{out}/outcome.parquet")

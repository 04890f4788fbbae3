"""Key lookups, filtered pages and directories over the stored tables.

Lookups take their keys as a list (a literal IN filter) or as a DataFrame
of keys (a semi join, for key sets of any size); None means every key.
Pages sort on the key last, so they are deterministic, and plan as a
per-partition top-k with an offset rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.numeric import round_half_even, sql_half_even
from careledger.operators.rollup import facility_rollup
from careledger.plans.common import (DEFAULT_PREFECTURE, check_limit, check_skip, key_filter,
                                     optional_filter)
from careledger.sources.tables import Tables

FACILITY_COLUMNS = ["facility_id", "corporation_id", "name", "service_type", "service_detail",
                    "capacity", "opened_date", "postal_code", "prefecture", "city", "address",
                    "management_type", "match_status", "updated_at"]


def get_corporation(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Stored corporations whose id is listed (exact match); all columns."""
    return key_filter(Tables(spark, root).corporations, "corporation_id", ids)


GET_CORPORATION_SQL = "SELECT * FROM corporations"


def get_facility(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Stored facilities whose id is listed (exact match); all columns."""
    return key_filter(Tables(spark, root).facilities, "facility_id", ids)


GET_FACILITY_SQL = "SELECT * FROM facilities"


def get_run_log(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Run-log events whose id is listed; all columns."""
    return key_filter(Tables(spark, root).collection_logs, "id", ids)


GET_RUN_LOG_SQL = "SELECT * FROM collection_logs"


def list_facilities(spark: SparkSession, root: str, prefecture: str | None = None,
                    service_type: str | None = None, corporation_id: str | None = None,
                    skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of facilities by id, optionally filtered (None or '' skips)."""
    check_skip(skip)
    check_limit(limit, 1, 1000)
    fac = Tables(spark, root).facilities
    for col, value in (("prefecture", prefecture), ("service_type", service_type),
                       ("corporation_id", corporation_id)):
        fac = optional_filter(fac, col, value)
    return fac.orderBy("facility_id").offset(skip).limit(limit)


LIST_FACILITIES_SQL = "SELECT * FROM facilities ORDER BY facility_id LIMIT 100"


def corporation_financial_history(spark: SparkSession, root: str,
                                  corporation_id: str | None = None,
                                  years: list[int] | None = None) -> DataFrame:
    """A corporation's financial rows, optionally for some years, oldest first.

    ``corporation_id`` None returns every corporation's history, ordered by
    corporation as well.
    """
    fin = Tables(spark, root).corporation_financials
    if corporation_id is not None:
        fin = fin.where(F.col("corporation_id") == F.lit(corporation_id))
    if years:
        fin = fin.where(F.col("fiscal_year").isin(list(years)))
    return fin.orderBy("corporation_id", "fiscal_year", "id")


CORPORATION_FINANCIAL_HISTORY_SQL = """
SELECT * FROM corporation_financials ORDER BY corporation_id, fiscal_year, id
"""


def corporation_facilities(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Facilities of the listed corporations with each one's facility count.

    The count comes from a per-corporation aggregate joined back, not a
    window: a window would put all sites of the largest chain in one task.
    """
    fac = key_filter(Tables(spark, root).facilities.where(F.col("corporation_id").isNotNull()),
                     "corporation_id", ids)
    counts = facility_rollup(fac.select("corporation_id", "capacity")).select(
        "corporation_id", "facility_count")
    return fac.join(counts, "corporation_id", "inner").select(*FACILITY_COLUMNS, "facility_count")


CORPORATION_FACILITIES_SQL = """
SELECT f.*, count(*) OVER (PARTITION BY corporation_id)::BIGINT AS facility_count
FROM facilities f WHERE corporation_id IS NOT NULL
"""


def prefecture_facilities(spark: SparkSession, root: str,
                          prefecture: str = DEFAULT_PREFECTURE) -> DataFrame:
    """Facilities located in one prefecture ('' matches only '')."""
    return Tables(spark, root).facilities.where(F.col("prefecture") == F.lit(prefecture))


PREFECTURE_FACILITIES_SQL = f"SELECT * FROM facilities WHERE prefecture = '{DEFAULT_PREFECTURE}'"


def corporation_directory(spark: SparkSession, root: str) -> DataFrame:
    """Corporations with a known prefecture ('' included) by name; no postal code."""
    corp = Tables(spark, root).corporations.where(F.col("prefecture").isNotNull())
    return corp.drop("postal_code").orderBy("name", "corporation_id")


CORPORATION_DIRECTORY_SQL = """
SELECT corporation_id, name, type, prefecture, city, address, established_date, updated_at
FROM corporations WHERE prefecture IS NOT NULL ORDER BY name, corporation_id
"""


def search_corporations(spark: SparkSession, root: str, prefecture: str | None = None) -> DataFrame:
    """The first hundred corporations by name, optionally in one prefecture."""
    corp = Tables(spark, root).corporations
    if prefecture is not None:
        corp = corp.where(F.col("prefecture") == F.lit(prefecture))
    return (corp.select("corporation_id", "name", "type", "prefecture", "city", "established_date")
            .orderBy("name", "corporation_id").limit(100))


SEARCH_CORPORATIONS_SQL = """
SELECT corporation_id, name, type, prefecture, city, established_date
FROM corporations ORDER BY name, corporation_id LIMIT 100
"""


def facility_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every facility with its corporation's name, by prefecture and name."""
    t = Tables(spark, root)
    corp = t.corporations.select("corporation_id", F.col("name").alias("corporation_name"))
    fac = t.facilities.select("facility_id", "name", "corporation_id", "service_type",
                              "service_detail", "capacity", "prefecture", "city",
                              "opened_date", "match_status")
    return (fac.join(corp, "corporation_id", "left")
            .select("facility_id", "name", "corporation_id", "corporation_name", "service_type",
                    "service_detail", "capacity", "prefecture", "city", "opened_date",
                    "match_status")
            .orderBy(F.col("prefecture").asc_nulls_last(), F.col("name"), F.col("facility_id")))


FACILITY_DIRECTORY_SQL = """
SELECT f.facility_id, f.name, f.corporation_id, c.name AS corporation_name, f.service_type,
       f.service_detail, f.capacity, f.prefecture, f.city, f.opened_date, f.match_status
FROM facilities f LEFT JOIN corporations c ON c.corporation_id = f.corporation_id
ORDER BY f.prefecture NULLS LAST, f.name, f.facility_id
"""


def search_facilities(spark: SparkSession, root: str, prefecture: str | None = None,
                      service_type: str | None = None) -> DataFrame:
    """The first two hundred facilities by name with their corporation's name.

    Filters are skipped only when None ('' is a value).  The page is picked
    before the join, so only 200 rows look up a corporation name.
    """
    t = Tables(spark, root)
    fac = t.facilities
    if prefecture is not None:
        fac = fac.where(F.col("prefecture") == F.lit(prefecture))
    if service_type is not None:
        fac = fac.where(F.col("service_type") == F.lit(service_type))
    page = (fac.select("facility_id", "name", "corporation_id", "service_type", "capacity",
                       "prefecture").orderBy("name", "facility_id").limit(200))
    corp = t.corporations.select("corporation_id", F.col("name").alias("corporation_name"))
    return (page.join(corp, "corporation_id", "left")
            .select("facility_id", "name", "corporation_id", "corporation_name", "service_type",
                    "capacity", "prefecture")
            .orderBy("name", "facility_id"))


SEARCH_FACILITIES_SQL = """
SELECT f.facility_id, f.name, f.corporation_id, c.name AS corporation_name, f.service_type,
       f.capacity, f.prefecture
FROM facilities f LEFT JOIN corporations c ON c.corporation_id = f.corporation_id
ORDER BY f.name, f.facility_id LIMIT 200
"""


# ---------------------------------------------------------------- run logs

def list_run_logs(spark: SparkSession, root: str, script_name: str | None = None,
                  status: str | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    """A page of run-log events, newest first, with the unfiltered total."""
    check_skip(skip)
    check_limit(limit, 1, 1000)
    logs = Tables(spark, root).collection_logs
    total = logs.agg(F.count(F.lit(1)).cast("long").alias("total"))
    page = logs
    for col, value in (("script_name", script_name), ("status", status)):
        page = optional_filter(page, col, value)
    page = (page.orderBy(F.col("started_at").desc(), F.col("id").desc())
            .offset(skip).limit(limit))
    # the total is one global-aggregate row
    return page.crossJoin(total).orderBy(F.col("started_at").desc(), F.col("id").desc())


LIST_RUN_LOGS_SQL = """
SELECT *, (SELECT count(*) FROM collection_logs)::BIGINT AS total
FROM collection_logs ORDER BY started_at DESC, id DESC LIMIT 100
"""


def run_log_stats(spark: SparkSession, root: str, terminal_only: bool = False) -> DataFrame:
    """One-row summary of run-log events, in one pass over the table.

    Every event counts as a run, as the serving API counts them (a run
    writes a 'running' and a final event, so the success rate stays at or
    below 50%).  ``terminal_only=True`` counts final events only, one per
    finished run.  ``latest_run`` is the event with the greatest start time.
    """
    logs = Tables(spark, root).collection_logs
    if terminal_only:
        logs = logs.where(F.col("status") != "running")
    g = logs.agg(
        F.count(F.lit(1)).cast("long").alias("total_runs"),
        F.count_if(F.col("status") == "success").cast("long").alias("success_runs"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed_runs"),
        F.coalesce(F.sum(F.col("records_processed").cast("long")), F.lit(0)).cast("long")
        .alias("total_records_processed"),
        F.max_by(F.struct(F.col("script_name").alias("script"), F.col("status"),
                          F.col("started_at")),
                 F.struct(F.col("started_at"), F.col("id"))).alias("latest_run"))
    return g.select(
        "total_runs", "success_runs", "failed_runs",
        F.when(F.col("total_runs") == 0, F.lit(0.0))
         .otherwise(round_half_even(F.col("success_runs") * 100, F.col("total_runs"), 2))
         .alias("success_rate"),
        "total_records_processed", "latest_run")


RUN_LOG_STATS_SQL = """
SELECT count(*)::BIGINT AS total_runs,
       count(*) FILTER (WHERE status = 'success')::BIGINT AS success_runs,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_runs,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE {rate} END AS success_rate,
       coalesce(sum(records_processed), 0)::BIGINT AS total_records_processed,
       arg_max({{'script': script_name, 'status': status, 'started_at': started_at}},
               (epoch_us(started_at), id)) AS latest_run
FROM collection_logs
""".format(rate=sql_half_even("100 * count(*) FILTER (WHERE status = 'success')", "count(*)", 2))


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run-log events paired into runs: outcome, records, duration, events.

    A run is a distinct (script, start time).  Its outcome is the status of
    its newest final event (by creation time, then id), or 'running' when
    it has none, which is how stuck loads show up.
    """
    logs = Tables(spark, root).collection_logs
    final_key = F.when(F.col("status") != "running", F.struct("created_at", "id"))
    g = logs.groupBy("script_name", "started_at").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.max_by(F.struct("status", "records_processed", "completed_at"), final_key).alias("last"))
    return g.select(
        "script_name", "started_at",
        F.coalesce(F.col("last.status"), F.lit("running")).alias("outcome"),
        F.col("last.records_processed").alias("records_processed"),
        F.col("last.completed_at").alias("completed_at"),
        ((F.unix_micros(F.col("last.completed_at")) - F.unix_micros(F.col("started_at")))
         / F.lit(1_000_000.0)).alias("duration_seconds"),
        "events")


LOAD_RUNS_SQL = """
WITH last AS (
  SELECT script_name, started_at, status, records_processed, completed_at,
         row_number() OVER (PARTITION BY script_name, started_at ORDER BY created_at DESC, id DESC) AS rn
  FROM collection_logs WHERE status <> 'running'),
runs AS (SELECT script_name, started_at, count(*)::BIGINT AS events FROM collection_logs
         GROUP BY script_name, started_at)
SELECT r.script_name, r.started_at, coalesce(l.status, 'running') AS outcome,
       l.records_processed, l.completed_at,
       (epoch_us(l.completed_at) - epoch_us(r.started_at)) / 1e6 AS duration_seconds, r.events
FROM runs r LEFT JOIN last l ON l.script_name = r.script_name AND l.started_at = r.started_at AND l.rn = 1
"""


def list_corporations(spark: SparkSession, root: str, prefecture: str | None = None,
                      corporation_type: str | None = None, skip: int = 0,
                      limit: int = 100) -> DataFrame:
    """One page of corporations by id, filtered by prefecture and legal form.

    Filters compare exactly and are skipped when None or ''.
    """
    check_skip(skip)
    check_limit(limit, 1, 1000)
    corp = Tables(spark, root).corporations
    corp = optional_filter(corp, "prefecture", prefecture)
    corp = optional_filter(corp, "type", corporation_type)
    return corp.orderBy("corporation_id").offset(skip).limit(limit)


LIST_CORPORATIONS_SQL = "SELECT * FROM corporations ORDER BY corporation_id LIMIT 100"


def corporation_document(spark: SparkSession, root: str, ids) -> DataFrame:
    """Corporations with their financial rows and facilities as nested arrays.

    The detail view of one or a few corporations: ``financials`` sorted by
    fiscal year and id, ``facilities`` by id, each empty when there are
    none.  ``ids`` (a list or a DataFrame of ids) is required: a document
    holds all of a corporation's facilities in one value, which for a large
    chain is big, so documents are built for the corporations asked for,
    not for the whole table.
    """
    if ids is None:
        raise ValueError("corporation_document needs the corporation ids to build")
    t = Tables(spark, root)
    corp = key_filter(t.corporations, "corporation_id", ids)
    keys = corp.select("corporation_id")
    fin = t.corporation_financials.join(keys, "corporation_id", "left_semi")
    fac = t.facilities.join(keys, "corporation_id", "left_semi")
    fin_cols = [c for c in fin.columns if c != "corporation_id"]
    fac_cols = [c for c in fac.columns if c != "corporation_id"]
    fins = fin.groupBy("corporation_id").agg(F.array_sort(F.collect_list(F.struct(
        "fiscal_year", "id", *[c for c in fin_cols if c not in ("fiscal_year", "id")]))).alias("financials"))
    facs = fac.groupBy("corporation_id").agg(F.array_sort(F.collect_list(F.struct(
        "facility_id", *[c for c in fac_cols if c != "facility_id"]))).alias("facilities"))
    doc = corp.join(fins, "corporation_id", "left").join(facs, "corporation_id", "left")
    return doc.select(*corp.columns,
                      F.coalesce("financials", F.array().cast(fins.schema["financials"].dataType))
                      .alias("financials"),
                      F.coalesce("facilities", F.array().cast(facs.schema["facilities"].dataType))
                      .alias("facilities"))

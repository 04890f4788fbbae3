"""Reporting views and the published BI queries built on them.

The views pair each financial row of a stored corporation with each of
that corporation's current facilities (or once when it has none) and sum
over the pairs, as the published reporting SQL does: a revenue counts once
per facility and a capacity once per financial row.  The jobs compute the
same figures from per-corporation rollups weighted by the pair counts (see
:mod:`careledger.operators.rollup`), so no job materialises the product.
The ``*_SQL`` constants are the plain join-then-group statements.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from careledger.functions.numeric import (round_half_away, round_half_away_to_long,
                                         sql_half_away, sql_half_away_long)
from careledger.operators.rollup import corporation_year_pairs, pair_weight
from careledger.plans.common import DEFAULT_FISCAL_YEAR
from careledger.session import shared_dir
from careledger.sources.tables import Tables, read_if_written, write_table

#: Names under which :func:`reporting_views` publishes the three views.
VIEW_NAMES = ("v_corporation_summary", "v_regional_summary", "v_service_type_summary")

_PAIRS_SQL = """
pairs AS (
  SELECT r.fiscal_year, r.corporation_id, c.name, c.prefecture, c.type, r.revenue,
         f.facility_id, f.capacity, f.service_type
  FROM corporation_financials r
  JOIN corporations c ON c.corporation_id = r.corporation_id
  LEFT JOIN facilities f ON f.corporation_id = r.corporation_id)
"""


def _tables(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return (t.corporation_financials.select("corporation_id", "fiscal_year", "revenue"),
            t.corporations, t.facilities.select("facility_id", "corporation_id", "capacity",
                                                "service_type", "prefecture"))


# ---------------------------------------------------------------- corporation-year

def corporation_year_summary(spark: SparkSession, root: str, fanout: bool = True) -> DataFrame:
    """Per fiscal year and corporation: identity, revenue, facilities, capacity.

    One row per distinct (fiscal year, corporation, revenue); NULL revenue
    is a value of its own.  ``facility_count`` is the corporation's current
    facilities (counted in every year).  As published, ``total_capacity``
    sums capacity over the group's pairs, so it is multiplied by the group's
    financial rows; ``fanout=False`` counts each facility once instead.
    """
    fin, corp, fac = _tables(spark, root)
    p = corporation_year_pairs(fin, corp, fac, ("corporation_id", "fiscal_year", "revenue"),
                               ("name", "prefecture", "type"))
    rows = F.col("fin_rows") if fanout else F.lit(1)
    return p.select("fiscal_year", "corporation_id", "name", "prefecture", "type", "revenue",
                    F.col("n_fac").alias("facility_count"),
                    (rows * F.col("cap_sum")).cast("long").alias("total_capacity"))


CORPORATION_YEAR_SUMMARY_SQL = "WITH " + _PAIRS_SQL + """
SELECT fiscal_year, corporation_id, name, prefecture, type, revenue,
       count(DISTINCT facility_id)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity
FROM pairs GROUP BY fiscal_year, corporation_id, name, prefecture, type, revenue
"""


def corporation_year_summary_true_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year and corporation, with every financial row and every facility counted once.

    The published view (:func:`corporation_year_summary`) multiplies capacities
    where a year's accounts are stored more than once; this one checks it.
    """
    fin, corp, fac = _tables(spark, root)
    p = corporation_year_pairs(fin, corp, fac, ("corporation_id", "fiscal_year"), ("name", "prefecture", "type"))
    return p.select("fiscal_year", "corporation_id", "name", "prefecture", "type",
                    F.col("revenue_sum").alias("revenue"), F.col("n_fac").alias("facility_count"),
                    F.col("cap_sum").alias("total_capacity"))


CORPORATION_YEAR_SUMMARY_TRUE_TOTALS_SQL = """
WITH accounts AS (SELECT corporation_id, fiscal_year, sum(revenue)::BIGINT AS revenue
                  FROM corporation_financials GROUP BY ALL),
sites AS (SELECT corporation_id, count(*) AS n, sum(capacity) AS capacity FROM facilities GROUP BY ALL)
SELECT fiscal_year, corporation_id, name, prefecture, type, revenue,
       coalesce(n, 0)::BIGINT AS facility_count, coalesce(capacity, 0)::BIGINT AS total_capacity
FROM accounts JOIN corporations USING (corporation_id) LEFT JOIN sites USING (corporation_id)
"""


def _regional(spark: SparkSession, root: str, fanout: bool = True) -> DataFrame:
    """Per (fiscal year, corporation prefecture) sums, over pairs or true totals.

    With ``fanout`` (the published reading) a revenue counts once per
    facility and a capacity once per financial row; without it each
    financial row and each facility count once.
    """
    fin, corp, fac = _tables(spark, root)
    p = corporation_year_pairs(fin, corp, fac, ("corporation_id", "fiscal_year"), ("prefecture",))
    w = pair_weight() if fanout else F.lit(1)
    rows = F.col("fin_rows") if fanout else F.lit(1)
    return p.groupBy("fiscal_year", "prefecture").agg(
        F.count(F.lit(1)).cast("long").alias("corporation_count"),
        F.sum("n_fac").cast("long").alias("facility_count"),
        F.sum(rows * F.col("cap_sum")).cast("long").alias("total_capacity"),
        F.sum(rows * F.col("cap_cnt")).alias("cap_pairs"),
        F.sum(F.col("revenue_sum") * w).cast("long").alias("revenue_total"),
        F.sum(F.col("revenue_rows") * w).alias("revenue_pairs"))


def regional_year_summary(spark: SparkSession, root: str, fanout: bool = True) -> DataFrame:
    """Per fiscal year and corporation prefecture (NULL and '' kept as groups).

    Distinct corporations and facilities, capacity and revenue summed over
    pairs (revenue 0 when none), and the mean known capacity over pairs,
    rounded half away from zero to 2 places (NULL when none).
    """
    g = _regional(spark, root, fanout)
    return g.select(
        "fiscal_year", "prefecture", "corporation_count", "facility_count", "total_capacity",
        F.coalesce("revenue_total", F.lit(0)).cast("long").alias("total_revenue"),
        round_half_away(F.col("total_capacity"), F.col("cap_pairs"), 2).alias("avg_capacity"))


REGIONAL_YEAR_SUMMARY_SQL = "WITH " + _PAIRS_SQL + """
SELECT fiscal_year, prefecture, count(DISTINCT corporation_id)::BIGINT AS corporation_count,
       count(DISTINCT facility_id)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
       {avg} AS avg_capacity
FROM pairs GROUP BY fiscal_year, prefecture
""".format(avg=sql_half_away("sum(capacity)", "count(capacity)", 2))


def regional_yearly_stats(spark: SparkSession, root: str, fanout: bool = True) -> DataFrame:
    """The published regional query: known corporation prefectures only.

    Revenue totals stay NULL when no revenue is known; ``avg_revenue`` is
    the mean known revenue over pairs rounded half away from zero to a
    whole number.
    """
    g = _regional(spark, root, fanout).where(F.col("prefecture").isNotNull())
    return g.select(
        "fiscal_year", "prefecture", "corporation_count", "facility_count", "total_capacity",
        round_half_away(F.col("total_capacity"), F.col("cap_pairs"), 2).alias("avg_capacity"),
        F.when(F.col("revenue_pairs") > 0, F.col("revenue_total")).cast("long").alias("total_revenue"),
        round_half_away_to_long(F.col("revenue_total"), F.col("revenue_pairs")).alias("avg_revenue"))


REGIONAL_YEARLY_STATS_SQL = "WITH " + _PAIRS_SQL + """
SELECT fiscal_year, prefecture, count(DISTINCT corporation_id)::BIGINT AS corporation_count,
       count(DISTINCT facility_id)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       {avg} AS avg_capacity,
       sum(revenue)::BIGINT AS total_revenue,
       {avg_rev} AS avg_revenue
FROM pairs WHERE prefecture IS NOT NULL GROUP BY fiscal_year, prefecture
""".format(avg=sql_half_away("sum(capacity)", "count(capacity)", 2),
           avg_rev=sql_half_away_long("sum(revenue)", "count(revenue)"))


def regional_revenue(spark: SparkSession, root: str, fanout: bool = True) -> DataFrame:
    """Per fiscal year and corporation prefecture: revenue over pairs, counts."""
    g = _regional(spark, root, fanout)
    return g.select(
        "fiscal_year", "prefecture",
        F.when(F.col("revenue_pairs") > 0, F.col("revenue_total")).cast("long").alias("regional_revenue"),
        "corporation_count", "facility_count")


REGIONAL_REVENUE_SQL = "WITH " + _PAIRS_SQL + """
SELECT fiscal_year, prefecture, sum(revenue)::BIGINT AS regional_revenue,
       count(DISTINCT corporation_id)::BIGINT AS corporation_count,
       count(DISTINCT facility_id)::BIGINT AS facility_count
FROM pairs GROUP BY fiscal_year, prefecture
"""


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year: corporations reporting, revenue, facilities, capacity.

    Every financial row counts, stored corporation or not; facilities pair
    only with stored corporations.  Sums run over pairs.
    """
    fin, corp, fac = _tables(spark, root)
    p = corporation_year_pairs(fin, corp, fac, ("corporation_id", "fiscal_year"), (),
                               stored_only=False)
    w = pair_weight()
    g = p.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).cast("long").alias("corporation_count"),
        F.sum(F.col("revenue_sum") * w).alias("revenue_total"),
        F.sum(F.col("revenue_rows") * w).alias("revenue_pairs"),
        F.sum("n_fac").cast("long").alias("facility_count"),
        F.sum(F.col("fin_rows") * F.col("cap_sum")).cast("long").alias("total_capacity"))
    return g.select(
        "fiscal_year", "corporation_count",
        F.when(F.col("revenue_pairs") > 0, F.col("revenue_total")).cast("long").alias("total_revenue"),
        round_half_away_to_long(F.col("revenue_total"), F.col("revenue_pairs")).alias("avg_revenue"),
        "facility_count", "total_capacity")


YEARLY_TREND_SQL = """
WITH pairs AS (
  SELECT r.fiscal_year, r.corporation_id, r.revenue, f.facility_id, f.capacity
  FROM corporation_financials r
  LEFT JOIN corporations c ON c.corporation_id = r.corporation_id
  LEFT JOIN facilities f ON f.corporation_id = c.corporation_id)
SELECT fiscal_year, count(DISTINCT corporation_id)::BIGINT AS corporation_count,
       sum(revenue)::BIGINT AS total_revenue,
       {avg_rev} AS avg_revenue,
       count(DISTINCT facility_id)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity
FROM pairs GROUP BY fiscal_year
""".format(avg_rev=sql_half_away_long("sum(revenue)", "count(revenue)"))


# ---------------------------------------------------------------- service views

def service_prefecture_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per service type and facility prefecture: facilities, capacity, operators.

    Facilities without a service type are left out; '' and NULL prefectures
    form groups.
    """
    fac = Tables(spark, root).facilities.where(F.col("service_type").isNotNull())
    return fac.groupBy("service_type", "prefecture").agg(
        F.countDistinct("facility_id").cast("long").alias("facility_count"),
        F.coalesce(F.sum(F.col("capacity").cast("long")), F.lit(0)).cast("long").alias("total_capacity"),
        F.countDistinct("corporation_id").cast("long").alias("corporation_count"))


SERVICE_PREFECTURE_SUMMARY_SQL = """
SELECT service_type, prefecture, count(DISTINCT facility_id)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       count(DISTINCT corporation_id)::BIGINT AS corporation_count
FROM facilities WHERE service_type IS NOT NULL GROUP BY service_type, prefecture
"""


def service_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year and service type: facilities, capacity, operators, revenue.

    Each facility with a service type pairs with every financial row of its
    corporation id (stored or not), or once with a NULL year when it has
    none.  Facilities are reduced per (corporation, service type) and
    financial rows per (corporation, year) before the join.
    """
    t = Tables(spark, root)
    fac = (t.facilities.where(F.col("service_type").isNotNull())
           .groupBy("corporation_id", "service_type")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.col("capacity").cast("long")).alias("cap")))
    fin = (t.corporation_financials.groupBy("corporation_id", "fiscal_year")
           .agg(F.count(F.lit(1)).alias("k"), F.sum("revenue").alias("rev"),
                F.count("revenue").alias("rev_n")))
    j = fac.join(fin, "corporation_id", "left").withColumn("k", F.coalesce("k", F.lit(1)))
    g = j.groupBy("fiscal_year", "service_type").agg(
        F.sum("n").cast("long").alias("facility_count"),
        F.coalesce(F.sum(F.col("k") * F.col("cap")), F.lit(0)).cast("long").alias("total_capacity"),
        F.countDistinct("corporation_id").cast("long").alias("corporation_count"),
        F.sum(F.col("rev") * F.col("n")).alias("rev_total"),
        F.sum(F.coalesce("rev_n", F.lit(0)) * F.col("n")).alias("rev_pairs"))
    return g.select("fiscal_year", "service_type", "facility_count", "total_capacity",
                    "corporation_count",
                    F.when(F.col("rev_pairs") > 0, F.col("rev_total")).cast("long").alias("total_revenue"))


SERVICE_YEARLY_STATS_SQL = """
WITH pairs AS (
  SELECT r.fiscal_year, f.service_type, f.facility_id, f.corporation_id, f.capacity, r.revenue
  FROM facilities f LEFT JOIN corporation_financials r ON r.corporation_id = f.corporation_id
  WHERE f.service_type IS NOT NULL)
SELECT fiscal_year, service_type, count(DISTINCT facility_id)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       count(DISTINCT corporation_id)::BIGINT AS corporation_count,
       sum(revenue)::BIGINT AS total_revenue
FROM pairs GROUP BY fiscal_year, service_type
"""


# ---------------------------------------------------------------- ranking across years

def _year_groups(spark: SparkSession, root: str) -> DataFrame:
    fin, corp, fac = _tables(spark, root)
    p = corporation_year_pairs(fin, corp, fac, ("corporation_id", "fiscal_year", "revenue"),
                               ("name", "prefecture"))
    return p.select("fiscal_year", "corporation_id", "name", "prefecture", "revenue",
                    (F.col("fin_rows") * F.col("n_fac")).cast("long").alias("facility_count"),
                    (F.col("fin_rows") * F.col("cap_sum")).cast("long").alias("total_capacity"),
                    (F.col("fin_rows") * F.col("cap_cnt")).alias("cap_pairs"))


def all_years_ranking(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Revenues numbered across all years; the first 50 by year and revenue.

    ``rank`` is the position of a group when every (year, corporation,
    revenue) group with a known revenue is ordered by revenue descending,
    year descending and corporation id.  The shown rows are the first
    ``limit`` by year descending, so ranks can have gaps.  Rather than a
    global window (one task holding every group), the shown rows are picked
    with a top-k, broadcast (at most ``limit`` rows) and each is ranked by
    counting the groups ahead of it in one aggregated pass.
    """
    groups = _year_groups(spark, root).where(F.col("revenue").isNotNull()).drop("cap_pairs")
    shown = (groups.orderBy(F.col("fiscal_year").desc(), F.col("revenue").desc(),
                            F.col("corporation_id")).limit(limit))
    s = F.broadcast(shown.select(F.col("fiscal_year").alias("s_fy"),
                                 F.col("corporation_id").alias("s_cid"),
                                 F.col("revenue").alias("s_rev")))
    g = groups.select(F.col("fiscal_year").alias("g_fy"), F.col("corporation_id").alias("g_cid"),
                      F.col("revenue").alias("g_rev"))
    ahead = ((g.g_rev > s.s_rev) |
             ((g.g_rev == s.s_rev) & (g.g_fy > s.s_fy)) |
             ((g.g_rev == s.s_rev) & (g.g_fy == s.s_fy) & (g.g_cid < s.s_cid)))
    counts = (g.join(s, ahead, "inner").groupBy("s_fy", "s_cid", "s_rev")
              .agg(F.count(F.lit(1)).alias("ahead")))
    ranked = (shown.join(F.broadcast(counts),
                         (shown.fiscal_year == counts.s_fy) & (shown.corporation_id == counts.s_cid) &
                         (shown.revenue == counts.s_rev), "left")
              .withColumn("rank", (F.coalesce("ahead", F.lit(0)) + 1).cast("long")))
    return ranked.select("rank", "fiscal_year", "corporation_id", "name", "prefecture", "revenue",
                         "facility_count", "total_capacity").orderBy(
        F.col("fiscal_year").desc(), F.col("revenue").desc(), F.col("corporation_id"))


ALL_YEARS_RANKING_SQL = "WITH " + _PAIRS_SQL + """,
g AS (
  SELECT fiscal_year, corporation_id, name, prefecture, revenue,
         count(facility_id)::BIGINT AS facility_count,
         coalesce(sum(capacity), 0)::BIGINT AS total_capacity
  FROM pairs WHERE revenue IS NOT NULL
  GROUP BY fiscal_year, corporation_id, name, prefecture, revenue),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, fiscal_year DESC, corporation_id)::BIGINT AS rank, *
      FROM g)
SELECT rank, fiscal_year, corporation_id, name, prefecture, revenue, facility_count, total_capacity
FROM r ORDER BY fiscal_year DESC, revenue DESC, corporation_id LIMIT 50
"""


# ---------------------------------------------------------------- snapshot

def summary_snapshot(spark: SparkSession, root: str, as_of) -> DataFrame:
    """The corporation summary snapshot rows, stamped with ``as_of``.

    Like the corporation-year view without ``type``; ``facility_count``
    counts pairs with a facility and ``total_capacity`` stays NULL when no
    capacity is known.
    """
    g = _year_groups(spark, root)
    return g.select("fiscal_year", "corporation_id", "name", "prefecture", "revenue",
                    "facility_count",
                    F.when(F.col("cap_pairs") > 0, F.col("total_capacity")).cast("long")
                    .alias("total_capacity"),
                    F.lit(as_of).cast("timestamp").alias("updated_at"))


def summary_snapshot_refresh(spark: SparkSession, root: str, as_of=None,
                             out_dir: str | None = None) -> DataFrame:
    """Materialise the monthly corporation summary snapshot for BI tools.

    ``out_dir`` keeps the snapshots, by default ``careledger/summary_snapshot``
    below ``spark.checkpoint.dir``.  Each is written whole to a folder of its own,
    and a small record then names it as the current one; a refresh that fails
    leaves the one before in place.  Read it with :func:`current_summary_snapshot`.
    Returns the written snapshot.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store = (out_dir or f"{shared_dir(spark)}/careledger/summary_snapshot").rstrip("/")
    version = uuid.uuid4().hex
    write_table(summary_snapshot(spark, root, as_of), f"{store}/versions/{version}.parquet",
                sort_within=["fiscal_year", "corporation_id"])
    before = _published(spark, store)
    number = 1 if before is None else before.number + 1
    (spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"))
     .write.mode("append").parquet(f"{store}/published"))
    return spark.read.parquet(f"{store}/versions/{version}.parquet")


def _published(spark: SparkSession, store: str) -> Row | None:
    """The record of the newest snapshot, if there is one."""
    records = read_if_written(spark, f"{store}/published")
    return None if records is None else records.orderBy(F.desc("number"), "version").first()


def current_summary_snapshot(spark: SparkSession, store: str | None = None) -> DataFrame:
    """The snapshot that the last complete refresh wrote to ``store`` (see :func:`summary_snapshot_refresh`)."""
    store = (store or f"{shared_dir(spark)}/careledger/summary_snapshot").rstrip("/")
    current = _published(spark, store)
    if current is None:
        raise FileNotFoundError(f"no summary snapshot under {store}")
    return spark.read.parquet(f"{store}/versions/{current.version}.parquet")


# ---------------------------------------------------------------- published views

def reporting_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three views for ad-hoc SQL with named parameters.

    Registers ``v_corporation_summary``, ``v_regional_summary`` and
    ``v_service_type_summary`` as temporary views and returns their row
    counts.  BI users then query them with ``spark.sql(text, args={...})``,
    as :func:`bi_top_corporations` does.
    """
    corporation_year_summary(spark, root).createOrReplaceTempView(VIEW_NAMES[0])
    regional_year_summary(spark, root).createOrReplaceTempView(VIEW_NAMES[1])
    service_prefecture_summary(spark, root).createOrReplaceTempView(VIEW_NAMES[2])
    parts = [spark.table(v).agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(v).alias("view_name"), "rows") for v in VIEW_NAMES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bi_top_corporations(spark: SparkSession, root: str,
                        fiscal_year: int = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Twenty corporation-year rows of one year, unknown revenues first."""
    corporation_year_summary(spark, root).createOrReplaceTempView(VIEW_NAMES[0])
    return spark.sql(
        f"SELECT fiscal_year, corporation_id, name, prefecture, type, revenue, facility_count, "
        f"total_capacity FROM {VIEW_NAMES[0]} WHERE fiscal_year = :fiscal_year "
        f"ORDER BY revenue DESC NULLS FIRST, corporation_id LIMIT 20",
        args={"fiscal_year": fiscal_year})


BI_TOP_CORPORATIONS_SQL = "WITH " + _PAIRS_SQL + f""",
v AS (
  SELECT fiscal_year, corporation_id, name, prefecture, type, revenue,
         count(DISTINCT facility_id)::BIGINT AS facility_count,
         coalesce(sum(capacity), 0)::BIGINT AS total_capacity
  FROM pairs GROUP BY fiscal_year, corporation_id, name, prefecture, type, revenue)
SELECT * FROM v WHERE fiscal_year = {DEFAULT_FISCAL_YEAR}
ORDER BY revenue DESC NULLS FIRST, corporation_id LIMIT 20
"""


def bi_regional(spark: SparkSession, root: str, fiscal_year: int = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """One year's rows of the regional view by total revenue."""
    regional_year_summary(spark, root).createOrReplaceTempView(VIEW_NAMES[1])
    return spark.sql(
        f"SELECT * FROM {VIEW_NAMES[1]} WHERE fiscal_year = :fiscal_year "
        f"ORDER BY total_revenue DESC, prefecture ASC NULLS LAST",
        args={"fiscal_year": fiscal_year})


BI_REGIONAL_SQL = "SELECT * FROM (" + REGIONAL_YEAR_SUMMARY_SQL + f""") v
WHERE fiscal_year = {DEFAULT_FISCAL_YEAR} ORDER BY total_revenue DESC, prefecture ASC NULLS LAST
"""


def bi_service_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the service view, by type and then facility count."""
    service_prefecture_summary(spark, root).createOrReplaceTempView(VIEW_NAMES[2])
    return spark.sql(
        f"SELECT * FROM {VIEW_NAMES[2]} "
        f"ORDER BY service_type ASC, facility_count DESC, prefecture ASC NULLS LAST")


BI_SERVICE_MIX_SQL = "SELECT * FROM (" + SERVICE_PREFECTURE_SUMMARY_SQL + """) v
ORDER BY service_type ASC, facility_count DESC, prefecture ASC NULLS LAST
"""


REPORTING_VIEWS_SQL = """
SELECT 'v_corporation_summary' AS view_name, (SELECT count(*) FROM ({a}))::BIGINT AS rows
UNION ALL SELECT 'v_regional_summary', (SELECT count(*) FROM ({b}))::BIGINT
UNION ALL SELECT 'v_service_type_summary', (SELECT count(*) FROM ({c}))::BIGINT
""".format(a=CORPORATION_YEAR_SUMMARY_SQL, b=REGIONAL_YEAR_SUMMARY_SQL, c=SERVICE_PREFECTURE_SUMMARY_SQL)

"""Analytics reports served to the dashboard and the API.

Every job takes ``(spark, root, **params)`` where ``root`` is the folder of
stored tables, and returns a lazy DataFrame.  The ``*_SQL`` constants state
what each job returns as plain join-then-group SQL over the same tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.numeric import (round_half_away, round_half_even, sql_half_away,
                                         sql_half_even)
from careledger.operators.rollup import facility_rollup as _rollup
from careledger.plans.common import (DEFAULT_FISCAL_YEAR, DEFAULT_PREFECTURE,
                                     check_limit, optional_filter)
from careledger.sources.tables import Tables


# ---------------------------------------------------------------- rollup

def facility_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Facility count and capacity per corporation: the shared report block."""
    return _rollup(Tables(spark, root).facilities.select("corporation_id", "capacity"))


FACILITY_ROLLUP_SQL = """
SELECT corporation_id, count(*)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       count(capacity)::BIGINT AS capacity_count,
       sum(capacity)::BIGINT AS capacity_sum
FROM facilities WHERE corporation_id IS NOT NULL GROUP BY corporation_id
"""


# ---------------------------------------------------------------- rankings

def _ranking(spark: SparkSession, root: str, fiscal_year: int, limit: int,
             keep_null_revenue: bool) -> DataFrame:
    t = Tables(spark, root)
    fin = (t.corporation_financials
           .where(F.col("fiscal_year") == F.lit(fiscal_year))
           .select("id", "corporation_id", "revenue"))
    if not keep_null_revenue:
        fin = fin.where(F.col("revenue").isNotNull())
    corp = t.corporations.select("corporation_id", "name", "prefecture")
    order = [F.col("revenue").desc_nulls_first() if keep_null_revenue
             else F.col("revenue").desc(), F.col("corporation_id"), F.col("id")]
    # Top-k runs as a per-partition heap and a merge (TakeOrderedAndProject):
    # no global sort of the year's rows.
    top = fin.join(corp, "corporation_id", "inner").orderBy(*order).limit(limit)
    # Only the <= limit ranked corporations need facility totals; the key
    # set is bounded by ``limit`` so broadcasting it is safe at any scale.
    ranked_ids = F.broadcast(top.select("corporation_id").distinct())
    fac = (t.facilities.select("corporation_id", "capacity")
           .join(ranked_ids, "corporation_id", "left_semi"))
    roll = _rollup(fac).select("corporation_id", "facility_count", "total_capacity")
    out = (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
           .join(F.broadcast(roll), "corporation_id", "left"))
    return out.select(
        "rank", "corporation_id", "name", "prefecture", "revenue",
        F.coalesce("facility_count", F.lit(0)).cast("long").alias("facility_count"),
        F.coalesce("total_capacity", F.lit(0)).cast("long").alias("total_capacity"),
    ).orderBy("rank")


def revenue_ranking(spark: SparkSession, root: str,
                    fiscal_year: int = DEFAULT_FISCAL_YEAR, limit: int = 20) -> DataFrame:
    """Top corporations by revenue in one fiscal year.

    Financial rows of the year with a known revenue whose corporation is
    stored, ordered by revenue (descending), corporation id and row id;
    ``rank`` is the position (never shared).  Facility count and capacity
    come from the corporation's facilities.  A corporation reported twice
    in the year appears twice.
    """
    check_limit(limit, 1, 100)
    return _ranking(spark, root, fiscal_year, limit, keep_null_revenue=False)


def revenue_ranking_with_nulls(spark: SparkSession, root: str,
                               fiscal_year: int = DEFAULT_FISCAL_YEAR,
                               limit: int = 20) -> DataFrame:
    """The ranking that keeps unknown revenues, which lead the order.

    This is the order the source database gives to ``revenue DESC``: NULL
    first.  Spark would put them last, so the order is spelled out.
    """
    check_limit(limit, 1, 100)
    return _ranking(spark, root, fiscal_year, limit, keep_null_revenue=True)


_RANKING_SQL = """
WITH r AS (
  SELECT f.id, f.corporation_id, c.name, c.prefecture, f.revenue
  FROM corporation_financials f JOIN corporations c ON c.corporation_id = f.corporation_id
  WHERE f.fiscal_year = {year} {revenue_filter}
  ORDER BY f.revenue DESC {nulls}, f.corporation_id, f.id
  LIMIT {limit}),
roll AS (
  SELECT corporation_id, count(*) AS n, coalesce(sum(capacity), 0) AS cap
  FROM facilities WHERE corporation_id IS NOT NULL GROUP BY corporation_id)
SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC {nulls}, r.corporation_id, r.id) AS INTEGER) AS rank,
       r.corporation_id, r.name, r.prefecture, r.revenue,
       coalesce(roll.n, 0)::BIGINT AS facility_count,
       coalesce(roll.cap, 0)::BIGINT AS total_capacity
FROM r LEFT JOIN roll ON roll.corporation_id = r.corporation_id
"""

REVENUE_RANKING_SQL = _RANKING_SQL.format(
    year=DEFAULT_FISCAL_YEAR, limit=20, nulls="NULLS LAST",
    revenue_filter="AND f.revenue IS NOT NULL")
REVENUE_RANKING_WITH_NULLS_SQL = _RANKING_SQL.format(
    year=DEFAULT_FISCAL_YEAR, limit=20, nulls="NULLS FIRST", revenue_filter="")


def _rank_groups(df: DataFrame, order: list, limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_prefectures_revenue(spark: SparkSession, root: str,
                            fiscal_year: int = DEFAULT_FISCAL_YEAR,
                            limit: int = 10) -> DataFrame:
    """Corporation prefectures ranked by one fiscal year's summed revenue.

    Corporations without a prefecture are left out ('' is a group).  A
    prefecture with no known revenue ranks last with a NULL value.
    """
    check_limit(limit, 1, 50)
    t = Tables(spark, root)
    fin = (t.corporation_financials.where(F.col("fiscal_year") == F.lit(fiscal_year))
           .select("corporation_id", "revenue"))
    corp = (t.corporations.where(F.col("prefecture").isNotNull())
            .select("corporation_id", "prefecture"))
    groups = (fin.join(corp, "corporation_id", "inner").groupBy("prefecture")
              .agg(F.sum("revenue").alias("value")))
    ranked = _rank_groups(groups, [F.col("value").desc_nulls_last(), F.col("prefecture")], limit)
    return ranked.select("rank", "prefecture", F.col("value").cast("long").alias("value")).orderBy("rank")


TOP_PREFECTURES_REVENUE_SQL = f"""
WITH g AS (
  SELECT c.prefecture, sum(f.revenue) AS value
  FROM corporation_financials f JOIN corporations c ON c.corporation_id = f.corporation_id
  WHERE f.fiscal_year = {DEFAULT_FISCAL_YEAR} AND c.prefecture IS NOT NULL
  GROUP BY c.prefecture)
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, prefecture) AS INTEGER) AS rank,
       prefecture, value::BIGINT AS value
FROM g ORDER BY value DESC NULLS LAST, prefecture LIMIT 10
"""


def top_prefectures_facility_count(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Facility prefectures ranked by their number of facilities."""
    check_limit(limit, 1, 50)
    fac = Tables(spark, root).facilities.where(F.col("prefecture").isNotNull())
    groups = fac.groupBy("prefecture").agg(F.count(F.lit(1)).alias("value"))
    ranked = _rank_groups(groups, [F.col("value").desc(), F.col("prefecture")], limit)
    return ranked.select("rank", "prefecture", F.col("value").cast("long").alias("value")).orderBy("rank")


TOP_PREFECTURES_FACILITY_COUNT_SQL = """
WITH g AS (SELECT prefecture, count(*) AS value FROM facilities
           WHERE prefecture IS NOT NULL GROUP BY prefecture)
SELECT CAST(row_number() OVER (ORDER BY value DESC, prefecture) AS INTEGER) AS rank,
       prefecture, value::BIGINT AS value
FROM g ORDER BY value DESC, prefecture LIMIT 10
"""


def top_prefectures_capacity(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Facility prefectures ranked by total capacity.

    A prefecture where no capacity is known sorts first (the source
    database orders a NULL sum first when descending) and shows 0.
    """
    check_limit(limit, 1, 50)
    fac = Tables(spark, root).facilities.where(F.col("prefecture").isNotNull())
    groups = fac.groupBy("prefecture").agg(F.sum(F.col("capacity").cast("long")).alias("raw"))
    ranked = _rank_groups(groups, [F.col("raw").desc_nulls_first(), F.col("prefecture")], limit)
    return ranked.select("rank", "prefecture",
                         F.coalesce("raw", F.lit(0)).cast("long").alias("value")).orderBy("rank")


TOP_PREFECTURES_CAPACITY_SQL = """
WITH g AS (SELECT prefecture, sum(capacity) AS raw FROM facilities
           WHERE prefecture IS NOT NULL GROUP BY prefecture)
SELECT CAST(row_number() OVER (ORDER BY raw DESC NULLS FIRST, prefecture) AS INTEGER) AS rank,
       prefecture, coalesce(raw, 0)::BIGINT AS value
FROM g ORDER BY raw DESC NULLS FIRST, prefecture LIMIT 10
"""


# ---------------------------------------------------------------- summaries

def regional_summary(spark: SparkSession, root: str,
                     fiscal_year: int | None = None) -> DataFrame:
    """Per corporation prefecture: corporations, facilities, capacity, revenue.

    Facilities count through their stored owner, so unowned facilities drop
    out.  ``avg_facility_capacity`` divides by all facilities (0 when none),
    rounded half to even.  ``total_revenue`` sums each financial row of the
    year once; it is NULL without ``fiscal_year`` or without known revenue.
    """
    t = Tables(spark, root)
    corp = (t.corporations.where(F.col("prefecture").isNotNull())
            .select("corporation_id", "prefecture"))
    roll = _rollup(t.facilities.select("corporation_id", "capacity"))
    base = corp.join(roll, "corporation_id", "left")
    if fiscal_year is not None:
        rev = (t.corporation_financials.where(F.col("fiscal_year") == F.lit(fiscal_year))
               .groupBy("corporation_id").agg(F.sum("revenue").alias("revenue_sum")))
        base = base.join(rev, "corporation_id", "left")
    else:
        base = base.withColumn("revenue_sum", F.lit(None).cast("long"))
    g = base.groupBy("prefecture").agg(
        F.count(F.lit(1)).alias("corporation_count"),
        F.coalesce(F.sum("facility_count"), F.lit(0)).alias("facility_count"),
        F.coalesce(F.sum("total_capacity"), F.lit(0)).alias("total_capacity"),
        F.sum("revenue_sum").alias("total_revenue"))
    return g.select(
        "prefecture", F.col("corporation_count").cast("long").alias("corporation_count"),
        F.col("facility_count").cast("long").alias("facility_count"),
        F.col("total_capacity").cast("long").alias("total_capacity"),
        F.when(F.col("facility_count") == 0, F.lit(0.0))
         .otherwise(round_half_even(F.col("total_capacity"), F.col("facility_count"), 2))
         .alias("avg_facility_capacity"),
        F.col("total_revenue").cast("long").alias("total_revenue"))


REGIONAL_SUMMARY_SQL = """
WITH corp AS (SELECT corporation_id, prefecture FROM corporations WHERE prefecture IS NOT NULL),
fac AS (SELECT c.prefecture, count(f.facility_id) AS n, coalesce(sum(f.capacity), 0) AS cap
        FROM corp c LEFT JOIN facilities f ON f.corporation_id = c.corporation_id
        GROUP BY c.prefecture),
cnt AS (SELECT prefecture, count(*) AS corporation_count FROM corp GROUP BY prefecture)
SELECT cnt.prefecture, cnt.corporation_count::BIGINT AS corporation_count,
       fac.n::BIGINT AS facility_count, fac.cap::BIGINT AS total_capacity,
       CASE WHEN fac.n = 0 THEN 0.0 ELSE {avg} END AS avg_facility_capacity,
       NULL::BIGINT AS total_revenue
FROM cnt JOIN fac ON fac.prefecture = cnt.prefecture
""".format(avg=sql_half_even("fac.cap", "fac.n", 2))


def overall_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: corporations, facilities, capacity and the five newest years."""
    t = Tables(spark, root)
    corp = t.corporations.agg(F.count(F.lit(1)).cast("long").alias("corporation_count"))
    fac = t.facilities.agg(
        F.count(F.lit(1)).cast("long").alias("facility_count"),
        F.coalesce(F.sum(F.col("capacity").cast("long")), F.lit(0)).cast("long").alias("total_capacity"))
    years = (t.corporation_financials.select("fiscal_year").distinct()
             .orderBy(F.col("fiscal_year").desc()).limit(5)
             .agg(F.sort_array(F.collect_list("fiscal_year"), asc=False)
                  .alias("available_fiscal_years")))
    # each side is one global-aggregate row, so the product is one row
    return corp.crossJoin(fac).crossJoin(years)


OVERALL_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM corporations)::BIGINT AS corporation_count,
       (SELECT count(*) FROM facilities)::BIGINT AS facility_count,
       (SELECT coalesce(sum(capacity), 0) FROM facilities)::BIGINT AS total_capacity,
       coalesce((SELECT list(fiscal_year ORDER BY fiscal_year DESC) FROM
          (SELECT DISTINCT fiscal_year FROM corporation_financials
           ORDER BY fiscal_year DESC LIMIT 5)), []) AS available_fiscal_years
"""


def service_type_stats(spark: SparkSession, root: str, prefecture: str | None = None) -> DataFrame:
    """Per service type: facilities, capacity and distinct operators.

    ``prefecture`` filters on the facility's own prefecture and is skipped
    when None or ''.  The NULL service type is left out, '' is a group.
    """
    fac = optional_filter(Tables(spark, root).facilities, "prefecture", prefecture)
    fac = fac.where(F.col("service_type").isNotNull())
    return fac.groupBy("service_type").agg(
        F.count(F.lit(1)).cast("long").alias("facility_count"),
        F.coalesce(F.sum(F.col("capacity").cast("long")), F.lit(0)).cast("long").alias("total_capacity"),
        F.countDistinct("corporation_id").cast("long").alias("corporation_count"))


SERVICE_TYPE_STATS_SQL = """
SELECT service_type, count(*)::BIGINT AS facility_count,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       count(DISTINCT corporation_id)::BIGINT AS corporation_count
FROM facilities WHERE service_type IS NOT NULL GROUP BY service_type
"""


def count_by_service(spark: SparkSession, root: str, prefecture: str | None = None) -> DataFrame:
    """Facilities per service type, the unknown (NULL) type included."""
    fac = optional_filter(Tables(spark, root).facilities, "prefecture", prefecture)
    return fac.groupBy("service_type").agg(F.count(F.lit(1)).cast("long").alias("facility_count"))


COUNT_BY_SERVICE_SQL = """
SELECT service_type, count(*)::BIGINT AS facility_count FROM facilities GROUP BY service_type
"""


def prefecture_summary(spark: SparkSession, root: str,
                       prefecture: str = DEFAULT_PREFECTURE) -> DataFrame:
    """One prefecture's facilities: count, capacity, average and service mix.

    Always one row.  The average divides by all facilities, rounded half to
    even, 0 when none.  The service breakdown maps each type to its count;
    the unknown type appears under the key 'null'.
    """
    fac = Tables(spark, root).facilities.where(F.col("prefecture") == F.lit(prefecture))
    per_type = fac.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("capacity").cast("long")).alias("cap"))
    one = per_type.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("facility_count"),
        F.coalesce(F.sum("cap"), F.lit(0)).cast("long").alias("total_capacity"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            F.coalesce(F.col("service_type"), F.lit("null")).alias("key"),
            F.col("n").cast("long").alias("value"))))).alias("service_breakdown"))
    return one.select(
        F.lit(prefecture).alias("prefecture"), "facility_count", "total_capacity",
        F.when(F.col("facility_count") == 0, F.lit(0.0))
         .otherwise(round_half_even(F.col("total_capacity"), F.col("facility_count"), 2))
         .alias("avg_capacity"),
        "service_breakdown")


PREFECTURE_SUMMARY_SQL = """
WITH f AS (SELECT * FROM facilities WHERE prefecture = '{pref}'),
per AS (SELECT coalesce(service_type, 'null') AS k, count(*) AS n FROM f GROUP BY 1),
tot AS (SELECT count(*) AS n, coalesce(sum(capacity), 0) AS cap FROM f)
SELECT '{pref}' AS prefecture, tot.n::BIGINT AS facility_count, tot.cap::BIGINT AS total_capacity,
       CASE WHEN tot.n = 0 THEN 0.0 ELSE {avg} END AS avg_capacity,
       coalesce((SELECT map(list(k ORDER BY k), list(n::BIGINT ORDER BY k)) FROM per), MAP {{}})
         AS service_breakdown
FROM tot
""".format(pref=DEFAULT_PREFECTURE, avg=sql_half_even("tot.cap", "tot.n", 2))


def match_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Per link status: facilities, distinct corporations and share in percent."""
    fac = Tables(spark, root).facilities
    g = fac.groupBy("match_status").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.countDistinct("corporation_id").alias("corporation_count"))
    # the grouped result has one row per status, so an unpartitioned
    # window over it is tiny
    total = F.sum("facility_count").over(Window.partitionBy())
    return g.select(
        "match_status", F.col("facility_count").cast("long").alias("facility_count"),
        F.col("corporation_count").cast("long").alias("corporation_count"),
        round_half_away(F.col("facility_count") * 100, total, 2).alias("pct"))


MATCH_STATUS_SHARE_SQL = """
SELECT match_status, count(*)::BIGINT AS facility_count,
       count(DISTINCT corporation_id)::BIGINT AS corporation_count,
       {pct} AS pct
FROM facilities GROUP BY match_status
""".format(pct=sql_half_away("100 * count(*)", "sum(count(*)) OVER ()", 2))


def available_fiscal_years(spark: SparkSession, root: str) -> DataFrame:
    """The five newest fiscal years with financial data, newest first."""
    fin = Tables(spark, root).corporation_financials
    return (fin.select("fiscal_year").distinct()
            .orderBy(F.col("fiscal_year").desc()).limit(5))


AVAILABLE_FISCAL_YEARS_SQL = """
SELECT DISTINCT fiscal_year FROM corporation_financials ORDER BY fiscal_year DESC LIMIT 5
"""


def corporation_profile(spark: SparkSession, root: str,
                        corporation_id: str | None = None, fanout: bool = True) -> DataFrame:
    """Identity, facilities, capacity, newest year and largest revenue.

    Reproduces the published profile query, which joins facilities and
    financial rows together: capacity is multiplied by the number of
    financial rows (at least 1), and ``latest_revenue`` is the greatest
    revenue, not that of the newest year.  Computed from per-corporation
    rollups, without building the product.  ``fanout=False`` gives the
    true capacity and the revenue of the newest year instead.
    """
    t = Tables(spark, root)
    corp = t.corporations.select("corporation_id", "name", "type", "prefecture", "city")
    fac = t.facilities.select("corporation_id", "capacity")
    fin = t.corporation_financials.select("corporation_id", "fiscal_year", "revenue")
    if corporation_id is not None:
        corp = corp.where(F.col("corporation_id") == F.lit(corporation_id))
        fac = fac.where(F.col("corporation_id") == F.lit(corporation_id))
        fin = fin.where(F.col("corporation_id") == F.lit(corporation_id))
    roll = _rollup(fac)
    newest = (F.max_by("revenue", F.struct("fiscal_year", F.col("revenue").isNotNull(), "revenue"))
              if not fanout else F.max("revenue"))
    fin_g = fin.groupBy("corporation_id").agg(
        F.count(F.lit(1)).alias("fin_rows"),
        F.max("fiscal_year").alias("latest_fiscal_year"),
        newest.alias("latest_revenue"))
    j = corp.join(roll, "corporation_id", "left").join(fin_g, "corporation_id", "left")
    return j.select(
        "corporation_id", "name", "type", "prefecture", "city",
        F.coalesce("facility_count", F.lit(0)).cast("long").alias("facility_count"),
        (F.coalesce("total_capacity", F.lit(0)) *
         (F.greatest(F.coalesce("fin_rows", F.lit(0)), F.lit(1)) if fanout else F.lit(1)))
        .cast("long").alias("total_capacity"),
        F.col("latest_fiscal_year").cast("int").alias("latest_fiscal_year"),
        F.col("latest_revenue").cast("long").alias("latest_revenue"))


def capacity_at_fiscal_start(spark: SparkSession, root: str) -> DataFrame:
    """Per financial year of a stored corporation: facilities open on 1 April.

    A facility counts in fiscal year ``fy`` when it opened on or before
    1 April of ``fy``; NULL dates never count.  Each facility counts once
    per financial row of the group.  Instead of joining every facility to
    every financial row with a date condition, facilities are reduced to
    (corporation, first fiscal year counted) and joined to the few
    financial years of the same corporation.
    """
    t = Tables(spark, root)
    corp = t.corporations.select("corporation_id", "name")
    fin = (t.corporation_financials.select("corporation_id", "fiscal_year", "revenue")
           .join(corp, "corporation_id", "inner")
           .groupBy("fiscal_year", "corporation_id", "name", "revenue")
           .agg(F.count(F.lit(1)).alias("fin_rows")))
    opened = F.col("opened_date")
    first_fy = (F.year(opened) +
                F.when(opened > F.make_date(F.year(opened), F.lit(4), F.lit(1)), 1).otherwise(0))
    starts = (t.facilities.where(F.col("corporation_id").isNotNull() & opened.isNotNull())
              .groupBy("corporation_id", first_fy.alias("first_fy"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("capacity").cast("long")).alias("cap")))
    years = fin.select("corporation_id", "fiscal_year").distinct()
    open_at = (years.join(starts, (years.corporation_id == starts.corporation_id) &
                          (starts.first_fy <= years.fiscal_year), "inner")
               .groupBy(years.corporation_id, years.fiscal_year)
               .agg(F.sum("n").alias("n_open"), F.sum("cap").alias("cap_open")))
    j = fin.join(open_at, ["corporation_id", "fiscal_year"], "left")
    return j.select(
        "fiscal_year", "corporation_id", "name", "revenue",
        (F.col("fin_rows") * F.coalesce("n_open", F.lit(0))).cast("long").alias("facility_count"),
        (F.col("fin_rows") * F.coalesce("cap_open", F.lit(0))).cast("long").alias("total_capacity"))


# ---------------------------------------------------------------- year over year

def _growth_half_even(this, base):
    ok = this.isNotNull() & base.isNotNull() & (this != 0) & (base != 0)
    return F.when(ok, round_half_even((this - base) * 100, base, 2))


def year_compare_corporation(spark: SparkSession, root: str,
                             corporation_id: str | None = None,
                             chronological: bool = False) -> DataFrame:
    """Each corporation's five newest financial rows with growth.

    Growth compares a year with the one just newer, as the API walks years
    newest first: ``(this - next) / next * 100``, rounded half to even;
    NULL for the newest row and when either revenue is NULL or 0.  The
    per-corporation window keeps only five rows per corporation before the
    lag (Spark applies the limit per group ahead of the shuffle).
    ``chronological=True`` compares each year with the one before it
    instead, as the published trend query does.
    """
    fin = Tables(spark, root).corporation_financials.select(
        "id", "corporation_id", "fiscal_year", "revenue", "ordinary_profit", "net_assets")
    if corporation_id is not None:
        fin = fin.where(F.col("corporation_id") == F.lit(corporation_id))
    w = Window.partitionBy("corporation_id").orderBy(F.col("fiscal_year").desc(), F.col("id").desc())
    top = fin.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 5)
    nxt = F.lead("revenue", 1).over(w) if chronological else F.lag("revenue", 1).over(w)
    return top.select(
        "corporation_id", "fiscal_year", "revenue",
        F.col("ordinary_profit").alias("profit"), F.col("net_assets").alias("assets"),
        _growth_half_even(F.col("revenue"), nxt).alias("revenue_growth_pct"))


YEAR_COMPARE_CORPORATION_SQL = """
WITH t AS (
  SELECT corporation_id, fiscal_year, revenue, ordinary_profit AS profit, net_assets AS assets,
         lag(revenue) OVER (PARTITION BY corporation_id ORDER BY fiscal_year DESC, id DESC) AS nxt,
         row_number() OVER (PARTITION BY corporation_id ORDER BY fiscal_year DESC, id DESC) AS rn
  FROM corporation_financials)
SELECT corporation_id, fiscal_year, revenue, profit, assets,
       CASE WHEN revenue IS NULL OR nxt IS NULL OR revenue = 0 OR nxt = 0 THEN NULL
            ELSE {g} END AS revenue_growth_pct
FROM t WHERE rn <= 5
""".format(g=sql_half_even("(revenue - nxt) * 100", "nxt", 2))


def year_compare_prefecture(spark: SparkSession, root: str,
                            prefecture: str | None = None, chronological: bool = False) -> DataFrame:
    """Per corporation prefecture, the five newest years of total revenue.

    Prefectures NULL or '' give no rows.  Growth as in
    :func:`year_compare_corporation`, over the prefecture totals.
    """
    t = Tables(spark, root)
    corp = t.corporations.where(F.col("prefecture").isNotNull() & (F.col("prefecture") != ""))
    if prefecture is not None:
        corp = corp.where(F.col("prefecture") == F.lit(prefecture))
    fin = t.corporation_financials.select("corporation_id", "fiscal_year", "revenue")
    g = (fin.join(corp.select("corporation_id", "prefecture"), "corporation_id", "inner")
         .groupBy("prefecture", "fiscal_year")
         .agg(F.sum("revenue").alias("total_revenue"),
              F.countDistinct("corporation_id").alias("corp_count")))
    w = Window.partitionBy("prefecture").orderBy(F.col("fiscal_year").desc())
    top = g.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 5)
    nxt = F.lead("total_revenue", 1).over(w) if chronological else F.lag("total_revenue", 1).over(w)
    return top.select(
        "prefecture", "fiscal_year", F.col("total_revenue").cast("long").alias("total_revenue"),
        F.col("corp_count").cast("long").alias("corp_count"),
        _growth_half_even(F.col("total_revenue"), nxt).alias("revenue_growth_pct"))


YEAR_COMPARE_PREFECTURE_SQL = """
WITH g AS (
  SELECT c.prefecture, f.fiscal_year, sum(f.revenue) AS total_revenue,
         count(DISTINCT f.corporation_id) AS corp_count
  FROM corporation_financials f JOIN corporations c ON c.corporation_id = f.corporation_id
  WHERE c.prefecture IS NOT NULL AND c.prefecture <> ''
  GROUP BY c.prefecture, f.fiscal_year),
t AS (
  SELECT *, lag(total_revenue) OVER (PARTITION BY prefecture ORDER BY fiscal_year DESC) AS nxt,
         row_number() OVER (PARTITION BY prefecture ORDER BY fiscal_year DESC) AS rn
  FROM g)
SELECT prefecture, fiscal_year, total_revenue::BIGINT AS total_revenue, corp_count::BIGINT AS corp_count,
       CASE WHEN total_revenue IS NULL OR nxt IS NULL OR total_revenue = 0 OR nxt = 0 THEN NULL
            ELSE {g} END AS revenue_growth_pct
FROM t WHERE rn <= 5
""".format(g=sql_half_even("(total_revenue - nxt) * 100", "nxt", 2))


def financial_trend(spark: SparkSession, root: str, corporation_id: str | None = None) -> DataFrame:
    """Yearly accounts with revenue growth over the previous financial row.

    The previous row is the same corporation's preceding row by fiscal
    year then id, whatever the gap in years.  Growth is unrounded and NULL
    for the first row, when either revenue is NULL, or the previous is 0.
    """
    fin = Tables(spark, root).corporation_financials.select(
        "id", "corporation_id", "fiscal_year", "revenue", "ordinary_profit",
        "net_assets", "total_assets", "employees")
    if corporation_id is not None:
        fin = fin.where(F.col("corporation_id") == F.lit(corporation_id))
    w = Window.partitionBy("corporation_id").orderBy("fiscal_year", "id")
    prev = F.lag("revenue", 1).over(w)
    growth = F.when(prev.isNotNull() & F.col("revenue").isNotNull() & (prev != 0),
                    (F.col("revenue") - prev).cast("double") / prev.cast("double") * 100.0)
    return fin.withColumn("revenue_growth_pct", growth)


FINANCIAL_TREND_SQL = """
WITH t AS (SELECT *, lag(revenue) OVER (PARTITION BY corporation_id ORDER BY fiscal_year, id) AS prev
           FROM corporation_financials)
SELECT id, corporation_id, fiscal_year, revenue, ordinary_profit, net_assets, total_assets, employees,
       CASE WHEN prev IS NULL OR revenue IS NULL OR prev = 0 THEN NULL
            ELSE (revenue - prev)::DOUBLE / prev * 100 END AS revenue_growth_pct
FROM t
"""


# ---------------------------------------------------------------- export rows

def _yen_label(c: str):
    amount = F.col(c)
    return (F.when(amount.isNull() | (amount == 0), F.lit("-"))
            .otherwise(F.concat(F.lit("¥"), F.when(amount < 0, F.lit("-")).otherwise(F.lit("")),
                                F.format_number(F.abs(amount.cast("decimal(20,0)")), 0))))


def financial_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Chart values (NULL as 0) and yen labels ('-' for NULL or 0) per row."""
    fin = Tables(spark, root).corporation_financials
    cols = {"revenue": "revenue", "ordinary_profit": "profit",
            "net_assets": "net_assets", "total_assets": "total_assets"}
    return fin.select(
        "id", "corporation_id", "fiscal_year",
        *[F.coalesce(F.col(src), F.lit(0)).cast("long").alias(f"{dst}_value") for src, dst in cols.items()],
        *[_yen_label(src).alias(f"{dst}_label") for src, dst in cols.items()])


FINANCIAL_REPORT_ROWS_SQL = """
SELECT id, corporation_id, fiscal_year,
       coalesce(revenue, 0)::BIGINT AS revenue_value, coalesce(ordinary_profit, 0)::BIGINT AS profit_value,
       coalesce(net_assets, 0)::BIGINT AS net_assets_value, coalesce(total_assets, 0)::BIGINT AS total_assets_value,
       CASE WHEN coalesce(revenue, 0) = 0 THEN '-' ELSE '¥' || format('{:,}', revenue) END AS revenue_label,
       CASE WHEN coalesce(ordinary_profit, 0) = 0 THEN '-' ELSE '¥' || format('{:,}', ordinary_profit) END AS profit_label,
       CASE WHEN coalesce(net_assets, 0) = 0 THEN '-' ELSE '¥' || format('{:,}', net_assets) END AS net_assets_label,
       CASE WHEN coalesce(total_assets, 0) = 0 THEN '-' ELSE '¥' || format('{:,}', total_assets) END AS total_assets_label
FROM corporation_financials
"""


# ---------------------------------------------------------------- sketches for dashboards

def approx_distinct_corporations(spark: SparkSession, root: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct operating corporations per facility prefecture.

    Built on mergeable HyperLogLog sketches (``hll_sketch_agg``): partial
    sketches combine across partitions, and can be stored per day or per
    load and unioned later without rescanning facilities.  With
    ``lg_config_k = 12`` the relative error is about 1.6%, and small
    counts are kept exactly in the sketch's list mode.
    """
    fac = Tables(spark, root).facilities.select("prefecture", "corporation_id")
    g = fac.groupBy("prefecture").agg(
        F.hll_sketch_agg(F.col("corporation_id"), lg_config_k).alias("sketch"))
    return g.select("prefecture", F.hll_sketch_estimate("sketch").cast("long").alias("corporations"))


def approx_capacity_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile capacity per service type.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most 1/``accuracy`` of the group size), so no group is ever sorted.
    """
    fac = (Tables(spark, root).facilities
           .where(F.col("service_type").isNotNull() & F.col("capacity").isNotNull()))
    q = F.percentile_approx("capacity", [0.5, 0.9, 0.99], accuracy)
    g = fac.groupBy("service_type").agg(q.alias("q"))
    return g.select("service_type", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))

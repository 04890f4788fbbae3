"""Plan shape: no cartesian products, Python only where named, pushdown reaches scans."""

from __future__ import annotations

import pytest

from careledger.plans import lookups, operations, reports, views

JOBS = [
    reports.facility_rollup, reports.revenue_ranking, reports.revenue_ranking_with_nulls,
    reports.top_prefectures_revenue, reports.top_prefectures_facility_count,
    reports.top_prefectures_capacity, reports.regional_summary, reports.service_type_stats,
    reports.count_by_service, reports.prefecture_summary, reports.match_status_share,
    reports.available_fiscal_years, reports.corporation_profile, reports.capacity_at_fiscal_start,
    reports.year_compare_corporation, reports.year_compare_prefecture, reports.financial_trend,
    reports.financial_report_rows, reports.approx_distinct_corporations,
    reports.approx_capacity_quantiles,
    views.corporation_year_summary, views.regional_year_summary, views.regional_yearly_stats,
    views.regional_revenue, views.yearly_trend, views.service_prefecture_summary,
    views.service_yearly_stats, views.bi_top_corporations, views.bi_regional, views.bi_service_mix,
    lookups.get_corporation, lookups.list_facilities, lookups.corporation_facilities,
    lookups.facility_directory, lookups.search_facilities, lookups.run_log_stats, lookups.load_runs,
    operations.request_events, operations.request_rate, operations.latency_p95,
    operations.idle_periods, operations.latest_gauges, operations.sustained_alerts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_and_no_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(reports.revenue_ranking(spark, sf_small, fiscal_year=2024))
    assert "PushedFilters: [IsNotNull(fiscal_year), EqualTo(fiscal_year,2024)" in plan
    assert "ReadSchema: struct<id:bigint,corporation_id:string,fiscal_year:int,revenue:bigint>" in plan
    plan = _plan(lookups.prefecture_facilities(spark, sf_small, prefecture="東京都"))
    assert "EqualTo(prefecture,東京都)" in plan


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    jobs = [views.regional_year_summary, views.service_yearly_stats, reports.corporation_profile,
            operations.idle_periods, reports.capacity_at_fiscal_start]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted((repr(tuple(r)) for r in j(spark, sf_small).collect())) for j in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

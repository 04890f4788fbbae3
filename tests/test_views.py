"""Reporting views and BI queries against their join-then-group SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from careledger.plans import views as v
from tests.oracle import assert_same, duck

CASES = [
    (v.corporation_year_summary, v.CORPORATION_YEAR_SUMMARY_SQL, False),
    (v.corporation_year_summary_true_totals, v.CORPORATION_YEAR_SUMMARY_TRUE_TOTALS_SQL, False),
    (v.regional_year_summary, v.REGIONAL_YEAR_SUMMARY_SQL, False),
    (v.regional_yearly_stats, v.REGIONAL_YEARLY_STATS_SQL, False),
    (v.regional_revenue, v.REGIONAL_REVENUE_SQL, False),
    (v.yearly_trend, v.YEARLY_TREND_SQL, False),
    (v.service_prefecture_summary, v.SERVICE_PREFECTURE_SUMMARY_SQL, False),
    (v.service_yearly_stats, v.SERVICE_YEARLY_STATS_SQL, False),
    (v.all_years_ranking, v.ALL_YEARS_RANKING_SQL, True),
    (v.bi_top_corporations, v.BI_TOP_CORPORATIONS_SQL, True),
    (v.bi_regional, v.BI_REGIONAL_SQL, True),
    (v.bi_service_mix, v.BI_SERVICE_MIX_SQL, True),
    (v.reporting_views, v.REPORTING_VIEWS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_view_matches_sql(spark, request, which, job, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, ordered=ordered)


def test_summary_snapshot_stays_current_until_the_next_is_complete(spark, sf_small, scratch_dir):
    sql = "WITH " + v._PAIRS_SQL + """
    SELECT fiscal_year, corporation_id, name, prefecture, revenue,
           count(facility_id)::BIGINT AS facility_count, sum(capacity)::BIGINT AS total_capacity,
           TIMESTAMP '2026-0{}-01 00:00:00' AS updated_at
    FROM pairs GROUP BY fiscal_year, corporation_id, name, prefecture, revenue"""
    with pytest.raises(FileNotFoundError):
        v.current_summary_snapshot(spark, scratch_dir)
    for month in (3, 2):
        written = v.summary_snapshot_refresh(spark, sf_small, dt.datetime(2026, month, 1), scratch_dir)
        for snapshot in (written, v.current_summary_snapshot(spark, scratch_dir)):
            assert_same(snapshot, duck(sf_small), sql.format(month))
    with pytest.raises(Exception, match="no time"):
        v.summary_snapshot_refresh(spark, sf_small, "no time", scratch_dir)
    assert_same(v.current_summary_snapshot(spark, scratch_dir), duck(sf_small), sql.format(2))


def test_reporting_views_registers_all(spark, sf_small):
    counts = {r.view_name: r.rows for r in v.reporting_views(spark, sf_small).collect()}
    assert set(counts) == set(v.VIEW_NAMES)
    got = spark.sql("SELECT count(*) AS n FROM v_regional_summary WHERE fiscal_year = :y",
                    args={"y": 2024}).first().n
    assert got > 0

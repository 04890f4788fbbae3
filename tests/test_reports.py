"""Reports against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from careledger.plans import reports as r
from tests.oracle import assert_same, duck

CASES = [
    (r.facility_rollup, r.FACILITY_ROLLUP_SQL, False),
    (r.revenue_ranking, r.REVENUE_RANKING_SQL, True),
    (r.revenue_ranking_with_nulls, r.REVENUE_RANKING_WITH_NULLS_SQL, True),
    (r.top_prefectures_revenue, r.TOP_PREFECTURES_REVENUE_SQL, True),
    (r.top_prefectures_facility_count, r.TOP_PREFECTURES_FACILITY_COUNT_SQL, True),
    (r.top_prefectures_capacity, r.TOP_PREFECTURES_CAPACITY_SQL, True),
    (r.regional_summary, r.REGIONAL_SUMMARY_SQL, False),
    (r.overall_summary, r.OVERALL_SUMMARY_SQL, False),
    (r.service_type_stats, r.SERVICE_TYPE_STATS_SQL, False),
    (r.count_by_service, r.COUNT_BY_SERVICE_SQL, False),
    (r.match_status_share, r.MATCH_STATUS_SHARE_SQL, False),
    (r.prefecture_summary, r.PREFECTURE_SUMMARY_SQL, False),
    (r.available_fiscal_years, r.AVAILABLE_FISCAL_YEARS_SQL, True),
    (r.year_compare_corporation, r.YEAR_COMPARE_CORPORATION_SQL, False),
    (r.year_compare_prefecture, r.YEAR_COMPARE_PREFECTURE_SQL, False),
    (r.financial_trend, r.FINANCIAL_TREND_SQL, False),
    (r.financial_report_rows, r.FINANCIAL_REPORT_ROWS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, ordered=ordered)


def test_approx_distinct_corporations(spark, sf_mid):
    got = {x.prefecture: x.corporations for x in r.approx_distinct_corporations(spark, sf_mid).collect()}
    exact = dict(duck(sf_mid).sql("SELECT prefecture, count(DISTINCT corporation_id) FROM facilities "
                                  "GROUP BY prefecture").fetchall())
    assert got.keys() == exact.keys()
    good = sum(1 for k, n in exact.items()
               if (got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n))
    assert good >= 0.95 * len(exact)


def test_approx_capacity_quantiles(spark, odd_dir):
    import math
    exact = dict(duck(odd_dir).sql("SELECT service_type, list(capacity ORDER BY capacity) FROM facilities "
                                   "WHERE service_type IS NOT NULL AND capacity IS NOT NULL GROUP BY 1").fetchall())
    got = r.approx_capacity_quantiles(spark, odd_dir).collect()
    assert {x.service_type for x in got} == set(exact)
    for x in got:
        vals = exact[x.service_type]
        n = len(vals)
        for q, v in ((0.5, x.p50), (0.9, x.p90), (0.99, x.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(vals) if y == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (x.service_type, q)

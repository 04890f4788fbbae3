"""The documented two-corporation sample and the answers derived from it.

Corporation A (Tokyo) runs two Tokyo facilities of one service type with
capacities 30 and 0, opened in 2015 and 2010, and reports 480 M yen revenue
for 2021 and 500 M for 2022.  Corporation B (Kanagawa) has nothing.
The names and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from careledger.plans import lookups, reports, views
from careledger.sources.tables import SCHEMAS

M = 1_000_000
TS = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def sample_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sample"))
    corp = [("A000000000001", "さくら福祉会", "社会福祉法人", "1000001", "東京都", "千代田区", "1-1", dt.date(2000, 4, 1), TS),
            ("B000000000002", "みなと会", "社会福祉法人", "2200001", "神奈川県", "横浜市", "2-2", None, TS)]
    fac = [("F000000001", "A000000000001", "さくら", "通所介護", "", 30, dt.date(2015, 4, 1), "", "東京都",
            "東京都千代田区", "1-2", "", "matched", TS),
           ("F000000002", "A000000000001", "さくら第二", "通所介護", "", 0, dt.date(2010, 6, 1), "", "東京都",
            "東京都千代田区", "1-3", "", "matched", TS)]
    fin = [(1, "A000000000001", 2021, 480 * M, 10 * M, 100 * M, 300 * M, 20, None, TS, TS),
           (2, "A000000000001", 2022, 500 * M, 12 * M, 110 * M, 320 * M, 21, None, TS, TS)]
    logs = [(1, "facility_file_load", "running", None, None, TS, None, TS),
            (2, "facility_file_load", "success", 10, None, TS, TS + dt.timedelta(minutes=1), TS)]
    for name, rows in (("corporations", corp), ("facilities", fac), ("corporation_financials", fin),
                       ("collection_logs", logs)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_ranking_and_regional(spark, sample_root):
    r = reports.revenue_ranking(spark, sample_root, fiscal_year=2022).collect()
    assert [(x.rank, x.corporation_id, x.revenue, x.facility_count, x.total_capacity) for x in r] == [
        (1, "A000000000001", 500 * M, 2, 30)]
    reg = {x.prefecture: x for x in reports.regional_summary(spark, sample_root, fiscal_year=2022).collect()}
    assert (reg["東京都"].corporation_count, reg["東京都"].facility_count, reg["東京都"].total_capacity,
            reg["東京都"].avg_facility_capacity, reg["東京都"].total_revenue) == (1, 2, 30, 15.0, 500 * M)
    assert (reg["神奈川県"].facility_count, reg["神奈川県"].total_capacity,
            reg["神奈川県"].avg_facility_capacity, reg["神奈川県"].total_revenue) == (0, 0, 0.0, None)


def test_overall_and_share(spark, sample_root):
    o = reports.overall_summary(spark, sample_root).first()
    assert (o.corporation_count, o.facility_count, o.total_capacity, o.available_fiscal_years) == (
        2, 2, 30, [2022, 2021])
    share = reports.match_status_share(spark, sample_root).first()
    assert (share.match_status, share.facility_count, share.corporation_count, share.pct) == ("matched", 2, 1, 100.0)


def test_fan_out_and_true_totals(spark, sample_root):
    reg = {x.fiscal_year: x for x in views.regional_year_summary(spark, sample_root).collect()}
    assert (reg[2022].total_revenue, reg[2021].total_revenue) == (1000 * M, 960 * M)
    true = {x.fiscal_year: x for x in views.regional_year_summary(spark, sample_root, fanout=False).collect()}
    assert (true[2022].total_revenue, true[2021].total_revenue) == (500 * M, 480 * M)
    stats = views.regional_yearly_stats(spark, sample_root).where("fiscal_year = 2022").first()
    assert (stats.total_revenue, stats.avg_revenue, stats.avg_capacity) == (1000 * M, 500 * M, 15.0)
    prof = {x.corporation_id: x for x in reports.corporation_profile(spark, sample_root).collect()}
    a, b = prof["A000000000001"], prof["B000000000002"]
    assert (a.facility_count, a.total_capacity, a.latest_fiscal_year, a.latest_revenue) == (2, 60, 2022, 500 * M)
    assert (b.facility_count, b.total_capacity, b.latest_fiscal_year, b.latest_revenue) == (0, 0, None, None)
    a_true = reports.corporation_profile(spark, sample_root, "A000000000001", fanout=False).first()
    assert a_true.total_capacity == 30


def test_growth_both_ways(spark, sample_root):
    trend = {x.fiscal_year: x.revenue_growth_pct for x in reports.financial_trend(spark, sample_root).collect()}
    assert trend[2021] is None and trend[2022] == pytest.approx(100 * 20 / 480)
    api = {x.fiscal_year: x.revenue_growth_pct for x in reports.year_compare_corporation(spark, sample_root).collect()}
    assert api == {2022: None, 2021: -4.0}
    chrono = {x.fiscal_year: x.revenue_growth_pct
              for x in reports.year_compare_corporation(spark, sample_root, chronological=True).collect()}
    assert chrono == {2022: 4.17, 2021: None}


def test_capacity_at_fiscal_start(spark, sample_root):
    rows = {x.fiscal_year: (x.facility_count, x.total_capacity)
            for x in reports.capacity_at_fiscal_start(spark, sample_root).collect()}
    assert rows == {2021: (2, 30), 2022: (2, 30)}


def test_run_log_rates(spark, sample_root):
    s = lookups.run_log_stats(spark, sample_root).first()
    assert (s.total_runs, s.success_runs, s.success_rate) == (2, 1, 50.0)
    t = lookups.run_log_stats(spark, sample_root, terminal_only=True).first()
    assert (t.total_runs, t.success_runs, t.success_rate) == (1, 1, 100.0)

"""Lookups, pages, directories and run-log summaries against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careledger.plans import lookups as lk
from careledger.plans import reports
from careledger.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    (lk.get_corporation, lk.GET_CORPORATION_SQL, False),
    (lk.get_facility, lk.GET_FACILITY_SQL, False),
    (lk.get_run_log, lk.GET_RUN_LOG_SQL, False),
    (lk.list_facilities, lk.LIST_FACILITIES_SQL, True),
    (lk.corporation_financial_history, lk.CORPORATION_FINANCIAL_HISTORY_SQL, True),
    (lk.corporation_facilities, lk.CORPORATION_FACILITIES_SQL, False),
    (lk.prefecture_facilities, lk.PREFECTURE_FACILITIES_SQL, False),
    (lk.corporation_directory, lk.CORPORATION_DIRECTORY_SQL, True),
    (lk.search_corporations, lk.SEARCH_CORPORATIONS_SQL, True),
    (lk.facility_directory, lk.FACILITY_DIRECTORY_SQL, True),
    (lk.search_facilities, lk.SEARCH_FACILITIES_SQL, True),
    (lk.list_run_logs, lk.LIST_RUN_LOGS_SQL, True),
    (lk.run_log_stats, lk.RUN_LOG_STATS_SQL, False),
    (lk.load_runs, lk.LOAD_RUNS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_lookup_matches_sql(spark, request, which, job, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, ordered=ordered)


def test_key_lists_and_frames(spark, sf_small):
    some = [r.corporation_id for r in lk.get_corporation(spark, sf_small).limit(3).collect()]
    assert lk.get_corporation(spark, sf_small, ids=some + ["no-such-id"]).count() == 3
    keys = spark.createDataFrame([(k,) for k in some], "k string")
    assert lk.get_corporation(spark, sf_small, ids=keys).count() == 3
    assert lk.get_corporation(spark, sf_small, ids=[]).count() == 0


def test_pages_are_checked(spark, sf_small):
    with pytest.raises(ValueError):
        lk.list_facilities(spark, sf_small, limit=0)
    with pytest.raises(ValueError):
        lk.list_facilities(spark, sf_small, skip=-1)
    with pytest.raises(ValueError):
        reports.revenue_ranking(spark, sf_small, limit=101)
    first = [r.facility_id for r in lk.list_facilities(spark, sf_small, limit=10).collect()]
    second = [r.facility_id for r in lk.list_facilities(spark, sf_small, skip=5, limit=5).collect()]
    assert first[5:] == second


def test_prefecture_summary(spark, sf_mid):
    row = reports.prefecture_summary(spark, sf_mid, prefecture="東京都").first()
    con = duck(sf_mid)
    n, cap = con.sql("SELECT count(*), coalesce(sum(capacity),0) FROM facilities "
                     "WHERE prefecture = '東京都'").fetchall()[0]
    assert (row.facility_count, row.total_capacity) == (n, cap)
    mix = dict(con.sql("SELECT coalesce(service_type, 'null'), count(*) FROM facilities "
                       "WHERE prefecture = '東京都' GROUP BY 1").fetchall())
    assert row.service_breakdown == mix
    # half to even of the exact ratio
    q, r = divmod(cap * 100, n)
    q += 1 if 2 * r > n or (2 * r == n and q % 2) else 0
    assert row.avg_capacity == pytest.approx(q / 100)
    empty = reports.prefecture_summary(spark, sf_mid, prefecture="nowhere").first()
    assert (empty.facility_count, empty.total_capacity, empty.avg_capacity) == (0, 0, 0.0)
    assert empty.service_breakdown == {}


def test_list_corporations_pages(spark, sf_mid):
    con = duck(sf_mid)
    assert_same(lk.list_corporations(spark, sf_mid), con, lk.LIST_CORPORATIONS_SQL, ordered=True)
    pref = con.sql("SELECT prefecture FROM corporations WHERE prefecture <> '' LIMIT 1").fetchall()[0][0]
    got = lk.list_corporations(spark, sf_mid, prefecture=pref, corporation_type="", limit=1000)
    n = con.sql(f"SELECT count(*) FROM corporations WHERE prefecture = '{pref}'").fetchall()[0][0]
    assert got.count() == n


def test_corporation_documents_hold_all_rows_in_order(spark, sf_mid):
    con = duck(sf_mid)
    ids = [r[0] for r in con.sql("SELECT corporation_id FROM corporations ORDER BY corporation_id LIMIT 5")
           .fetchall()] + ["unknown"]
    docs = {r.corporation_id: r for r in lk.corporation_document(spark, sf_mid, ids).collect()}
    assert set(docs) == set(ids[:5])
    for cid, d in docs.items():
        n_fin = con.sql(f"SELECT count(*) FROM corporation_financials WHERE corporation_id = '{cid}'").fetchall()[0][0]
        n_fac = con.sql(f"SELECT count(*) FROM facilities WHERE corporation_id = '{cid}'").fetchall()[0][0]
        assert (len(d.financials), len(d.facilities)) == (n_fin, n_fac)
        years = [(f.fiscal_year, f.id) for f in d.financials]
        assert years == sorted(years)
    with pytest.raises(ValueError):
        lk.corporation_document(spark, sf_mid, None)


def test_corporation_documents_of_owners_and_of_none(spark, sf_small):
    t = Tables(spark, sf_small)
    owner = t.facilities.join(t.corporations, "corporation_id", "left_semi").first().corporation_id
    alone = t.corporations.join(t.facilities, "corporation_id", "left_anti").join(
        t.corporation_financials, "corporation_id", "left_anti").first()
    ids = [owner, "no such id"] + ([alone.corporation_id] if alone else [])
    got = {r.corporation_id: r for r in lk.corporation_document(spark, sf_small, ids).collect()}
    assert set(got) == set(ids) - {"no such id"}
    sites = sorted(r.facility_id for r in t.facilities.where(F.col("corporation_id") == owner).collect())
    assert [f.facility_id for f in got[owner].facilities] == sites
    if alone:
        assert (got[alone.corporation_id].facilities, got[alone.corporation_id].financials) == ([], [])

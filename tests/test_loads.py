"""File loads and ingest checks against SQL and load properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careledger.plans import loads as L
from careledger.plans import releases
from careledger.sources.tables import Tables
from tests.oracle import assert_same, duck

AS_OF = dt.datetime(2026, 4, 1, 9, 30, 0)
AS_OF_SQL = AS_OF.strftime("%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_corporation_master_load(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    out = L.corporation_master_load(spark, root, as_of=AS_OF, out_dir=scratch_dir)
    assert_same(out, duck(root), L.CORPORATION_MASTER_LOAD_SQL.replace("{as_of}", AS_OF_SQL))
    logs = spark.read.parquet(scratch_dir + "/collection_logs.parquet")
    tail = logs.orderBy(F.col("id").desc()).limit(2).collect()
    assert {r.status for r in tail} == {"running", "success"}
    # loading twice gives the same rows
    again = L.corporation_master_load(spark, root, as_of=AS_OF, out_dir=scratch_dir + "/again")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_financials_load(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    out = L.financials_load(spark, root, as_of=AS_OF, out_dir=scratch_dir)
    assert_same(out.drop("id"), duck(root), L.FINANCIALS_LOAD_SQL.replace("{as_of}", AS_OF_SQL))
    assert out.select("id").distinct().count() == out.count()
    stored = Tables(spark, root).corporation_financials
    kept = (out.join(stored.groupBy("corporation_id", "fiscal_year").agg(F.min("id").alias("old")),
                     ["corporation_id", "fiscal_year"])
            .where(F.col("id") != F.col("old")))
    assert kept.count() == 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_facility_csv_load(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    out = L.facility_csv_load(spark, root, as_of=AS_OF, out_dir=scratch_dir)
    assert_same(out, duck(root), L.FACILITY_CSV_LOAD_SQL.replace("{as_of}", AS_OF_SQL))
    corp = spark.read.parquet(scratch_dir + "/corporations.parquet")
    loaded = out.where(F.col("corporation_id").isNotNull() & (F.col("updated_at") == F.lit(AS_OF)))
    missing = loaded.join(corp, "corporation_id", "left_anti")
    assert missing.count() == 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_registry_release_load_covers_every_site(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    out = L.registry_release_load(spark, root, as_of=AS_OF, out_dir=scratch_dir)
    con = duck(root)
    expected = con.sql(
        "SELECT count(DISTINCT regexp_replace(coalesce(facility_id, ''), "
        "'^[\\s\\x{3000}]+|[\\s\\x{3000}]+$', '', 'g')) FROM registry_rows").fetchall()[0][0]
    blank = con.sql(
        "SELECT count(*) FROM registry_rows WHERE regexp_replace(coalesce(facility_id, ''), "
        "'^[\\s\\x{3000}]+|[\\s\\x{3000}]+$', '', 'g') = ''").fetchall()[0][0]
    new_sites = (Tables(spark, root).registry_rows.select(F.trim("facility_id").alias("f")).distinct())
    assert out.select("facility_id").distinct().count() == out.count()
    assert out.where(F.col("updated_at") == F.lit(AS_OF)).count() == expected - (1 if blank else 0)
    assert new_sites.count() >= 1


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_rejects_and_profile(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(L.load_rejects(spark, root), con, L.LOAD_REJECTS_SQL)
    assert_same(L.ingest_profile(spark, root), con, L.INGEST_PROFILE_SQL)


def test_accepted_plus_rejected_is_input(spark, odd_dir):
    from careledger.operators import loads as ops
    t = Tables(spark, odd_dir)
    for name in ("registry_rows", "facility_csv_rows", "corporation_rows", "financial_rows"):
        acc, rej = ops.split_rejects(t[name], name, t.corporations)
        assert acc.count() + rej.count() == t[name].count(), name


def test_latest_release(spark, sf_small):
    assert L.latest_release(spark, sf_small).first().release == "202603"
    con = duck(sf_small)
    assert con.sql(L.LATEST_RELEASE_SQL).fetchall()[0][0] == "202603"


def test_release_changes_against_sql(spark, sf_mid):
    got = {(r.release, r.facility_id): r.change for r in releases.release_changes(spark, sf_mid).collect()}
    con = duck(sf_mid)
    strip = "regexp_replace(coalesce({c}, ''), '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')"
    fid = strip.format(c="facility_id")
    snap = con.sql(f"""
      WITH r AS (SELECT *, substr(source_file, 9, 6) AS rel, {fid} AS fid,
                        row_number() OVER (PARTITION BY substr(source_file, 9, 6), {fid}
                                           ORDER BY source_file DESC, row_no DESC) AS rn
                 FROM registry_rows WHERE {fid} <> '')
      SELECT rel, fid, nullif({strip.format(c='corporation_id')}, '') AS cid,
             {strip.format(c='facility_name')} AS name, {strip.format(c='service_type')} AS st,
             {strip.format(c='capacity')} AS cap_text, substr({strip.format(c='area_code')}, 1, 2) AS pc,
             {strip.format(c='city')} AS city, {strip.format(c='address')} AS addr
      FROM r WHERE rn = 1""").fetchall()
    from careledger.functions.cleansing import PREFECTURES
    def cap(t):
        t = t.translate(str.maketrans("０１２３４５６７８９", "0123456789"))
        return int(t) if t.isascii() and t.isdigit() else None
    def pref(c):
        return PREFECTURES[int(c) - 1] if len(c) == 2 and c.isdigit() and 1 <= int(c) <= 47 else ""
    by_rel = {}
    for rel, f, cid, name, st, ct, pc, city, addr in snap:
        by_rel.setdefault(rel, {})[f] = (cid, name, st, cap(ct), pref(pc), city, addr)
    rels = sorted(by_rel)
    want = {}
    for older, newer in zip(rels, rels[1:]):
        o, n = by_rel[older], by_rel[newer]
        for f in n.keys() - o.keys():
            want[(newer, f)] = "added"
        for f in o.keys() - n.keys():
            want[(newer, f)] = "removed"
        for f in n.keys() & o.keys():
            if n[f] != o[f]:
                want[(newer, f)] = "changed"
    assert got == want


def test_constraint_violations(spark, odd_dir):
    rows = L.constraint_violations(spark, odd_dir).collect()
    rules = {(r.table_name, r.rule, r.column_name) for r in rows}
    con = duck(odd_dir)
    long_postal = con.sql("SELECT count(*) FROM corporations WHERE length(postal_code) > 7").fetchall()[0][0]
    got_postal = sum(1 for r in rows if r.table_name == "corporations" and r.column_name == "postal_code")
    assert got_postal == long_postal
    orphans = con.sql("SELECT count(*) FROM facilities f WHERE corporation_id IS NOT NULL AND NOT EXISTS "
                      "(SELECT 1 FROM corporations c WHERE c.corporation_id = f.corporation_id)").fetchall()[0][0]
    assert sum(1 for r in rows if r.table_name == "facilities" and r.rule == "foreign_key") == orphans
    assert all(r.rule in {"primary_key", "not_null", "foreign_key", "max_length"} for r in rows)
    assert rules


def test_cascade_delete_and_patch(spark, sf_small, scratch_dir):
    some = [r.corporation_id for r in Tables(spark, sf_small).facilities
            .where(F.col("corporation_id").isNotNull()).select("corporation_id").distinct().limit(2).collect()]
    res = {r.table_name: r for r in L.cascade_delete(spark, sf_small, ids=some + ["nope"],
                                                      out_dir=scratch_dir + "/d").collect()}
    assert res["corporations"].rows_removed <= 2
    assert res["facilities"].rows_removed > 0
    for r in res.values():
        assert r.rows_before - r.rows_removed == r.rows_after
    patches = spark.createDataFrame(
        [(some[0], ["city"], "新市", None), ("unknown", ["city"], "x", None),
         (some[1], ["address", "city"], None, None)],
        "corporation_id string, set_fields array<string>, city string, address string")
    out = L.patch_rows(spark, sf_small, patches=patches, out_dir=scratch_dir + "/p")
    before = {r.corporation_id: r for r in Tables(spark, sf_small).corporations.collect()}
    after = {r.corporation_id: r for r in out.collect()}
    assert after.keys() == before.keys()
    assert after[some[0]].city == "新市" and after[some[0]].address == before[some[0]].address
    assert after[some[1]].city is None and after[some[1]].address is None


def test_snapshot_export(spark, sf_small, scratch_dir):
    res = L.snapshot_export(spark, sf_small, as_of=AS_OF, out_dir=scratch_dir)
    rows = {r.table_name: r for r in res.collect()}
    t = Tables(spark, sf_small)
    for name, r in rows.items():
        assert r.rows == t[name].count()
        assert r.path.endswith(f"20260401_093000/{name}")
    with pytest.raises(Exception):
        L.snapshot_export(spark, sf_small, as_of=AS_OF, out_dir=scratch_dir)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_default_cleanups_match_sql(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(L.cascade_delete(spark, root, L.dormant_corporations(spark, root), out_dir=scratch_dir + "/d"), con, L.CASCADE_DELETE_SQL)
    assert_same(L.patch_rows(spark, root, out_dir=scratch_dir + "/p"), con, L.PATCH_ROWS_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_checks_match_sql(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(L.constraint_violations(spark, root), con, L.CONSTRAINT_VIOLATIONS_SQL)
    assert_same(L.insert_corporations(spark, root, out_dir=scratch_dir + "/i"), con, L.INSERT_CORPORATIONS_SQL)


def test_insert_facilities(spark, sf_small, scratch_dir):
    import datetime as dt
    stored_id = Tables(spark, sf_small).facilities.first().facility_id
    # made-up rows: one new site (twice), one already stored
    rows = spark.createDataFrame(
        [("9999999901", "新しい事業所", None, 1), ("9999999901", "重複", None, 2), (stored_id, "既存", None, 3)],
        "facility_id string, name string, corporation_id string, _order int")
    out = L.insert_facilities(spark, sf_small, rows, as_of=dt.datetime(2026, 4, 1), out_dir=scratch_dir)
    assert {r.facility_id: r.outcome for r in out.collect()} == {"9999999901": "inserted", stored_id: "refused"}
    fac = spark.read.parquet(scratch_dir + "/facilities.parquet")
    new = fac.where(F.col("facility_id") == "9999999901").collect()
    assert [(r.name, r.match_status) for r in new] == [("新しい事業所", "unmatched")]
    assert fac.count() == Tables(spark, sf_small).facilities.count() + 1

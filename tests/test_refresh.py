"""Loads in a row, loads from files, the run log and bulk inserts."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from careledger.plans import loads, refresh
from careledger.plans.views import corporation_year_summary_true_totals
from careledger.sources.archives import read_zipped_csv
from careledger.sources.tables import Tables

AS_OF = dt.datetime(2026, 4, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_accounts_refresh_counts_once_and_repeats(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    got = refresh.annual_accounts_refresh(spark, root, AS_OF, f"{scratch_dir}/1")
    updated = [f"{scratch_dir}/1/accounts", f"{scratch_dir}/1/master", root]
    assert _rows(got) == _rows(corporation_year_summary_true_totals(spark, updated).select(*got.columns))
    assert _rows(refresh.annual_accounts_refresh(spark, updated, AS_OF, f"{scratch_dir}/2")) == _rows(got)
    ids = [r.id for r in Tables(spark, updated).collection_logs.orderBy(F.desc("id")).limit(4).collect()]
    assert len(set(ids)) == 4


def test_folder_of_mixed_headers(spark, sf_small, scratch_dir):
    folder = f"{scratch_dir}/files"
    os.makedirs(folder)
    # made-up files: registry headers beside an English one, then an older layout with a record too long
    with open(f"{folder}/a.csv", "w", encoding="utf-8-sig") as f:
        f.write("事業所番号,事業所の名称,facility_name,法人番号,法人の名称,都道府県コード又は市区町村コード,定員\n"
                "x1,和名,english,new-1,新法人,13101,２０\nx1,second,,,,,\nx2,,english,,,,\n")
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as f:
        f.write("prefecture,facility_id,name\n大阪府,x3,older\n大阪府,x4,older,stray\n大阪府,,older\n")
    out = f"{scratch_dir}/out"
    got = {r.facility_id: r for r in loads.facility_folder_load(spark, sf_small, folder, AS_OF, out)
           .where(F.col("facility_id").startswith("x")).collect()}
    assert set(got) == {"x1", "x2", "x3"}
    assert (got["x1"].name, got["x1"].prefecture, got["x1"].capacity) == ("和名", "東京都", 20)
    assert (got["x2"].name, got["x2"].match_status, got["x2"].service_type) == ("english", "unmatched", "介護")
    assert (got["x3"].name, got["x3"].prefecture) == ("older", "大阪府")
    assert {r.reason for r in spark.read.parquet(f"{out}/rejects.parquet").collect()} == {
        "too_many_cells", "blank_facility_id"}
    stub = Tables(spark, out).corporations.where("corporation_id = 'new-1'").first()
    assert (stub.name, stub.prefecture) == ("新法人", "東京都")


def test_folder_without_files_is_skipped(spark, sf_small, scratch_dir):
    os.makedirs(f"{scratch_dir}/files")
    out = f"{scratch_dir}/out"
    got = loads.facility_folder_load(spark, sf_small, f"{scratch_dir}/files", AS_OF, out)
    assert got.count() == Tables(spark, sf_small).facilities.count()
    assert Tables(spark, out).collection_logs.orderBy(F.desc("id")).first().status == "skipped"


def test_failed_load_is_logged(spark, sf_small, scratch_dir):
    broken = Tables(spark, sf_small).registry_rows.withColumn("facility_id", F.raise_error(F.lit("unreadable cell")))
    with pytest.raises(Exception, match="unreadable cell"):
        loads.registry_release_load(spark, sf_small, AS_OF, scratch_dir, broken)
    log = Tables(spark, scratch_dir).collection_logs.orderBy(F.desc("id")).limit(2).collect()
    assert [r.status for r in log] == ["failed", "running"]
    assert "unreadable cell" in log[0].error_message


def test_newest_release_is_loaded_and_linked(spark, sf_small, scratch_dir):
    header = "事業所番号,事業所の名称,法人の名称,法人番号,都道府県コード又は市区町村コード\n"
    os.makedirs(f"{scratch_dir}/zips")
    # made-up releases: the older one must stay closed
    for name, text in (("release_202401_13", "y0,旧,,,13\n"),
                       ("release_202404_13", "y1,すみれ野原会,すみれ野原会,new-2,13\ny2,すみれ野原会,,,13\n")):
        with zipfile.ZipFile(f"{scratch_dir}/zips/{name}.zip", "w") as z:
            z.writestr("sites.csv", "﻿" + header + text)
            z.writestr("readme.txt", "x")
    got = {r.facility_id: r for r in refresh.release_refresh(spark, sf_small, f"file:{scratch_dir}/zips", as_of=AS_OF,
                                                             out_dir=f"{scratch_dir}/out")
           .where(F.col("facility_id").startswith("y")).collect()}
    assert set(got) == {"y1", "y2"}
    assert (got["y2"].corporation_id, got["y2"].match_status) == ("new-2", "matched")


def test_insert_facilities_in_request_order(spark, sf_small, scratch_dir):
    stored = Tables(spark, sf_small).facilities
    old = stored.first().facility_id
    base = Tables(spark, sf_small).facility_inserts.limit(1)
    # made-up requests
    requests = [(1, "z1", None, None), (2, "z1", "first", None), (3, "z1", "second", None), (4, old, "again", None),
                (5, "z2", "name", "nobody"), (6, "z3", "n" * 201, None), (7, "z4", "", None)]
    made = spark.createDataFrame(requests, "insert_no long, facility_id string, name string, corporation_id string")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in base.schema if f.name not in made.columns]
    made.select("*", *rest).write.parquet(f"{scratch_dir}/in/facility_inserts.parquet")
    got = loads.insert_requested_facilities(spark, [f"{scratch_dir}/in", sf_small], AS_OF, f"{scratch_dir}/out")
    assert got.count() == stored.count() + 2
    assert {(r.facility_id, r.name, r.match_status) for r in got.where("facility_id like 'z%'").collect()} == {
        ("z1", "first", "matched"), ("z4", "", "matched")}
    refused = {r.insert_no: r.reason for r in spark.read.parquet(f"{scratch_dir}/out/refused.parquet").collect()}
    assert refused == {1: "missing_name", 3: "inserted_before", 4: "stored_id", 5: "unknown_corporation",
                       6: "text_too_long"}


def test_patches_of_one_key_are_refused(spark, sf_small, scratch_dir):
    key = Tables(spark, sf_small).corporations.first().corporation_id
    patches = spark.createDataFrame([(key, ["name"], "a"), (key, ["name"], "b")],
                                    "corporation_id string, set_fields array<string>, name string")
    with pytest.raises(ValueError, match="more than once"):
        loads.patch_rows(spark, sf_small, patches=patches, out_dir=scratch_dir)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_accounts_from_files_equal_those_from_tables(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    for table in ("corporation_rows", "financial_rows"):
        for file, rows in Tables(spark, root)[table].toPandas().groupby("source_file"):
            path = f"{scratch_dir}/{table}/{file}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            # another order of columns, and one that no load knows
            rows = rows.sort_values("row_no").drop(columns=["source_file", "row_no"]).assign(remark="x")
            rows[rows.columns[::-1]].to_csv(path, index=False)
    got = refresh.accounts_folder_load(spark, root, f"{scratch_dir}/corporation_rows", f"{scratch_dir}/financial_rows", AS_OF,
                                       f"{scratch_dir}/files")
    loads.corporation_master_load(spark, root, AS_OF, f"{scratch_dir}/master")
    want = loads.financials_load(spark, [f"{scratch_dir}/master", root], AS_OF, f"{scratch_dir}/accounts")
    stored = Tables(spark, root).corporation_financials.agg(F.max("id")).first()[0]
    # new rows get ids of their own
    plain = lambda df: _rows(df.withColumn("id", F.when(F.col("id") <= stored, F.col("id"))))
    assert plain(got) == plain(want)


def test_accounts_folders_without_files_are_skipped(spark, sf_small, scratch_dir):
    os.makedirs(f"{scratch_dir}/empty")
    got = refresh.accounts_folder_load(spark, sf_small, f"{scratch_dir}/none", f"{scratch_dir}/empty", AS_OF, f"{scratch_dir}/out")
    assert got.count() == Tables(spark, sf_small).corporation_financials.count()
    log = Tables(spark, f"{scratch_dir}/out/accounts").collection_logs.orderBy(F.desc("id")).limit(2).collect()
    assert [(r.script_name, r.status) for r in log] == [("financials_load", "skipped"), ("corporation_master_load", "skipped")]


def test_members_of_an_archive_go_to_several_tasks(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/zips")
    kinds = (zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_BZIP2, zipfile.ZIP_DEFLATED)
    with zipfile.ZipFile(f"{scratch_dir}/zips/a.zip", "w") as z:
        for k, kind in enumerate(kinds):
            z.writestr(f"m{k}.csv", "a,b\n" + f"{k},é\n" * 20_000, kind)
    rows = read_zipped_csv(spark, f"{scratch_dir}/zips")
    found = rows.groupBy("member", F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.max("row_no").alias("last"), F.max(F.col("record")["a"]).alias("a")).collect()
    assert sorted((r.member, r.n, r.last, r.a) for r in found) == [(f"m{k}.csv", 20_000, 20_000, str(k)) for k in range(4)]
    assert len({r.task for r in found}) > 1

"""Release history and service trends on made-up registry rows."""

from __future__ import annotations

import pytest

from careledger.plans import releases
from careledger.sources.tables import SCHEMAS


@pytest.fixture()
def registry(spark, scratch_dir):
    def row(release, line, site, service="通所", capacity="10"):
        return (f"release_{release}_11/a.csv", line, "11", "法人", "1", service, "名", site, "市", "町", None, None, capacity)

    rows = [
        row("202401", 1, "a"), row("202401", 2, "b"), row("202401", 3, "b", "訪問", "5"),
        row("202404", 1, " "),  # every row of this release is rejected
        row("202407", 1, "a"), row("202407", 2, "b", "訪問", "5"), row("202407", 3, "b", "訪問", "7"),
        row("202410", 1, "a"), row("202410", 2, "b", "訪問", "7"),
        ("other.csv", 1, "11", "法人", "1", "通所", "名", "c", "市", "町", None, None, "1"),
    ]
    spark.createDataFrame(rows, SCHEMAS["registry_rows"]).write.parquet(f"{scratch_dir}/registry_rows.parquet")
    return scratch_dir


def test_history_starts_a_version_after_a_gap(spark, registry):
    got = {(r.facility_id, r.first_release, r.last_release, r.ended_release, r.capacity)
           for r in releases.facility_history(spark, registry).collect()}
    assert got == {("a", "202401", "202401", "202404", 10), ("a", "202407", "202410", None, 10),
                   ("b", "202401", "202401", "202404", 5), ("b", "202407", "202410", None, 7)}


def test_changes_see_a_release_without_accepted_rows(spark, registry):
    got = {tuple(r) for r in releases.release_changes(spark, registry).collect()}
    assert got == {("202404", "a", "removed"), ("202404", "b", "removed"),
                   ("202407", "a", "added"), ("202407", "b", "added")}


def test_trend_has_no_gaps(spark, registry):
    got = {tuple(r) for r in releases.service_release_trend(spark, registry).collect()}
    assert got == {
        ("202401", "通所", 2, 20, None), ("202404", "通所", 0, 0, -2), ("202407", "通所", 1, 10, 1), ("202410", "通所", 1, 10, 0),
        ("202401", "訪問", 1, 5, None), ("202404", "訪問", 0, 0, -1), ("202407", "訪問", 1, 7, 1), ("202410", "訪問", 1, 7, 0)}

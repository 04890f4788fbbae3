"""Registry releases compared with each other: changes, site history and service trends.

The release of a raw row is the six digits after ``release_`` at the start of
its file name; other rows are left out.  Releases are numbered in that order,
one whose rows are all rejected included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.operators import loads as ops
from careledger.sources.tables import Tables, spread

#: What a release says about a site.
DETAILS = ["corporation_id", "name", "service_type", "capacity", "prefecture", "city", "address"]


def _releases(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with their release's number ``idx``, releases with their numbers)."""
    rows = (spread(Tables(spark, root).registry_rows)
            .withColumn("release", F.regexp_extract("source_file", r"^release_([0-9]{6})", 1))
            .where(F.col("release") != ""))
    # one row per release, so a single task numbers them and every task can hold them
    numbered = (rows.select("release").distinct()
                .withColumn("idx", F.row_number().over(Window.orderBy("release"))))
    accepted, _ = ops.split_rejects(rows, "registry_rows")
    cleaned = ops.clean_registry_rows(accepted, dt.datetime(1970, 1, 1), keep=("release",))
    return cleaned.join(F.broadcast(numbered), "release"), numbered


def _sites(rows: DataFrame) -> DataFrame:
    """The last row per release and site."""
    return ops._last(rows.select("idx", "facility_id", "source_file", "row_no", *DETAILS),
                     ["idx", "facility_id"], [F.col("source_file"), F.col("row_no")])


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sites added, removed or changed between each registry release and the one before."""
    rows, numbered = _releases(spark, root)
    sites = _sites(rows).select("idx", "facility_id", F.struct(*DETAILS).alias("now"))
    before = sites.select((F.col("idx") + 1).alias("idx"), "facility_id", F.col("now").alias("before"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(~F.col("now").eqNullSafe(F.col("before")), "changed"))
    return (sites.join(before, ["idx", "facility_id"], "full_outer")
            .join(F.broadcast(numbered), "idx").where(F.col("idx") > 1)
            .select("release", "facility_id", change.alias("change")).where(F.col("change").isNotNull()))


def facility_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every site: unbroken runs of releases that list it with the same details.

    ``ended_release`` is the release right after the run, NULL while the newest
    release still lists the site so.  A site that returns starts a new version.
    """
    rows, numbered = _releases(spark, root)
    by_release = Window.partitionBy("facility_id").orderBy("idx")  # at most one row per release
    details = F.struct(*DETAILS)
    goes_on = (F.lag("idx").over(by_release) == F.col("idx") - 1) & F.lag(details).over(by_release).eqNullSafe(details)
    runs = (_sites(rows).withColumn("_new", F.when(goes_on, 0).otherwise(1))
            .withColumn("_version", F.sum("_new").over(by_release))
            .groupBy("facility_id", "_version")
            .agg(F.min("idx").alias("_from"), F.max("idx").alias("_to"), F.first(details).alias("_details")))

    def named(place, column: str) -> DataFrame:
        return F.broadcast(numbered.select(place.alias(f"_{column}"), F.col("release").alias(column)))

    idx = F.col("idx")
    return (runs.join(named(idx, "first_release"), F.col("_from") == F.col("_first_release"))
            .join(named(idx, "last_release"), F.col("_to") == F.col("_last_release"))
            .join(named(idx - 1, "ended_release"), F.col("_to") == F.col("_ended_release"), "left")
            .select("facility_id", "first_release", "last_release", "ended_release", "_details.*"))


def service_release_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sites and capacity per release and service type, and the change from the release before.

    A site listed under several services counts in each.  Every service has a
    row in every release, so that lines have no gaps.
    """
    rows, numbered = _releases(spark, root)
    listed = ops._last(rows.select("idx", "service_type", "facility_id", "source_file", "row_no", "capacity"),
                       ["idx", "service_type", "facility_id"], [F.col("source_file"), F.col("row_no")])
    counts = listed.groupBy("idx", "service_type").agg(
        F.count(F.lit(1)).alias("facility_count"), F.sum("capacity").alias("total_capacity"))
    # the result has exactly one row per release and service type
    grid = counts.select("service_type").distinct().crossJoin(F.broadcast(numbered))
    change = F.col("facility_count") - F.lag("facility_count").over(Window.partitionBy("service_type").orderBy("idx"))
    return (grid.join(counts, ["idx", "service_type"], "left").fillna(0, ["facility_count", "total_capacity"])
            .select("release", "service_type", "facility_count", "total_capacity", change.alias("facility_change")))

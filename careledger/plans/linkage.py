"""Record linkage jobs: candidate pairs, best matches, links written back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import linkage as ops
from careledger.session import run_dir
from careledger.sources.tables import Tables, as_utc, write_table


def match_candidates(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Unmatched facilities paired with same-prefecture corporations scoring >= threshold."""
    t = Tables(spark, root)
    return ops.match_candidates(t.facilities, t.corporations, threshold)


def best_match(spark: SparkSession, root: str) -> DataFrame:
    """Per unmatched facility, the best-scoring corporation with a score above zero."""
    t = Tables(spark, root)
    return ops.best_match(t.facilities, t.corporations)


def unmatched_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count of unmatched facilities and five examples with the smallest ids."""
    return ops.unmatched_summary(Tables(spark, root).facilities)


UNMATCHED_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM facilities WHERE match_status = 'unmatched')::BIGINT AS unmatched_count,
       coalesce((SELECT list({'facility_id': facility_id, 'name': name, 'prefecture': prefecture,
                              'city': city} ORDER BY facility_id)
                 FROM (SELECT * FROM facilities WHERE match_status = 'unmatched'
                       ORDER BY facility_id LIMIT 5)), []) AS examples
"""


def facility_linkage(spark: SparkSession, root: str, threshold: float = 0.8, as_of=None,
                     out_dir: str | None = None) -> DataFrame:
    """Link unmatched facilities to their best same-prefecture corporation.

    Each candidate facility takes the corporation with the highest score at
    least ``threshold`` (ties: smallest id).  Writes the facilities table
    with the links (``matched``, ``updated_at = as_of``; other rows as
    stored) and the report of what stays unmatched, then returns the links.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    out = (out_dir or run_dir(spark, "facility_linkage")).rstrip("/")
    t = Tables(spark, root)
    links_path = f"{out}/links.parquet"
    write_table(ops.best_links(t.facilities, t.corporations, threshold), links_path)
    links = spark.read.parquet(links_path)
    fac_path = f"{out}/facilities.parquet"
    write_table(ops.link_facilities(t.facilities, links, as_of), fac_path, sort_within=["facility_id"])
    write_table(ops.unmatched_summary(as_utc(spark.read.parquet(fac_path))),
                f"{out}/unmatched_summary.parquet")
    return links

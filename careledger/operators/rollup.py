"""Per-corporation rollups shared by most reports.

Several published reports join financial rows to facilities and then sum,
so a revenue counts once per facility and a capacity once per financial
row.  Joining first would fan each corporation out into
``financial rows x facilities`` rows; with one chain owning a tenth of all
sites that product dominates the job.  Instead both sides are reduced to
one row per corporation (and year) first, and the fan-out is applied as a
weight: a facility-side sum is multiplied by the number of financial rows,
a financial-side sum by ``greatest(facility_count, 1)``.  The result equals
the join-then-group reading exactly, with shuffles of pre-aggregated rows
only; the partial aggregation before each exchange absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facility_rollup(facilities: DataFrame) -> DataFrame:
    """One row per non-NULL ``corporation_id`` of ``facilities``.

    ``facility_count`` counts its facilities, ``total_capacity`` sums known
    capacities (0 when none), ``capacity_count`` counts known capacities and
    ``capacity_sum`` is the raw sum (NULL when no capacity is known).
    """
    return (facilities
            .where(F.col("corporation_id").isNotNull())
            .groupBy("corporation_id")
            .agg(F.count(F.lit(1)).alias("facility_count"),
                 F.count("capacity").alias("capacity_count"),
                 F.sum(F.col("capacity").cast("long")).alias("capacity_sum"))
            .select("corporation_id", "facility_count",
                    F.coalesce("capacity_sum", F.lit(0)).cast("long").alias("total_capacity"),
                    "capacity_count", "capacity_sum"))


def corporation_year_pairs(financials: DataFrame, corporations: DataFrame,
                           facilities: DataFrame, keys: tuple[str, ...],
                           corp_cols: tuple[str, ...] = (),
                           stored_only: bool = True) -> DataFrame:
    """Financial rows grouped by ``keys`` with their corporation's facility weights.

    ``keys`` must include ``corporation_id``.  Each output row carries:

    - ``fin_rows``: financial rows in the group
    - ``revenue_sum`` / ``revenue_rows``: sum and count of known revenues
    - ``n_fac``, ``cap_sum``, ``cap_cnt``: the corporation's facilities, their
      summed known capacity and number of known capacities (0 when none)

    With ``stored_only`` the rows must belong to a stored corporation (inner
    join); otherwise every row is kept and facilities count only for stored
    corporations.  ``corp_cols`` are copied from the corporation.
    """
    fin = (financials.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("fin_rows"),
                F.sum("revenue").alias("revenue_sum"),
                F.count("revenue").alias("revenue_rows")))
    corp = corporations.select("corporation_id", *corp_cols)
    roll = facility_rollup(facilities.select("corporation_id", "capacity")).select(
        "corporation_id", F.col("facility_count").alias("n_fac"),
        F.col("total_capacity").alias("cap_sum"),
        F.col("capacity_count").alias("cap_cnt"))
    if stored_only:
        joined = fin.join(corp, "corporation_id", "inner")
    else:
        joined = fin.join(corp, "corporation_id", "left") if corp_cols else fin
        roll = roll.join(corporations.select("corporation_id"), "corporation_id", "left_semi")
    joined = joined.join(roll, "corporation_id", "left")
    return joined.withColumns({
        "n_fac": F.coalesce("n_fac", F.lit(0)).cast("long"),
        "cap_sum": F.coalesce("cap_sum", F.lit(0)).cast("long"),
        "cap_cnt": F.coalesce("cap_cnt", F.lit(0)).cast("long"),
    })


def pair_weight(n_fac: str = "n_fac") -> F.Column:
    """How many pairs one financial row forms: one per facility, at least one."""
    return F.greatest(F.col(n_fac), F.lit(1))

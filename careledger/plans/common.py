"""Shared argument checks and defaults for the named jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fiscal year the reports use when the caller names none.
DEFAULT_FISCAL_YEAR = 2024
#: Prefecture the single-prefecture reports use when the caller names none.
DEFAULT_PREFECTURE = "東京都"


def check_limit(limit: int, low: int, high: int, name: str = "limit") -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or not low <= limit <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {limit!r}")
    return limit


def check_skip(skip: int) -> int:
    if not isinstance(skip, int) or isinstance(skip, bool) or skip < 0:
        raise ValueError(f"skip must be a non-negative integer, got {skip!r}")
    return skip


def optional_filter(df: DataFrame, column: str, value, skip_blank: bool = True) -> DataFrame:
    """Exact-match filter that is skipped for None (and for '' when asked)."""
    if value is None or (skip_blank and value == ""):
        return df
    return df.where(F.col(column) == F.lit(value))


def key_filter(df: DataFrame, column: str, keys) -> DataFrame:
    """Keep rows whose ``column`` is among ``keys``.

    ``keys`` may be None (every row), an iterable of values (a literal IN
    list, for the short lists an interactive caller passes) or a DataFrame
    whose first column holds the keys (a semi join, for key sets of any
    size; Spark broadcasts it when it is small).
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(keys.columns[0]).alias(column)).where(F.col(column).isNotNull())
        return df.join(k, column, "left_semi")
    if isinstance(keys, (str, bytes)):
        keys = [keys]
    values = list(keys) if isinstance(keys, Iterable) else [keys]
    if not values:
        return df.limit(0)
    return df.where(F.col(column).isin(values))


def desc_nulls_first(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_first()

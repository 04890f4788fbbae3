"""Exact rounding of ratios, done in integer arithmetic.

Reports round means, shares and growth rates either half away from zero
(SQL ``ROUND`` on numerics) or half to even (Python ``round``).  Rounding a
double or a fixed-scale decimal quotient can land on the wrong side of a
tie, so the quotient ``num / den`` is rounded exactly from its integer
numerator and denominator (both whole numbers, ``den`` never 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _idiv(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative whole decimals, exactly.

    Decimal division keeps six fractional digits, rounded, so its floor can
    be one too large just below a whole number; the product check fixes it.
    """
    q = F.floor(a / b).cast(_DEC)
    return F.when(q * b > a, q - 1).otherwise(q)


def _parts(num: Column, den: Column, places: int):
    scale = 10 ** places
    n = F.abs(num.cast(_DEC)) * F.lit(scale)
    d = F.abs(den.cast(_DEC))
    sign = F.signum(num.cast("double")) * F.signum(den.cast("double"))
    return n, d, sign, scale


def round_half_away(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL if den is 0."""
    n, d, sign, scale = _parts(num, den, places)
    q = _idiv(n * 2 + d, d * 2)
    out = sign * q.cast("double") / F.lit(float(scale))
    return F.when(den.isNull() | num.isNull() | (den == 0), None).otherwise(out)


def round_half_even(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half to even to ``places``; NULL if den is 0."""
    n, d, sign, scale = _parts(num, den, places)
    q = _idiv(n, d)
    rem2 = (n - q * d) * 2
    up = (rem2 > d) | ((rem2 == d) & (F.pmod(q, F.lit(2)) == 1))
    q2 = F.when(up, q + 1).otherwise(q)
    out = sign * q2.cast("double") / F.lit(float(scale))
    return F.when(den.isNull() | num.isNull() | (den == 0), None).otherwise(out)


def round_half_away_to_long(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number (long)."""
    n, d, sign, _ = _parts(num, den, 0)
    q = _idiv(n * 2 + d, d * 2)
    out = (F.lit(1).cast(_DEC) * sign.cast(_DEC) * q).cast("long")
    return F.when(den.isNull() | num.isNull() | (den == 0), None).otherwise(out)


# SQL text of the same roundings, for the reference queries kept beside the
# jobs (integer arithmetic, so any engine with exact integers agrees).

def sql_half_away(num: str, den: str, places: int = 2) -> str:
    s = 10 ** places
    n = f"(abs(({num})::HUGEINT) * {s})"
    d = f"abs(({den})::HUGEINT)"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign(({num})::DOUBLE) * sign(({den})::DOUBLE) * "
            f"((2 * {n} + {d}) // (2 * {d}))::DOUBLE / {s} END)")


def sql_half_even(num: str, den: str, places: int = 2) -> str:
    s = 10 ** places
    n = f"(abs(({num})::HUGEINT) * {s})"
    d = f"abs(({den})::HUGEINT)"
    q = f"({n} // {d})"
    r2 = f"(2 * ({n} - {q} * {d}))"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign(({num})::DOUBLE) * sign(({den})::DOUBLE) * "
            f"(CASE WHEN {r2} > {d} OR ({r2} = {d} AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)::DOUBLE"
            f" / {s} END)")


def sql_half_away_long(num: str, den: str) -> str:
    n = f"abs(({num})::HUGEINT)"
    d = f"abs(({den})::HUGEINT)"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE (sign(({num})::DOUBLE) * sign(({den})::DOUBLE))::BIGINT * "
            f"((2 * {n} + {d}) // (2 * {d}))::BIGINT END)")

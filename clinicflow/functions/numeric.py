"""Rounding and ratio helpers with explicit tie rules.

Spark's ``round`` on a double rounds the exact binary value half up, which
differs from SQL engines that scale first (``round(1.005, 2)``). Reports here
state their tie rule, so both rules are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import _col


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties away from zero, after scaling."""
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, after scaling."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def rate_pct(matching: Column, total: Column, digits: int = 1) -> Column:
    """``100 * matching / total`` as a double, multiplied first, ties away from zero.

    NULL when ``total`` is 0 or NULL.
    """
    value = F.try_divide(F.lit(100.0) * matching.cast("double"), total.cast("double"))
    return round_half_away(value, digits)


def share_pct_half_even(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part / whole * 100`` as a double, divided first, ties to even; NULL when ``whole`` is 0."""
    value = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return round_half_even(value, digits)


def count_where(pred: Column) -> Column:
    """Rows where ``pred`` is true; 0 when none (a NULL predicate does not count)."""
    return F.count(F.when(pred, F.lit(1)))


def sum_where(value: Column | str, pred: Column) -> Column:
    """Sum of ``value`` over rows where ``pred`` is true; NULL when none."""
    return F.sum(F.when(pred, _col(value)))


def exact_decimal(value: Column, scale: int) -> Column:
    """``value`` as a decimal if that is the same number and leaves room for sums, else NULL."""
    dec = value.try_cast(f"decimal(38,{scale})")
    return F.when((F.abs(value) < 1e12) & (dec.cast("double") == value), dec)


def exact_mean_parts(value: Column | str, scale: int = 6) -> dict[str, Column]:
    """Aggregates for ``exact_mean_rounded``: an exact decimal sum and counts.

    Values with at most ``scale`` decimals are summed exactly as decimals, so
    the mean does not depend on the order in which partitions are added up.
    """
    v = _col(value)
    dec = exact_decimal(v, scale)
    return {
        "_exact_sum": F.sum(dec),
        "_exact_n": F.count(dec),
        "_n": F.count(v),
        "_float_mean": F.avg(v),
    }


def exact_mean_rounded(digits: int, scale: int = 6) -> Column:
    """Mean from ``exact_mean_parts`` rounded to ``digits``, ties away from zero, as a double.

    The rounding is integer division on the exact sum, so ties are decided
    exactly. Groups holding values that ``exact_decimal`` can't carry (NaN,
    infinities, very large or very fine numbers) fall back to the double mean, so NaN still propagates.
    """
    units = (F.col("_exact_sum") * F.lit(10**scale)).cast("decimal(38,0)")
    n = F.col("_exact_n").cast("decimal(38,0)")
    num = (F.abs(units) * F.lit(2 * 10**digits) + n * F.lit(10**scale)).cast("decimal(38,0)")
    den = (n * F.lit(2 * 10**scale)).cast("decimal(38,0)")
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    rounded = F.signum(units) * quotient.cast("double") / F.lit(float(10**digits))
    exact_ok = (F.col("_exact_n") == F.col("_n")) & (F.col("_n") > 0)
    return F.when(exact_ok, rounded).otherwise(round_half_away("_float_mean", digits))

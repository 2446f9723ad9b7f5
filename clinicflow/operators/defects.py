"""Deterministic defect injection for exercising the cleaning rules at scale.

Clinic exports carry mixed case, padding, synonyms, mixed date layouts,
invalid markers, repeated rows and references to unknown patients. These
transforms put the same kinds of dirt into any Spark table. Every choice is
a function of an integer row key ``k`` (never of ``rand``), so a retried or
repartitioned task makes exactly the same choices and results can be
reproduced by any engine with integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import _col

TextVariant = Callable[[Column], Column]



# Common ways a typed value is varied.
def as_is(c: Column) -> Column:
    return c


def lower(c: Column) -> Column:
    return F.lower(c)


def upper(c: Column) -> Column:
    return F.upper(c)


def padded(c: Column) -> Column:
    """One space before and after the value."""
    return F.concat(F.lit(" "), c, F.lit(" "))


def pick(options: Sequence[Column], index: Column | str) -> Column:
    """Element ``index mod len(options)`` of ``options`` (zero-based)."""
    n = len(options)
    return F.get(F.array(*options), F.pmod(_col(index), F.lit(n)).cast("int"))


def padded_id(prefix: str, key: Column | str, width: int = 9) -> Column:
    """``prefix`` followed by the key zero-padded to ``width`` digits; longer keys stay whole."""
    digits = _col(key).cast("string")
    return F.concat(F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0")))


def inject_text_variants(
    df: DataFrame, column: str, key: Column | str, variants: Sequence[TextVariant]
) -> DataFrame:
    """Replace ``column`` with variant ``k mod len(variants)`` of its value."""
    value = F.col(column)
    return df.withColumn(column, pick([v(value) for v in variants], key))


def inject_date_formats(
    df: DataFrame, column: str, key: Column | str, formats: Sequence[str]
) -> DataFrame:
    """Render the date ``column`` as text in format ``k mod len(formats)``.

    Repeat a format in the list to weight it (two of four entries is half).
    """
    value = F.col(column)
    return df.withColumn(column, pick([F.date_format(value, f) for f in formats], key))


def inject_invalid_values(
    df: DataFrame,
    column: str,
    key: Column | str,
    rules: Sequence[tuple[int, int, str | None]],
) -> DataFrame:
    """Overwrite ``column`` with a marker where ``k mod m == r``; the first matching rule wins.

    ``rules`` holds ``(m, r, marker)``; a ``None`` marker writes NULL.
    """
    k = _col(key)
    out = None
    for m, r, marker in rules:
        cond = F.pmod(k, F.lit(m)) == r
        val = F.lit(marker).cast("string")
        out = F.when(cond, val) if out is None else out.when(cond, val)
    if out is None:
        return df
    return df.withColumn(column, out.otherwise(F.col(column).cast("string")))


def inject_duplicates(df: DataFrame, key: Column | str, every: int) -> DataFrame:
    """All rows once, plus one exact copy of each row whose ``k mod every == 0``."""
    return df.unionByName(df.filter(F.pmod(_col(key), F.lit(every)) == 0))


def inject_orphans(
    df: DataFrame, column: str, key: Column | str, every: int, missing_id: str
) -> DataFrame:
    """Re-point ``column`` at ``missing_id`` where ``k mod every == 0``."""
    cond = F.pmod(_col(key), F.lit(every)) == 0
    return df.withColumn(column, F.when(cond, F.lit(missing_id)).otherwise(F.col(column)))

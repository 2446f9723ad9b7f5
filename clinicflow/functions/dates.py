"""Calendar helpers: month buckets, ages and age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import _col

# Age bands as (exclusive upper age, label), checked in order; ages not below
# any bound, and NULL ages, fall into the last label. Minors land in the
# first band.
AGE_BANDS = ((30, "18-29"), (45, "30-44"), (60, "45-59"))
AGE_BAND_OTHERWISE = "60+"
AGE_GROUPS = tuple(label for _, label in AGE_BANDS) + (AGE_BAND_OTHERWISE,)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def as_date_column(as_of: dt.date | str | Column | None) -> Column:
    """A date literal for ``as_of``; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def age_years(birth: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Calendar-year difference between birth date and ``as_of``, birthdays ignored."""
    return (F.year(as_date_column(as_of)) - F.year(_col(birth))).cast("long")


def age_band(age: Column | str) -> Column:
    """Band label of an age following ``AGE_BANDS``."""
    a = _col(age)
    out = None
    for upper, label in AGE_BANDS:
        out = F.when(a < upper, F.lit(label)) if out is None else out.when(a < upper, F.lit(label))
    return out.otherwise(F.lit(AGE_BAND_OTHERWISE))


def month_name_year(c: Column | str) -> Column:
    """English month name and four-digit year, e.g. 'March 2025'."""
    return F.date_format(_col(c), "MMMM yyyy")

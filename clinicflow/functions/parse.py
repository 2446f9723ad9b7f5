"""Lenient parsers from raw export text to typed values.

Each parser returns NULL instead of failing, so a dirty value never aborts a
job under ANSI mode. The accepted grammar is written out as a regular
expression first and only matching text reaches Spark's ``try_cast``; this
keeps the result independent of any one engine's cast quirks (Spark alone
would accept ``'1.5d'`` as a double or ``'2024'`` as a timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import _col, clean_trim

# Birth-date layouts tried in order: year-month-day with '-', day/month/year
# with '/', year/month/day with '/'. Fields may lack leading zeros; years have
# exactly four digits.
DATE_PATTERNS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
)

# Timestamp text: a four-digit year, month and day separated by '-' or '/',
# optionally followed by a space or 'T' and hh:mm:ss with optional fraction.
TIMESTAMP_RE = r"^\d{4}[-/]\d{1,2}[-/]\d{1,2}([ T]\d{1,2}:\d{2}:\d{2}(\.\d{1,9})?)?$"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent, surrounding ASCII spaces allowed.
DECIMAL_RE = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *$"
# Special double values that parse as numbers.
PLAIN_DECIMAL_RE = r"^ *[+-]?(\d+(\.\d*)?|\.\d+) *$"
SPECIAL_DOUBLE_RE = r"(?i)^ *[+-]?(nan|inf|infinity) *$"


def parse_mixed_dates(c: Column | str) -> Column:
    """Trimmed text read with the first matching layout of ``DATE_PATTERNS``.

    Impossible dates such as ``31/02/1981`` and anything else give NULL.
    """
    t = clean_trim(c)
    out = None
    for regex, pattern in DATE_PATTERNS:
        cond = t.rlike(regex)
        value = F.try_to_date(t, pattern)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def parse_timestamp(c: Column | str) -> Column:
    """Timestamp without zone from ``TIMESTAMP_RE`` text; a date alone gives midnight."""
    raw = _col(c)
    normalized = F.regexp_replace(raw, "/", "-")
    return F.when(raw.rlike(TIMESTAMP_RE), normalized.try_cast("timestamp_ntz"))


def parse_double(c: Column | str) -> Column:
    """Double from decimal or exponent text; 'NaN' gives NaN; anything else NULL."""
    raw = _col(c)
    ok = raw.rlike(DECIMAL_RE) | raw.rlike(SPECIAL_DOUBLE_RE)
    return F.when(ok, raw.try_cast("double"))


def parse_price(c: Column | str) -> Column:
    """``decimal(10,2)`` from plain decimal text ('85', '85.0', '85.00'); '$85.0' and '1e2' give NULL."""
    raw = _col(c)
    return F.when(raw.rlike(PLAIN_DECIMAL_RE), raw.try_cast("decimal(10,2)"))


def parse_whole_number(c: Column | str) -> Column:
    """Integer from integer or decimal text, decimals rounded half away from zero.

    Casting through ``decimal(38,0)`` gives that rounding ('12.5' is 13,
    '-12.5' is -13); values beyond the int range give NULL.
    """
    raw = _col(c)
    return F.when(raw.rlike(DECIMAL_RE), raw.try_cast("decimal(38,0)").try_cast("int"))


def positive_or_null(c: Column | str) -> Column:
    """Whole number of ``parse_whole_number`` when greater than 0, else NULL."""
    n = parse_whole_number(c)
    return F.when(n > 0, n)

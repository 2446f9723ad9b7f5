"""Cleaning rules on hand-worked values, including odd and dirty inputs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicflow.functions import dates, numeric, parse, text
from clinicflow.operators.defects import padded_id
from tests.helpers import single_column


def apply(spark, rule, values):
    df = single_column(spark, values)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_trim_strips_unicode_spaces_but_not_tabs(spark):
    values = ["  P1 ", " P2　", " P3 ", "\tP4", None, " P5 "]
    assert apply(spark, text.clean_trim, values) == ["P1", "P2", "P3", "\tP4", None, "P5"]


def test_capitalize_first_only(spark):
    values = [" aNA ", "mary-JO", "de la cruz", None, " ZOË ", ""]
    assert apply(spark, text.capitalize_first, values) == [
        "Ana", "Mary-jo", "De la cruz", None, "Zoë", "",
    ]


def test_standardize_gender(spark):
    values = [" f ", "MALE", "x", None, "Female", "m", "U", "female "]
    assert apply(spark, text.standardize_gender, values) == [
        "female", "male", "unknown", "unknown", "female", "male", "unknown", "female",
    ]


def test_standardize_status_is_not_trimmed(spark):
    values = ["Canceled", "No Show", " completed", "no-show", "NO_SHOW", "COMPLETED", None]
    assert apply(spark, text.standardize_status, values) == [
        "cancelled", "no_show", None, None, "no_show", "completed", None,
    ]


def test_state_and_email(spark):
    assert apply(spark, text.normalize_state, [" ca ", " tx　", None]) == ["CA", "TX", None]
    assert apply(spark, text.normalize_email, ["A@X.COM", "  ", " b@y.org ", None]) == [
        "a@x.com", None, "b@y.org", None,
    ]


def test_mixed_dates_are_day_first(spark):
    values = [
        "1981-02-03", "03/02/1981", "3/2/1981", "1981/02/03", "31/02/1981",
        " 1981-02-03 ", "03/02/91", "19810-02-03", "not a date", None,
    ]
    d = dt.date(1981, 2, 3)
    assert apply(spark, parse.parse_mixed_dates, values) == [
        d, d, d, d, None, d, None, None, None, None,
    ]


def test_timestamps(spark):
    values = [
        "2024-03-05 10:00:00", "2024-03-05T10:00:00", "2024/03/05 10:00:00",
        "2024-03-05", "2024", "unknown", "not recorded", None,
    ]
    t = dt.datetime(2024, 3, 5, 10)
    assert apply(spark, parse.parse_timestamp, values) == [
        t, t, t, dt.datetime(2024, 3, 5), None, None, None, None,
    ]


def test_lab_values(spark):
    values = ["12.5", "-3.0", "1e2", "N/A", "error", "4,5", "<5.0", "1.5d", "sample hemolyzed", None]
    out = apply(spark, parse.parse_double, values)
    assert out == [12.5, -3.0, 100.0, None, None, None, None, None, None, None]
    assert math.isnan(apply(spark, parse.parse_double, ["NaN"])[0])


def test_price(spark):
    values = ["85", "85.0", "85.00", "$85.0", None, "abc"]
    assert apply(spark, parse.parse_price, values) == [
        Decimal("85.00"), Decimal("85.00"), Decimal("85.00"), None, None, None,
    ]


def test_positive_or_null_rounds_half_away(spark):
    values = ["30", "30.0", "12.5", "0", "-10", "abc", None, "99999999999"]
    assert apply(spark, parse.positive_or_null, values) == [30, 30, 13, None, None, None, None, None]


def test_age_ignores_birthdays_and_bands(spark):
    df = spark.createDataFrame(
        [(dt.date(1996, 12, 31),), (dt.date(1981, 1, 1),), (dt.date(1966, 6, 1),), (dt.date(2015, 1, 1),), (None,)],
        "dob date",
    )
    rows = df.select(
        dates.age_years("dob", dt.date(2026, 1, 1)).alias("age")
    ).withColumn("band", dates.age_band("age")).collect()
    assert [(r.age, r.band) for r in rows] == [
        (30, "30-44"), (45, "45-59"), (60, "60+"), (11, "18-29"), (None, "60+"),
    ]


@pytest.mark.parametrize(
    "k, n, expected",
    [(1, 3, 33.3), (2, 3, 66.7), (1, 8, 12.5), (1, 16, 6.3), (0, 5, 0.0), (3, 0, None)],
)
def test_rate_pct_rounds_half_away(spark, k, n, expected):
    row = spark.range(1).select(numeric.rate_pct(F.lit(k), F.lit(n)).alias("r")).first()
    assert row.r == expected


def test_round_half_even(spark):
    df = spark.createDataFrame([(6.25,), (6.35,), (0.05,), (2.5,)], "x double")
    out = [r[0] for r in df.select(numeric.round_half_even("x", 1)).collect()]
    assert out == [6.2, 6.4, 0.0, 2.5]


def test_exact_mean_rounding_decides_ties_exactly(spark):
    # 3.075 is a tie at 2 decimals that float sums can miss in either direction.
    values = [("g", v) for v in ("3.1", "3.05", "3.1", "3.05")] + [("n", "NaN"), ("n", "1.0")]
    df = spark.createDataFrame(values, "g string, v string").select(
        "g", F.col("v").cast("double").alias("v")
    )
    agg = df.groupBy("g").agg(*[c.alias(k) for k, c in numeric.exact_mean_parts("v").items()])
    out = dict(agg.select("g", numeric.exact_mean_rounded(2).alias("m")).collect())
    assert out["g"] == 3.08
    assert math.isnan(out["n"])


def test_mean_of_very_large_and_very_fine_values(spark):
    df = spark.createDataFrame([("a", 1e17), ("b", 1e30), ("c", 1.0049999999), ("d", 1.005)], "g string, v double")
    agg = df.groupBy("g").agg(*[c.alias(k) for k, c in numeric.exact_mean_parts("v").items()])
    out = dict(agg.select("g", numeric.exact_mean_rounded(2).alias("m")).collect())
    assert out == {"a": 1e17, "b": 1e30, "c": 1.0, "d": 1.01}


def test_padded_id_keeps_keys_of_ten_digits_apart(spark):
    df = spark.createDataFrame([(7,), (1234567890,), (1234567891,)], "k long")
    assert [r[0] for r in df.select(padded_id("A", "k")).collect()] == ["A000000007", "A1234567890", "A1234567891"]


def test_age_defaults_to_today(spark):
    df = spark.createDataFrame([(dt.date(1990, 6, 15),), (dt.date(2001, 1, 1),)], "dob date")
    ages = [r[0] for r in df.select(dates.age_years("dob")).collect()]
    this_year = dt.date.today().year
    assert ages == [this_year - 1990, this_year - 2001]

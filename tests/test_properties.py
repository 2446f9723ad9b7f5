"""Property tests of the cleaning rules: generated values against a plain-Python statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicflow.functions import parse, text
from clinicflow.functions.text import UNICODE_SPACES
from tests.helpers import single_column

SETTINGS = settings(
    max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

LAYOUTS = (
    lambda d: f"{d.year:04d}-{d.month:02d}-{d.day:02d}",
    lambda d: f"{d.year:04d}-{d.month}-{d.day}",
    lambda d: f"{d.day:02d}/{d.month:02d}/{d.year:04d}",
    lambda d: f"{d.day}/{d.month}/{d.year:04d}",
    lambda d: f"{d.year:04d}/{d.month:02d}/{d.day:02d}",
)
padding = st.text(alphabet=UNICODE_SPACES, max_size=2)
core_text = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZéøłş -'", min_size=1, max_size=12).filter(
    lambda s: s[0] not in " " and s[-1] not in " "
)


def run(spark, rule, values):
    df = single_column(spark, values)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


@SETTINGS
@given(
    st.lists(
        st.tuples(st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)), st.integers(0, 4), padding, padding),
        min_size=20,
        max_size=60,
    )
)
def test_every_layout_reads_back_the_date(spark, cases):
    values = [left + LAYOUTS[i](d) + right for d, i, left, right in cases]
    assert run(spark, parse.parse_mixed_dates, values) == [d for d, _, _, _ in cases]


@SETTINGS
@given(st.lists(st.tuples(padding, core_text, padding), min_size=20, max_size=60))
def test_trim_removes_only_the_padding(spark, cases):
    values = [a + core + b for a, core, b in cases]
    assert run(spark, text.clean_trim, values) == [core for _, core, _ in cases]
    expected = [core[:1].upper() + core[1:].lower() for _, core, _ in cases]
    assert run(spark, text.capitalize_first, values) == expected


@SETTINGS
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
        min_size=20,
        max_size=60,
    )
)
def test_decimal_text_parses_to_the_same_double(spark, values):
    out = run(spark, parse.parse_double, values)
    assert all(math.isclose(a, float(v), rel_tol=0, abs_tol=0) for a, v in zip(out, values))


@SETTINGS
@given(
    st.lists(
        st.decimals(min_value=-1000, max_value=1000, places=1, allow_nan=False, allow_infinity=False),
        min_size=20,
        max_size=60,
    )
)
def test_durations_round_half_away_and_keep_positives(spark, values):
    texts = [str(v) for v in values]
    out = run(spark, parse.positive_or_null, texts)
    rounded = [int(v.quantize(Decimal(1), rounding=ROUND_HALF_UP)) for v in values]
    assert out == [n if n > 0 else None for n in rounded]

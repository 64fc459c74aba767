"""The cast expressions agree with a plain-Python statement of the same rules on generated text.

The Python side spells each rule out directly: a full-match pattern, then
``decimal`` rounding half away from zero, calendar validity, or the signed
64-bit range. All text is generated for the test.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_bigint, cast_date, cast_decimal

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
BLANK = " \t\n"


def py_decimal(text, precision, scale):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t\n]*", text, flags=re.ASCII)
    if not m:
        return None
    try:
        v = Decimal(m.group(1)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (precision - scale) else None


def py_bigint(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n]*([+-]?\d+)[ \t\n]*", text, flags=re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def py_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n]*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*|[ \t\n]*)", text, flags=re.S | re.ASCII) or re.fullmatch(
        r"[ \t\n]*(\d{4})(?:-(\d{1,2}))?()[ \t\n]*", text, flags=re.ASCII
    )
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


blank = st.text(alphabet=BLANK, max_size=2)
digits = st.text(alphabet="0123456789", min_size=1, max_size=22)
number = st.builds(
    lambda b1, sign, a, dot, c, exp, b2: f"{b1}{sign}{a}{dot}{c}{exp}{b2}",
    blank, st.sampled_from(["", "+", "-"]), digits, st.sampled_from(["", "."]),
    st.text(alphabet="0123456789", max_size=4),
    st.sampled_from(["", "e3", "E-2", "e+1", "e40"]), blank,
)
junk = st.sampled_from(["", " ", "1,234.50", "$5", "(5.00)", "5.00-", "NaN", "1_000", "0x10", "..5", "1e", "e3", "- 5", "١٢", "7\u00a0"])
amount_text = st.one_of(number, junk, st.none())
integer_text = st.one_of(
    st.builds(lambda b1, s, d, b2: f"{b1}{s}{d}{b2}", blank, st.sampled_from(["", "+", "-"]), digits, blank),
    st.sampled_from(["9223372036854775807", "9223372036854775808", "-9223372036854775808", "1.0", "JRN00000", "007"]),
    st.none(),
)
year = st.integers(min_value=1000, max_value=9999).map(str)
part = st.integers(min_value=0, max_value=40).map(str)
date_text = st.one_of(
    st.builds(lambda b, y, m, d, t: f"{b}{y}-{m}-{d}{t}", blank, year, part, part, st.sampled_from(["", " 12:00", "T08:00:00Z", "\tx", " \nrest", "\t", "\n", "T"])),
    st.builds(lambda b1, y, m, b2: f"{b1}{y}-{m}{b2}", blank, year, part, blank),
    st.builds(lambda b1, y, b2: f"{b1}{y}{b2}", blank, year, blank),
    st.sampled_from(["20250304", "3/4/2025", "2025/03/04", "N/A", "", "2025-03 12:00", "12025-01-01"]),
    st.none(),
)


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r["v"] for r in df.select("i", expr(F.col("t")).alias("v")).orderBy("i").collect()]


@SETTINGS
@given(values=st.lists(amount_text, min_size=1, max_size=40))
def test_decimal_rules(spark, values):
    assert _run(spark, values, lambda c: cast_decimal(c, 20, 2)) == [py_decimal(v, 20, 2) for v in values]
    assert _run(spark, values, lambda c: cast_decimal(c, 20, 6)) == [py_decimal(v, 20, 6) for v in values]


@SETTINGS
@given(values=st.lists(integer_text, min_size=1, max_size=40))
def test_bigint_rules(spark, values):
    assert _run(spark, values, cast_bigint) == [py_bigint(v) for v in values]


@SETTINGS
@given(values=st.lists(date_text, min_size=1, max_size=40))
def test_date_rules(spark, values):
    assert _run(spark, values, cast_date) == [py_date(v) for v in values]

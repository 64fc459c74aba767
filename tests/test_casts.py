"""Cast rules on hand-picked text, including the awkward spellings landing files carry.

The texts are made up for the test, several deliberately malformed.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_bigint, cast_date, cast_decimal, cast_failed


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", [
    ("12.345", Decimal("12.35")), ("-12.345", Decimal("-12.35")), ("  12.5 ", Decimal("12.50")),
    ("1e3", Decimal("1000.00")), ("5.", Decimal("5.00")), (".5", Decimal("0.50")),
    ("1,234.50", None), ("$5", None), ("(5.00)", None), ("5.00-", None), ("NaN", None), ("", None), (None, None),
    ("1_000", None), ("999999999999999999.99", Decimal("999999999999999999.99")), ("999999999999999999.995", None),
    ("0e40", Decimal("0.00")), (" -0.0e50 ", Decimal("0.00")), ("0.000", Decimal("0.00")), ("1e40", None),
])
def test_decimal_20_2(spark, text, expected):
    assert _one(spark, text, lambda c: cast_decimal(c, 20, 2)) == expected


def test_decimal_scale_six_rounds_half_away_from_zero(spark):
    assert _one(spark, "0.0000005", lambda c: cast_decimal(c, 20, 6)) == Decimal("0.000001")
    assert _one(spark, "-0.0000005", lambda c: cast_decimal(c, 20, 6)) == Decimal("-0.000001")
    assert _one(spark, "100000000000000", lambda c: cast_decimal(c, 20, 6)) is None


@pytest.mark.parametrize("text,expected", [
    ("007", 7), (" 7 ", 7), ("+5", 5), ("-3", -3), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("99999999999999999999", None), ("1.0", None), ("1e3", None),
    ("0x10", None), ("JRN00000", None), ("", None), (None, None),
])
def test_bigint(spark, text, expected):
    assert _one(spark, text, cast_bigint) == expected


@pytest.mark.parametrize("text,expected", [
    ("2019-03-04", dt.date(2019, 3, 4)), ("2019-3-4", dt.date(2019, 3, 4)), (" 2019-03-04 ", dt.date(2019, 3, 4)),
    ("2019-03-04 10:11:12", dt.date(2019, 3, 4)), ("2019-03-04T10:11", dt.date(2019, 3, 4)),
    ("2019-03", dt.date(2019, 3, 1)), ("2019", dt.date(2019, 1, 1)),
    ("20190304", None), ("03/04/2019", None), ("3/4/2019", None), ("2019/03/04", None),
    ("2025-02-30", None), ("2025-13-01", None), ("N/A", None), ("", None), (None, None), ("2025-03-04\t", dt.date(2025, 3, 4)),
])
def test_date(spark, text, expected):
    assert _one(spark, text, cast_date) == expected


def test_cast_failed_counts_blank_but_not_empty(spark):
    df = spark.createDataFrame([("  ",), ("",), (None,), ("x",), ("1.00",)], "t string")
    flags = [r["f"] for r in df.select(cast_failed("t", "decimal(20,2)").alias("f")).collect()]
    assert flags == [True, False, False, True, False]

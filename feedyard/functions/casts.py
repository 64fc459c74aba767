"""Text-to-type casts used by every feed mapping.

Landing files carry every field as text. These expressions turn that text
into typed values with one rule per target type. Each rule is a regular
expression that fixes the accepted spelling, followed by Spark's own
``try_cast`` for the arithmetic (range checks, rounding, calendar checks).
Everything stays a JVM ``Column`` expression, so a mapping compiles into one
whole-stage-codegen projection.

A value that does not follow the rule becomes NULL and the row is kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point (at least one digit),
# optional exponent; blanks around the number are ignored.
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
# A number whose digits are all zeros (any exponent): its value is zero.
ZERO_TEXT = r"^\s*[+-]?(?:0+\.?0*|\.0+)(?:[eE][+-]?\d+)?\s*$"
# Optional sign and decimal digits only.
INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"
# yyyy-M-d, optionally followed by a space or T and a time that is ignored.
DATE_TEXT = r"(?s)^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*|\s*)$"
# yyyy-M or yyyy alone: first day of the month or year.
PARTIAL_DATE_TEXT = r"^\s*(\d{4}(?:-\d{1,2})?)\s*$"
# Both date spellings in one pattern, used as the guard in front of the cast.
ANY_DATE_TEXT = r"(?s)^\s*\d{4}(?:-\d{1,2}-\d{1,2}(?:[ T].*|\s*)|(?:-\d{1,2})?\s*)$"

_DECIMAL_TYPE = re.compile(r"^decimal\((\d+),\s*(\d+)\)$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(text: Column, pattern: str, target_type: str) -> Column:
    """``text`` cast to ``target_type`` when it matches ``pattern``, else NULL.

    The pattern fixes the accepted spelling; Spark's cast then does the
    arithmetic and calendar checks. Spark's string casts drop the blanks the
    patterns allow around a value, so the whole text can be cast as it is:
    one regular-expression test and one cast per value keeps a wide mapping
    inside one compiled projection.
    """
    return F.when(F.regexp_like(text, F.lit(pattern)), text.try_cast(target_type))


def cast_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Exact decimal(precision, scale), rounded half away from zero.

    Never passes through binary floating point; NULL for anything that is
    not a plain number or does not fit the precision.
    """
    t = _col(text)
    target = f"decimal({precision},{scale})"
    # Spark refuses text whose written form has more than 38 integer digits,
    # which zero with a large exponent (``0e40``) has; its value is still zero.
    return F.when(F.regexp_like(t, F.lit(ZERO_TEXT)), F.lit(0).cast(target)).otherwise(_guarded(t, DECIMAL_TEXT, target))


def cast_bigint(text: Column | str) -> Column:
    """64-bit integer from decimal digits; NULL when out of range."""
    return _guarded(_col(text), INTEGER_TEXT, "bigint")


def cast_date(text: Column | str) -> Column:
    """Calendar date from ``yyyy-M-d`` (time part ignored), ``yyyy-M`` or ``yyyy``.

    Impossible dates such as ``2025-02-30`` are NULL.
    """
    return _guarded(_col(text), ANY_DATE_TEXT, "date")


def cast_identity(text: Column | str) -> Column:
    """Text passed through unchanged: leading zeros, case and blanks survive."""
    return _col(text)


def cast_text(text: Column | str, target_type: str) -> Column:
    """Cast landing text to a target type given as Spark DDL text."""
    t = target_type.strip().lower()
    if t == "string":
        return cast_identity(text).cast("string")
    if t == "date":
        return cast_date(text)
    if t in ("bigint", "long"):
        return cast_bigint(text)
    if t in ("int", "integer"):
        return cast_bigint(text).try_cast("int")
    m = _DECIMAL_TYPE.match(t)
    if m:
        return cast_decimal(text, int(m.group(1)), int(m.group(2)))
    if t == "timestamp":
        return _col(text).try_cast("timestamp")
    return _col(text).try_cast(t)


def is_blank_or_null(text: Column | str) -> Column:
    """True when the text is NULL or the empty string."""
    t = _col(text)
    return t.isNull() | (t == "")


def cast_failed(text: Column | str, target_type: str) -> Column:
    """True when the text holds something (not NULL, not empty) that the cast rejects."""
    t = _col(text)
    return ~is_blank_or_null(t) & cast_text(t, target_type).isNull()

"""Audit operators: column profiles, summary statistics, cast failures and date spellings.

Each runs one aggregate pass over its input and reshapes the single result row
into one row per column with ``explode`` (JVM side), so the work is a partial
aggregation per partition plus a tiny final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions.casts import cast_failed, is_blank_or_null
from feedyard.spec import Field


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type text, non-NULL and NULL counts."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(_q(n))).alias(f"c{i}") for i, n in enumerate(names)])
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(n).alias("column_name"),
            F.lit(t.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, (n, t) in enumerate(zip(names, [f.dataType for f in df.schema.fields]))
    ])
    out = counts.select("rows", F.explode(entries).alias("e"))
    return out.select(
        F.col("e.position").cast("int").alias("position"),
        "e.column_name", "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        (F.col("rows") - F.col("e.non_null")).cast("bigint").alias("nulls"),
    )


_NUMERIC = (T.DecimalType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def _mean(c, dtype):
    """Mean as a double. For decimals the exact sum is divided by the count in
    decimal arithmetic (ten or more decimals) rather than ``avg``'s six."""
    if isinstance(dtype, T.DecimalType):
        return (F.sum(c) / F.count(c)).cast("double")
    return F.avg(c).cast("double")


def describe(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column.

    Date and timestamp columns are left out. Mean and standard deviation are
    given for numeric columns only (NULL for text). Min and max come back as
    text: numbers written plainly, text compared by code point.
    """
    cols = [f for f in df.schema.fields if not isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    aggs = []
    for i, f in enumerate(cols):
        c = F.col(_q(f.name))
        numeric = isinstance(f.dataType, _NUMERIC)
        aggs += [
            F.count(c).alias(f"n{i}"),
            (_mean(c, f.dataType) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(c.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("cnt"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, f in enumerate(cols)
    ])
    out = one.select(F.explode(entries).alias("e")).select("e.*")
    return out.withColumn("stddev", F.when(F.isnan("stddev"), None).otherwise(F.col("stddev")))


def cast_failures(lines: DataFrame, fields: Sequence[Field], feed: str, file_col: str = "src_file") -> DataFrame:
    """Per (feed, file, target column): values present in the text that the typed load turns into NULL.

    Each line contributes an array of only its failing fields, so the explode
    emits failures and nothing else.
    """
    typed = [f for f in fields if f.source is not None and f.type.lower() != "string" and f.source in lines.columns]
    if not typed:
        return lines.sparkSession.createDataFrame([], "feed string, src_file string, target_column string, failures bigint, sample string")
    cand = F.array(*[
        F.struct(F.lit(f.target).alias("target_column"), F.col(_q(f.source)).alias("raw"), cast_failed(F.col(_q(f.source)), f.type).alias("bad"))
        for f in typed
    ])
    failing = F.filter(cand, lambda x: x["bad"])
    exploded = lines.select(F.col(_q(file_col)).alias("src_file"), F.explode(failing).alias("e"))
    return exploded.groupBy("src_file", F.col("e.target_column").alias("target_column")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("e.raw").alias("sample")
    ).select(F.lit(feed).alias("feed"), "src_file", "target_column", "failures", "sample")


ISO_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}$"
US_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def date_spellings(lines: DataFrame, date_fields: Sequence[str], file_col: str = "src_file") -> DataFrame:
    """Per (file, date field): how many values look ISO, US, other or empty (shape only)."""
    present = [f for f in date_fields if f in lines.columns]
    long = lines.select(
        F.col(_q(file_col)).alias("src_file"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(_q(f)).alias("v")) for f in present])).alias("e"),
    )
    v = F.trim(F.col("e.v"))
    kind = (
        F.when(is_blank_or_null(v), "empty")
        .when(F.regexp_like(v, F.lit(ISO_SHAPE)), "iso")
        .when(F.regexp_like(v, F.lit(US_SHAPE)), "us")
        .otherwise("other")
    )
    return long.groupBy("src_file", F.col("e.field").alias("field")).agg(
        F.count_if(kind == "iso").alias("iso"),
        F.count_if(kind == "us").alias("us"),
        F.count_if(kind == "other").alias("other"),
        F.count_if(kind == "empty").alias("empty"),
    )

"""Profiles of loads over time: what each field held, load by load, without reading old lines again.

A load's profile is one row per field: lines, filled values and a sketch of the
distinct ones. Sketches of several loads can be merged, so a load is compared
with all earlier ones from their stored profiles. Up to some thousand distinct
values a sketch counts exactly; beyond that its error is about one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.paths import month_start, under_folder, utc_date
from feedyard.session import fresh_dir
from feedyard.sources import tables
from feedyard.spec import DEFAULT_LAYOUTS, FEEDS

#: Base-2 logarithm of the values up to which a sketch is exact.
SKETCH_SIZE = 13
KEY = ["feed", "load_month"]


def store_profiles(lines: DataFrame, fields: list[str], store: str) -> None:
    """Profile the loads (feed, load_month) that ``lines`` belong to, a row per field, and add them to the store.

    A null or empty value is not filled. Fields may be named like the keys.
    """
    values = [F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")) for c in fields]
    rows = lines.select(*KEY, *(v.alias(f"_{i}") for i, v in enumerate(values)))
    measured = [F.struct(F.count(f"_{i}").alias("filled"), F.theta_sketch_agg(f"_{i}", SKETCH_SIZE).alias("sketch")).alias(f"_{i}") for i in range(len(fields))]
    loads = rows.groupBy(*KEY).agg(F.count("*").alias("lines"), *measured)
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(f"_{i}").alias("found")) for i, c in enumerate(fields))))
    profile = loads.select(*KEY, "lines", each.alias("f")).select(*KEY, "f.field", "lines", "f.found.filled", "f.found.sketch")
    profile.write.mode("append").parquet(store)


def compare_profiles(profiles: DataFrame) -> DataFrame:
    """Every stored load beside all earlier ones of its feed, field by field."""
    order = Window.partitionBy("feed", "field").orderBy("load_month")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    return profiles.select(
        *KEY, "field", "lines", "filled",
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("earlier_lines"),
        F.coalesce(F.sum("filled").over(before), F.lit(0)).alias("earlier_filled"),
        F.theta_sketch_estimate("sketch").alias("distinct_values"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE).over(so_far)).alias("distinct_so_far"),
    )


def compare_load_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's landed lines, per feed and field, compared with all earlier months by their stored profiles."""
    store = fresh_dir(spark, "load-profiles")
    arrived = tables.listing(spark, tables_dir).select(F.col("object_key").alias("src_file"), month_start(utc_date("last_modified")).alias("load_month"))
    for feed in FEEDS:
        lines = tables.rows(spark, tables_dir, feed).where(under_folder("src_file", DEFAULT_LAYOUTS[feed]["landing"]))
        fields = [c for c in lines.columns if c != "src_file"]
        store_profiles(lines.join(arrived, "src_file").withColumn("feed", F.lit(feed)), fields, store)
    return compare_profiles(spark.read.parquet(store))

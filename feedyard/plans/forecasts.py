"""Cash forecasts: when issued checks that are still open are likely to be cashed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.plans.reports import issued_checks
from feedyard.sources import tables


def clearing_rates(checks: DataFrame) -> DataFrame:
    """day, rate: of the checks still open ``day`` days after issue, the share cashed on that very day.

    ``checks`` has age (days observed) and delay (days from issue to cashing,
    NULL while open). Checks are counted per day first, so the running total,
    which one task makes, has a row per calendar day at most, however many
    checks there are.
    """
    days = checks.groupBy(F.coalesce("delay", "age").alias("day")).agg(F.count("*").alias("leave"), F.count("delay").alias("cashed"))
    at_risk = F.sum("leave").over(Window.orderBy(F.desc("day")))
    return days.select("day", (F.col("cashed") / at_risk).alias("rate"))


def expected_clearings(check_rows: DataFrame, as_of: dt.date = dt.date(2026, 6, 30), horizon: int = 30) -> DataFrame:
    """Checks and cash that each drawing account can expect to clear on each of the ``horizon`` days after ``as_of``.

    How long checks stay open is taken from the checks of all accounts, those
    still open included for as long as they have been seen. Left out are checks
    without an issue date, issued after ``as_of`` or cashed before their issue;
    what was cashed after ``as_of`` counts as open. Open checks without a
    readable amount count with none.
    """
    today = F.lit(as_of)
    checks = issued_checks(check_rows).where((F.col("issued") <= today) & (F.col("cashed").isNull() | (F.col("cashed") >= F.col("issued")))).select(
        "acct", "amount", F.datediff(today, "issued").alias("age"), F.when(F.col("cashed") <= today, F.datediff("cashed", "issued")).alias("delay"))
    still_open = checks.where("delay is null").groupBy("acct", "age").agg(
        F.count("*").alias("checks"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"))
    ahead = still_open.select("age").distinct().select("age", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    rates = ahead.withColumn("day", F.col("age") + F.col("ahead")).join(clearing_rates(checks), "day", "left").select(
        "age", "ahead", F.coalesce("rate", F.lit(0.0)).alias("rate"))
    earlier = Window.partitionBy("age").orderBy("ahead").rowsBetween(Window.unboundedPreceding, -1)
    chances = rates.select("age", "ahead", (F.col("rate") * F.coalesce(F.product(1 - F.col("rate")).over(earlier), F.lit(1.0))).alias("chance"))
    return still_open.join(chances, "age").groupBy("acct", F.date_add(today, F.col("ahead")).alias("day")).agg(
        F.sum(F.col("chance") * F.col("checks")).alias("expected_checks"), F.sum(F.col("chance") * F.col("amount")).alias("expected_amount"))


def expected_check_clearings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast over the checks of all landing files."""
    return expected_clearings(tables.rows(spark, tables_dir, "checks"))

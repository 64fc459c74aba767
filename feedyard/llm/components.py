"""Tables kept between steps, and connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import fresh_dir


def kept(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    It is computed once and outlives lost executors.
    """
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of the table that tells listed ids from others, each with 64 marks.
MARKS = 1 << 17


def mark_listed(spark: SparkSession, docs: DataFrame, ids: DataFrame, flag: str, key: str = "doc_id") -> DataFrame:
    """Add ``flag``: true for every ``key`` that is in ``ids``, false for the others but perhaps a few.

    Each id sets one of a fixed number of marks by its hash, so what is
    broadcast has at most ``MARKS`` rows, however many ids there are. Texts
    without the flag need not travel to a join with ``ids``. Null ids have no mark.
    """
    spread = F.xxhash64(key, F.lit("mark"))
    row, bit = F.pmod(spread, F.lit(MARKS)).cast("int"), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftrightunsigned(spread, 32), F.lit(64)).cast("int"))
    marks = kept(spark, ids.where(F.col(key).isNotNull()).groupBy(row.alias("_row")).agg(F.bit_or(bit).alias("_marks")), "marks")
    found = docs.join(F.broadcast(marks), row == F.col("_row"), "left")
    listed = F.col(key).isNotNull() & (F.coalesce(F.col("_marks"), F.lit(0)).bitwiseAND(bit) != 0)
    return found.withColumn(flag, listed).drop("_row", "_marks")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable node per linked node.

    ``links`` has columns a and b (bigint). Each pass maps a node to the
    smallest of itself and its neighbours and draws the links again between
    the nodes that are left, until no link is left. The smallest node of a
    component always maps to itself, so it is what remains. Returns node,
    component; nodes without links, or with null ends, are not in the result.
    """
    links = kept(spark, links.where("a != b").select("a", "b").distinct(), "links")
    passes = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        to = kept(spark, to.select("node", F.least("node", "near").alias("next")), "nearest")
        passes.append(to)
        a, b = (to.select(F.col("node").alias(x), F.col("next").alias(f"next_{x}")) for x in "ab")
        links = kept(
            spark,
            links.join(a, "a").join(b, "b").where("next_a != next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).distinct(),
            "links",
        )
    if not passes:
        return spark.createDataFrame([], "node bigint, component bigint")
    found = passes[0].select("node", F.col("next").alias("component"))
    for to in passes[1:]:
        step = to.select(F.col("node").alias("component"), "next")
        found = found.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return found

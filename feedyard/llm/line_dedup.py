"""Passages of lines that repeat anywhere in the corpus, found by overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.components import kept, mark_listed

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, the first and last line number (from 0) and a 128-bit hash of every three lines in a row.

    Blank lines are passed over, so passages match whatever their spacing. The
    text_id tells different texts of one doc_id apart.
    """
    lines = F.transform(F.split(F.col("text"), "\n", -1), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    full = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.filter(lines, lambda x: x["line"].rlike(r"\S")).alias("lines")).where(F.size("lines") >= WINDOW)
    following = [lambda i, j=j: F.get(F.col("lines"), i + j) for j in range(WINDOW)]
    window = F.transform(F.col("lines"), lambda x, i: F.struct(
        x["at"].alias("start"), following[-1](i)["at"].alias("end"),
        F.xxhash64(*(f(i)["line"] for f in following)).alias("key_1"),
        F.xxhash64(F.lit(WINDOW), *(f(i)["line"] for f in following)).alias("key_2")))
    return full.select("doc_id", "text_id", F.explode(window).alias("w")).select("doc_id", "text_id", "w.*").where("end is not null")


def covered_spans(windows: DataFrame) -> DataFrame:
    """Per text of a document, the merged line spans of all windows that occurred before.

    A window's first occurrence, by doc_id, text_id and then by line, does not
    count, and a later one that overlaps it covers only the lines after it.
    """
    place = F.struct("doc_id", "text_id", "start", "end")
    first = windows.groupBy("key_1", "key_2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, ["key_1", "key_2"]).where(place > F.col("first"))
    same_text = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id"))
    later = later.withColumn("start", F.when(same_text, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start")))
    order = Window.partitionBy("doc_id", "text_id").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = later.select("doc_id", "text_id", "start", "end", F.when(F.col("start") <= reached + 1, 0).otherwise(1).alias("new"))
    islands = islands.withColumn("island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("doc_id", "text_id", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Remove lines that lie in a three-line window seen before, in any document.

    All columns of ``docs`` stay, with a shorter ``text``; n_lines and
    n_removed_lines are added, replacing columns of these names. The earliest
    occurrence by doc_id and line stays whole unless an even earlier window
    covers part of it, so every passage is left once. A document may become
    empty but never disappears; a null text stays null and has no lines.
    Texts of under three filled lines never change. Rows with a null doc_id
    stay as they are; rows that repeat a doc_id and its text count as one,
    while different texts under one doc_id are documents of their own.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    spans = kept(spark, covered_spans(line_windows(texts)), "spans")
    marked = mark_listed(spark, docs, spans, "_listed")
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "spans")
    text = F.col("text").cast("string")
    same = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64(text) == F.col("_text"))
    found = marked.where("_listed").join(spans, same, "left").withColumn("_lines", F.split(text, "\n", -1))
    # The lines that stay are those between one span's end and the next one's start.
    ends = F.concat(F.array(F.lit(-1)), F.transform("spans", lambda s: s["end"]))
    starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.size("_lines")))
    gaps = F.arrays_zip(ends.alias("end"), starts.alias("start"))
    left = F.flatten(F.transform(gaps, lambda g: F.slice(F.col("_lines"), g["end"] + 2, g["start"] - g["end"] - 1)))
    found = found.withColumn("_left", F.when(F.col("spans").isNotNull(), left).otherwise(F.col("_lines")))
    n_lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("bigint")
    removed = F.coalesce(F.size("_lines") - F.size("_left"), F.lit(0)).cast("bigint")

    def columns(rows: DataFrame, kept_text: Column, n_removed: Column) -> DataFrame:
        own = [kept_text.alias("text") if c == "text" else F.col(c) for c in docs.columns]
        return rows.select(*own, n_lines.alias("n_lines"), n_removed.alias("n_removed_lines"))

    return columns(marked.where("not _listed"), text, F.lit(0).cast("bigint")).unionByName(columns(found, F.array_join("_left", "\n"), removed))

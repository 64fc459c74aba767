"""From raw documents to training tokens: the stages in order, each a function of (spark, docs, tables folder).

Every stage works on all that the one before kept, and all but the last return
the columns of the documents. ``run`` writes each stage's result to the shared
scratch folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import kept
from feedyard.llm.decontamination import benchmark_hits
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm.near_duplicates import near_duplicates
from feedyard.llm.pieces import encode_pieces
from feedyard.llm.repetition_rules import repetition_rules
from feedyard.sources.tables import read_table


def documents_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Documents whose row meets the condition after ``judge``, with all their own columns.

    Columns other than doc_id and text pass the judge under names that none of
    its results has, so a document column called like a result keeps its values.
    """
    names = [c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).where(condition).select(*names).toDF(*docs.columns)


def keep_by_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return documents_where(docs, repetition_rules, "kept")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of lines that stand earlier in the corpus."""
    left = documents_where(docs, lambda rows: drop_repeated_lines(spark, rows), "true")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8 or more.

    Of rows that repeat a doc_id and its text one stays, too; rows with a null doc_id all stay.
    """

    def one_of_each(rows: DataFrame) -> DataFrame:
        others = near_duplicates(spark, rows, n=5, percent=80).where("not kept").select("doc_id").distinct()
        left = rows.join(kept(spark, others, "others"), "doc_id", "left_anti")
        # Only rows whose doc_id comes again are compared by text, so that the others need not be moved.
        again = kept(spark, left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "again")
        once = left.join(again, "doc_id", "left_anti")
        return once.unionByName(left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))

    return documents_where(docs, one_of_each, "true")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a ten-word window of a benchmark item."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return documents_where(docs, lambda rows: benchmark_hits(spark, rows, benchmark), "not contaminated")


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Subword pieces of every document that is left; the vocabulary lies in the folder that TOKENIZER_DIR names."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_by_quality),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = kept(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Each corpus job over whole tables: functions of (spark, folder of the Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.chat_format import chat_digests, format_chats
from feedyard.llm.decontamination import benchmark_hits
from feedyard.llm.html_layout import page_texts
from feedyard.llm.licenses import scan_licenses
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm.near_duplicates import near_duplicates
from feedyard.llm.periodic_runs import periodic_runs
from feedyard.llm.pieces import encode_pieces
from feedyard.llm.quality_classifier import score_quality
from feedyard.llm.repetition_rules import repetition_rules
from feedyard.llm.substring_dedup import drop_repeated_passages
from feedyard.llm.web_archives import archive_pages
from feedyard.llm.whitening import fit_whitening, whiten
from feedyard.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their component under 3-word shingles and a Jaccard similarity of 0.85 or more."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"), n=3, percent=85)


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and the verdict of the quality rules."""
    found = repetition_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.drop("text")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document with the places of the base notices."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words stand inside ten-word windows of benchmark items, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(spark, docs, read_table(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages of lines that stand earlier in the corpus."""
    return drop_repeated_lines(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents, by a checksum of the id, is never learned from."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    trains = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    found = score_quality(spark, read_table(spark, tables_dir, "documents"), labels, trains)
    return found.select("doc_id", (~F.col("trains")).alias("held_out"), "score", "predicted")


def piece_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword pieces under merge-dropout, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, tables_dir, "documents"), model)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as a web archive record, read back from the normalised archives."""
    return archive_pages(spark, read_table(spark, tables_dir, "pages"))


def visible_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page with its layout."""
    return page_texts(read_table(spark, tables_dir, "pages"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words stand in 13-word windows of earlier documents, and a checksum of the rest."""
    found = drop_repeated_passages(spark, read_table(spark, tables_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on up to 32 whitened principal components, a row for each component."""
    vectors = read_table(spark, tables_dir, "embeddings")
    model = fit_whitening(spark, vectors.select("embedding"), components=32, scale=64)
    rows = whiten(vectors, model, "vec_id", "embedding").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.array(*map(F.lit, model.explained.tolist())).cast("array<double>"), F.col("place"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                       "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document: how many runs, the one repeated most often, and checksums of all runs and of the text without their repetitions."""
    found = periodic_runs(docs)

    def by_repetition(a: Column, b: Column) -> Column:
        behind = b["length"] * a["period"] - a["length"] * b["period"]
        place = F.when(behind != 0, behind).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(place).cast("int")

    top = F.get(F.array_sort("runs", by_repetition), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.*", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def chat_summaries(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Per conversation: checksums of its turns and of the texts under the loss mask, read back from the rendered form."""
    return chat_digests(spark, format_chats(conversations, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))

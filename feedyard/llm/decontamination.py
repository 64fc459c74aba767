"""Benchmark passages inside documents, found by a prefix-filtered join on the rarest shingles.

A window of a benchmark item is some consecutive words. It stands in a
document only if all its shingles do, so joining on one of them is enough, and
the rarest in the corpus gives the fewest candidates. Candidates whose window
would reach beyond the document are dropped, and the rest are compared with the
document's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import kept

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but digits, small letters and non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def item_words(text: Column) -> Column:
    """Words of a text, ASCII capitals as small letters; a null text has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def shingle_hashes(words: str, k: int) -> Column:
    """A hash of the k words from each place on; the last k - 1 places have fewer words and never match."""
    return F.transform(F.col(words), lambda w, i: F.xxhash64(w, *(F.get(F.col(words), i + j) for j in range(1, k))))


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows (an array of words) of all items, with the ids of the items that have each.

    An item with fewer words than a window is one window as a whole.
    """
    items = benchmark.where("item_id is not null").select("item_id", item_words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    each = items.select("item_id", "words", F.explode(starts).alias("start"))
    return each.groupBy(F.slice("words", F.col("start"), window).alias("window")).agg(F.collect_set("item_id").alias("items"))


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Documents with the words that benchmark windows cover.

    All columns of ``docs`` stay; n_words, n_hit (words inside an occurrence
    of a window), item_ids (items with an occurring window, as sorted text)
    and contaminated (n_hit > 0) are added, replacing columns of these names.
    A null text has no words and an empty benchmark hits nothing. Items
    without an id are ignored; a repeated item or document counts like one.
    """
    added = ["n_words", "n_hit", "item_ids", "contaminated"]
    docs = docs.drop(*added)
    windows = kept(spark, item_windows(benchmark, window), "windows")
    size = F.least(F.size("window"), F.lit(SHINGLE))
    parts = [
        windows.where(size == k).select("window", "items", F.posexplode(shingle_hashes("window", k)).alias("offset", "shingle"))
        .where(F.col("offset") <= F.size("window") - k)
        for k in range(1, SHINGLE + 1)
    ]
    shingles = kept(spark, parts[0].unionByName(parts[1]).unionByName(parts[2]), "shingles")
    wanted = kept(spark, shingles.select("shingle").distinct(), "wanted")

    # Places of benchmark shingles in the corpus. Its size on disk tells Spark whether ``wanted`` can be broadcast.
    tokens = docs.select("doc_id", item_words(F.col("text")).alias("words"))
    sizes = [r.k for r in windows.select(size.alias("k")).distinct().collect()]  # at most SHINGLE values
    found = [
        tokens.select("doc_id", F.size("words").alias("n_words"), F.posexplode(shingle_hashes("words", k)).alias("place", "shingle"))
        .join(wanted, "shingle")
        for k in sizes
    ]
    if not found:
        found = [wanted.select("shingle", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.lit(0).alias("n_words"), F.lit(0).alias("place"))]
    places = found[0]
    for more in found[1:]:
        places = places.unionByName(more)
    places = kept(spark, places, "places")

    counts = places.groupBy("shingle").count()
    rarest = (
        shingles.join(counts, "shingle", "left").groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")).alias("rare"), F.first("items").alias("items"))
        .select("window", "items", "rare.shingle", "rare.offset")
    )
    start = F.col("place") - F.col("offset")
    candidates = (
        places.join(rarest, "shingle").where((start >= 0) & (start + F.size("window") <= F.col("n_words")))
        .groupBy("doc_id").agg(F.collect_set(F.struct((start + 1).alias("start"), "window", "items")).alias("candidates"))
    )
    candidates = kept(spark, candidates, "candidates")

    checked = (
        docs.join(candidates.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
        .withColumn("_words", item_words(F.col("text")))
        .withColumn("_hits", F.filter(F.coalesce("candidates", F.array()), lambda c: F.slice(F.col("_words"), c["start"], F.size(c["window"])) == c["window"]))
    )
    covered = F.flatten(F.transform("_hits", lambda c: F.sequence(c["start"], c["start"] + F.size(c["window"]) - 1)))
    items = F.flatten(F.transform("_hits", lambda c: F.transform(c["items"], lambda x: x.cast("string"))))
    return checked.select(
        *(docs[c] for c in docs.columns),
        F.size("_words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(items)).alias("item_ids"),
        (F.size("_hits") > 0).alias("contaminated"),
    )

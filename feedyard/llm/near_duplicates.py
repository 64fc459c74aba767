"""Near-duplicate documents: MinHash signatures joined by Hamming distance, then confirmed on whole shingle sets.

A signature holds K b-bit MinHash values. Two documents whose sets have
Jaccard similarity s differ in about K * (1 - s) of them. The signature is
split into m chunks; if two signatures differ in at most 2m - 1 places, one
chunk differs in at most one place (pigeonhole). So each chunk is indexed
once for every place left out, and two such signatures always share an index
key. m is chosen so that documents at the wanted similarity differ in more
than 2m - 1 places with probability below ``miss``.

Documents that share a key are compared by their signatures, and those within
the distance form candidate families, so pages that share no more than a footer
stay apart. Members of a family are
compared on whole sets, in blocks of bounded size, and only the links that
join something new are written: no pair list of a family ever exists. Members
that are joined already are not compared, so a large family of near copies
costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from feedyard.llm.components import components, kept, mark_listed
from feedyard.llm.words import NOT_BLANK, gather, list_column, long_column, mix, slices, words_of

#: Shingles of a block of documents that are compared in one task.
BLOCK_SHINGLES = 1 << 18
#: About how many members of a family are compared with all others before the rest.
GUIDES = 8
BITS = 16
#: Documents with one index key that are compared by signature; of more, each counts as near the first.
NEIGHBOURS = 4000


def chunks_needed(places: int, percent: int, miss: float) -> int:
    """Least m for which more than 2m - 1 of the places differ with probability below ``miss``."""
    differs = 1 - percent / 100
    tail, most = 1.0, -1
    while tail >= miss and most < places:
        most += 1
        tail -= comb(places, most) * differs**most * (1 - differs) ** (places - most)
    return min(places // 2, (most + 2) // 2)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text as sorted hashes, text after text, and where each text's begin.

    ASCII capitals count as small letters. A text of fewer than n words has
    its whole word sequence as its one shingle; one without words has none.
    """
    words = words_of(texts, NOT_BLANK, lower=True)
    starts, hashes = words.runs(n)
    edges = np.searchsorted(starts, words.first)
    sets = []
    for i in range(len(texts)):
        own = hashes[edges[i] : edges[i + 1]]
        count = words.first[i + 1] - words.first[i]
        if 0 < count < n:
            value = int(count)
            for h in words.hashes[words.first[i] : words.first[i + 1]]:
                value = (value * 0x9E3779B97F4A7C15 + int(h)) % (1 << 64)
            own = mix(np.array([value], np.uint64))
        sets.append(np.unique(own))
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """Lowest b bits of the smallest hash value per place, for each nonempty set: rows x places."""
    odd = mix(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(first) - 1, places), np.uint64)
    for j in range(places):
        smallest = np.minimum.reduceat(mix_fast(shingles, odd[j]), first[:-1])
        out[:, j] = mix(smallest) & np.uint64((1 << BITS) - 1)
    return out


def mix_fast(values: np.ndarray, odd: np.uint64) -> np.ndarray:
    """A different order of the values for each odd factor."""
    x = values * odd
    return (x ^ (x >> np.uint64(32))) * odd


def index_keys(signature: np.ndarray, chunks: int) -> np.ndarray:
    """For each chunk and each of its places, a hash of the chunk without that place: rows x places."""
    keys = []
    for c, places in enumerate(np.array_split(np.arange(signature.shape[1]), chunks)):
        for left_out in places:
            value = np.full(len(signature), (c << 16) + int(left_out), np.uint64)
            for j in places[places != left_out]:
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + signature[:, j])
            keys.append(value)
    return np.stack(keys, axis=1)


def fingerprints(docs: DataFrame, n: int, percent: int, places: int, miss: float) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the set, the index keys and the signature's bytes (both empty for an empty set)."""
    chunks = chunks_needed(places, percent, miss)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(part.column("text"), n)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                sums = [np.zeros(len(sizes), np.uint64) for _ in range(2)]
                keys, marks = np.empty((0, places), np.uint64), [b""] * len(sizes)
                if len(full):
                    for k in range(2):
                        sums[k][full] = np.add.reduceat(mix(shingles, k + 1), first[full])
                    signature = signatures(shingles, np.append(first[full], first[-1]), places)
                    keys = index_keys(signature, chunks)
                    for i, mark in zip(full, signature.astype(np.uint16)):
                        marks[i] = mark.tobytes()
                at = np.cumsum([0, *np.where(sizes > 0, places, 0)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), *map(long_column, sums), list_column(long_column(keys.ravel()), at), pa.array(marks, pa.binary())],
                    ["doc_id", "n_shingles", "set_1", "set_2", "keys", "signature"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, keys array<bigint>, signature binary")


def near_signatures(signatures: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all rows that differ in at most ``most`` places, directly or over others."""
    group, found = np.arange(len(signatures)), []
    for i in range(len(signatures) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        for j in others[(signatures[others] != signatures[i]).sum(axis=1) <= most]:
            if group[j] != group[i]:
                found.append((i, j))
                group[group == group[j]] = group[i]
    return found


def candidate_links(heads: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between documents that share an index key and whose signatures differ in at most ``most`` places."""
    keys = heads.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "key")
    few = members.where(F.col("n") <= NEIGHBOURS).select("key", "doc_id").join(heads.select("doc_id", "signature"), "doc_id")

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            key, ids = (rows[c].to_numpy() for c in ("key", "doc_id"))
            marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(len(key), -1)
            edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            pairs = [(a + i, a + j) for a, b in zip(edges, edges[1:]) for i, j in near_signatures(marks[a:b], most)]
            one, other = np.array(pairs, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(ids[one]), pa.array(ids[other])], ["a", "b"])

        for batch in batches:
            if len(batch) == 0:
                continue
            held.append(batch)
            last = batch.column("key").to_numpy()
            cut = int(np.searchsorted(last, last[-1]))  # the last key may go on in the next batch
            if cut or held[0].column("key")[0].as_py() != last[-1]:
                yield links(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                held = [batch.slice(cut)]
        if held:
            yield links(pa.Table.from_batches(held))

    near = few.repartition("key").sortWithinPartitions("key").select("key", "doc_id", "signature").mapInArrow(compare_groups, "a bigint, b bigint")
    return near.unionByName(members.where(F.col("n") > NEIGHBOURS).select("a", F.col("doc_id").alias("b")))


def links_between(sizes: np.ndarray, shingles: np.ndarray, seeks: np.ndarray, meets: np.ndarray,
                  component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links from documents that seek to documents that may be met, as row numbers.

    Sets lie one after another in ``shingles``. Documents that are in one
    component already, by earlier links or as given, are not compared again,
    and neither are sets whose sizes alone rule a link out.
    """
    first = np.concatenate([[0], np.cumsum(sizes)])
    _, token = np.unique(shingles, return_inverse=True)
    _, group = np.unique(component, return_inverse=True)
    own, meets = np.zeros(len(token), bool), meets & (sizes > 0)
    found = []
    for i in np.flatnonzero(seeks):
        meets[i] = False  # it meets all others now
        fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        others = np.flatnonzero(meets & fits & (group != group[i]))
        if len(others) == 0:
            continue
        mine = token[first[i] : first[i + 1]]
        own[mine] = True
        theirs, at = gather(token, first[:-1], sizes, others)
        common = np.add.reduceat(own[theirs], at[:-1], dtype=np.int64)
        own[mine] = False
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if group[j] != group[i]:
                found.append((i, j))
                group[group == group[j]] = group[i]
    return found


def with_shingles(spark: SparkSession, docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """Each member (by doc_id) with the shingle set of its text; a repeated doc_id gives a row for each text."""
    columns = members.columns

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(part.column("text"), n)
                own = [part.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*own, list_column(long_column(shingles), first)], [*columns, "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts = mark_listed(spark, texts, members, "listed").where("listed").join(members, "doc_id")
    schema = StructType([*members.schema, StructField("shingles", ArrayType(LongType()))])
    return texts.select(*columns, "text").mapInArrow(sets, schema)


def compare(rows: DataFrame, where: list[str], percent: int) -> DataFrame:
    """Links (a, b) among the rows of each place: doc_id, component, seeks, meets and shingles."""

    def links(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, component, seeks, meets = (group[c].to_numpy() for c in ("doc_id", "component", "seeks", "meets"))
        lists = group["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        found = links_between(sizes, lists.flatten().to_numpy(), seeks, meets, component, percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return rows.select(*where, "doc_id", "component", "seeks", "meets", "shingles").groupBy(*where).applyInArrow(links, "a bigint, b bigint")


def confirmed_links(spark: SparkSession, docs: DataFrame, families: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that join the members of each family whose whole sets are similar enough.

    A family with many shingles is cut into blocks by a hash of doc_id. First
    each block is compared within itself and with a few guides, members that
    go to all blocks. This joins most of a family of near copies. Then the
    documents outside the family's largest component meet the blocks, so that
    no link is missed; the work grows with those documents, not with the
    square of the family.
    """
    totals = families.groupBy("family").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("members"))
    members = kept(spark, families.join(totals, "family").select(
        "doc_id", "family", "n_shingles", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        ((F.col("doc_id") == F.col("family")) | (F.pmod(F.xxhash64("doc_id", F.lit("guide")), "members") < GUIDES)).alias("guide"),
    ).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "members")

    yes, no = F.lit(True), F.lit(False)
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = with_shingles(spark, docs, members, n).withColumn("block", F.explode(F.when(F.col("guide"), every_block).otherwise(F.array("block"))))
    placed = placed.withColumns({"component": F.col("doc_id"), "seeks": yes, "meets": yes})
    near = kept(spark, compare(placed, ["family", "block"], percent), "near")

    cut = members.where("blocks > 1")
    if cut.isEmpty():
        return near
    joined = components(spark, near).withColumnRenamed("node", "doc_id")
    cut = kept(spark, cut.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "joined")
    sizes = cut.groupBy("family", "component").agg(F.sum("n_shingles").alias("size"))
    rest = sizes.groupBy("family").agg(F.max_by("component", "size").alias("largest"), (F.sum("size") - F.max("size")).alias("outside"))
    rest = rest.where("outside > 0").withColumn("parts", F.ceil(F.col("outside") / BLOCK_SHINGLES).cast("int")).drop("outside")
    cut = with_shingles(spark, docs, cut.join(rest, "family"), n)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts").cast("int")
    seekers = cut.where("component != largest").withColumn("part", part).withColumn("block", F.explode(every_block))
    met = cut.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = seekers.withColumns({"seeks": yes, "meets": no}).unionByName(met.withColumns({"seeks": no, "meets": yes}))
    return near.unionByName(compare(placed, ["family", "block", "part"], percent))


def near_duplicates(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80,
                    places: int = 32, miss: float = 1e-4) -> DataFrame:
    """Component of near-duplicates for every document.

    Documents are linked if their sets of n-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. Returns doc_id, n_shingles,
    component_id (smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id). Null or wordless texts have no shingles and
    no links. Rows with equal sets are one class, so copies cost one row
    each. Rows with a null doc_id are left out; the rows of a repeated doc_id
    are one document with several texts, and each gets a row. Other columns
    of ``docs`` are ignored.
    """
    docs = docs.where("doc_id is not null")
    prints = kept(spark, fingerprints(docs, n, percent, places, miss), "fingerprints")
    same = ["n_shingles", "set_1", "set_2"]
    classes = kept(spark, prints.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")
    heads = prints.where("n_shingles > 0").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    candidates = candidate_links(heads, 2 * chunks_needed(places, percent, miss) - 1)
    families = components(spark, candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    families = families.join(heads.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id")
    found = components(spark, confirmed_links(spark, docs, families, n, percent))
    groups = classes.join(found, classes["first"] == found["node"], "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    out = prints.join(groups, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))

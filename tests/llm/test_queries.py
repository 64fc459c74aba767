"""The jobs over whole tables, on made-up rows: counts and checksums against plain Python."""

import hashlib
import re
from zlib import crc32

import pytest

from feedyard.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}
ITEM = "Ten WORDS in a row make one whole window, or ten"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_docs):
    from feedyard.session import fresh_dir

    path = fresh_dir(spark, "test")
    more = [(100, f"x {ITEM} of them {ITEM}", None, 1), (101, "Under the MIT License; Apache License, version 2. CC BY NC cc-by-nc under the mit license", None, 1)]
    docs = odd_docs.unionByName(spark.createDataFrame(more, odd_docs.schema))
    docs.write.parquet(f"{path}/documents.parquet")
    items = [("b10", ITEM), ("b9", "words " + ITEM), ("b2", ITEM.lower()), ("none", None), ("absent", "not in any document at all")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    docs.selectExpr("doc_id", "cast(length(text) > 500 as int) as quality").where("quality is not null").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_contamination_checksums(spark, folder, texts):
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, folder).collect()}
    words = {i: len(ALNUM.findall(t.translate(LOWER))) for i, t in texts.items()}
    assert found == {i: (n, 0, 0, sha(""), False) for i, n in words.items()} | {100: (words[100], 22, 3, sha("b10,b2,b9"), True)}


def test_passage_checksums(spark, folder, texts):
    first, expected = {}, {}
    for i, t in sorted(texts.items()):
        w, gone = WORD.findall(t), set()
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j : j + 13]), i) < i:
                gone |= set(range(j, j + 13))
        expected[i] = (len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone)))
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages_removed(spark, folder).collect()} == expected


def test_license_places(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in queries.license_notices(spark, folder).collect():
        w = ALNUM.findall(texts[r.doc_id].translate(LOWER))
        places = [(i, x) for p, x in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert r.doc_id != 101 or r.n_base == 5


def longest_repeats(words):
    """For each word, the longest run from it on that starts elsewhere in the text too."""
    return [max((next((k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]), 0) for j in range(len(words)) if j != i), default=0)
            for i in range(len(words))]


def test_quality_verdicts(spark, folder, texts):
    for r in queries.repetition_quality(spark, folder).collect():
        w = WORD.findall(texts[r.doc_id])
        if len(w) > 300:
            continue  # the plain search takes the square of a text's length
        longest = longest_repeats(w)
        covered = {i + k for i, n in enumerate(longest) if n >= 10 for k in range(n)}
        bad = r.base_failed or len(covered) > 0.4 * len(w) or max(longest, default=0) > 0.3 * len(w)
        assert (r.n_covered_words, r.n_longest_repeat, r.kept) == (len(covered), max(longest, default=0), not bad)


def test_a_third_of_the_scored_documents_is_held_out(spark, folder, texts):
    found = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())


def test_every_document_has_one_row(spark, folder, texts):
    for job in (queries.near_duplicate_documents, queries.repeated_lines_removed, queries.piece_variants):
        assert sorted(r.doc_id for r in job(spark, folder).select("doc_id").collect()) == sorted(texts)

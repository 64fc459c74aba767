"""Periodic runs against a plain search over all periods."""

import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from feedyard.llm.periodic_runs import periodic_runs, runs_of
from feedyard.llm.queries import run_summaries
from feedyard.llm.words import NOT_BLANK, words_of


def plain_runs(words, shortest=24, times=3):
    found = {}
    for q in range(1, len(words) // times + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(shortest, times * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


blocks = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=9), st.integers(1, 5)), max_size=5)


@settings(max_examples=300, deadline=None)
@given(st.lists(blocks, min_size=1, max_size=3), st.sampled_from([(24, 3), (6, 3), (4, 2), (12, 4)]))
def test_runs_equal_a_plain_search(texts, limits):
    texts = [[w for block, n in text for w in block * n] for text in texts]
    words = words_of(pa.array([" ".join(t) for t in texts]), NOT_BLANK, lower=False)
    plain = [(start + int(words.first[i]), length, q) for i, t in enumerate(texts) for start, length, q in plain_runs(t, *limits)]
    assert runs_of(words, *limits) == plain


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents_keep_one_period_of_each_run(spark, odd_docs, no_docs):
    draw = random.Random(5)
    tail = " ".join(f"w{draw.randrange(50)}" for _ in range(37))
    more = spark.createDataFrame([(900, f"start {tail}\n{tail} {tail}\t{tail}", "en", 1), (900, "na " * 30, "en", 1)], odd_docs.schema)
    docs = odd_docs.unionByName(more)
    found = periodic_runs(docs).collect()
    expected = []
    for r in docs.collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 5000 else []  # the longest text is random words
        expected.append((r.doc_id, runs, collapsed(words, runs)))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in found) == sorted(expected)
    assert periodic_runs(no_docs).count() == 0


def test_summaries_name_the_run_repeated_most(spark):
    text = "a b " * 15 + "x " + "c d e " * 9 + "y " + "f g " * 15
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in run_summaries(docs).collect()}
    runs = plain_runs(text.split())
    start, length, q = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0]))
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (3, start, length, q, 1000 * length // q)
    assert all((r.n_runs, r.start, r.exponent_milli) == (0, None, None) and r.runs_sha256 and r.collapsed_sha256 for r in (found[2], found[3]))

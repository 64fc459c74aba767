"""Each corpus operator against a plain statement of what it computes, on small made-up rows with odd ones among them."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from feedyard.llm.components import components, mark_listed
from feedyard.llm.decontamination import benchmark_hits
from feedyard.llm.html_layout import page_texts, render
from feedyard.llm.licenses import _automaton, evaluate, scan, scan_licenses
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm import near_duplicates as near_duplicates_module
from feedyard.llm.near_duplicates import candidate_links, chunks_needed, fingerprints, index_keys, near_duplicates
from feedyard.llm.pieces import Segmenter, encode_pieces, read_pieces
from feedyard.llm.quality_classifier import isotonic, score_quality
from feedyard.llm.repetition_rules import repetition_rules
from feedyard.llm.substring_dedup import drop_repeated_passages
from feedyard.llm.web_archives import archive_pages, inflate, record, split_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_components_take_the_smallest_id_along_chains(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(5, 30), (40, 41), (41, 40), (7, 7)]
    found = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 5 for i in [5, *range(10, 31)]}, 40: 40, 41: 40}


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(0)
    chunks = chunks_needed(32, 80, 1e-4)
    for _ in range(200):
        a = rng.integers(0, 1 << 16, (1, 32)).astype(np.uint64)
        b = a.copy()
        b[0, rng.choice(32, 2 * chunks - 1, replace=False)] += np.uint64(1)
        assert set(index_keys(a, chunks)[0]) & set(index_keys(b, chunks)[0])


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, odd_docs, n, percent):
    sets = {}
    for d, t in texts(odd_docs).items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[d] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, odd_docs, n, percent).collect()}
    assert found == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_pages_that_share_only_a_footer_form_no_family(spark, monkeypatch):
    footer = " ".join(f"foot{i}" for i in range(75))
    draw = random.Random(4)
    rows = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(125)) + " " + footer) for i in range(600)]
    rows += [(1000 + i, rows[i][1] + " more") for i in range(0, 600, 50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    heads = fingerprints(docs, 5, 80, 32, 1e-4)
    linked = components(spark, candidate_links(heads, 2 * chunks_needed(32, 80, 1e-4) - 1)).groupBy("component").count()
    assert linked.agg(F.max("count")).first()[0] < 20
    expected = {i: i - 1000 if i >= 1000 else i for i, _ in rows}
    for neighbours in (4000, 2):  # beyond the second limit documents count as near without a comparison
        monkeypatch.setattr(near_duplicates_module, "NEIGHBOURS", neighbours)
        assert {r.doc_id: r.component_id for r in near_duplicates(spark, docs).collect()} == expected


def test_one_of_each_group_stays_when_rows_repeat(spark):
    a, b = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(1, a), (1, a), (1, a), (2, a), (3, b), (None, a), (None, a)]
    left = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert Counter(map(tuple, left.collect())) == {(1, a): 1, (3, b): 1, (None, a): 2}


@pytest.mark.parametrize("guides", [0, 8])
def test_families_cut_into_blocks_lose_no_link(spark, monkeypatch, guides):
    draw = np.random.default_rng(3)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for d in range(1, 90):  # made-up copies that drift further and further from the first text
        if d % 3 == 0:
            base = [*base[:d], f"new{d}", *base[d + 1 :]]
        words = list(base)
        words[draw.integers(100)] = f"own{d}"
        rows.append((d, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole = {r.doc_id: r.component_id for r in near_duplicates(spark, docs, 3, 85).collect()}
    sets = {d: {tuple(t.split()[i : i + 3]) for i in range(98)} for d, t in rows}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    monkeypatch.setattr("feedyard.llm.near_duplicates.BLOCK_SHINGLES", 1000)
    monkeypatch.setattr("feedyard.llm.near_duplicates.GUIDES", guides)
    assert whole == group == {r.doc_id: r.component_id for r in near_duplicates(spark, docs, 3, 85).collect()}


def test_decontamination_equals_brute_force(spark, odd_docs):
    all_texts = texts(odd_docs)
    items = [(1, all_texts[33]), (2, all_texts[33]), (3, None), (4, ""), (5, "One two"), (6, "one"), (None, "one two"), (7, "日本語 été")]
    windows = {}
    for i, t in items:
        w = ALNUM.findall((t or "").translate(LOWER))
        for j in range(max(1, len(w) - 9) if w and i else 0):
            windows.setdefault(tuple(w[j : j + 10]), set()).add(i)
    expected = {}
    for d, t in all_texts.items():
        w, hit, names = ALNUM.findall((t or "").translate(LOWER)), set(), set()
        for j in range(len(w)):
            for k in {len(x) for x in windows}:
                if len(w) >= j + k and tuple(w[j : j + k]) in windows:
                    hit |= set(range(j, j + k))
                    names |= windows[tuple(w[j : j + k])]
        expected[d] = (len(w), len(hit), sorted(map(str, names)), bool(hit))
    found = benchmark_hits(spark, odd_docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert found.columns[:4] == odd_docs.columns
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()} == expected


def test_repeated_passages_equal_brute_force(spark, odd_docs):
    first, expected = {}, {}
    for d, t in sorted(texts(odd_docs).items()):
        w = WORD.findall(t or "")
        gone = set()
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j : j + 13]), d) < d:
                gone |= set(range(j, j + 13))
        expected[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    found = drop_repeated_passages(spark, odd_docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_repeated_lines_equal_brute_force(spark, odd_docs):
    seen, expected = {}, {}
    for d, t in sorted(texts(odd_docs).items()):
        lines = [] if t is None else t.split("\n")
        full = [i for i, x in enumerate(lines) if re.search(r"[^ \t-\r]", x)]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            key = (lines[a], lines[b], lines[c])
            where, last = seen.setdefault(key, (d, c))
            if (where, last) != (d, c):
                gone |= set(range(max(a, last + 1) if where == d else a, c + 1))
        left = None if t is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        expected[d] = (left, len(lines), len(gone))
    found = drop_repeated_lines(spark, odd_docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in found.collect()} == expected


def test_the_first_of_overlapping_passages_stays_whole(spark):
    docs = spark.createDataFrame([(1, "x\nx\nx\nx\nx"), (2, "x\nx\nx\ny")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(spark, docs).collect()} == {1: "x\nx\nx", 2: "y"}


def test_marks_find_all_listed_ids_and_few_others(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"))
    marked = mark_listed(spark, docs, docs.where("doc_id % 100 = 0 or doc_id is null"), "listed")
    assert marked.count() == 20_000 and marked.where("listed and doc_id % 100 = 0").count() == 199
    assert marked.where("listed and doc_id % 100 != 0").count() < 20


def test_different_texts_of_one_id_lose_their_own_repeated_lines(spark):
    own = "\n".join("uvwxyz")
    rows = [(1, "a\nb\nc"), (2, own + "\na\nb\nc\nend"), (2, "short\ntext"), (2, "a\nb\nc\nlast")]
    found = drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed_lines) for r in found) == [(1, "a\nb\nc", 0), (2, "last", 3), (2, "short\ntext", 0), (2, own + "\nend", 3)]


def test_repetition_counts_equal_brute_force(spark, odd_docs):
    found = {r.doc_id: r for r in repetition_rules(odd_docs).collect()}
    for d, t in texts(odd_docs).items():
        w, r = WORD.findall(t or ""), found[d]
        times = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        again = {i + k for i in range(len(w) - 2) if times[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w)) and (not r.kept or not r.base_failed)


def test_one_letter_texts_are_not_repetitions_of_each_other(spark):
    rows = [(i, "some words") for i in range(120)]
    rows[ord("a") + 1], rows[ord("b") + 1] = (1000, "b"), (1001, "a")  # each letter in the text with the other one's number
    found = repetition_rules(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).collect()
    assert len(found) == 120 and {(r.n_repeat_words, r.n_longest_repeat) for r in found} == {(0, 0)}


def test_license_places_and_tag_expressions(spark):
    rows = [
        (1, "Released under the MIT License. under the mit-license"), (2, None), (3, "# SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC\nx"),
        (4, "Apache License, Version 2.0 CC BY-NC"), (5, "underthe mit license"),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 5, "mit")
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels, found[2].score) == (0, 0, None, "", 0.0)
    assert found[3].labels == "gpl-2.0-only,isc,mit" and found[3].permissive
    assert found[4].base_labels == "apache-2,cc-by-nc" and found[5].n_base == 0
    joined = spark.createDataFrame([(1, "x SPDX-License-Identifier: MIT SPDX-License-Identifier: GPL-2.0-only y")], "doc_id int, text string")
    assert [(r.labels, r.permissive) for r in scan_licenses(joined).collect()] == [("gpl-2.0-only,mit", False)]
    assert evaluate("GPL-3.0 or MIT and GPL-2.0") == (["gpl-3.0", "mit", "gpl-2.0"], False)
    assert evaluate("MIT or") is None and evaluate("(MIT") is None and evaluate("MIT)") is None and evaluate("") is None


def test_pieces_decode_without_loss_and_vary_by_seed(spark, odd_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = encode_pieces(odd_docs, model, dropout=0.0).collect()
    reference = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in own:
        if r.decoded is not None and "▁" not in r.decoded:
            assert r.piece_ids == reference.encode(r.decoded)
    runs = [{r.doc_id: r for r in encode_pieces(odd_docs, model, dropout=0.2, seed=s).collect()} for s in (1, 1, 2)]
    assert all({d: r.decoded for d, r in run.items()} == texts(odd_docs) for run in runs)
    assert runs[0] == runs[1] and runs[0][0].piece_ids != runs[2][0].piece_ids


def test_long_and_short_chunks_merge_alike(monkeypatch):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = pa.array(["international understanding of antidisestablishmentarianism  日本語"], pa.large_string())
    found = []
    for most in (100, 0):
        monkeypatch.setattr("feedyard.llm.pieces.SHORT", most)
        found.append(Segmenter(pieces, 0.3, 5).encode(words, np.array([0]))[0].tolist())
    assert found[0] == found[1]


def plain_pieces(word, rank, draw, dropout):
    """One merge at a time, the best-ranked and leftmost first; a skipped one stays out until a neighbour changes."""
    cuts, skipped = list(range(len(word) + 1)), set()
    while True:
        merges = [(rank[word[a:c]], a, b, c) for a, b, c in zip(cuts, cuts[1:], cuts[2:]) if word[a:c] in rank and (a, b, c) not in skipped]
        if not merges:
            return "|".join(word[a:b] for a, b in zip(cuts, cuts[1:]))
        _, a, b, c = min(merges)
        if draw.random() < dropout:
            skipped.add((a, b, c))
        else:
            cuts.remove(b)


def test_every_occurrence_of_a_word_draws_its_own_pieces(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = [p for p, _ in read_pieces(model)]
    rank = {p.decode(): r for p, r in read_pieces(model) if r >= 0}
    docs = spark.createDataFrame([(d, "the understanding " * 500) for d in range(4)], "doc_id bigint, text string")
    found = []
    for r in encode_pieces(docs, model, dropout=0.1).collect():
        cuts = "|".join(pieces[i].decode() for i in r.piece_ids)
        found.append([w.strip("|") for w in re.split(r"(?=\| )", cuts)])
    draw = random.Random(0)
    for word in (" the", " understanding"):
        ways = [[w for w in doc if w.replace("|", "") == word] for doc in found]
        assert all(len(x) == 500 and len(set(x)) > 2 for x in ways)
        shares, expected = Counter(w for x in ways for w in x), Counter(plain_pieces(word, rank, draw, 0.1) for _ in range(2000))
        assert all(abs(shares[w] - expected[w]) < 120 for w in shares | expected)
    assert len({tuple(x) for x in found}) == 4


def test_quality_scores_hold_out(spark, tables_dir, no_docs):
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    found = score_quality(spark, docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    tested = found.where("not trains").join(labels, "doc_id").select((F.col("predicted") == F.col("label")).cast("int").alias("right"))
    assert tested.agg(F.avg("right")).first()[0] > 0.95
    assert found.where("score between 0 and 1").count() == docs.count()
    assert score_quality(spark, docs.limit(3), labels.limit(0), F.lit(True)).select("score").distinct().collect()[0][0] == 0.5
    assert np.allclose(isotonic(np.array([0, 2, 1, 0, 3]), np.array([2, 2, 2, 0, 3])), [0, 0.75, 0.75, 0.75, 1])


def test_archives_give_back_every_page(spark):
    long = "<p>" + "é" * 600
    rows = [(1, "http://a b", long), (2, None, long), (3, "http://c", long + "!"), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u\r\nX: y", "")]
    found = {r.page_id: r for r in archive_pages(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.refers_to} == {1: ("revisit", 2)}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len((h or "").encode()) for i, _, h in rows}
    assert found[6].payload_digest == found[7].payload_digest == "da39a3ee5e6b4b0d3255bfef95601890afd80709"


def test_a_cut_off_archive_is_an_error():
    data = record(1, "u", b"x" * 10, "0", None, "2025-01-01T00:00:00Z")
    assert len(list(split_records(iter([data, data[:5], data[5:]])))) == 2
    with pytest.raises(ValueError):
        list(split_records(iter([data[:-20]])))
    assert list(inflate(iter([]))) == []


def test_page_layout():
    page = """<!doctype html><head><title>no</title><style>p{}</style></head><body>
    <h1>Head</h1><p>One <b>bold</b>, two<br>three<p>next<script>var t="</p>"</script>
    <ul><li>a<li>b<ol><li>c<li>d</ol></ul><div hidden>no</div><div style="display: none">no</div>
    <table><tr><th>name<th>n<tr><td>long name<td>1</table><pre>x  y
  z</pre>end &amp; more</body>"""
    assert render(page) == (
        "Head\n\nOne bold, two\nthree\n\nnext\n\n- a\n- b\n  1. c\n  2. d\n\nname       n\nlong name  1\n\nx  y\n  z\n\nend & more")
    assert render("<div>" * 5000 + "deep") == "deep" and render("</p></table><td>x") == "x" and render("") == ""


def test_an_open_head_or_closed_drawing_hides_nothing():
    assert render('<html><head prefix="og: x"><title>t</title><p>Text') == "Text"
    assert render("<head><meta charset=utf-8>\n<style>p{}</style>\nText <b>bold</b>") == "Text bold"
    assert render("<head><title>t</title><noscript><img src=x></noscript><script>x</script></head>Text") == "Text"
    assert render('<p>One <svg class="x"/>two</p><p>three <svg><path d=""/><text>no</text></svg>four') == "One two\n\nthree four"


def test_long_cells_leave_the_columns_aligned():
    prose, link = "some words of a long cell " * 5, "http://a/" + "x" * 70
    lines = render(f"<table><tr><td>a<td>b<td>{prose}<tr><td>{prose}<td>right<tr><td>{link}<td>below</table>").split("\n")
    assert lines[0] == "a".ljust(lines[1].index("right")) + "b      " + prose.strip()
    assert lines[-2] == link and lines[-1].index("below") == lines[1].index("right") <= 62
    assert " ".join(x[:60].strip() for x in lines[1:-2]) == prose.strip()


def test_tall_and_wide_cells_keep_their_columns():
    html = ("<table><tr><th rowspan=2>Region<th colspan=2>Sales<tr><td>2024<td>2025<tr><td rowspan=0>North<td>1<td>2"
            "<tr><td>3<td rowspan=x>4</table>")
    assert [re.split(r"\s{2,}|\s\|\s", line.rstrip()) for line in render(html).splitlines()][1:] == [["", "2024", "2025"], ["North", "1", "2"], ["", "3", "4"]]


def test_long_texts_after_tags_and_many_tags_are_scanned():
    prose = "the software may be used by anyone " * 30_000
    found = scan(f"SPDX-License-Identifier: MIT {prose} under the MIT License {prose}", _automaton())
    assert found[1:6] == (1, 210_004, 210_004, "mit", "mit") and found[7] is True
    assert scan("SPDX-License-Identifier: BSL-1.0\n" * 3000, _automaton())[5:] == ("bsl-1.0", 1.0, True)


def test_archives_of_many_records_and_of_swelling_chunks_are_split():
    payloads = [b"x" * (i % 50) for i in range(20_000)] + [bytes(5 << 20)]
    packed = zlib.compress(b"".join(record(i, None, p, "d", None, "t") for i, p in enumerate(payloads)), wbits=31)
    sizes = [len(x) for _, x in split_records(inflate(iter([packed])))]
    assert len(sizes) == len(payloads) and sizes[-1] > 5 << 20


def test_pages_keep_rows(spark):
    rows = [(1, "u", None), (2, None, "<p>a"), (2, None, "<p>a")]
    found = page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r.page_id, r.text or "") for r in found) == [(1, ""), (2, "a"), (2, "a")]


def test_empty_tables(spark, no_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    nothing = no_docs.select(F.col("doc_id").alias("item_id"), "text")
    for found in (
        near_duplicates(spark, no_docs), benchmark_hits(spark, no_docs, nothing), drop_repeated_passages(spark, no_docs),
        drop_repeated_lines(spark, no_docs), repetition_rules(no_docs), scan_licenses(no_docs), encode_pieces(no_docs, model),
        score_quality(spark, no_docs, no_docs.select("doc_id", F.lit(1).alias("label")), F.lit(True)),
        archive_pages(spark, no_docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))),
    ):
        assert found.count() == 0


def test_an_empty_benchmark_hits_nothing(spark, odd_docs, no_docs):
    found = benchmark_hits(spark, odd_docs, no_docs.select(F.col("doc_id").alias("item_id"), "text"))
    assert found.count() == odd_docs.count() and found.where("contaminated").count() == 0

"""Each stage from documents to pieces, and all of them together, on made-up rows whose columns clash with results."""

import random

import pytest

from corpus_pipeline import STAGES, drop_lines, keep_by_quality, keep_one_of_each_group, keep_uncontaminated, run


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


SCHEMA = "doc_id bigint, text string, n_chars int, kept string, n_words int, n_lines int, contaminated string, `a.b` int"
PASSAGE = "first of some lines\nsecond of some lines\nthird of some lines\n"
ITEM = "these ten words stand in an item of the benchmark table"
TEXTS = {
    1: prose(1, 120), 2: prose(1, 120) + " end", 3: PASSAGE + prose(2, 90), 4: PASSAGE + prose(3, 90),
    5: f"{prose(4, 60)} {ITEM} {prose(5, 60)}", 6: "too short", 7: "again and again " * 60, 8: None, 9: "",
}


def documents(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "own", -i, 7, "own", i) for i, t in texts.items()], SCHEMA)


@pytest.fixture()
def folder(spark, workdir):
    documents(spark, TEXTS).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([("b1", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


@pytest.mark.parametrize(("stage", "stays"), [
    (keep_by_quality, {1, 2, 3, 4, 5}), (drop_lines, set(TEXTS)), (keep_one_of_each_group, set(TEXTS) - {2}), (keep_uncontaminated, set(TEXTS) - {5}),
])
def test_a_stage_keeps_clean_documents_with_their_own_columns(spark, folder, stage, stays):
    docs = documents(spark, TEXTS)
    found = stage(spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == stays
    assert all((r.kept, r.n_words, r.n_lines, r.contaminated, r["a.b"]) == ("own", -i, 7, "own", i) for i, r in rows.items())
    expected = TEXTS | ({4: TEXTS[4].removeprefix(PASSAGE)} if stage is drop_lines else {})
    assert {i: r.text for i, r in rows.items()} == {i: expected[i] for i in stays}
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)


def test_all_stages_leave_pieces_of_the_clean_texts(spark, folder):
    found = {r.doc_id: r.decoded for r in run(spark, folder).collect()}
    assert found == {1: TEXTS[1], 3: TEXTS[3], 4: TEXTS[4].removeprefix(PASSAGE)}


def test_stages_take_no_documents(spark, folder):
    for _, stage in STAGES:
        assert stage(spark, documents(spark, {1: None}).where("false"), folder).count() == 0

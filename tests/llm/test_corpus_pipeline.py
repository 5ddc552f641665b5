"""Stages of the corpus pipeline on small documents made up for these tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, span string, document string"


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def table(spark, texts: dict):
    """Documents with extra columns whose names the stages use inside."""
    return spark.createDataFrame([(i, t, len(t or ""), "s", "d") for i, t in texts.items()], SCHEMA)


def test_repeated_passages_are_cut_once(spark):
    passage = invented(1, 30)
    texts = {1: f"{passage} first", 2: f"second {passage}", 3: passage, 4: None, 5: "", 6: "short"}
    docs = table(spark, texts)
    left = corpus_pipeline.cut_repeats(spark, docs, "")
    assert left.schema.names == docs.schema.names
    rows = {r.doc_id: r for r in left.collect()}
    assert rows.keys() == {1, 2, 4, 5, 6}
    assert {i: rows[i].text for i in (1, 4, 5, 6)} == {i: texts[i] for i in (1, 4, 5, 6)}
    assert rows[2].text.strip() == "second" and rows[2].n_chars == len(rows[2].text) and rows[2].span == "s"


def test_one_of_each_class_stays(spark):
    base = invented(2, 100)
    near = base.replace(base.split()[50], "changed")
    docs = table(spark, {4: base, 2: near, 9: base, 7: invented(3, 100), 5: None, 6: "", 8: ""})
    docs = docs.unionByName(docs.where("doc_id = 7"))
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 6, 7, 7, 8]


def test_stages_take_empty_tables(spark):
    docs = table(spark, {1: "x"}).limit(0)
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeats, corpus_pipeline.pack):
        assert stage(spark, docs, "").count() == 0

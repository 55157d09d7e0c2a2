"""The stages of the corpus pipeline on small tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


@pytest.fixture
def docs(spark):
    return lambda rows: spark.createDataFrame([(i, t, lang, "s", len(t or ""), "k") for i, t, lang in rows], SCHEMA)


def pairs(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def prose(seed, words=120):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghijklmnoprstuvwy", k=random.randint(2, 9))) for _ in range(words))


def test_language_keeps_texts_with_letters(spark, docs):
    english, german = "the cat sat on the mat and looked at the dog " * 20, "der Hund und die Katze liegen auf dem Sofa " * 20
    rows = [(1, english, "en"), (2, german, "de"), (2, english + "again", None), (None, german, None), (4, None, "en"), (5, "", None), (6, "12 %", None)]
    table = docs(rows)
    kept = pipeline.language(spark, table, "")
    assert kept.columns == table.columns
    assert pairs(kept) == pairs(table.where("doc_id <= 2 OR doc_id IS NULL"))


def test_exact_copies_are_judged_by_their_text(spark, docs):
    rows = [(1, "only here", "en"), (1, "copied", "en"), (2, "COPIED", "en"), (None, "copied", "en"), (None, "no id", "en"),
            (None, "No id", "en"), (3, "twice", "en"), (3, "twice", "en"), (4, None, "en"), (5, "", "en"), (6, "other copied", "en")]
    table = docs(rows)
    kept = pairs(pipeline.exact_copies(spark, table, ""))
    nameless = [text for i, text in kept if i is None]
    assert len(nameless) == 1 and nameless[0].lower() == "no id"
    assert [x for x in kept if x[0] is not None] == [(1, "only here"), (2, "COPIED"), (3, "twice"), (5, ""), (6, "other copied")]


def test_near_copies_leave_one_of_each_group(spark, docs):
    text = prose(1, 400)
    near = text + " end"
    rows = [(1, text, "en"), (2, near, "en"), (2, prose(2), "en"), (None, prose(3), "en"), (7, prose(4), "en")]
    assert pairs(pipeline.near_copies(spark, docs(rows), "")) == pairs(docs([rows[0], *rows[2:]]))


def test_leaking_documents_go_whatever_their_id(spark, docs, tmp_path):
    item = prose(5, 40)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{prose(6)} {item} {prose(7)}", "en"), (None, item, "en"), (1, prose(8), "en"), (None, prose(9), "en"), (3, None, "en")]
    assert pairs(pipeline.benchmark_passages(spark, docs(rows), str(tmp_path))) == pairs(docs(rows[2:]))


def test_packing_places_every_document(spark, docs):
    rows = [(1, "a b", "en"), (1, "c", "en"), (None, "d", "en"), (4, None, "en"), (4, None, "en")]
    placed = pipeline.packing(spark, docs(rows), "")
    assert placed.count() == len(rows)
    assert placed.agg(F.sum("length")).first()[0] == placed.agg(F.sum("doc_tokens")).first()[0]


def test_an_empty_table_passes_all_stages(spark, docs, tmp_path):
    docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0

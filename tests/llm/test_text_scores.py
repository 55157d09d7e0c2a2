"""Language, quality, licence and benchmark scans on small and held-out rows."""

import os

import pytest
from pyspark.sql import functions as F

from mailplan.llm.decontaminate import contaminated, tile
from mailplan.llm.language import CrossParser, language_id, language_of, language_samples
from mailplan.llm.licences import evaluate, licence_scan, scan_text
from mailplan.llm.quality import QualityModel, difference, learn_quality, quality_score, quality_scores


def plain_phrases(text, sample):
    """Longest pieces of ``text`` that occur in ``sample``, one after the other."""
    count = at = 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at:at + n + 1] in sample:
            n += 1
        at, count = at + n, count + 1
    return count


def test_phrases_equal_a_search_by_substring():
    samples = (("x", "the cat sat on the mat and the cat ran"), ("y", "le chat est sur la table"))
    texts = ["the cat sat", "la table est sur le chat", "on the table", "qqq the", "", "123 !", "a"]
    _, worded, found = CrossParser(samples).phrases(texts)
    assert worded.tolist() == [True] * 4 + [False, False, True]
    for k, (_, sample) in enumerate(samples):
        for text, n in zip(texts[:4], found[:4, k]):
            assert n == plain_phrases(text, sample)


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "le chat est sur la table", "fr"), (3, None, "de"),
                                  (4, "text", None), (5, "", "en")], "doc_id long, text string, lang string")
    samples = language_samples(docs)
    assert [s[0] for s in samples] == ["en", "fr"]
    rows = spark.createDataFrame([("the mat",), ("la table",), (None,), ("",), ("12 .",), ("the cat " * 50_000,)], "text string")
    assert [r.l.lang for r in rows.select(language_of("text", samples).alias("l")).collect()] == ["en", "fr", "und", "und", "und", "en"]
    assert {r.l.lang for r in rows.select(language_of("text", ()).alias("l")).collect()} == {"und"}
    assert language_samples(docs.limit(0)) == ()


def test_held_out_languages_are_found(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_held_out_quality_is_ranked(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.93


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1), (9, 0), (None, None)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    scores = [r.s for r in docs.select(quality_score("text", model).alias("s")).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert difference("", b"a" * 8, b"b" * 8) == 0
    assert isinstance(model, QualityModel)


@pytest.mark.parametrize("expression, want", [
    ("MIT", (["mit"], True)),
    ("MIT OR GPL-2.0-only", (["gpl", "mit"], True)),
    ("MIT AND GPL-2.0-only", (["gpl", "mit"], False)),
    ("MIT OR Apache-2.0 AND GPL-3.0", (["apache", "gpl", "mit"], True)),
    ("(MIT OR Apache-2.0) AND GPL-3.0", (["apache", "gpl", "mit"], False)),
    ("Apache-2.0 WITH LLVM-exception", (["apache"], True)),
    ("MIT and more prose", (["mit"], True)), ("MIT and see LICENSE", (["mit"], True)), ("mitigate this", ([], None)),
    ("LicenseRef-Own AND Artistic-2.0", (["artistic-2.0", "licenseref-own"], False)),
    ("MIT OR", ([], None)), ("(MIT", ([], None)), ("MIT)", ([], None)), ("", ([], None)), ("OR MIT", ([], None)),
])
def test_licence_expressions(expression, want):
    assert evaluate(expression) == want


def test_licence_places_count_words():
    n, places, first, last, base, labels, expressions, met, score = scan_text(
        "Under the MIT-License, or the mit license.\nSPDX-License-Identifier: Apache-2.0 OR ISC\nsome BSD license")
    assert (n, places, first, last, base) == (19, 2, 2, 6, "mit")
    assert labels == "apache,bsd,isc,mit" and expressions == ["Apache-2.0 OR ISC"] and met == [True] and 0 < score < 1
    assert scan_text("submit license cc  byé")[1] == 0


def test_licence_scan_of_odd_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("CC BY " * 20_000,)], "text string")
    got = [r.s for r in rows.select(licence_scan("text").alias("s")).collect()]
    assert [(s.n_words, s.n_base, s.first_word, s.last_word, s.labels) for s in got] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (40_000, 20_000, 0, 39_998, "cc-by")]


def test_tiles_do_not_overlap_and_prefer_long_runs():
    doc, item = list("xxabcdefgyyabcq"), list("abcdefgabc")
    assert tile(doc, item, 3) == [(2, 0, 7), (11, 7, 3)]
    assert tile([], item, 3) == tile(doc, list("zzz"), 3) == []
    assert tile(list("aaaaaaaa"), list("aaaaaa"), 2) == [(0, 0, 6)]


def test_reordered_and_partial_passages(spark):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words)
    docs = spark.createDataFrame([
        (1, f"before {item} after", 0), (2, " ".join(["x", *words[20:], "y", *words[:20]]), 0), (3, " ".join(words[:20]), 0),
        (4, None, 0), (5, "", 0), (6, "a short one", 0), (7, (item + " ").upper() * 500, 0)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, item), (10, item), (11, None), (12, "..."), (13, "short one")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.coverage) for r in contaminated(docs, bench).collect())
    assert got == [(1, 10, 1.0), (2, 10, 1.0), (6, 13, 1.0), (7, 10, 1.0)]
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in contaminated(docs, bench, block_chars=5).collect()) == got
    assert contaminated(docs, bench.limit(0)).count() == contaminated(docs.limit(0), bench).count() == 0

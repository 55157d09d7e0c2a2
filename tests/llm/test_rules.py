"""Measures of the quality rules against plain loops, and the cascade that applies the rules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from mailplan.llm.rules import STYLE_RULES, by_rejection_per_cost, measures, passes, rule_verdicts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark):
    random.seed(7)
    parts = ["a", "b", "ü", "😀", "c|d", "#", " ", "\x0b", "\n", "\n", " ", "\t", "$%", "\0", "end.", "\r\n"]
    texts = [None, "", " ", "\n\n", "one", "one two", "a b c a b c", "a b c\na b c\n a b c\n", "x " * 3000] + [
        " ".join(random.choice(parts) for _ in range(random.randint(1, 80))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")
    found = measures(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:] == expected(texts[r.doc_id]), texts[r.doc_id]


def test_rules_that_reject_much_for_little_come_first():
    assert by_rejection_per_cost({"slow": (0.5, 5.0), "idle": (0.0, 0.1), "quick": (0.2, 0.1), "b": (0.1, 1.0)}) \
        == ["quick", "b", "slow", "idle"]


def test_a_rejected_row_skips_later_rules(spark):
    rules = {"first": "id < 5", "second": "raise_error('tried') IS NULL"}
    assert spark.range(5).where(passes(rules, ["first", "second"])).count() == 0
    with pytest.raises(Exception, match="tried"):
        spark.range(6).where(passes(rules, ["first", "second"])).count()


def test_the_order_does_not_change_the_verdict(spark):
    words = "some plain words that nobody would want to throw away today".split()
    random.seed(3)
    plain = lambda n: "\n".join(" ".join(random.sample(words, 8)).capitalize() + "." for _ in range(n))
    # Made up: one good text, and one for each rule.
    texts = {"good": plain(30), "symbols": plain(30).replace(" ", " | "), "capitals": plain(30).upper(),
             "repeated lines": plain(20) + "\nmore of the same\n" * 12, "word length": plain(30).replace(" ", "-").replace("\n", " \n" * 3) + "x " * 30,
             "words without letters": plain(30).replace("a", "1 2 "), "short": "too few", "none": None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {r.doc_id: r.kept for r in rule_verdicts(docs).collect()}
    assert got == {k: k == "good" for k in texts}
    orders = [sorted(STYLE_RULES), sorted(STYLE_RULES, reverse=True)]
    a, b = (sorted(measures(docs).where(passes(STYLE_RULES, o)).select("doc_id").collect()) for o in orders)
    assert a == b
    assert {r.doc_id for r in rule_verdicts(docs, {}, {}).where("kept").collect()} == set(texts)
    assert rule_verdicts(docs.limit(0)).count() == 0

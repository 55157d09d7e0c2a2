"""Periodic runs against a search of every stretch."""

import random

import pytest

from mailplan.llm.periodic import periodic_runs, run_digests


def every_run(words):
    """(start, length, period) of all runs, found by comparing all stretches at all lags."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_all_runs_are_found(letters):
    random.seed(letters)
    texts = []
    for _ in range(400):  # made up: random words with stretches that repeat, some broken by another word
        words = []
        while len(words) < 60:
            part = [random.choice("abcdefghijklmnopqrstuvwxyzäöüß"[:letters]) for _ in range(random.randint(1, 9))]
            words += part * random.choice([1, 1, 2, 4, 5, 6]) + part[:random.randint(0, len(part))]
        texts.append(words)
    for words, (runs, rest, n) in zip(texts, periodic_runs([" ".join(w) for w in texts])):
        assert runs == every_run(words), words
        assert (rest, n) == (collapsed(words, runs), len(words))


def test_long_texts():
    words = "one two three four five".split()
    assert periodic_runs([" ".join(words * 100_000)])[0][0] == [(0, 500_000, 5)]
    half = [str(i) for i in range(50_000)]
    assert periodic_runs([" ".join(half * 4 + ["end"] * 7)])[0][0] == [(0, 200_000, 50_000), (200_000, 7, 1)]


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "a\u00a0b " * 6, 0), (4, "a\u00a0b " * 6, 0), (None, "x y " * 4, 0)]
    found = run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    got = sorted(map(tuple, found.select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()), key=str)
    assert got == [(1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
                   (4, 1, 0, 6, 1, 6000), (4, 1, 0, 6, 1, 6000), (None, 1, 0, 8, 2, 4000)]
    assert run_digests(found.limit(0).selectExpr("doc_id", "'' AS text")).count() == 0

"""Quality rules as a short-circuit cascade: rules that reject many documents for
little work come first, and a rejected document skips the rest."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import texts

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS, SAMPLE_CHARS = 1000, 10_000

# A text that meets one of these conditions on its measures has too little to learn from.
BASE_RULES = {
    "too short": "n_words < 50",
    "repeated phrases": "100 * n_repeat_words > 50 * n_words",
}
# Signs of tables, mark-up remains, lists and spam.
STYLE_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "repeated lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > length(regexp_replace(text, '[^\\\\p{L}]+', ''))",
    "words without letters": "5 * size(filter(words, w -> NOT w RLIKE '\\\\p{L}')) > n_words",
}


def _from(items: str, first: int) -> Column:
    """The elements of an array from place ``first`` on."""
    return F.slice(items, first, F.size(items))


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, text, words, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words) for every row.  A null or empty text has no words and zeros.

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those of them that equal an
    earlier line, and ``n_repeat_words`` the words in windows of three words that occur more than
    once in the text.  Equal windows are neighbours once a text's windows are
    sorted, so the work grows with n log n for a text of n words."""
    rows = texts(docs).withColumn("words", F.array_remove(F.split("text", f"[{SPACES}]+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    windows = F.arrays_zip(*[_from("words", i).alias(f"w{i}") for i in (1, 2, 3)])
    hashes = F.slice(F.transform(windows, lambda w: F.xxhash64(w)), 1, F.greatest(F.size("words") - 2, F.lit(0)))
    places = F.sequence(F.lit(1), F.size("words"))  # more than hashes; a null hash equals none
    rows = rows.withColumn("lines", lines).withColumn(
        "placed", F.sort_array(F.arrays_zip(hashes.alias("hash"), places.alias("at"))))
    twice = F.zip_with("placed", _from("placed", 2), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    rows = rows.withColumn("repeats", F.sort_array(F.array_distinct(F.flatten(F.array_compact(twice)))))
    new_words = F.zip_with("repeats", _from("repeats", 2), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return rows.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"))


def by_rejection_per_cost(estimates: dict[str, tuple[float, float]]) -> list[str]:
    """Rule names by the share of rows they reject for each second they take,
    most first; of equal rules the first in the alphabet."""
    return sorted(estimates, key=lambda name: (-estimates[name][0] / max(estimates[name][1], 1e-9), name))


def estimate(docs: DataFrame, rules: dict[str, str], rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, float]]:
    """Each rule's share of rejected rows and its seconds, on the beginnings of at
    most ``rows`` texts.  The time that any rule takes is not counted.

    The rows are the first that turn up, so only as much of the table is read as
    holds them.  They serve to order the rules, and never decide about a row."""
    first = texts(docs).select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    sample = measures(docs.sparkSession.createDataFrame(first.take(rows), first.schema))

    def run(condition: str) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.expr(f"CAST(coalesce({condition}, false) AS int)"))).first()[0]
        return share or 0.0, time.perf_counter() - began

    run("n_words < 0")  # loads what every run needs
    idle = min(run("n_words < 0")[1] for _ in range(2))
    found = {name: min((run(rule) for _ in range(2)), key=lambda x: x[1]) for name, rule in rules.items()}
    return {name: (share, max(seconds - idle, 1e-3)) for name, (share, seconds) in found.items()}


def passes(rules: dict[str, str], order: list[str]) -> Column:
    """Whether a row meets none of the conditions.  They are tried in ``order``
    up to the first that holds; the order has no effect on the result."""
    verdict = F
    for name in order:
        verdict = verdict.when(F.coalesce(F.expr(rules[name]), F.lit(False)), F.lit(False))
    return verdict.otherwise(F.lit(True)) if order else F.lit(True)


def rule_verdicts(docs: DataFrame, base: dict[str, str] = BASE_RULES, style: dict[str, str] = STYLE_RULES) -> DataFrame:
    """The measures of every row, with ``base_failed`` and ``kept``.

    ``docs`` has doc_id and text; other columns are left behind.  Repeated rows
    are judged one by one, and an empty table gives an empty result.  ``base``
    rules come first; the order of the ``style`` rules is estimated on a sample."""
    measured = measures(docs)
    failed = ~passes(base, list(base))
    order = by_rejection_per_cost(estimate(docs, style)) if style else []
    return measured.select("*", failed.alias("base_failed")).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(style, order)))


def quality_rules(spark, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return rule_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).drop("text", "words")

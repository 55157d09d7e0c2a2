"""Licence notices in texts: identifier tags, notice phrases and the licence
expressions that tags carry."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import ready_workers

# Phrases whose places are counted, with the label each stands for.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices that add a label.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
# First letters of licence identifiers, with the label of their family.
FAMILIES = {
    "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "apache": "apache", "mit": "mit", "bsd": "bsd", "isc": "isc",
    "mpl": "mpl", "epl": "epl", "cc-by": "cc-by", "cc0": "cc0", "unlicense": "public-domain",
}
# Families a corpus may take without further duties than naming the author.
PERMITTED = ("apache", "mit", "bsd", "isc", "cc-by", "cc0", "public-domain")

_GAPS = bytes(32 if i < 48 or 58 <= i < 65 or 91 <= i < 97 or 123 <= i < 128 else i + 32 * (65 <= i < 91)
              for i in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_PART = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*", re.IGNORECASE | re.ASCII)
_OTHER = re.compile(r"licenseref-[a-z0-9.-]+|[a-z0-9-]+-[0-9]+[.][0-9.]+[a-z+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def family(identifier: str) -> str | None:
    """The label of a licence identifier.  One of no known family is its own label if
    it names a version or begins like a reference to a licence text; other words have none."""
    name = identifier.lower()
    known = next((FAMILIES[k] for k in sorted(FAMILIES, key=len, reverse=True)
                  if name.startswith(k) and not name[len(k):len(k) + 1].isalpha()), None)
    return known or (name if _OTHER.fullmatch(name) else None)


def evaluate(expression: str, permitted: tuple[str, ...] = PERMITTED) -> tuple[list[str], bool | None]:
    """The licence labels in an expression, and whether it can be met with
    ``permitted`` families alone (None if it is malformed).

    Operators are moved behind their operands (shunting-yard): WITH binds
    closest, then AND, then OR.  ``a WITH b`` needs only a, since an exception
    widens what a allows.  A word that names no licence ends the expression: what
    follows it, and an operator before it, is prose."""
    waiting: list[str] = []
    values: list[tuple[list[str], bool]] = []

    def reduce() -> None:
        op, right, left = waiting.pop(), values.pop(), values.pop()
        if op == "with":
            values.append(left)
        else:
            met = (left[1] and right[1]) if op == "and" else (left[1] or right[1])
            values.append((left[0] + right[0], met))

    operand = True  # whether one is expected next
    try:
        for part in _PART.findall(expression):
            word = part.lower()
            if word == "(":
                if not operand:
                    return [], None
                waiting.append(word)
            elif word == ")":
                while waiting[-1] != "(":
                    reduce()
                waiting.pop()
            elif word in _BINDS:
                if operand:
                    return [], None
                while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                    reduce()
                waiting.append(word)
                operand = True
            elif not operand:
                break  # prose after the expression
            else:
                label = word if waiting and waiting[-1] == "with" and "exception" in word else family(part)
                if not label:
                    if waiting and waiting[-1] != "(":
                        waiting.pop()
                    break
                values.append(([label], label in permitted))
                operand = False
        while waiting:
            reduce()
        (labels, met), = values
    except (IndexError, KeyError, ValueError):
        return [], None
    return sorted(set(labels)), met


def scan_text(text: str | None) -> tuple:
    """One text's words, base phrase places, first and last such place, labels
    of base phrases, all labels, expressions, whether each can be met, and score.

    Words are runs of digits, a-z and non-ASCII characters after lower-casing A-Z."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").translate(_GAPS).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places, base, labels, tags = [], set(), set(), False
    at = number = 0  # the place looked at last, and the words before it
    for end, phrase in _automaton().iter(line):
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            number += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(number)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tags = True
        else:
            labels.add(NOTICE_PHRASES[phrase])
    expressions = [m.strip() for m in _EXPRESSION.findall(text)] if tags else []
    read = [evaluate(e) for e in expressions]
    labels |= base | {x for found, _ in read for x in found}
    evidence = len(places) + len(labels - base) + 2 * len(expressions)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), expressions, [met for _, met in read], 1 - 0.5 ** min(evidence, 60))


SCAN = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "expressions array<string>, permitted array<boolean>, score double")


def licence_scan(text: str | Column) -> Column:
    """A struct of what ``scan_text`` finds in each whole text.  A null text
    counts as empty: no words, no places, empty labels, score 0."""

    ready_workers()

    @F.pandas_udf(SCAN)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SCAN.split(", ")]
        for s in batches:
            rows = pd.DataFrame([scan_text(t) for t in s], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan.asNondeterministic()(text)


def licence_scans(spark, folder: str) -> DataFrame:
    """Licence notices of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", licence_scan("text").alias("s")).select("doc_id", "s.*")

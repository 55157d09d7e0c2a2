"""Periodic runs in texts: stretches in which the same words come round again and
again, as generators stuck in a loop and boilerplate leave them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import ready_workers

MIN_WORDS = 6
MIN_ROUNDS = 4
BATCH_CHARS = 4_000_000


def _dense_segments(words: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches that can hold runs.

    In a run each word occurs MIN_ROUNDS times or more.  A word that is rarer
    within its segment therefore splits it; smaller segments make further words
    rare, so this goes on until none is.  ``owner`` tells texts apart."""
    at, segment = np.arange(len(words)), owner
    while len(at):
        _, key, count = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = count[key] >= MIN_ROUNDS
        stable, at, old = frequent.all(), at[frequent], segment[frequent]
        if not len(at):
            break
        new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(old) != 0)])
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= MIN_WORDS
        stable, at, segment = stable and long.all(), at[long], segment[long]
        if stable:
            starts = np.flatnonzero(new)
            return list(zip(at[starts].tolist(), (at[np.append(starts[1:], len(at)) - 1] + 1).tolist()))
    return []


def _equal_from(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, going forwards (``step`` 1) or backwards (-1)."""
    total, width = 0, 32
    while True:
        room = min(width, len(words) - max(i, j) if step > 0 else min(i, j) + 1)
        if room <= 0:
            return total
        a, b = (words[i:i + room], words[j:j + room]) if step > 0 else \
            (words[i - room + 1:i + 1][::-1], words[j - room + 1:j + 1][::-1])
        other = np.flatnonzero(a != b)
        if len(other):
            return total + int(other[0])
        total, i, j, width = total + room, i + step * room, j + step * room, width * 2


def _runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in one segment.

    A run of MIN_ROUNDS periods holds at least three multiples of its period, one
    after the other, whose words equal those one period later.  So for each lag only its
    multiples are compared, and the places found are then followed both ways.  A place
    within a run whose period divides the lag belongs to that run."""
    found: list[tuple[int, int, int]] = []
    for lag in range(1, len(words) // MIN_ROUNDS + 1):
        same = words[:-lag:lag] == words[lag::lag]
        places = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        if len(places) > 8:  # a run holds all words between its multiples, too
            for k in (lag // 2, lag // 3, lag // 5, 2 * lag - 1):
                places = places[words[places + k] == words[places + k + lag]]
        done = 0
        for place in places.tolist():
            if place < done or any(s <= place and place + lag < s + n and lag % p == 0 for s, n, p in found):
                continue
            ahead = _equal_from(words, place, place + lag, 1)
            start = place - _equal_from(words, place - 1, place + lag - 1, -1)
            done = place + ahead
            length = done + lag - start
            if length >= max(MIN_WORDS, MIN_ROUNDS * lag):
                found.append((start, length, lag))
    return found


def periodic_runs(texts: list[str]) -> list[tuple[list[tuple[int, int, int]], str, int]]:
    """For each text its runs by start and period, the text without repeats, and its number of words."""
    cut = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(c) for c in cut], np.int64)
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for c in cut for w in c), np.int64, int(sizes.sum()))
    owner, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in _dense_segments(words, owner):
        text = int(owner[start])
        runs[text] += [(start - int(first[text]) + s, n, p) for s, n, p in _runs(words[start:end])]
    out = []
    for own, found in zip(cut, runs):
        kept = np.ones(len(own), bool)
        for s, n, p in found:
            kept[s + p:s + n] = False
        rest = own if kept.all() else [own[i] for i in np.flatnonzero(kept).tolist()]
        out.append((sorted(found, key=lambda r: (r[0], r[2])), b" ".join(rest).decode("utf-8", "surrogatepass"), len(own)))
    return out


FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string, n_words long"


def runs_of(text: str | Column) -> Column:
    """A struct of ``runs``, ``collapsed`` and ``n_words`` for each whole text.

    A run is a stretch of words with smallest period q (words q apart are equal)
    that has at least six words and four periods and that no neighbouring word
    continues.  Words are what stands between ASCII white space; the first is number 0.
    ``collapsed`` has each run's first period only, with one space between words.
    Runs may overlap.  A null or empty text has no words, no runs and an empty
    ``collapsed``."""

    ready_workers()

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["runs", "collapsed", "n_words"]
        for s in batches:
            rows, part, size = [], [], 0
            for t in s.fillna(""):
                part.append(t)
                size += len(t)
                if size > BATCH_CHARS:
                    rows, part, size = rows + periodic_runs(part), [], 0
            out = pd.DataFrame(rows + periodic_runs(part), columns=names)
            out["runs"] = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in out["runs"]]
            yield out

    return find.asNondeterministic()(text)


def run_digests(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """For each row of ``docs`` (doc_id and ``text_col``) how many runs its text has,
    the longest of them, and digests of all runs and of the text without repeats.

    Of equally long runs the first counts, then that with the smaller period; a text without
    runs has nulls there.  ``exponent_milli`` is how often the period fits into the run, in thousandths."""
    found = docs.select("doc_id", runs_of(text_col).alias("f")).select("doc_id", "f.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))["run"]
    line = lambda r: F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")])
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

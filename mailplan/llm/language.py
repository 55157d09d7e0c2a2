"""Language identification by cross-parsing: how few phrases of a language's
sample text does a document consist of?"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import learning_rows, ready_workers, remainder, texts

ROWS_PER_LANGUAGE = 60
CHARS_PER_LANGUAGE = 30_000
BLOCK = 512
LANES = 4096
TEXTS_AT_ONCE = 200
MISS = np.int32(1 << 30)
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


class CrossParser:
    """Counts the phrases of texts against one sample per language.

    A phrase is the longest piece, from where the last one ended, that occurs
    in the sample.  Letters are lower-cased and every run of other characters
    is one space.  The parse starts anew every BLOCK characters, which lets
    numpy walk thousands of blocks side by side in bounded memory."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        self.languages = [name for name, _ in samples]
        plain = [self._plain(_code_points(text)) for _, text in samples]
        alphabet = np.unique(np.concatenate([*plain, np.array([32], np.uint32)]))
        # 0 pads a block, 1 is a letter that no sample has.
        self.codes = np.ones(0x110000, np.uint8 if len(alphabet) < 250 else np.uint16)
        self.codes[alphabet] = np.arange(2, len(alphabet) + 2)
        self.width = len(alphabet) + 2
        self.tables = [self._table(self.codes[p].tolist()) for p in plain]
        self.bits = [np.log2(len(p) + 2) for p in plain]

    @staticmethod
    def _plain(points: np.ndarray) -> np.ndarray:
        """Letters and single spaces."""
        points = np.where(_letters()[points], points, np.uint32(32))
        space = points == 32
        return points[~(space & np.concatenate([[True], space[:-1]]))] if len(points) else points

    def _table(self, codes: list[int]) -> np.ndarray:
        """Row offsets of the next state for each state and letter.  Where the
        automaton has no way on, a phrase ends: the entry is that of a new
        phrase, marked with MISS.  The last state is that of a letter the sample
        lacks, which is a phrase by itself."""
        steps = _suffix_automaton(codes)
        table = np.full((len(steps) + 1, self.width), -1, np.int32)
        for state, step in enumerate(steps):
            table[state, list(step)] = [s * self.width for s in step.values()]
        table[0] = np.where(table[0] < 0, len(steps) * self.width, table[0])
        table = np.where(table < 0, table[0] + MISS, table)
        table[:, 0] = np.arange(len(table)) * self.width
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its characters after cleaning, whether it has a
        letter, and its phrases by language (texts x languages)."""
        plain = [self._plain(_code_points(t)) for t in texts]
        size = np.array([len(p) for p in plain], np.int64)
        blocks = -(-size // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        lanes = np.zeros((int(blocks.sum()), BLOCK), self.codes.dtype)
        at = 0
        for p, n in zip(plain, blocks.tolist()):
            lanes[at:at + n].reshape(-1)[:len(p)] = self.codes[p]
            at += n
        found = np.zeros((len(texts), len(self.tables)))
        for low in range(0, len(lanes), LANES):
            columns = np.ascontiguousarray(lanes[low:low + LANES].T)
            for k, table in enumerate(self.tables):
                state = np.zeros(columns.shape[1], np.int32)
                ended = np.ones(columns.shape[1], np.int32)
                for letters in columns:
                    state = table[state + letters]
                    ended += state >> 30
                    state &= MISS - 1
                found[:, k] += np.bincount(owner[low:low + LANES], ended, len(texts))
        return size, np.array([bool((p != 32).any()) for p in plain], bool), found


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """Each worker builds the automata once, from the samples alone."""
    return CrossParser(samples)


def language_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     rows: int = ROWS_PER_LANGUAGE, chars: int = CHARS_PER_LANGUAGE) -> tuple[tuple[str, str], ...]:
    """A sample text per language of ``docs``: documents, in an order fixed by
    their ids, up to ``chars`` characters; of the last one only its beginning may fit.  At
    most ``rows`` documents a language are read, and no more of each than fits,
    so the sample is small whatever the corpus holds.  Rows without text or language teach nothing."""
    labelled = docs.where(F.length(text_col) > 0).select(
        F.col(id_col).alias("doc_id"), F.substring(text_col, 1, chars).alias("text"), F.col(lang_col).alias("lang"))
    chosen = F.broadcast(learning_rows(labelled, "lang", rows))
    samples: dict[str, str] = {}
    for row in sorted(labelled.join(chosen, ["doc_id", "lang"]).distinct().collect(),
                      key=lambda r: (r.lang, str(r.doc_id), r.text)):
        samples[row.lang] = f"{samples.get(row.lang, '')} {row.text}"[:chars]
    return tuple(sorted(samples.items()))


def language_of(text: str | Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """A struct of ``lang`` (the language whose sample explains the text with
    the fewest phrases, weighed by the sample's size), ``score`` (0 to 1: how
    far it is ahead of the second) and ``bits`` (the phrases' cost for each
    character; near that of random letters, no sample fits).

    A null text or one without a letter is ``und`` with score 0 and null
    bits, and so is every text if there are no samples.  Of equal languages
    the first in the alphabet wins."""

    ready_workers()

    @F.pandas_udf("lang string, score double, bits double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [named(batch.iloc[i:i + TEXTS_AT_ONCE]) for i in range(0, max(1, len(batch)), TEXTS_AT_ONCE)]
            yield pd.concat(parts) if len(parts) > 1 else parts[0]

    def named(s: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "bits": np.nan}, index=s.index)
        if samples and len(s):
            parser = _parser(samples)
            size, worded, found = parser.phrases(["" if t is None else t for t in s])
            cost = np.sort(weighed := found * parser.bits, axis=1)
            second = cost[:, 1] if cost.shape[1] > 1 else cost[:, 0] * 2
            out.loc[worded, "lang"] = np.array(parser.languages)[weighed.argmin(axis=1)][worded]
            out.loc[worded, "score"] = (1 - cost[:, 0] / np.maximum(second, 1e-9))[worded]
            out.loc[worded, "bits"] = (cost[:, 0] / np.maximum(size, 1))[worded]
        return out

    return predict.asNondeterministic()(text)  # else a filter on the result would run it twice


def language_id(spark, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = remainder("doc_id", 3) == 1
    samples = language_samples(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of("text", samples).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.bits"))

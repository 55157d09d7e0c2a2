"""Text quality by compression: does a text shrink more with a dictionary of
good text or with one of bad text?"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import learning_rows, ready_workers, remainder, texts

ROWS_PER_CLASS, CHARS_PER_ROW = 1000, 20_000
DICTIONARY_BYTES = 112 * 1024
BLOCK = 2048
LEVEL = 3


class QualityModel(NamedTuple):
    """Two compression dictionaries and the line that turns their difference into log-odds."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False)


def difference(text: str | None, good: bytes, bad: bytes) -> float:
    """The compressed size with ``bad`` less that with ``good``, over the text's
    size.  The whole text is compressed, in blocks, so that the dictionary and
    not the text's own beginning explains each of them.  0 for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return 0.0
    a, b = _compressor(good).compress, _compressor(bad).compress
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    return sum(len(b(x)) - len(a(x)) for x in blocks) / len(data)


def _dictionary(samples: list[str]) -> bytes:
    """An equal share of each sample, up to the dictionary's size."""
    data = [s.encode("utf-8", "surrogatepass") for s in samples if s]
    share = max(64, DICTIONARY_BYTES // max(1, len(data)))
    return b"\n".join(d[:share] for d in data)[:DICTIONARY_BYTES] or b"\n" * 8


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit, lightly held back so that separable
    samples stay finite."""
    w, data = np.zeros(2), np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        hessian = (data * (p * (1 - p))[:, None]).T @ data + np.diag([1e-4, 1e-6])
        w = w + np.linalg.solve(hessian, data.T @ (y - p) - np.array([1e-4, 1e-6]) * w)
    return float(w[0]), float(w[1])


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                  rows: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents a class (1 good, 0 bad), and no
    more than CHARS_PER_ROW characters of each.  A document labelled twice counts twice.

    Half of them fill the dictionaries, the others calibrate the score.
    ``docs`` has doc_id and text, ``labels`` doc_id and ``label_col``.  Without
    a labelled document of either class every score is the share of the other."""
    chosen = learning_rows(labels.join(docs.select("doc_id"), "doc_id", "left_semi"), label_col, rows)
    sample = sorted(texts(docs).join(F.broadcast(chosen), "doc_id").distinct()
                    .select("doc_id", F.substring("text", 1, CHARS_PER_ROW).alias("text"), F.col(label_col).alias("y")).collect(),
                    key=lambda r: (str(r.doc_id), r.text, r.y))
    by = {y: [r.text for r in sample if r.y == y] for y in (0, 1)}
    good, bad = _dictionary(by[1][::2]), _dictionary(by[0][::2])
    rest = [(difference(t, good, bad), y) for y in (0, 1) for t in by[y][1::2]]
    if len({y for _, y in rest}) < 2:
        odds = (len(by[1]) + 1) / (len(by[0]) + 1)
        return QualityModel(good, bad, 0.0, float(np.log(odds)))
    x, y = map(np.array, zip(*rest))
    return QualityModel(good, bad, *_line(x.astype(float), y.astype(float)))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is good.  Null counts as empty,
    and an empty text gets the score of a text that neither dictionary fits better."""

    ready_workers()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            x = np.array([difference(t, model.good, model.bad) for t in s], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500))))

    return score.asNondeterministic()(text)


def quality_scores(spark, folder: str) -> DataFrame:
    """Quality of each document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(remainder("doc_id", 5) != 0))
    return (docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))

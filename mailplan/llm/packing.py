"""Training sequences packed from related documents: a document's neighbours by
BM25 fill the rest of its window."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import ready_workers, texts
from mailplan.llm.tokens import encoder, task_encoder, tokenizer_file
from mailplan.session import cut_lineage

WINDOW = 2048
END_ID = 1
DOCS_PER_SHARD = 512
SHARDS_PER_PART = 4
ROUTE_TERMS = 6
K1, B = 1.2, 0.75


class Frequencies(NamedTuple):
    """How many pieces of the whole corpus hold each token id, how many pieces
    there are, and their mean length."""

    df: np.ndarray
    pieces: int
    length: float


def frequencies(pieces: DataFrame, dtype: np.dtype, vocabulary: int) -> Frequencies:
    """Counted over all ``pieces`` (ids); no more rows than the vocabulary has
    entries reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df, size, length = np.zeros(vocabulary, np.int64), 0, 0
        for b in batches:
            for x in b["ids"]:
                ids = np.frombuffer(x, dtype)
                df[ids] += 1  # an id that repeats counts once
                size, length = size + 1, length + len(ids)
        held = np.flatnonzero(df)
        yield pd.DataFrame({"term": [-2, -1, *held], "n": [length, size, *df[held]]})

    df = np.zeros(vocabulary + 2, np.int64)  # the last two are the totals
    for r in pieces.select("ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        df[r.term] = r.n
    return Frequencies(df[:-2], int(df[-1]), df[-2] / max(df[-1], 1))


def shared_terms(df: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms that at least ``least`` pieces hold, the rarest first, and the place of
    every term among them (their number for all others)."""
    terms = np.argsort(df, kind="stable")
    terms = terms[df[terms] >= least]
    places = np.full(len(df), len(terms), np.int32)
    places[terms] = np.arange(len(terms))
    return terms, places


def route(ids: np.ndarray, terms: np.ndarray, places: np.ndarray) -> list[int]:
    """The piece's rarest terms among the ``shared_terms``, the rarest first: rarer
    ones gather too few pieces to fill a shard."""
    found = places.take(ids)
    found.sort()
    found = found[:found.searchsorted(len(terms))]
    firsts = np.flatnonzero(found[1:] != found[:-1])[:ROUTE_TERMS - 1] + 1
    return terms[np.append(found[:1], found[firsts])].tolist()


class ShardIndex:
    """A BM25 inverted index over the token ids of one shard's pieces, weighted by
    the whole corpus's frequencies."""

    def __init__(self, pieces: list[np.ndarray], corpus: Frequencies) -> None:
        self.size = len(pieces)
        self.terms, counts = [], []
        for p in pieces:
            t, n = np.unique(p, return_counts=True)
            self.terms.append(t.astype(np.int64))
            counts.append(n)
        owner = np.repeat(np.arange(self.size), [len(t) for t in self.terms])
        term, tf = np.concatenate(self.terms), np.concatenate(counts)
        length = np.array([len(p) for p in pieces], float)
        df = corpus.df[term]
        weight = (np.log1p((corpus.pieces - df + 0.5) / (df + 0.5)) * tf * (K1 + 1)
                  / (tf + K1 * (1 - B + B * (length / corpus.length)[owner])))
        order = np.argsort(term.astype(pieces[0].dtype), kind="stable")  # small numbers sort faster
        self.docs, self.weight = owner[order], weight[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(term))])

    def neighbours(self, seed: int) -> np.ndarray:
        """All pieces, those most like ``seed`` first; equal ones in their order."""
        low, high = self.first[self.terms[seed]], self.first[self.terms[seed] + 1]
        ends = np.cumsum(high - low)
        at = np.arange(ends[-1])
        at += np.repeat(high - ends, high - low)
        return np.argsort(-np.bincount(self.docs.take(at), self.weight.take(at), self.size), kind="stable")


def pack_shard(pieces: list[np.ndarray], window: int, corpus: Frequencies) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, start in it, length).

    The first unused piece seeds a window, and its unused neighbours fill it.
    One that does not fit is cut, and the rest of it seeds the next window, so
    only a shard's last window can be short."""
    index, used, rest = ShardIndex(pieces, corpus), np.zeros(len(pieces), bool), None
    for seed in range(len(pieces)):
        while rest or not used[seed]:
            piece, start = rest or (seed, 0)
            used[piece], rest = True, None
            filled = len(pieces[piece]) - start
            parts = [(piece, start, filled)]
            for other in index.neighbours(piece) if filled < window else ():
                if not used[other]:
                    take = min(window - filled, len(pieces[other]))
                    parts.append((int(other), 0, take))
                    used[other], filled = True, filled + take
                    if take < len(pieces[other]):
                        rest = (int(other), take)
                    if filled == window:
                        break
            yield parts


PIECES = "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                   docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """The pieces of all packed sequences: which tokens of which document
    (``start``, ``length``, and the ``ids`` themselves as little-endian
    unsigned 32-bit integers) stand where (``sequence_id``, ``offset``).

    ``tokenizer`` is a tokenizer definition (JSON text).  Each document, also an
    empty or null one, ends with ``end_id``.  Whole windows of long documents are
    sequences of their own; what remains of each document is packed with its
    nearest neighbours within a shard of about ``docs_per_shard`` documents.
    Pieces are sorted by the rarest terms that enough others share and cut into
    shards in that order, so related ones meet, a frequent term's pieces are split
    by their next terms, and shards stay small whatever the input holds."""
    ready_workers()
    rows = texts(docs)
    session = docs.sparkSession
    definition = session.sparkContext.broadcast(tokenizer)
    kind = rows.schema["doc_id"].dataType.simpleString()
    coder = encoder(tokenizer)
    dtype, vocabulary = coder.dtype, coder.tokenizer.get_vocab_size()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = task_encoder(definition.value)
        size = coder.dtype.itemsize
        end, step = np.array([end_id], coder.dtype).tobytes(), window * size
        for b in batches:
            found = enumerate(coder.encode(b.column("text")))
            while part := list(islice(found, 200)):  # only so many texts' ids are held at a time
                out = []
                for row, ids in part:
                    ids += end
                    out += [(row, at // size, len(ids) // size, ids[at:at + step]) for at in range(0, len(ids), step)]
                row, start, tokens, ids = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()), pa.array(tokens, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "doc_tokens", "ids"])

    pieces = cut_lineage(rows.mapInArrow(cut, f"doc_id {kind}, start long, doc_tokens long, ids binary"))
    is_full = F.length("ids") == window * dtype.itemsize
    found = frequencies(pieces.where(~is_full), dtype, max(vocabulary, end_id + 1))
    corpus = session.sparkContext.broadcast(found)

    @F.pandas_udf("array<int>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shared = shared_terms(corpus.value.df, docs_per_shard)
        for s in batches:
            yield pd.Series([route(np.frombuffer(x, dtype), *shared) for x in s], dtype=object)

    def placed(windows: Iterator[list[tuple[int, int, int]]], shard: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        out, number = [], first
        for parts in windows:
            offset = 0
            for i, s, n in parts:
                doc, start, size, ids = shard[i]
                out.append((doc, start + s, n, np.frombuffer(ids, dtype)[s:s + n].astype("<u4").tobytes(), size, number, offset))
                offset += n
            number += 1
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), number

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting = TaskContext.get().partitionId() << 32, []

        def packed(shard: list[tuple]) -> tuple[pd.DataFrame, int]:
            return placed(pack_shard([np.frombuffer(x[3], dtype) for x in shard], window, corpus.value), shard, number)

        for b in (b.iloc[low:low + docs_per_shard] for b in batches for low in range(0, len(b), docs_per_shard)):
            rows = list(zip(b["doc_id"], b["start"], b["doc_tokens"], b["ids"]))
            full = [x for x in rows if len(x[3]) == window * dtype.itemsize]
            out, number = placed(([(i, 0, window)] for i in range(len(full))), full, number)
            yield out
            waiting += [x for x in rows if len(x[3]) < window * dtype.itemsize]
            while len(waiting) >= 2 * docs_per_shard:
                out, number = packed(waiting[:docs_per_shard])
                del waiting[:docs_per_shard]
                yield out
        if waiting:
            yield packed(waiting)[0]

    parts = max(1, -(-found.pieces // (SHARDS_PER_PART * docs_per_shard)))
    order = ["route", F.xxhash64("doc_id", "start"), "doc_id", "start", "ids"]
    return (pieces.withColumn("route", F.when(~is_full, terms("ids"))).repartitionByRange(parts, *order[:2])
            .sortWithinPartitions(*order).drop("route").mapInPandas(pack, PIECES.format(id=kind)))


def packed_sequences(spark, folder: str) -> DataFrame:
    """The pieces of the packed documents, each with a checksum of its token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

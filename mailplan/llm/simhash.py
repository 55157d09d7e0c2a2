"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from mailplan.llm.frames import ready_workers, texts
from mailplan.operators.components import connected_components
from mailplan.session import cut_lineage

SEED = 42
CHUNK = 1 << 15
HUB_STEPS = 2


def text_fingerprint(text: str, words: int) -> int:
    """The SimHash of ``text``: a bit is set if more than half of the hashed
    shingles of ``words`` words have it.  A-Z is lower-cased; a text with
    fewer words is one shingle, and a text without words gives 0."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    first, last = np.concatenate([[0], ends[:-1] + 1]), ends[words - 1:] if len(parts) >= words else ends[-1:]
    n, ones = len(last), np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        h = np.array([digest(line[a:b], SEED) for a, b in
                      zip(first[at:at + CHUNK].tolist(), last[at:at + CHUNK].tolist())], dtype="<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row; null text counts as empty."""

    ready_workers()

    @F.pandas_udf(LongType())
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield pd.Series(np.array([text_fingerprint(t, words) for t in s], dtype=np.uint64).view(np.int64))

    return texts(docs, id_col, text_col).select("doc_id", fingerprint("text").alias("fingerprint"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Bit ranges of so few segments that, in two fingerprints within
    ``max_bits``, one segment differs by at most one bit."""
    cuts = max_bits // 2 + 1
    edges = [64 * i // cuts for i in range(cuts + 1)]
    return list(zip(edges, edges[1:]))


def _masked(fingerprint: Column, low: int, high: int, without: int | None = None) -> Column:
    mask = ((1 << high) - (1 << low)) & ~(0 if without is None else 1 << without)
    return fingerprint.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def hub_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (fingerprint, without repeats, and n, its documents) with
    ``group``: a fingerprint that each one reaches over links.

    A fingerprint hangs on the most central one that shares a whole segment with
    it and is within ``max_bits``, or else on itself.  The more documents share its
    segments, the more central a fingerprint is: near copies spread around the
    text they come from, even where that one is no more frequent than they are.
    Following the hubs upwards a few times folds most of a large group into one,
    which is held together by one link for each member."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _masked(F.col("fingerprint"), *s).alias("bits"))
                               for i, s in enumerate(_segments(max_bits))])).alias("k")
    index = prints.select("fingerprint", "n", keys)
    shared = index.join(index.groupBy("k").agg(F.sum("n").alias("sharing")), "k")
    central = shared.groupBy("fingerprint").agg(F.sum("sharing").alias("weight")).select("fingerprint", "weight", keys)
    hubs = central.groupBy("k").agg(F.max(F.struct("weight", "fingerprint")).alias("hub"))
    near = F.when(_near("fingerprint", "hub.fingerprint", max_bits), F.col("hub"))
    hung = cut_lineage(central.join(hubs, "k").groupBy("fingerprint").agg(
        F.coalesce(F.max(near)["fingerprint"], F.col("fingerprint")).alias("group")))
    above = hung.where("fingerprint <> group").select(F.col("fingerprint").alias("group"), F.col("group").alias("above"))
    for _ in range(HUB_STEPS):
        hung = hung.join(above, "group", "left").select("fingerprint", F.coalesce("above", "group").alias("group"))
    return hung


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) with a < b for fingerprints of different groups that differ in at
    most ``max_bits`` bits.  ``prints`` has fingerprint, without repeats, and group.

    Each segment is indexed once for each of its bits, with that bit deleted; of
    two such fingerprints one segment has an index key in common.  The join
    checks the distance and drops pairs within a group as it meets them."""
    keys = [F.struct(F.lit(bit).cast("byte").alias("bit"), _masked(F.col("fingerprint"), low, high, bit).alias("rest"))
            for low, high in _segments(max_bits) for bit in range(low, high)]
    index = prints.select("fingerprint", "group", F.explode(F.array(*keys)).alias("k")) \
        .select("fingerprint", "group", "k.bit", "k.rest")
    a, b = index.alias("a"), index.alias("b")
    return (a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.col("a.group") != F.col("b.group"))
                   & _near("a.fingerprint", "b.fingerprint", max_bits))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): every document with the smallest id
    it reaches over links between fingerprints within ``max_bits`` bits.

    Copies are folded into one fingerprint before any pair is formed.  Near copies
    are first grouped around hubs, and then only links between groups are
    searched: links within a group would join nothing new, and their number grows
    with the square of its size.  Texts without words have fingerprint 0 and link
    like any other.  Null ids are a component's id only if it has no other."""
    prints = cut_lineage(fingerprints(docs, words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    groups = hub_groups(distinct, max_bits)
    hung = groups.where("fingerprint <> group").select(F.col("fingerprint").alias("a"), F.col("group").alias("b"))
    found = connected_components(linked_fingerprints(groups, max_bits).unionByName(hung))
    rooted = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: 4-word shingles, 4 bits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

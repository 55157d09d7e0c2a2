"""Exact duplicates by progressive refinement: length, then a hash of the
beginning, then a hash of the whole text, each only for rows that still share
the cheaper key with another row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import broadcast_small, keep_listed, lower_ascii, texts
from mailplan.session import cut_lineage

PREFIX_CHARS = 256


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` occur more than once."""
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return rows.join(groups, list(keys), "left_semi")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest, keep_id, group_size) for each row whose text occurs
    more than once; rows with a text of their own are not listed.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  ``keep_id`` is the largest id of the group, and ``digest`` the
    SHA-256 of the lower-cased text.

    Lengths and prefix hashes travel alone; whole texts are hashed only in
    rows that survive both.  Groups are counted with partial sums and joined
    back, so a text with very many copies is never gathered in one task."""
    rows = texts(docs, id_col, text_col)
    keys = rows.select("doc_id", F.octet_length("text").alias("size"),
                       F.xxhash64(lower_ascii(F.substring("text", 1, PREFIX_CHARS))).alias("head"))
    left = _shared(_shared(keys, "size"), "size", "head")
    full = keep_listed(rows, left).select("doc_id", F.sha2(lower_ascii("text"), 256).alias("digest"))
    groups = (full.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    return full.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` (with doc_id and text) for each text: that with the largest
    doc_id, or without one if no row with that text has any.  A row's text decides,
    not its id, so other texts under the same id stay.  Null counts as an empty text.

    Rows whose length and prefix hash no other row has pass through unread and
    unhashed; only the others are grouped by their full hash.  A text with very
    many copies shrinks to one row in each task before the shuffle."""
    text = F.coalesce("text", F.lit(""))
    keys = F.struct(F.octet_length(text).alias("size"), F.xxhash64(lower_ascii(F.substring(text, 1, PREFIX_CHARS))).alias("head"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), keys.alias("key"), text.alias("text"))
    lengths = _shared(rows.select("key.size", "key"), "size")
    shared = broadcast_small(cut_lineage(lengths.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")))
    lone = rows.join(shared, "key", "left_anti").select("row")
    copies = rows.join(shared, "key", "left_semi").groupBy(F.sha2(lower_ascii("text"), 256).alias("digest"))
    order = F.struct("row.doc_id", F.xxhash64("row"))
    return lone.unionByName(copies.agg(F.max_by("row", order).alias("row")).select("row")).select("row.*")


def exact_dedup(spark, folder: str) -> DataFrame:
    """For each document the row that stays among equal texts, and the text's digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = duplicate_groups(docs).select("digest", "keep_id", "group_size").distinct()
    rows = texts(docs).select("doc_id", F.sha2(lower_ascii("text"), 256).alias("digest"))
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("digest").alias("text_sha256"))


# Each document, the largest id among documents of equal text, and how many there are.
EXACT_DEDUP_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
  doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM d
"""

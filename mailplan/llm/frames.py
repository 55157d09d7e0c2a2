"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailplan.session import ship_package


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) with a null text read as empty; other columns are left
    behind, so their names cannot clash with those an operator adds."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def ready_workers() -> None:
    """Let the active session's Python workers import this package, on whatever machine they run."""
    ship_package(SparkSession.getActiveSession())


def text_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A row's id together with a hash of its text, which tells rows apart that share an id or have none."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def remainder(id_col: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds if isinstance(id_col, str) \
        else F.crc32(id_col.cast("string").cast("binary")) % folds


def lower_ascii(c: str | Column) -> Column:
    """Lower-case A-Z only, whatever the text's language."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def learning_rows(labelled: DataFrame, class_col: str, rows_per_class: int) -> DataFrame:
    """The ids of at most ``rows_per_class`` rows of each class, the same ones
    on every run.  Only ids and classes are ranked, never texts.

    ``labelled`` has doc_id and ``class_col``."""
    w = Window.partitionBy(class_col).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (labelled.where(F.col(class_col).isNotNull()).select("doc_id", class_col)
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= rows_per_class).drop("_n"))


def broadcast_small(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows`` (short ones, already written) sent to all executors if there are at
    most ``most``; more are joined by a shuffle."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def keep_listed(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; a null id matches a null id."""
    ids = kept.select(F.col("doc_id").alias("_kept"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")

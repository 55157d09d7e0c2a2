"""Tables that last between runs: Parquet folders, partitioned by one column, to which
jobs add rows under rising ids and of which they replace single partitions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailplan.session import cut_lineage


class StoredTable(NamedTuple):
    """Where a table lies, its schema, its id column (never null in a stored row)
    and the column it is partitioned by."""

    path: str
    schema: str
    id_col: str
    partition: str

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All stored rows; None if the table does not exist."""
        try:
            return spark.read.schema(self.schema).parquet(self.path).where(F.col(self.id_col).isNotNull())
        except AnalysisException:
            return None

    def _last_id(self, spark: SparkSession) -> int | None:
        """The largest id handed out so far; None before the table is complete."""
        try:
            return spark.read.schema("last_id long").json(f"{self.path}/_ids").agg(F.max("last_id")).first()[0]
        except AnalysisException:
            return None

    def _hand_out(self, spark: SparkSession, first: int, last: int) -> None:
        """Note that the ids up to ``last`` are taken.  Each note is named after its
        first id, so of two writers that want the same ids the second fails."""
        spark.createDataFrame([(last,)], "last_id long").coalesce(1).write.mode("errorifexists") \
            .json(f"{self.path}/_ids/first_id={first}")

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write ``rows`` with each partition gathered in one task, or a few if it is large; else
        every task would add a file to every partition."""
        rows.hint("rebalance", self.partition).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(self.partition).parquet(self.path)

    def create(self, spark: SparkSession, rows: DataFrame | None = None) -> DataFrame:
        """Open the table, first creating it from ``rows`` if it does not exist.  A
        creation that broke off is done again."""
        if self._last_id(spark) is None:
            first = rows if rows is not None else spark.createDataFrame([], self.schema)
            self._write(first, "overwrite")
            self._hand_out(spark, 0, self.read(spark).agg(F.coalesce(F.max(self.id_col), F.lit(0))).first()[0])
        return self.read(spark)

    def append(self, spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
        """Add ``rows`` with the next ids, in ``order``, and return the table.

        Stored files stay as they are.  One writer at a time hands out ids; if its
        write fails, they stay unused.  ``rows`` is one run's plan, at most a few
        hundred rows for each ISP, so numbering it in one ordered partition is cheap."""
        from pyspark.sql import Window
        staged = cut_lineage(rows.withColumn("_n", F.row_number().over(Window.orderBy(*order))))
        if count := staged.count():
            last = self._last_id(spark)
            self._hand_out(spark, last + 1, last + count)
            self._write(staged.withColumn(self.id_col, F.col("_n") + F.lit(last)).select(*self.read(spark).columns), "append")
        return self.read(spark)

    def replace(self, spark: SparkSession, keys: list, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Put ``change`` of their rows in the place of the partitions ``keys``, and return the table.

        The new rows are staged in full before any old file goes, and the files
        of other partitions are not touched.  A partition that loses all rows keeps
        a row without an id, which readers pass over."""
        if keys:
            staged = cut_lineage(change(self.read(spark).where(F.col(self.partition).isin(keys))))
            left = {r[0] for r in staged.select(self.partition).distinct().collect()}
            kind = dict(self.read(spark).dtypes)[self.partition]
            empty = spark.createDataFrame([(k,) for k in keys if k not in left], f"{self.partition} {kind}")
            self._write(staged.unionByName(empty, allowMissingColumns=True), "overwrite")
        return self.read(spark)

"""Structured Streaming jobs over landed tables.

Sources are Parquet tables, each a file or a folder of files, read as a file stream (oldest files
first).  Row-level jobs append to a file sink, which commits each batch
exactly once through the checkpoint.  Per-key jobs keep their aggregate in
the streaming state store and publish the whole current table after each
batch into a folder named by the batch id, written in overwrite mode, so a
replayed batch rewrites the same snapshot instead of adding a second one."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailplan.operators import clean, files as lists, merge, offers as off
from mailplan.params import PlanParams
from mailplan.session import ship_package
from mailplan.sources import envelopes
from mailplan.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, name: str | None = None, files_per_batch: int | None = None
                ) -> DataFrame:
    """A file stream of the Parquet files in ``folder``, or of its table ``name``.

    A table is one file or a folder of files.  A stream reads folders, so a single
    file is picked by its name from the folder that it lies in."""
    table = spark.read.parquet(table_path(folder, name) if name else folder)
    r = spark.readStream.schema(table.schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if name and any(os.path.basename(f) == f"{name}.parquet" for f in table.inputFiles()):
        return r.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return r.parquet(table_path(folder, name) if name else folder)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def clean_report_stream(stream: DataFrame, out_dir: str, checkpoint: str, as_of: str) -> None:
    """Clean landing report rows into the typed report table at ``out_dir``.
    ``as_of`` is fixed for the life of the stream, never the wall clock."""
    _run(clean.clean_report(stream, as_of).writeStream.format("parquet").option("path", out_dir)
         .outputMode("append"), checkpoint)


def envelope_ingest_stream(stream: DataFrame, out_dir: str, checkpoint: str, source: str = "report") -> None:
    """Flatten landing service responses of ``source`` into raw rows
    (``out_dir``/rows) and quarantine the rejected ones (``out_dir``/quarantine).

    Both outputs of a batch are written under its batch id in overwrite mode,
    so a batch replayed after a failure replaces its own earlier output."""
    ship_package(stream.sparkSession)
    fields = envelopes.source_fields(source)

    def write(batch: DataFrame, batch_id: int):
        parsed = envelopes.parse_source(batch, source, fields).persist()
        envelopes.ingest_envelopes(batch, source, fields, parsed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "rows", f"batch={batch_id}"))
        envelopes.envelope_quarantine(batch, source, fields, parsed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"batch={batch_id}"))
        parsed.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def _publish_snapshots(agg: DataFrame, out_dir: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def _last(spark: SparkSession, path: str) -> DataFrame | None:
    """The most recent snapshot in ``path``; None before the first."""
    try:
        snaps = spark.read.parquet(path)
    except AnalysisException:
        return None
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == last).drop("batch")


def _any_match(spark: SparkSession, out_dir: str) -> bool:
    seen = _last(spark, os.path.join(out_dir, "matches"))
    return seen is not None and (seen.first() or [0])[0] > 0


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent published table of a per-key stream: the joined form, or
    that of the report alone as long as no row has matched the catalogue."""
    return _last(spark, os.path.join(out_dir, "joined" if _any_match(spark, out_dir) else "alone"))


def _keyed_stream(stream: DataFrame, campaigns: DataFrame, inventory: DataFrame, params: PlanParams,
                  table: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str) -> None:
    """Keep ``table`` of the scoped merged rows in streaming state and publish it after each batch.

    The batch merged table uses the report alone if no row matches the
    catalogue.  A stream learns that only as rows land, so there is state for both forms.
    Matches are counted first.  Until there is one, the report alone is kept
    current; its state takes up where it stopped.  A match is never lost again, so from then on
    only the joined form, which saw every row from the start, goes on."""
    report = clean.clean_report(stream, params.as_of)
    matches = report.join(campaigns.select("campaign_name").distinct(), "campaign_name", "left_semi")
    _publish_snapshots(matches.agg(F.count(F.lit(1)).alias("n")), os.path.join(out_dir, "matches"), os.path.join(checkpoint, "matches"))
    forms = {"joined": True} if _any_match(stream.sparkSession, out_dir) else {"joined": True, "alone": False}
    for form, has_match in forms.items():
        merged = merge.build_merged(report, campaigns, inventory, has_match=has_match)
        _publish_snapshots(table(merge.scope(merged, params)), os.path.join(out_dir, form), os.path.join(checkpoint, form))


def file_performance_stream(stream: DataFrame, campaigns: DataFrame, inventory: DataFrame, out_dir: str,
                            checkpoint: str, params: PlanParams = PlanParams()) -> None:
    """Keep each (ISP, list)'s best past CPM and clicks in streaming state and
    publish the table after each batch; late rows count like any other."""
    _keyed_stream(stream, campaigns, inventory, params, lists.list_performance, out_dir, checkpoint)


def file_performance_from(inventory: DataFrame, perf: DataFrame) -> DataFrame:
    """The file performance table from the published per-list maxima."""
    return lists.file_performance(inventory, None, perf)


def first_offer_stream(stream: DataFrame, campaigns: DataFrame, inventory: DataFrame, out_dir: str,
                       checkpoint: str, params: PlanParams = PlanParams()) -> None:
    """Keep each (ISP, campaign)'s offer record in streaming state.  First
    means the smallest row key, so a late row with a smaller report id
    replaces an earlier choice."""
    _keyed_stream(stream, campaigns, inventory, params, off.first_offers, out_dir, checkpoint)

"""Storing plans: the append-only history table, JSON exports and delivery
to a receiving service with a fallback to the history table."""

from __future__ import annotations

import json
import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailplan.operators.history import HISTORY_COLUMNS, PLAN_FIELDS
from mailplan.session import ship_package
from mailplan.sinks.stored import StoredTable

log = logging.getLogger(__name__)

HISTORY_SCHEMA = ("id long, campaign_name string, datafile string, cpm double, volume long, priority int, "
                  "isp_name string, sponsor string, category string, last_send_date string, "
                  "recommendation_date string")
RECORD_FIELDS = [*PLAN_FIELDS, "file_type", "file_category"]
PLAN_ORDER = ["isp_position", "placement"]


def history_table(path: str) -> StoredTable:
    """The plan history at ``path``: partitioned by run date, so audits of one run read one folder."""
    return StoredTable(path, HISTORY_SCHEMA, "id", "recommendation_date")


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    return history_table(path).read(spark)


def ensure_history(spark: SparkSession, path: str, seed: DataFrame | None = None) -> DataFrame:
    """Open the history table at ``path``, creating it (from ``seed`` rows, if
    given) when it does not exist yet."""
    return history_table(path).create(spark, seed if seed is None else seed.select(*HISTORY_COLUMNS))


def _plan_columns(plan: DataFrame) -> list:
    """The nine stored plan fields; a field the plan lacks is stored as null."""
    types = dict(f.split() for f in HISTORY_SCHEMA.split(", "))
    return [F.col(c).cast(types[c]).alias(c) if c in plan.columns else F.lit(None).cast(types[c]).alias(c)
            for c in PLAN_FIELDS]


def append_history(spark: SparkSession, plan: DataFrame, path: str, run_date: str,
                   seed: DataFrame | None = None) -> DataFrame:
    """Append ``plan`` to the history table at ``path`` (created if absent) with
    rising ids in plan order and the run date; stored rows are never rewritten.
    Returns the whole history after the append."""
    ensure_history(spark, path, seed)
    order = [c for c in PLAN_ORDER if c in plan.columns]
    rows = plan.select(*order, *_plan_columns(plan), F.lit(run_date).alias("recommendation_date"))
    return history_table(path).append(spark, rows, order or PLAN_FIELDS)


def plan_records(rows: DataFrame) -> DataFrame:
    """(id, record): each row as one JSON object with the nine plan fields and
    the two list fields; nulls are written as JSON null, never omitted."""
    cols = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS]
    rec = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    key = F.col("id") if "id" in rows.columns else F.lit(None).cast("long")
    return rows.select(key.alias("id"), rec.alias("record"))


def latest_plan(history: DataFrame) -> DataFrame:
    """History rows of the latest run date (compared as text).

    The date is looked up first and applied as a literal, so a history
    partitioned by run date reads only that partition."""
    latest = history.agg(F.max("recommendation_date")).first()[0]
    return history.where(F.col("recommendation_date") == F.lit(latest))


def export_records(history: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest stored plan as JSON records (one per line) to ``out_dir``."""
    recs = plan_records(latest_plan(history))
    recs.select("record").write.mode("errorifexists").text(out_dir)
    return recs


class DeliveryError(ConnectionError):
    """Raised by a sender that cannot reach its receiving service."""


def unreachable_sender(records: list[dict]) -> tuple[int, str]:
    """A sender for runs with no receiving service configured: every
    delivery raises, so plans fall back to the history table."""
    raise DeliveryError("no receiving service is configured")


RECEIPT_SCHEMA = ("isp_position int, placement int, batch int, status_code int, outcome string, "
                  "error string")


def _deliver(send):
    def run(batches):
        import pyspark
        batch_id = pyspark.TaskContext.get().partitionId()
        pdfs = list(batches)
        if not pdfs:
            return
        pdf = pd.concat(pdfs, ignore_index=True)
        if pdf.empty:
            return
        records = [json.loads(r) for r in pdf["record"]]
        status, outcome, error = None, None, None
        try:
            status, body = send(records)
            if status == 200:
                json.loads(body)
                outcome = "delivered"
            else:
                outcome, error = "rejected", str(body)
        except Exception as exc:  # any failure to deliver falls back to the history table
            outcome, error = "fallback", f"{type(exc).__name__}: {exc}"
        yield pd.DataFrame({"isp_position": pdf["isp_position"], "placement": pdf["placement"],
                            "batch": batch_id, "status_code": status, "outcome": outcome, "error": error})
    return run


def publish(spark: SparkSession, plan: DataFrame, send, history_path: str, receipts_path: str,
            run_date: str, batches: int = 8) -> DataFrame:
    """Deliver the plan's records, one batch per partition, through ``send``
    (records -> (status code, response text)).

    Status 200 with a JSON response is delivered; any other status is
    rejected with no fallback; an exception (or a 200 whose response is not
    JSON) falls back: those rows are appended to the history table.
    Receipts are written once, so the fallback reads what was actually
    sent.  A retried task may send its batch again (at-least-once), so
    receivers should key on (campaign, list, ISP, run date)."""
    records = plan.withColumn("record", F.to_json(F.struct(
        *[F.col(c) if c in plan.columns else F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS]),
        {"ignoreNullFields": "false"})).select(*PLAN_ORDER, "record")
    ship_package(spark)
    receipts = records.repartition(batches, *PLAN_ORDER).mapInPandas(_deliver(send), RECEIPT_SCHEMA)
    receipts.write.mode("errorifexists").parquet(receipts_path)
    written = spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)
    fallback = plan.join(written.where(F.col("outcome") == "fallback").select(*PLAN_ORDER), PLAN_ORDER, "left_semi")
    if not fallback.isEmpty():
        log.warning("Delivery failed; saving the plan to the history table instead.")
        append_history(spark, fallback, history_path, run_date)
    return written

"""Checking, typing and normalising the raw inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailplan.functions import (
    bad_money, bad_offer_date, name_key, parse_count, parse_log_date, parse_money, parse_offer_date,
)
from mailplan.sources.tables import REQUIRED_COLUMNS, landed_in_utc

log = logging.getLogger(__name__)

MEASURES = ["cpm", "sent", "opens", "clicks", "revenue", "epc"]


class MissingColumnsError(ValueError):
    """An input lacks columns the planner requires."""


def required_column_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, required column) telling whether the column is present.

    Only the schemas are examined, never the values."""
    rows = [(t, c, c in tables[t].columns) for t in REQUIRED_COLUMNS for c in REQUIRED_COLUMNS[t]]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def require_columns(df: DataFrame, name: str) -> None:
    """Raise naming the required columns of table ``name`` that ``df`` lacks."""
    missing = [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing columns in {name}: {missing}")


def check_required_columns(tables: dict[str, DataFrame]) -> None:
    """Raise naming the missing columns of the first table, in checking order, that lacks any."""
    for name in REQUIRED_COLUMNS:
        require_columns(tables[name], name)


def clean_report(report: DataFrame, as_of: str) -> DataFrame:
    """Typed report: name keys normalised, offer dates parsed (unreadable ones
    become ``as_of``), money and count text parsed to doubles."""
    require_columns(report, "send_report")
    return landed_in_utc(report).select(
        "report_id", "offer_code",
        parse_offer_date("offer_date", as_of).alias("offer_date"),
        *[parse_money(c).alias(c) for c in MEASURES],
        name_key("campaign_name").alias("campaign_name"),
        name_key("isp_name").alias("isp_name"),
        "datafile", "esp_name", "sub_id", "mailer_name", "landed_at",
    )


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Typed catalogue: the campaign name key and the payout as a number."""
    require_columns(campaigns, "campaigns")
    return campaigns.select(
        "catalog_id", "cid", name_key("campaign_name").alias("campaign_name"), "sponsor", "category",
        "sub_url", "unsub_url", parse_money("payout").alias("payout"), "campaign_id", "payment_type",
        "status", "tags", "description",
    )


def load_inventory(inventory: DataFrame) -> DataFrame:
    """Typed list inventory: ISP name key and list size as a whole number.
    File names keep their case and spaces; repeated (ISP, file) pairs are kept."""
    require_columns(inventory, "list_inventory")
    return inventory.select(
        "inventory_id", name_key("isp_name").alias("isp_name"), "datafile",
        parse_count("df_count").alias("df_count"), "file_type",
    )


def load_send_log(send_log: DataFrame) -> DataFrame:
    """The recent-send log with its dates parsed; names stay exactly as typed."""
    return send_log.select("campaign_name", "datafile", "isp_name",
                           parse_log_date("send_date").alias("send_date"))


def report_quarantine(report: DataFrame) -> DataFrame:
    """Every raw report value that cleaning cannot read, one row per (report, column)."""
    checks = [F.when(bad_offer_date("offer_date"),
                     F.struct(F.lit("offer_date").alias("column_name"), F.col("offer_date").alias("raw_value")))]
    checks += [F.when(bad_money(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
               for c in MEASURES]
    return (report.select("report_id", F.explode(F.array_compact(F.array(*checks))).alias("bad"))
            .select("report_id", "bad.column_name", "bad.raw_value"))


def warn_bad_dates(quarantine: DataFrame) -> int:
    """Log how many offer dates fell back to ``as_of``; returns the count."""
    n = quarantine.where(F.col("column_name") == "offer_date").count()
    if n:
        log.warning("%d offer_date values could not be read and were set to as_of", n)
    return n

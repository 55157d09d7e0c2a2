"""Table sources.

Inputs land as Parquet tables named ``send_report``, ``campaigns``,
``list_inventory``, ``send_log``, ``plan_history`` and ``landed_responses``
in one folder.  Readers only scan; cleaning lives in
:mod:`mailplan.operators.clean`, so filters and projections written later
still reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns the planner requires of each input, in the order they are checked.
REQUIRED_COLUMNS = {
    "send_report": ["offer_code", "offer_date", "cpm", "sent", "opens", "clicks", "revenue",
                    "campaign_name", "isp_name", "datafile", "esp_name", "sub_id", "mailer_name", "epc"],
    "campaigns": ["cid", "campaign_name", "sponsor", "category", "sub_url", "unsub_url", "payout",
                  "campaign_id", "payment_type", "status", "tags", "description"],
    "list_inventory": ["isp_name", "datafile", "df_count", "file_type"],
}

# Spreadsheet headers of an inventory export and the column names used here.
INVENTORY_EXPORT_HEADERS = {"ISP Name": "isp_name", "Data File": "datafile",
                            "DF Count": "df_count", "FILE TYPE": "file_type"}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_inventory_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A list inventory exported from the spreadsheet, as CSV (all text) or
    Parquet, with its four headers mapped to the inventory's column names."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    renames = {k: v for k, v in INVENTORY_EXPORT_HEADERS.items() if k in df.columns}
    df = df.withColumnsRenamed(renames)
    if "inventory_id" not in df.columns:
        raise ValueError("an inventory export needs a unique inventory_id column to order its rows")
    return df.withColumn("inventory_id", df["inventory_id"].cast("long"))


@dataclass(frozen=True)
class PlannerInputs:
    report: DataFrame
    campaigns: DataFrame
    inventory: DataFrame
    send_log: DataFrame


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` across the cluster's cores when the
    scan yields fewer splits than cores (a small table in one row group);
    large inputs already arrive in many splits and are left alone."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext (Spark Connect) keep the scan's splits
        return df
    return df if splits >= cores else df.repartition(cores, key)


def read_inputs(spark: SparkSession, folder: str) -> PlannerInputs:
    """The four raw inputs of a planning run.  The report, the table that
    grows, is spread over all cores before its per-row cleaning."""
    return PlannerInputs(
        report=spread(read_table(spark, folder, "send_report"), "report_id"),
        campaigns=read_table(spark, folder, "campaigns"),
        inventory=read_table(spark, folder, "list_inventory"),
        send_log=read_table(spark, folder, "send_log"),
    )


def landed_in_utc(df: DataFrame) -> DataFrame:
    """``df`` with ``landed_at`` as a timestamp.  Files that store it without a
    time zone mean UTC, whatever the session's zone."""
    if dict(df.dtypes).get("landed_at") != "timestamp_ntz":
        return df
    return df.withColumn("landed_at", F.from_utc_timestamp(F.col("landed_at").cast("timestamp"), F.current_timezone()))

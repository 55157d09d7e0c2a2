"""Joining report, catalogue and inventory into the merged fact table, and
restricting it to the ISPs and sponsors a run selects."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailplan.params import DEFAULT_ISPS, DEFAULT_SPONSORS, ALL_ISPS, ALL_SPONSORS, PlanParams

log = logging.getLogger(__name__)

ROW_KEY = ["report_id", "catalog_id", "inventory_id"]
MERGED_COLUMNS = ["report_id", "catalog_id", "inventory_id", "campaign_name", "isp_name", "datafile",
                  "offer_code", "offer_date", "cpm", "sent", "opens", "clicks", "revenue", "epc", "payout",
                  "sponsor", "tags", "df_count", "file_type"]
FILLED_WITH_ZERO = ["cpm", "sent", "opens", "clicks", "revenue", "epc", "payout", "df_count"]


def row_order(prefix: str = ""):
    """The planner's input order: ascending (report_id, catalog_id, inventory_id), nulls first."""
    return [F.col(prefix + c).asc_nulls_first() for c in ROW_KEY]


def catalogue_matches(report: DataFrame, campaigns: DataFrame) -> bool:
    """Whether any report row finds its campaign in the catalogue.

    Reads only the two name columns and stops at the first match."""
    keys = campaigns.select("campaign_name")
    return not report.select("campaign_name").join(keys, "campaign_name", "left_semi").isEmpty()


def join_report_campaigns(report: DataFrame, campaigns: DataFrame, has_match: bool | None = None) -> DataFrame:
    """Report rows inner-joined to catalogue rows on the name key (many to many).

    When no report row matches at all, every report row is used once instead,
    with sponsor 'Unknown', tags '' and payout 0."""
    if has_match is None:
        has_match = catalogue_matches(report, campaigns)
    cat = campaigns.select("campaign_name", "catalog_id", "payout", "sponsor", "tags")
    if has_match:
        return report.join(cat, "campaign_name", "inner")
    log.warning("No report row matches the catalogue; using the report alone with sponsor 'Unknown'.")
    return report.select(
        "*", F.lit(None).cast("long").alias("catalog_id"), F.lit(0.0).alias("payout"),
        F.lit("Unknown").alias("sponsor"), F.lit("").alias("tags"))


def build_merged(report: DataFrame, campaigns: DataFrame, inventory: DataFrame,
                 has_match: bool | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The merged fact table from cleaned inputs.

    Each (report, catalogue) row is left-joined to the inventory rows of the
    same ISP and file (file names compared exactly, null matching null);
    missing measures, payouts and list sizes become 0.  ``carry`` names further inventory columns to keep."""
    rc = join_report_campaigns(report, campaigns, has_match)
    inv = inventory.select(F.col("isp_name").alias("_inv_isp"), F.col("datafile").alias("_inv_file"),
                           "inventory_id", "df_count", "file_type", *carry)
    cond = (rc["isp_name"] == inv["_inv_isp"]) & rc["datafile"].eqNullSafe(inv["_inv_file"])
    merged = rc.join(inv, cond, "left")
    return merged.select(*MERGED_COLUMNS, *carry).fillna(0, subset=FILLED_WITH_ZERO)


def build_merged_brief(report: DataFrame, campaigns: DataFrame, inventory: DataFrame,
                       has_match: bool | None = None, rows_per_list: int = 1) -> DataFrame:
    """The merged table without most repeats: of the inventory rows of one ISP and file
    only the first ``rows_per_list`` are joined.  ``copies`` says how many merged rows a row stands for.

    Inventory rows without a file name all match every send without one, so
    the whole merged table grows with the product of the two."""
    w = Window.partitionBy("isp_name", "datafile")
    numbered = inventory.select("*", F.row_number().over(w.orderBy(F.col("inventory_id").asc_nulls_first())).alias("_rn"),
                                F.count(F.lit(1)).over(w).alias("_n"))
    # The first row stands for itself and for those left out.
    left_out = F.greatest(F.col("_n") - rows_per_list, F.lit(0))
    first = numbered.where(F.col("_rn") <= rows_per_list).withColumn(
        "copies", F.when(F.col("_rn") == 1, 1 + left_out).otherwise(F.lit(1)))
    return build_merged(report, campaigns, first, has_match, ("copies",)).fillna(1, subset=["copies"])


def report_campaign_match_counts(report: DataFrame, campaigns: DataFrame,
                                 has_match: bool | None = None) -> DataFrame:
    """Per report name key: report rows, catalogue rows, joined rows, and
    whether the empty-join fallback applies (no name matches at all)."""
    if has_match is None:
        has_match = catalogue_matches(report, campaigns)
    r = report.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("report_rows"))
    c = campaigns.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("catalog_rows"))
    j = (r.join(c, "campaign_name", "left").fillna(0, subset=["catalog_rows"])
         .withColumn("joined_rows", F.col("report_rows") * F.col("catalog_rows")))
    return j.select("campaign_name", "report_rows", "catalog_rows", "joined_rows",
                    F.lit(not has_match).alias("fallback"))


def scope(merged: DataFrame, params: PlanParams) -> DataFrame:
    """Merged rows of the selected ISPs and sponsors (case-insensitive).

    'All ISPs' / 'All Sponsors' stand for every non-null value, so rows with
    a null sponsor never survive."""
    cond = F.col("isp_name").isNotNull()
    if not params.all_isps:
        cond &= F.lower("isp_name").isin([s.lower() for s in params.selected_isps])
    return sponsor_scope(merged.where(cond), params)


def sponsor_scope(rows: DataFrame, params: PlanParams) -> DataFrame:
    """Rows of the selected sponsors."""
    cond = F.col("sponsor").isNotNull()
    if not params.all_sponsors:
        cond &= F.lower("sponsor").isin([s.lower() for s in params.selected_sponsors])
    return rows.where(cond)


def first_rows_per_isp(merged: DataFrame) -> DataFrame:
    """Each ISP's first merged row in input order: (isp_name, first report_id,
    catalog_id, inventory_id).  Partial aggregation keeps this skew-safe."""
    return merged.groupBy("isp_name").agg(F.min(F.struct(*ROW_KEY)).alias("first"))


def isp_processing_order(merged: DataFrame, scoped: DataFrame) -> DataFrame:
    """Order in which the planner visits ISPs when all are selected: by first
    appearance in the merged table; flags ISPs without scoped rows, which it skips."""
    first = first_rows_per_isp(merged)
    scoped_isps = scoped.select("isp_name").distinct().withColumn("has_scoped_rows", F.lit(True))
    # One row per ISP: a small dimension, ordered in a single partition.
    pos = F.row_number().over(Window.orderBy("first")).cast("int")
    return (first.join(scoped_isps, "isp_name", "left")
            .select("isp_name", pos.alias("position"),
                    F.coalesce("has_scoped_rows", F.lit(False)).alias("has_scoped_rows")))


def filter_options(spark: SparkSession, merged: DataFrame) -> DataFrame:
    """The ISP and sponsor choices offered to a user, each headed by its 'All'
    entry, in code-point order; a built-in list when a dimension is empty."""
    values = merged.select(F.explode(F.array(
        F.struct(F.lit("isp").alias("dimension"), F.col("isp_name").alias("value")),
        F.struct(F.lit("sponsor").alias("dimension"), F.col("sponsor").alias("value")))).alias("o")
    ).select("o.*").where(F.col("value").isNotNull()).distinct()
    defaults = spark.createDataFrame(
        [("isp", v) for v in DEFAULT_ISPS] + [("sponsor", v) for v in DEFAULT_SPONSORS],
        "dimension string, value string")
    present = values.select("dimension").distinct()
    fallback = defaults.join(present, "dimension", "left_anti")
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    ranked = values.unionByName(fallback).withColumn(
        "position", F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int"))
    heads = spark.createDataFrame([("isp", 0, ALL_ISPS), ("sponsor", 0, ALL_SPONSORS)],
                                  "dimension string, position int, value string")
    return ranked.select("dimension", "position", "value").unionByName(heads)

"""Offer records per (ISP, campaign) and the candidate lists of each phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailplan.functions import is_new_tagged, last_send_date, recency_label, tag_priority
from mailplan.operators.merge import ROW_KEY, build_merged, scope, sponsor_scope
from mailplan.params import HISTORICAL_MIN_CPM, RECENT_MIN_CPM, PlanParams

OFFER_FIELDS = ["report_id", "catalog_id", "inventory_id", "offer_code", "offer_date", "cpm", "revenue",
                "sponsor", "tags"]


def productive(scoped: DataFrame) -> DataFrame:
    """Rows that earned something: revenue or CPM above zero."""
    return scoped.where((F.col("revenue") > 0) | (F.col("cpm") > 0))


def first_offers(scoped: DataFrame) -> DataFrame:
    """Per (ISP, campaign), the first productive row in input order: the
    planner's offer record (not the latest, not the best), with its tag priority.

    A min over a struct led by the row key is an aggregate, so each map task
    combines its rows before the shuffle; a hot campaign never lands whole
    in one task."""
    first = (productive(scoped).groupBy("isp_name", "campaign_name")
             .agg(F.min(F.struct(*OFFER_FIELDS)).alias("o")))
    return first.select("isp_name", "campaign_name", *[F.col("o")[c].alias(c) for c in OFFER_FIELDS],
                        tag_priority(F.col("o.tags")).alias("priority"))


def first_offers_of_report(report: DataFrame, campaigns: DataFrame, inventory: DataFrame, params: PlanParams,
                           has_match: bool) -> DataFrame:
    """:func:`first_offers` of the merged table in scope, without merging the whole report.

    Each pair's first row has the smallest ``report_id`` of its productive report
    rows whose campaign has a selected sponsor.  That is a hash aggregate over
    three columns, and only the rows it finds meet the catalogue and the inventory.
    ``has_match`` says whether the report finds any campaign in the catalogue."""
    rows = productive(report)
    if has_match:
        rows = rows.join(sponsor_scope(campaigns, params).select("campaign_name"), "campaign_name", "left_semi")
    first = rows.groupBy("isp_name", "campaign_name").agg(F.min("report_id").alias("report_id"))
    leading = report.join(first.select("report_id"), "report_id", "left_semi")
    return first_offers(scope(build_merged(leading, campaigns, inventory, has_match), params))


def logged_same_isp(offers: DataFrame, send_log: DataFrame) -> DataFrame:
    """(isp_name, campaign_name, log_rows) of offers the log shows on the same
    ISP: exact campaign name as written, ISP compared in lower case, any file
    and any date."""
    lg = (send_log.where(F.col("campaign_name").isNotNull())
          .groupBy(F.col("campaign_name"), F.lower("isp_name").alias("isp_name"))
          .agg(F.count(F.lit(1)).alias("log_rows")))
    return offers.select("isp_name", "campaign_name").join(lg, ["isp_name", "campaign_name"], "inner")


def recent_high_cpm(offers: DataFrame, params: PlanParams) -> DataFrame:
    """Offers dated on or after the recency cutoff with CPM at least 1.75."""
    return offers.where((F.col("offer_date") >= F.to_timestamp(F.lit(params.cutoff)))
                        & (F.col("cpm") >= RECENT_MIN_CPM))


def historical_strong(offers: DataFrame, send_log: DataFrame, params: PlanParams) -> DataFrame:
    """Offers dated before the cutoff with CPM at least 1.5, never logged on the same ISP."""
    old = offers.where((F.col("offer_date") < F.to_timestamp(F.lit(params.cutoff)))
                       & (F.col("cpm") >= HISTORICAL_MIN_CPM))
    return old.join(logged_same_isp(offers, send_log).select("isp_name", "campaign_name"),
                    ["isp_name", "campaign_name"], "left_anti")


def new_tagged(offers: DataFrame) -> DataFrame:
    """Offers whose tags mark them as new."""
    return offers.where(is_new_tagged("tags"))


def new_test_candidates(offers: DataFrame, send_log: DataFrame) -> DataFrame:
    """New-tagged offers not logged on the same ISP."""
    return new_tagged(offers).join(logged_same_isp(offers, send_log).select("isp_name", "campaign_name"),
                                   ["isp_name", "campaign_name"], "left_anti")


def top_per_isp(df: DataFrame, k: int, order) -> DataFrame:
    """Rows ranked 1..k per ISP by ``order`` then the offer row key.

    The literal limit lets Spark cut each ISP to k rows inside every map task
    before the shuffle, so even the largest ISP reaches one task as k rows
    per map partition."""
    w = Window.partitionBy("isp_name").orderBy(*order, *[F.col(c).asc_nulls_first() for c in ROW_KEY])
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_by_cpm(df: DataFrame, k: int) -> DataFrame:
    return top_per_isp(df, k, [F.col("cpm").desc()])


def top_by_priority(df: DataFrame, k: int) -> DataFrame:
    return top_per_isp(df, k, [F.col("priority").asc()])


def recency_labels(offers: DataFrame, params: PlanParams) -> DataFrame:
    """Backfill label and last send date of each offer, as a plan prints them."""
    return offers.select("isp_name", "campaign_name",
                         recency_label("offer_date", params.cutoff).alias("recency_label"),
                         last_send_date("offer_date").alias("last_send_date"))


def campaign_codes(merged: DataFrame) -> DataFrame:
    """Each campaign's code: the offer code of its first merged row, over all
    ISPs and sponsors."""
    first = merged.groupBy("campaign_name").agg(F.min(F.struct(*ROW_KEY, "offer_code")).alias("f"))
    return first.select("campaign_name", F.col("f.offer_code").alias("offer_code"))


def recent_codes(merged: DataFrame, params: PlanParams) -> DataFrame:
    """The distinct non-empty offer codes with any send on or after the cutoff."""
    return (merged.where((F.col("offer_date") >= F.to_timestamp(F.lit(params.cutoff))) & (F.col("offer_code") != ""))
            .select("offer_code").distinct())


def recent_activity(offers: DataFrame, merged: DataFrame, params: PlanParams) -> DataFrame:
    """Offer pairs whose campaign code (non-empty) has any send on or after the cutoff."""
    pairs = offers.select("isp_name", "campaign_name").join(campaign_codes(merged), "campaign_name", "inner")
    return (pairs.join(recent_codes(merged, params), "offer_code", "left_semi")
            .select("isp_name", "campaign_name", "offer_code"))


def top_codes_by_mean_revenue(merged: DataFrame, k: int = 5) -> DataFrame:
    """The k offer codes with the highest mean revenue per merged row; null
    codes are ignored, the empty code is a code of its own."""
    g = (merged.where(F.col("offer_code").isNotNull()).groupBy("offer_code")
         .agg(F.avg("revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("rows")))
    top = g.orderBy(F.col("mean_revenue").desc(), F.col("offer_code").asc()).limit(k)
    # At most k rows remain, so this window sees one tiny partition.
    rank = F.row_number().over(Window.orderBy(F.col("mean_revenue").desc(), F.col("offer_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "offer_code", "mean_revenue", "rows")


def categorize_pairs(offers: DataFrame, merged: DataFrame, params: PlanParams, case: int = 1) -> DataFrame:
    """Label each offer pair: recent high-CPM, historical best, new, or other (first match)."""
    threshold = RECENT_MIN_CPM if case == 3 else HISTORICAL_MIN_CPM
    recent = recent_codes(merged, params).withColumn("_recent", F.lit(True))
    top_codes = top_codes_by_mean_revenue(merged).select("offer_code", F.lit(True).alias("_top"))
    codes = campaign_codes(merged)
    j = (offers.select("isp_name", "campaign_name", "cpm", "tags")
         .join(codes, "campaign_name", "left")
         .join(recent, "offer_code", "left")
         .join(F.broadcast(top_codes), "offer_code", "left"))
    label = (F.when(F.col("_recent") & (F.col("cpm") >= threshold), "Recent high-CPM offer")
             .when(F.col("_top"), "Historical best offer")
             .when(is_new_tagged("tags"), "New offer")
             .otherwise("Other"))
    return j.select("isp_name", "campaign_name", label.alias("label"))

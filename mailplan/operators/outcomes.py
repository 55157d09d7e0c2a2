"""What sends earned: after each planned placement, and by the time since the same offer's last mailing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailplan.functions import bad_offer_date, name_key, parse_money

MAILING = ["campaign_name", "isp_name", "datafile"]
OUTCOMES = ["sends", "sent", "revenue"]


def daily_mailings(report: DataFrame) -> DataFrame:
    """(campaign_name, isp_name, datafile, day, sends, sent, revenue) over the raw
    report's sends with all three names and a readable date.

    Rows that differ only in their landing key and time are one send, delivered
    again.  A key has at most one row for each day, so what follows never sees a large group."""
    content = [c for c in report.columns if c not in ("report_id", "landed_at")]
    named = report.where(~bad_offer_date("offer_date")).dropna(subset=MAILING)
    return (named.select(*content).distinct()
            .groupBy(name_key("campaign_name").alias("campaign_name"), name_key("isp_name").alias("isp_name"), "datafile",
                     F.to_date(F.left("offer_date", F.lit(10))).alias("day"))
            .agg(F.count(F.lit(1)).alias("sends"), *[F.sum(F.coalesce(parse_money(c), F.lit(0.0))).alias(c) for c in ("sent", "revenue")]))


def repeat_effect(mailings: DataFrame) -> DataFrame:
    """Per number of days since the mailing before (0: the first one): the mailings,
    their sums, and the sums of the mailings before them."""
    w = Window.partitionBy(*MAILING).orderBy("day")
    gaps = mailings.select("sent", "revenue", F.coalesce(F.date_diff("day", F.lag("day").over(w)), F.lit(0)).alias("gap_days"),
                           *[F.lag(c, 1, 0.0).over(w).alias(f"previous_{c}") for c in ("sent", "revenue")])
    return gaps.groupBy("gap_days").agg(F.count(F.lit(1)).alias("mailings"), *[
        F.sum(c).alias(c) for c in ("sent", "revenue", "previous_sent", "previous_revenue")])


def plan_outcomes(placements: DataFrame, runs: DataFrame, mailings: DataFrame) -> DataFrame:
    """Each distinct placement with the sends that followed it and what they earned.

    A mailing counts for the latest run, started that day or before, that placed
    its offer on its list and ISP.  Placements and mailings of a key stand in one
    order of time, and each mailing takes the last placement before it, so no
    mailing is joined with all the runs that planned it."""
    placed = (placements.groupBy("run_id", *MAILING).agg(F.min(F.struct("placement_id", "cpm", "volume")).alias("p"))
              .select("p.placement_id", "run_id", "campaign_name", "datafile", "isp_name", "p.cpm", "p.volume"))
    plans = placed.dropna(subset=MAILING).join(runs.select("run_id", "started_at"), "run_id").select(
        name_key("campaign_name").alias("campaign_name"), name_key("isp_name").alias("isp_name"), "datafile",
        F.to_date("started_at").alias("day"), "started_at", "run_id", "placement_id")
    order = ["day", F.col("sends").isNotNull(), "started_at", "run_id", F.col("placement_id").desc()]
    before = Window.partitionBy(*MAILING).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earned = (plans.unionByName(mailings, allowMissingColumns=True)
              .withColumn("placement_id", F.last("placement_id", ignorenulls=True).over(before))
              .where(F.col("sends").isNotNull() & F.col("placement_id").isNotNull())
              .groupBy("placement_id").agg(*[F.sum(c).alias(c) for c in OUTCOMES]))
    return placed.join(earned, "placement_id", "left").fillna(0, subset=OUTCOMES)

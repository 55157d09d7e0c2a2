"""Audit and repair of planner runs that are stored one by one, each with the
settings it was started with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.operators.history import trim_max_offers, trim_volume
from mailplan.params import TIER_BUDGETS, PlanParams, budget_tier

DEFAULT_VOLUME = 800_000
RUN_SLICE = ["run_id", "isp_name"]
PLACEMENT = ["run_id", "isp_name", "campaign_name", "datafile"]


def _quota(volume: str, name: str) -> Column:
    """``min_offers`` or ``max_offers`` of the tier that a budget column falls in."""
    out = F.lit(getattr(budget_tier(TIER_BUDGETS[0]), name))
    for start in TIER_BUDGETS[1:]:
        out = F.when(F.col(volume) >= start, getattr(budget_tier(start), name)).otherwise(out)
    return out


def first_placements(placements: DataFrame) -> DataFrame:
    """One row for each run, ISP, campaign and list (nulls equal): the one placed first."""
    rest = [c for c in placements.columns if c != "placement_id"]
    rows = placements.select(F.struct(*PLACEMENT).alias("key"), F.struct("placement_id", *rest).alias("row"))
    return rows.groupBy("key").agg(F.min("row").alias("row")).select(
        *[F.col("row").getField(c).alias(c) for c in placements.columns])


def audit_runs(runs: DataFrame, placements: DataFrame) -> DataFrame:
    """For each run and each ISP it was asked to plan, the volume and offers placed, with warnings.

    ``runs`` has run_id, projection_volume and planned_isps, ``placements`` run_id,
    isp_name, campaign_name, datafile, volume and placement_id.  The list of
    asked ISPs leads, so an ISP that got nothing appears with 0.  A placement stored
    twice counts once, and one on an ISP that the run was not asked to plan does not count."""
    asked = runs.select("run_id", "projection_volume", F.explode(F.array_distinct("planned_isps")).alias("isp_name")) \
        .where(F.col("isp_name").isNotNull())
    placed = first_placements(placements).groupBy(*RUN_SLICE).agg(
        F.sum("volume").alias("volume"), F.countDistinct("campaign_name").alias("offers"))
    found = asked.join(placed, RUN_SLICE, "left").select(
        *RUN_SLICE, "projection_volume", F.coalesce("volume", F.lit(0)).cast("long").alias("total_volume"),
        F.coalesce("offers", F.lit(0)).cast("long").alias("offer_count"),
        _quota("projection_volume", "min_offers").alias("min_offers"), _quota("projection_volume", "max_offers").alias("max_offers"))
    return found.select(*RUN_SLICE, "total_volume", "offer_count", "min_offers", "max_offers",
                        (F.col("total_volume") > F.col("projection_volume")).alias("over_budget"),
                        (F.col("offer_count") < F.col("min_offers")).alias("too_few"),
                        (F.col("offer_count") > F.col("max_offers")).alias("too_many"))


def audit_plan(plan: DataFrame, isps: list[str], params: PlanParams) -> DataFrame:
    """The same audit for a fresh plan (the rows of ``recommend``), for each of the ``isps`` it was made for."""
    run = plan.sparkSession.createDataFrame([(0, params.projection_volume, isps)],
                                            "run_id long, projection_volume long, planned_isps array<string>")
    rows = plan.select(F.lit(0).cast("long").alias("run_id"), "isp_name", "campaign_name", "datafile", "volume",
                       F.struct("isp_position", "placement").alias("placement_id"))
    return audit_runs(run, rows).drop("run_id")


def with_budget(placements: DataFrame, runs: DataFrame) -> DataFrame:
    """``placements`` with the ``projection_volume`` of their run, or the default where the run is not listed."""
    budgets = runs.groupBy("run_id").agg(F.max("projection_volume").alias("projection_volume"))
    return placements.join(budgets, "run_id", "left").withColumn(
        "projection_volume", F.coalesce("projection_volume", F.lit(DEFAULT_VOLUME).cast("long")))


def repair_runs(placements: DataFrame) -> DataFrame:
    """``placements`` (with their run's ``projection_volume``) without repeats, and each run and
    ISP brought back within the run's budget and then within its number of offers."""
    within = trim_volume(first_placements(placements), F.col("projection_volume"), RUN_SLICE, "placement_id")
    return trim_max_offers(within, _quota("projection_volume", "max_offers"), RUN_SLICE, "placement_id")

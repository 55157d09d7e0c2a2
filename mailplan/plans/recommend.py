"""The recommended send plan: which offers go to which lists on each ISP.

Spark does all the work that grows with the report: cleaning, joining,
scoping, first offers, list performance, cooldown blocks, ISP grouping and
ranking.  It then cuts every candidate list to an exact bound before the
sequential placement walk (:mod:`mailplan.plans.kernel`) runs once per group
of linked ISPs through ``cogroup(...).applyInPandas``.

Why the cut is exact: each ISP places at most ``max_offers`` counted offers,
each on at most five lists, so at most ``P = 5 * max_offers`` lists (plus
lists of size 0, which can be placed without counting) are ever retired for
it; every shortlist therefore lies within its ``5 + P + Z`` best lists, and
every category pick within the ``1 + P + Z`` best of its category.  Within
a phase, a free offer, one that the cooldown blocks on no list but those it blocks for
every offer of the ISP, either
counts (at most ``max_offers`` times) or proves that nothing more can be
placed in that phase.  So the phase is over after its first
``2 * max_offers + 2`` free offers (``+ 2Z`` when borrowing, where
size-0 placements do not count), and no offer behind them matters, blocked or not.  Fixed-length phase lists keep
their first ``k`` (``k + max_offers`` for the new-offer list, which is cut
after used offers are removed).

Each cut is its own ranking with a literal limit, and the kept keys are the
union of the cuts.  That lets Spark limit every ISP to k rows inside each
map task before the shuffle (``WindowGroupLimit``), so no task ever holds
all the offers or lists of a large ISP.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailplan.functions import file_category, is_new_tagged
from mailplan.operators.files import best_sends_as_written, blocked_pairs, file_performance, file_performance_as_written
from mailplan.operators.graph import components
from mailplan.operators.history import trim_max_offers, trim_volume
from mailplan.operators.merge import isp_processing_order, scope
from mailplan.operators.offers import first_offers, logged_same_isp
from mailplan.operators.stats import cross_isp_candidates, recent_count, threshold_values
from mailplan.params import (
    FILES_PER_OFFER, HISTORICAL_MIN_CPM, RECENT_MIN_CPM, TEST_PHASES_MIN_BUDGET, PlanParams,
)
from mailplan.session import cut_lineage, ship_package, work_dir, written_table
from mailplan.operators.merge import ROW_KEY
from mailplan.plans.kernel import PLAN_COLUMNS, PLAN_SCHEMA, KernelConfig, allocate

log = logging.getLogger(__name__)

SCOPED_COLUMNS = [*ROW_KEY, "isp_name", "campaign_name", "datafile", "offer_code", "offer_date", "cpm", "revenue", "clicks",
                  "sponsor", "tags"]


def planning_table(merged: DataFrame) -> DataFrame:
    """What a plan needs of the merged table, written once; each row stands for ``copies`` merged rows."""
    copies = F.col("copies") if "copies" in merged.columns else F.lit(1).cast("long")
    return written_table(merged.select(*SCOPED_COLUMNS, copies.alias("copies")), "planning")


def isp_slots(spark: SparkSession, merged: DataFrame, scoped: DataFrame, params: PlanParams) -> DataFrame:
    """The ISPs to plan, in processing order: (slot, isp_key, isp_label).

    With 'All ISPs' the order is first appearance in the merged table and the
    label is the name key; otherwise the caller's order and spelling.  ISPs
    without scoped rows are skipped."""
    if params.all_isps:
        order = isp_processing_order(merged, scoped).where("has_scoped_rows")
        return order.select(F.col("position").alias("slot"), F.col("isp_name").alias("isp_key"),
                            F.col("isp_name").alias("isp_label"))
    rows = [(i + 1, s.lower(), s) for i, s in enumerate(params.selected_isps)]
    slots = spark.createDataFrame(rows, "slot int, isp_key string, isp_label string")
    present = scoped.select(F.col("isp_name").alias("isp_key")).distinct()
    return slots.join(present, "isp_key", "left_semi")


def _top_keys(df: DataFrame, partition: list[str], order: list, k: int, keys: list[str]) -> DataFrame:
    """Keys of the first ``k`` rows per ``partition`` by ``order``.  The literal
    limit lets Spark keep only k rows per partition key in every map task
    before the shuffle, so a large ISP never reaches one task whole."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).select(*keys)


def _until_quota(df: DataFrame, partition: list[str], place: Column, k: int, keys: list[str]) -> DataFrame:
    """Keys of the rows of ``df`` up to the ``k``-th free one of each ``partition``, in
    the order of ``place``; of all rows where fewer are free."""
    w = Window.partitionBy(*partition).orderBy("_place")
    placed = df.withColumn("_place", place)
    last = (placed.where("free").select(*partition, "_place").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .groupBy(*partition).agg(F.max("_rn").alias("_rn"), F.max("_place").alias("_last")).where(F.col("_rn") == k))
    return (placed.join(last, partition, "left").where(F.col("_last").isNull() | (F.col("_place") <= F.col("_last")))
            .select(*keys))


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).dropDuplicates()
    return df.join(k, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in cols], "left_semi")


def _kernel_files(inventory: DataFrame, scoped: DataFrame, params: PlanParams,
                  cut: bool = True) -> tuple[DataFrame, int]:
    """Candidate lists per ISP key, cut to the exact bound of the module docstring,
    and the largest number of size-0 lists of any ISP."""
    max_offers = params.tier.max_offers
    placements = FILES_PER_OFFER * max_offers
    if params.mode == "as_written":
        past = best_sends_as_written(inventory, scoped) if cut else file_performance_as_written(inventory, scoped)
        rows = past.select(
            F.col("isp_name").alias("isp_key"), "datafile", F.col("df_count").alias("volume"), "file_type",
            file_category("datafile").alias("file_category"), "cpm", "clicks",
            F.col("inventory_id").alias("k1"), F.col("report_id").alias("k2"), F.col("catalog_id").alias("k3"),
            F.col("report_inventory_id").alias("k4"))
        if cut:
            rows = cut_lineage(rows)
        ties = [F.col(k).asc_nulls_first() for k in ["k1", "k2", "k3", "k4"]]
        per_file = ["isp_key", "datafile"]
        # Each list's best row by CPM and by clicks stands for the list when lists are ranked.
        best = (rows.groupBy(*per_file).agg(
            F.min(F.struct((-F.col("cpm")).alias("s"), *[F.col(k) for k in ["k1", "k2", "k3", "k4"]])).alias("bc"),
            F.min(F.struct((-F.col("clicks")).alias("s"), *[F.col(k) for k in ["k1", "k2", "k3", "k4"]])).alias("bk"),
            F.first("file_category").alias("file_category"),
            F.max((F.col("volume") == 0).cast("int")).alias("_zero")))
        files = best.select(*per_file, "file_category", "_zero", (-F.col("bc.s")).alias("_cpm"),
                            (-F.col("bk.s")).alias("_clk"), *[F.col(f"bc.{k}").alias(k) for k in ["k1", "k2", "k3", "k4"]])
        score_cpm = F.col("_cpm")
        score_cat = F.when(F.col("file_category") == "CLS", F.col("_clk")).otherwise(F.col("_cpm"))
    else:
        rows = file_performance(inventory, scoped).select(
            F.col("isp_name").alias("isp_key"), "datafile", F.col("df_count").alias("volume"), "file_type",
            "file_category", F.col("max_cpm").alias("cpm"), F.col("max_clicks").alias("clicks"),
            F.col("inventory_id").alias("k1"), F.lit(None).cast("long").alias("k2"),
            F.lit(None).cast("long").alias("k3"), F.lit(None).cast("long").alias("k4"))
        files = rows.withColumn("_zero", (F.col("volume") == 0).cast("int"))
        ties = [F.col("k1").asc()]
        score_cpm = F.col("cpm")
        score_cat = F.when(F.col("file_category") == "CLS", F.col("clicks")).otherwise(F.col("cpm"))
    files = cut_lineage(files)
    zmax = files.groupBy("isp_key").agg(F.sum("_zero").alias("z")).agg(F.max("z")).first()[0] or 0
    out_cols = ["isp_key", "datafile", "volume", "file_type", "file_category", "cpm", "clicks", "k1", "k2", "k3", "k4"]
    if not cut:
        return rows.select(*out_cols), zmax
    keys = ["isp_key", "datafile"]
    keep = _top_keys(files, ["isp_key"], [score_cpm.desc(), *ties], 5 + placements + zmax, keys).unionByName(
        _top_keys(files, ["isp_key", "file_category"], [score_cat.desc(), *ties], 1 + placements + zmax, keys))
    return _null_safe_semi(rows, keep, keys).select(*out_cols), zmax


def _kernel_offers(spark, scoped, send_log, slots, files, zmax: int, params: PlanParams,
                   cut: bool = True) -> DataFrame:
    tier = params.tier
    cutoff = F.to_timestamp(F.lit(params.cutoff))
    offers = first_offers(scoped)
    logged = logged_same_isp(offers, send_log).select("isp_name", "campaign_name", F.lit(True).alias("logged"))
    own = (offers.join(logged, ["isp_name", "campaign_name"], "left")
           .select(F.col("isp_name").alias("isp_key"), "campaign_name", "cpm", "priority", "sponsor", "offer_date",
                   ((F.col("offer_date") >= cutoff) & (F.col("cpm") >= RECENT_MIN_CPM)).alias("is_recent"),
                   ((F.col("offer_date") < cutoff) & (F.col("cpm") >= HISTORICAL_MIN_CPM)).alias("is_historical"),
                   (is_new_tagged("tags") if params.mode == "repaired" else F.lit(False)).alias("is_new"),
                   F.coalesce("logged", F.lit(False)).alias("logged"),
                   F.col("report_id").alias("o1"), F.col("catalog_id").alias("o2"),
                   F.col("inventory_id").alias("o3"), F.lit("offer").alias("role")))
    own = own.join(slots.select(F.col("isp_key")).distinct(), "isp_key", "left_semi")
    parts = [own]
    if params.projection_volume >= TEST_PHASES_MIN_BUDGET:
        targets = slots.select(F.col("isp_key").alias("target_isp")).distinct()
        # Borrowed rows carry the source row's CPM, sponsor and date; priority is 99.
        borrow = cross_isp_candidates(scoped, send_log, targets=targets, th=threshold_values(scoped, "copies"),
                                      carry=("sponsor", "offer_date"))
        parts.append(borrow.select(
            F.col("target_isp").alias("isp_key"), "campaign_name", "cpm", F.lit(99).alias("priority"), "sponsor",
            "offer_date", F.lit(False).alias("is_recent"), F.lit(False).alias("is_historical"),
            F.lit(False).alias("is_new"), F.lit(False).alias("logged"),
            F.col("report_id").alias("o1"), F.col("catalog_id").alias("o2"), F.col("inventory_id").alias("o3"),
            F.lit("borrow").alias("role")))
    cand = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cand = cut_lineage(cand)
    blocks = blocked_pairs(cand.select(F.col("isp_key").alias("isp_name"), "campaign_name"),
                           files.select(F.col("isp_key").alias("isp_name"), "datafile"), send_log, params)
    blocked = blocks.groupBy(F.col("isp_name").alias("isp_key"), "campaign_name").agg(
        F.collect_list("datafile").alias("blocked"))
    # Lists blocked for every offer of an ISP, as an empty name in the log does, tell no offer from another.
    offers_of = cand.groupBy("isp_key").agg(F.countDistinct("campaign_name").alias("n"))
    always = (blocks.groupBy(F.col("isp_name").alias("isp_key"), "datafile").agg(F.count(F.lit(1)).alias("n"))
              .join(offers_of, ["isp_key", "n"], "left_semi").groupBy("isp_key").agg(F.count(F.lit(1)).alias("always")))
    free = F.coalesce(F.size("blocked"), F.lit(0)) == F.coalesce("always", F.lit(0))
    cand = cut_lineage(cand.join(blocked, ["isp_key", "campaign_name"], "left").join(always, "isp_key", "left")
                       .withColumn("free", free).drop("always"))
    if cut:
        # Exact cut of every phase list (see the module docstring), each a top-k with a literal k.
        m = tier.max_offers
        keys = ["isp_key", "role", "campaign_name"]
        order = [F.col(c).asc_nulls_first() for c in ["o1", "o2", "o3"]]
        by_cpm = [F.col("cpm").desc(), *order]
        arrival = ["o1", "o2", "o3"]
        recent = cand.where(F.col("is_recent"))
        kept = (_until_quota(cand, ["isp_key", "role"], F.struct(*arrival), 2 * m + 2 + 2 * zmax, keys)
                .unionByName(_until_quota(recent, ["isp_key"], F.struct(-F.col("cpm"), *arrival), 2 * m + 2, keys)
                             if tier.recent_limit is None else _top_keys(recent, ["isp_key"], by_cpm, tier.recent_limit, keys))
                .unionByName(_top_keys(cand.where(F.col("is_historical") & ~F.col("logged")), ["isp_key"], by_cpm,
                                       tier.historical_limit, keys))
                .unionByName(_top_keys(cand.where(F.col("is_new") & ~F.col("logged")), ["isp_key"],
                                       [F.col("priority").asc(), *order], tier.new_limit + m, keys)))
        cand = cand.join(kept.distinct(), keys, "left_semi")
    return cand.join(slots, "isp_key").select(
        "slot", "isp_key", "isp_label", "role", "campaign_name", "cpm", "priority", "sponsor", "offer_date",
        "is_recent", "is_historical", "is_new", "logged", "o1", "o2", "o3", "blocked")


def kernel_config(scoped: DataFrame, params: PlanParams) -> KernelConfig:
    tier = params.tier
    recent_limit = tier.recent_limit
    if recent_limit is None:
        # The quota is the count of recent rows in scope, at least as large as
        # any ISP's recent list, so it never binds; it is computed for fidelity.
        recent_limit = int(recent_count(scoped, params, "copies").first()["recent_count"])
    return KernelConfig(volume=params.projection_volume, recent_limit=recent_limit,
                        historical_limit=tier.historical_limit, new_limit=tier.new_limit,
                        max_offers=tier.max_offers, cutoff=pd.Timestamp(params.cutoff),
                        as_written=params.mode == "as_written")


def allocate_plan(spark: SparkSession, merged: DataFrame, inventory: DataFrame, send_log: DataFrame,
                  params: PlanParams, cut: bool = True, written: bool = False) -> DataFrame:
    """Raw placements of every ISP slot (before de-duplication and trims).

    ``merged`` is the merged table, whole or brief.  Its narrow part in scope feeds six branches (offers, lists, cooldown,
    percentiles, borrowing, ISP order), so it is written once as a
    table in the work folder, unless ``merged`` is :func:`planning_table`, ``written`` already; the small kernel inputs and the plan are checkpointed
    too, which keeps each branch from re-reading the report.

    ``cut=False`` hands the walk every candidate instead of the exact bound;
    the plan is the same, only slower and unbounded in memory."""
    work_dir(spark)
    if not written:
        merged = planning_table(merged if params.all_isps else scope(merged, params))
    scoped = scope(merged, params)
    if not params.all_isps:
        keys = [s.lower() for s in params.selected_isps]
        inventory = inventory.where(F.lower("isp_name").isin(keys))
    slots = isp_slots(spark, merged, scoped, params)
    files, zmax = _kernel_files(inventory.join(slots.select(F.col("isp_key").alias("isp_name")).distinct(),
                                               "isp_name", "left_semi"), scoped, params, cut)
    files = cut_lineage(files)
    offers = cut_lineage(_kernel_offers(spark, scoped, send_log, slots, files, zmax, params, cut))
    # ISPs linked through the lists they may use share a group, null list names included,
    # since the walk counts those towards the two-use cap too; an ISP without lists is alone.
    found = components(files.select(F.col("isp_key").alias("isp_name"), "datafile"), null_links=True)
    group_of = (slots.select("isp_key").distinct().join(found, F.col("isp_key") == F.col("isp_name"), "left")
                .select("isp_key", F.coalesce("group_id", "isp_key").alias("grp")))
    offers_g = offers.join(group_of, "isp_key")
    files_g = files.join(group_of, "isp_key").withColumn("file_grp", F.col("grp")).drop("grp")
    cfg = kernel_config(scoped, params)
    ship_package(spark)

    def run(key, offers_pdf: pd.DataFrame, files_pdf: pd.DataFrame) -> pd.DataFrame:
        return allocate(offers_pdf, files_pdf, cfg)

    return cut_lineage(offers_g.groupBy("grp").cogroup(files_g.groupBy("file_grp")).applyInPandas(run, PLAN_SCHEMA))


def dedup_plan(plan: DataFrame) -> DataFrame:
    """The first placement of each (campaign, list, ISP) in plan order."""
    keys = ["campaign_name", "datafile", "isp_name"]
    first = plan.groupBy(*keys).agg(F.min(F.struct("isp_position", "placement")).alias("_f"))
    return plan.join(first.select(F.col("_f.isp_position").alias("isp_position"),
                                  F.col("_f.placement").alias("placement")),
                     ["isp_position", "placement"], "left_semi")


def recommend(spark: SparkSession, merged: DataFrame, inventory: DataFrame, send_log: DataFrame,
              params: PlanParams, cut: bool = True, written: bool = False) -> DataFrame:
    """The recommended plan: placements of every ISP, de-duplicated, then
    trimmed to the budget and the offer maximum where an ISP exceeds them.

    Rows carry ``isp_position`` and ``placement``, the plan order."""
    plan = dedup_plan(allocate_plan(spark, merged, inventory, send_log, params, cut, written))
    tier = params.tier
    keyed = plan.withColumn("recommendation_date", F.lit(params.run_date)).withColumn(
        "id", F.col("isp_position").cast("long") * 1_000_000 + F.col("placement"))
    trimmed = trim_max_offers(trim_volume(keyed, params.projection_volume), tier.max_offers)
    return trimmed.select(*PLAN_COLUMNS)


def phase_summary(plan: DataFrame) -> DataFrame:
    """Per ISP and phase label of a plan: placements, distinct offers, volume
    and the share of the ISP's planned volume, to show which phases a budget reaches."""
    per = plan.groupBy("isp_name", "category").agg(
        F.count(F.lit(1)).alias("placements"), F.countDistinct("campaign_name").alias("offers"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        F.min("isp_position").alias("isp_position"))
    total = F.sum("volume").over(Window.partitionBy("isp_name"))
    return per.select("isp_name", "isp_position", "category", "placements", "offers", "volume",
                      F.coalesce(F.try_divide(F.col("volume").cast("double"), total), F.lit(0.0)).alias("volume_share"))

"""Runnable jobs: each takes a Spark session and the folder holding the
landed tables, and returns the job's result as a DataFrame.

They run with the planner's default parameters (``PlanParams()``) unless
their name says otherwise; the operators they compose take any parameters.
"""

from __future__ import annotations

import logging
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailplan.operators import clean, files as lists, graph, history as hist, merge, ml, offers as off, outcomes, runs, stats
from mailplan.params import FILES_PER_OFFER, PlanParams
from mailplan.plans.recommend import planning_table, recommend
from mailplan.session import cut_lineage, lasting_path, output_path
from mailplan.sinks import history as store
from mailplan.sinks.stored import StoredTable
from mailplan.sources import envelopes
from mailplan.sources.tables import read_inputs, read_table

log = logging.getLogger(__name__)

DEFAULT = PlanParams()
RUNS_PER_PARTITION = 50
LARGE_BUDGET = PlanParams(projection_volume=5_000_000)


class Inputs:
    """Cleaned inputs and the merged table of one folder, built lazily."""

    def __init__(self, spark: SparkSession, folder: str, params: PlanParams = DEFAULT):
        raw = read_inputs(spark, folder)
        clean.check_required_columns({"send_report": raw.report, "campaigns": raw.campaigns,
                                      "list_inventory": raw.inventory})
        self.spark, self.params = spark, params
        self.report = clean.clean_report(raw.report, params.as_of)
        self.campaigns = clean.clean_campaigns(raw.campaigns)
        self.inventory = clean.load_inventory(raw.inventory)
        self.send_log = clean.load_send_log(raw.send_log)

    @cached_property
    def has_match(self) -> bool:
        return merge.catalogue_matches(self.report, self.campaigns)

    @cached_property
    def merged(self) -> DataFrame:
        return merge.build_merged(self.report, self.campaigns, self.inventory, self.has_match)

    @cached_property
    def planning(self) -> DataFrame:
        """The written table that plans are made from.  The legacy rules look at five rows of a list."""
        rows = FILES_PER_OFFER if self.params.mode == "as_written" else 1
        return planning_table(merge.build_merged_brief(self.report, self.campaigns, self.inventory, self.has_match, rows))

    def written(self, *columns: str) -> DataFrame:
        """These columns of the merged table, written once for jobs that derive several results from them."""
        return cut_lineage(self.merged.select(*columns))

    @property
    def scoped(self) -> DataFrame:
        return merge.scope(self.merged, self.params)

    @property
    def offers(self) -> DataFrame:
        return off.first_offers_of_report(self.report, self.campaigns, self.inventory, self.params, self.has_match)


# ---- cleaning and loading -------------------------------------------------

def validate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    tables = {t: read_table(spark, folder, t) for t in ["send_report", "campaigns", "list_inventory"]}
    clean.check_required_columns(tables)
    return clean.required_column_report(spark, tables)


def clean_report(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_report(read_table(spark, folder, "send_report"), DEFAULT.as_of)


def clean_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_campaigns(read_table(spark, folder, "campaigns"))


def load_list_inventory(spark: SparkSession, folder: str) -> DataFrame:
    inv = clean.load_inventory(read_table(spark, folder, "list_inventory"))
    out = output_path(spark, "list_inventory")
    inv.write.parquet(out)
    return spark.read.parquet(out)


def load_send_log(spark: SparkSession, folder: str) -> DataFrame:
    return clean.load_send_log(read_table(spark, folder, "send_log"))


def quarantine_bad_report_values(spark: SparkSession, folder: str) -> DataFrame:
    q = clean.report_quarantine(read_table(spark, folder, "send_report"))
    out = output_path(spark, "report_quarantine")
    q.write.parquet(out)
    written = spark.read.parquet(out)
    clean.warn_bad_dates(written)
    return written


def build_merged(spark: SparkSession, folder: str) -> DataFrame:
    merged = Inputs(spark, folder).merged
    out = output_path(spark, "merged")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def join_report_campaigns_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return merge.report_campaign_match_counts(i.report, i.campaigns)


def scope_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).scoped


def distinct_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return merge.filter_options(spark, Inputs(spark, folder).merged)


def isp_processing_order(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return merge.isp_processing_order(i.merged, i.scoped)


def campaign_tag_priority(spark: SparkSession, folder: str) -> DataFrame:
    from mailplan.functions import tag_priority
    c = clean.clean_campaigns(read_table(spark, folder, "campaigns"))
    return c.select("catalog_id", "campaign_name", "tags", tag_priority("tags").alias("priority"))


def inventory_file_categories(spark: SparkSession, folder: str) -> DataFrame:
    return lists.file_categories(clean.load_inventory(read_table(spark, folder, "list_inventory")))


# ---- offers ----------------------------------------------------------------

def first_offer_per_isp_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).offers


def recent_high_cpm_offers(spark: SparkSession, folder: str) -> DataFrame:
    r = off.recent_high_cpm(Inputs(spark, folder).offers, DEFAULT)
    return r.select("isp_name", "campaign_name", "report_id", "offer_date", "cpm", "priority")


def historical_strong_offers(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    h = off.historical_strong(i.offers, i.send_log, DEFAULT)
    return h.select("isp_name", "campaign_name", "report_id", "offer_date", "cpm", "priority")


def new_tagged_offers(spark: SparkSession, folder: str) -> DataFrame:
    n = off.new_tagged(Inputs(spark, folder).offers)
    return n.select("isp_name", "campaign_name", "report_id", "tags", "cpm", "priority")


def logged_same_isp_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return off.logged_same_isp(i.offers, i.send_log)


def top_recent_offers_per_isp(spark: SparkSession, folder: str) -> DataFrame:
    r = off.recent_high_cpm(Inputs(spark, folder).offers, DEFAULT)
    return off.top_by_cpm(r, DEFAULT.tier.recent_limit).select("isp_name", "rank", "campaign_name", "cpm",
                                                               "offer_date")


def top_historical_offers_per_isp(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    h = off.historical_strong(i.offers, i.send_log, DEFAULT)
    return off.top_by_cpm(h, DEFAULT.tier.historical_limit).select("isp_name", "rank", "campaign_name", "cpm",
                                                                   "offer_date")


def top_new_offers_per_isp(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    n = off.new_test_candidates(i.offers, i.send_log)
    return off.top_by_priority(n, LARGE_BUDGET.tier.new_limit).select("isp_name", "rank", "campaign_name",
                                                                      "priority", "cpm")


def offer_recency_labels(spark: SparkSession, folder: str) -> DataFrame:
    return off.recency_labels(Inputs(spark, folder).offers, DEFAULT)


def recent_activity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return off.recent_activity(i.offers, i.merged, DEFAULT)


def top_codes_by_mean_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return off.top_codes_by_mean_revenue(Inputs(spark, folder).merged)


def categorize_offer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    merged = Inputs(spark, folder).written("isp_name", "campaign_name", *off.OFFER_FIELDS)
    return off.categorize_pairs(off.first_offers(merge.scope(merged, DEFAULT)), merged, DEFAULT, case=1)


# ---- statistics and lists ----------------------------------------------------

def performance_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return stats.thresholds(Inputs(spark, folder).scoped)


def approx_performance_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_thresholds(Inputs(spark, folder).scoped)


def top_quartile_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stats.top_quartile(Inputs(spark, folder).scoped)


def recent_offer_count(spark: SparkSession, folder: str) -> DataFrame:
    return stats.recent_count(Inputs(spark, folder).scoped, DEFAULT)


def isp_budget_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.budget_tiers(Inputs(spark, folder).scoped, DEFAULT)


def cross_isp_candidates(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    merged = i.written(*merge.ROW_KEY, "isp_name", "campaign_name", "sponsor", "revenue", "cpm")
    return stats.cross_isp_candidates(merge.scope(merged, DEFAULT), i.send_log)


def file_performance(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return lists.file_performance(i.inventory, i.scoped)


def file_performance_as_written(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return lists.file_performance_as_written(i.inventory, i.scoped)


def file_shortlist_per_isp(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return lists.shortlist(lists.file_performance(i.inventory, i.scoped)).select(
        "isp_name", "rank", "datafile", "inventory_id", "df_count", "max_cpm")


def best_file_per_category(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return lists.best_per_category(lists.file_performance(i.inventory, i.scoped))


def isp_file_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    return graph.components(clean.load_inventory(read_table(spark, folder, "list_inventory")))


def cooldown_blocked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    earns = F.coalesce((F.col("revenue") > 0) | (F.col("cpm") > 0), F.lit(False))
    pairs = cut_lineage(i.scoped.groupBy("isp_name", "campaign_name").agg(F.max(earns).alias("earns")))
    return lists.blocked_pairs(pairs.where("earns"), lists.inventory_in_scope(i.inventory, pairs), i.send_log, DEFAULT)


def isp_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    scoped = merge.scope(i.written("isp_name", "campaign_name", "datafile", "clicks", *off.OFFER_FIELDS), DEFAULT)
    offers = cut_lineage(off.first_offers(scoped))
    fp = cut_lineage(lists.file_performance(i.inventory, scoped))
    parts = {
        "offers": stats.count_by_isp(offers, "offers"),
        "recent": stats.count_by_isp(off.recent_high_cpm(offers, DEFAULT), "recent"),
        "historical": stats.count_by_isp(off.historical_strong(offers, i.send_log, DEFAULT), "historical"),
        "new_tagged": stats.count_by_isp(off.new_tagged(offers), "new_tagged"),
        "borrowable": stats.count_by_isp(stats.cross_isp_candidates(scoped, i.send_log), "borrowable",
                                         "target_isp"),
        "lists": stats.count_by_isp(fp, "lists"),
        "blocked_pairs": stats.count_by_isp(lists.blocked_pairs(offers, fp, i.send_log, DEFAULT), "blocked_pairs"),
    }
    return stats.candidate_counts(scoped.select("isp_name").distinct(), parts)


# ---- the plan ------------------------------------------------------------------

def _plan(spark: SparkSession, folder: str, params: PlanParams) -> DataFrame:
    i = Inputs(spark, folder, params)
    return recommend(spark, i.planning, i.inventory, i.send_log, params, written=True)


def recommend_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, DEFAULT)


def recommend_plan_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, DEFAULT.with_(mode="as_written"))


def recommend_plan_large_budget(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, LARGE_BUDGET)


def plan_phase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which phases the default and the 5,000,000 budgets reach on each ISP."""
    from mailplan.plans.recommend import phase_summary
    i = Inputs(spark, folder)
    default, large = (
        phase_summary(recommend(spark, i.planning, i.inventory, i.send_log, p, written=True))
        .withColumn("budget", F.lit(p.projection_volume)) for p in (DEFAULT, LARGE_BUDGET))
    return default.unionByName(large).select("budget", "isp_name", "isp_position", "category", "placements",
                                             "offers", "volume", "volume_share")


def recommend_plan_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """The plan for a caller's ordered ISP list and sponsor list.  This run
    takes, as its caller's lists, the three ISPs and five sponsors that come
    last in name order among those in the data, given in reverse order."""
    i = Inputs(spark, folder)
    opts = merge.filter_options(spark, i.merged).where(F.col("position") > 0)
    isps = [r.value for r in opts.where("dimension = 'isp'").orderBy(F.col("value").desc()).limit(3).collect()]
    sponsors = [r.value for r in opts.where("dimension = 'sponsor'").orderBy(F.col("value").desc()).limit(5)
                .collect()]
    params = DEFAULT.with_(selected_isps=tuple(s.upper() for s in isps), selected_sponsors=tuple(sponsors))
    return recommend(spark, i.merged, i.inventory, i.send_log, params)


# ---- stored plans ----------------------------------------------------------------

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plan_history")


def history_file_usage(spark: SparkSession, folder: str) -> DataFrame:
    return hist.file_usage(_history(spark, folder))


def history_isp_audit(spark: SparkSession, folder: str) -> DataFrame:
    return hist.isp_audit(_history(spark, folder), DEFAULT.projection_volume)


def history_offer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hist.offer_summary(_history(spark, folder))


def history_top_files_per_offer(spark: SparkSession, folder: str) -> DataFrame:
    return hist.top_files_per_offer(_history(spark, folder))


def _repaired_history(spark: SparkSession, folder: str, name: str, over: DataFrame, change) -> DataFrame:
    """The history kept under ``name``, with ``change`` made to the run dates of the slices ``over`` only."""
    table = store.history_table(lasting_path(spark, name, folder))
    table.create(spark, _history(spark, folder).select(*hist.HISTORY_COLUMNS))
    dates = [r[0] for r in over(table.read(spark)).select("_slice.recommendation_date").distinct().collect()]
    return table.replace(spark, dates, change)


def history_trim_volume(spark: SparkSession, folder: str) -> DataFrame:
    budget = DEFAULT.projection_volume
    stored = _repaired_history(spark, folder, "history_within_budget", lambda h: hist.slices_over_volume(h, budget),
                               lambda h: hist.trim_volume(h, budget))
    return stored.select("id", "recommendation_date", "isp_name", "campaign_name", "datafile", "cpm", "volume")


def history_trim_max_offers(spark: SparkSession, folder: str) -> DataFrame:
    most = DEFAULT.tier.max_offers
    stored = _repaired_history(spark, folder, "history_within_offers", lambda h: hist.slices_over_offers(h, most),
                               lambda h: hist.trim_max_offers(h, most))
    return stored.select("id", "recommendation_date", "isp_name", "campaign_name", "datafile", "cpm")


def planner_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    return runs.audit_runs(read_table(spark, folder, "plan_runs"), read_table(spark, folder, "run_placements"))


def recommended_plan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of a fresh default plan, for each ISP it was made for."""
    isps = [r.isp_name for r in isp_processing_order(spark, folder).orderBy("position").collect()]
    return runs.audit_plan(recommend_plan(spark, folder), isps, DEFAULT)


def recommend_plan_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored placements after the repair.  Only partitions with a run that the repair changes are replaced."""
    raw = read_table(spark, folder, "run_placements")
    block = F.floor(F.col("run_id") / RUNS_PER_PARTITION).cast("long").alias("run_block")
    seed = raw.select("*", block)
    schema = ", ".join(f"{name} {kind}" for name, kind in seed.dtypes)
    table = StoredTable(lasting_path(spark, "placements_within_limits", folder), schema, "placement_id", "run_block")
    stored = runs.with_budget(table.create(spark, seed), read_table(spark, folder, "plan_runs"))
    repaired = cut_lineage(runs.repair_runs(stored))
    counts = stored.groupBy("run_block").count().exceptAll(repaired.groupBy("run_block").count())
    changed = [r.run_block for r in counts.select("run_block").collect()]
    new = repaired.select(*seed.columns).where(F.col("run_block").isin(changed))
    return table.replace(spark, changed, lambda _: new).select(
        "placement_id", "run_id", "campaign_name", "datafile", "cpm", "volume", "priority", "isp_name", "sponsor", "category",
        "last_send_date")


def history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return hist.dedup(_history(spark, folder))


def check_history_contract(spark: SparkSession, folder: str) -> DataFrame:
    return hist.contract_violations(_history(spark, folder))


def format_plan_display(spark: SparkSession, folder: str) -> DataFrame:
    return hist.display_format(_history(spark, folder))


def append_plan_history(spark: SparkSession, folder: str) -> DataFrame:
    plan = recommend_plan(spark, folder)
    path = lasting_path(spark, "plan_history", folder)
    return store.append_history(spark, plan, path, DEFAULT.run_date, seed=_history(spark, folder))


def export_plan_records(spark: SparkSession, folder: str) -> DataFrame:
    return store.export_records(_history(spark, folder), output_path(spark, "plan_records"))


def publish_plan_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the default plan; with no receiving service configured every
    batch falls back to a history table seeded from the stored plans."""
    plan = recommend_plan(spark, folder)
    base = output_path(spark, "publish")
    history_path = lasting_path(spark, "undelivered_plans", folder)
    store.ensure_history(spark, history_path, seed=_history(spark, folder))
    return store.publish(spark, plan, store.unreachable_sender, history_path, os.path.join(base, "receipts"),
                         DEFAULT.run_date)


# ---- outcomes -----------------------------------------------------------------------

def plan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    placements, started, report = (read_table(spark, folder, t) for t in ("run_placements", "plan_runs", "send_report"))
    return outcomes.plan_outcomes(placements, started, outcomes.daily_mailings(report))


def repeat_send_effect(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.repeat_effect(outcomes.daily_mailings(read_table(spark, folder, "send_report")))


# ---- service responses --------------------------------------------------------------

def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_responses")


def envelope_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.classify_envelopes(_responses(spark, folder))


def _ingest(spark: SparkSession, folder: str, source: str) -> DataFrame:
    fields = envelopes.source_fields(source)
    responses = _responses(spark, folder)
    base = output_path(spark, f"ingest_{source}")
    parsed = cut_lineage(envelopes.parse_source(responses, source, fields))
    envelopes.envelope_quarantine(responses, source, fields, parsed).write.parquet(os.path.join(base, "quarantine"))
    envelopes.ingest_envelopes(responses, source, fields, parsed).write.parquet(os.path.join(base, "rows"))
    return spark.read.parquet(os.path.join(base, "rows"))


def ingest_report_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "report")


def ingest_campaign_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "campaigns")


# ---- classifiers ------------------------------------------------------------------------

def ml_label_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ml.label_rows(Inputs(spark, folder).scoped)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled rows of both bases, over one written table."""
    merged = Inputs(spark, folder).written(*merge.ROW_KEY, "isp_name", "sponsor", "revenue", "cpm", *ml.FEATURES)
    return ml.label_rows(merge.scope(merged, DEFAULT))


def _train(spark: SparkSession, labelled: DataFrame, basis: str, with_target: bool = False) -> DataFrame:
    feats = ml.FEATURES + (["target"] if with_target else [])
    model, pred = ml.train_and_predict(labelled.where(F.col("basis") == basis), feats)
    model.write().save(output_path(spark, f"model_{basis}{'_as_written' if with_target else ''}"))
    return pred


def train_revenue_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _train(spark, _labelled(spark, folder), "revenue")


def train_cpm_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _train(spark, _labelled(spark, folder), "cpm")


def _both_predictions(spark: SparkSession, folder: str, with_target: bool = False) -> DataFrame:
    labelled = _labelled(spark, folder)
    preds = [_train(spark, labelled, b, with_target).withColumn("basis", F.lit(b)) for b in ml.BASES]
    return preds[0].unionByName(preds[1])


def classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ml.accuracy(_both_predictions(spark, folder), ["basis"])


def classifier_class_report(spark: SparkSession, folder: str) -> DataFrame:
    return ml.class_report(_both_predictions(spark, folder), ["basis"])


def train_classifier_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return _both_predictions(spark, folder, with_target=True).select(*merge.ROW_KEY, "basis", "label", "prediction")


# ---- streams ------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = output_path(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_clean_report(spark: SparkSession, folder: str) -> DataFrame:
    from mailplan.streaming import jobs as streams
    out, ckpt = _stream_paths(spark, "stream_clean_report")
    streams.clean_report_stream(streams.read_stream(spark, folder, "send_report"), out, ckpt, DEFAULT.as_of)
    return spark.read.parquet(out)


def stream_envelope_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from mailplan.streaming import jobs as streams
    out, ckpt = _stream_paths(spark, "stream_envelope_ingest")
    streams.envelope_ingest_stream(streams.read_stream(spark, folder, "landed_responses"), out, ckpt, "report")
    return spark.read.parquet(os.path.join(out, "rows")).drop("batch")


def stream_file_performance(spark: SparkSession, folder: str) -> DataFrame:
    from mailplan.streaming import jobs as streams
    out, ckpt = _stream_paths(spark, "stream_file_performance")
    campaigns = clean.clean_campaigns(read_table(spark, folder, "campaigns"))
    inventory = clean.load_inventory(read_table(spark, folder, "list_inventory"))
    streams.file_performance_stream(streams.read_stream(spark, folder, "send_report"), campaigns, inventory,
                                    out, ckpt, DEFAULT)
    return streams.file_performance_from(inventory, streams.latest_snapshot(spark, out))


def stream_first_offer_per_isp_campaign(spark: SparkSession, folder: str) -> DataFrame:
    from mailplan.streaming import jobs as streams
    out, ckpt = _stream_paths(spark, "stream_first_offer")
    campaigns = clean.clean_campaigns(read_table(spark, folder, "campaigns"))
    inventory = clean.load_inventory(read_table(spark, folder, "list_inventory"))
    streams.first_offer_stream(streams.read_stream(spark, folder, "send_report"), campaigns, inventory,
                               out, ckpt, DEFAULT)
    return streams.latest_snapshot(spark, out)

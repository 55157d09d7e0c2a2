"""Audits and repairs of stored plans (the plan history table).

A slice is the rows of one (recommendation_date, isp_name).  Several runs on
one date are indistinguishable, so a slice may hold reruns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailplan.params import budget_tier
from mailplan.session import ship_package

PLAN_FIELDS = ["campaign_name", "datafile", "cpm", "volume", "priority", "isp_name", "sponsor", "category",
               "last_send_date"]
HISTORY_COLUMNS = ["id", *PLAN_FIELDS, "recommendation_date"]
SLICE = ["recommendation_date", "isp_name"]


def file_usage(history: DataFrame) -> DataFrame:
    """Per run date and list name: placements, ISPs using it, and whether it hit the two-use cap."""
    return (history.groupBy("recommendation_date", "datafile")
            .agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("isp_name").alias("isp_count"))
            .withColumn("exhausted", F.col("uses") >= 2))


def isp_audit(history: DataFrame, volume: int = 800_000) -> DataFrame:
    """Per run date and ISP: volume and distinct offers, with budget and offer-count warnings."""
    t = budget_tier(volume)
    g = history.groupBy(*SLICE).agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("total_volume"),
                                    F.countDistinct("campaign_name").alias("offer_count"))
    return g.select(*SLICE, "total_volume", "offer_count",
                    (F.col("total_volume") > volume).alias("over_budget"),
                    (F.col("offer_count") < t.min_offers).alias("too_few"),
                    (F.col("offer_count") > t.max_offers).alias("too_many"))


def _first_non_null(c: str):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("id"))).alias(c)


def offer_summary(history: DataFrame) -> DataFrame:
    """Per run date and campaign (ISPs merged): total volume, mean CPM and
    the first non-null ISP, sponsor, category and date in id order."""
    return history.groupBy("recommendation_date", "campaign_name").agg(
        F.sum("volume").cast("long").alias("total_volume"), F.avg("cpm").alias("mean_cpm"),
        *[_first_non_null(c) for c in ["isp_name", "sponsor", "category", "last_send_date"]])


def top_files_per_offer(history: DataFrame, k: int = 5) -> DataFrame:
    """Per run date and campaign, its k largest placements and whether it had more."""
    g = ["recommendation_date", "campaign_name"]
    w = Window.partitionBy(*g).orderBy(F.col("volume").desc(), F.col("id").asc())
    ranked = history.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k + 1)
    # Same partitioning as the ranking, so no second shuffle; null keys stay groups.
    more = F.max("rank").over(Window.partitionBy(*g)) > k
    return (ranked.withColumn("truncated", more).where(F.col("rank") <= k)
            .select(*g, "rank", "id", "datafile", "isp_name", "volume", "cpm", "truncated"))


def dedup(history: DataFrame) -> DataFrame:
    """One row per placement (date, campaign, file, ISP; nulls equal): the first stored row."""
    keys = ["recommendation_date", "campaign_name", "datafile", "isp_name"]
    first = history.groupBy(*keys).agg(F.min("id").alias("id"))
    return history.join(first.select("id"), "id", "left_semi").select(*HISTORY_COLUMNS)


def _slices(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.withColumn("_slice", F.struct(*keys))  # a struct joins null with null


def slices_over_volume(rows: DataFrame, volume: int | Column = 800_000, keys: list[str] = SLICE) -> DataFrame:
    """(_slice) for each slice whose volume exceeds its budget."""
    limit = F.lit(volume) if isinstance(volume, int) else volume
    return (_slices(rows, keys).groupBy("_slice").agg(F.sum("volume").alias("total"), F.max(limit).alias("limit"))
            .where("total > limit").select("_slice"))


def slices_over_offers(rows: DataFrame, max_offers: int | Column = 15, keys: list[str] = SLICE) -> DataFrame:
    """(_slice) for each slice with more distinct campaigns than it may have."""
    limit = F.lit(max_offers) if isinstance(max_offers, int) else max_offers
    return (_slices(rows, keys).groupBy("_slice").agg(F.countDistinct("campaign_name").alias("n"), F.max(limit).alias("limit"))
            .where("n > limit").select("_slice"))


def _fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that still fit into their slice's budget, slice by slice in the order given."""
    current, used = None, 0
    for b in batches:
        keep = []
        for key, volume, limit in zip(*(b.column(c).to_pylist() for c in ("_slice", "_volume", "_limit"))):
            if key != current:
                current, used = key, 0
            keep.append(used + volume <= limit)
            used += volume if keep[-1] else 0
        yield b.filter(pa.array(keep, pa.bool_()))


def trim_volume(rows: DataFrame, volume: int | Column = 800_000, keys: list[str] = SLICE, id_col: str = "id") -> DataFrame:
    """Bring every slice over ``volume`` (a number, or a column with each slice's budget) back within it.

    Rows are visited by CPM (null and NaN last), then volume, descending, then id;
    a row is kept when it still fits, else skipped, and the walk goes on.  That is no
    running sum, so each task walks over its sorted slices and carries nothing
    but the volume used so far: a slice may have any size.  Slices within
    budget pass through untouched.  All input columns are kept."""
    over = slices_over_volume(rows, volume, keys)
    named = _slices(rows, keys)
    cpm = F.when(~F.isnan("cpm"), F.col("cpm"))
    limit = F.lit(volume) if isinstance(volume, int) else volume
    big = (named.join(over, "_slice", "left_semi").withColumn("_volume", F.coalesce("volume", F.lit(0)))
           .withColumn("_limit", limit.cast("long")).repartition("_slice")
           .sortWithinPartitions("_slice", cpm.desc_nulls_last(), F.col("_volume").desc(), id_col))
    ship_package(rows.sparkSession)
    return (named.join(over, "_slice", "left_anti").select(*rows.columns)
            .unionByName(big.mapInArrow(_fitting, big.schema).select(*rows.columns)))


def trim_max_offers(rows: DataFrame, max_offers: int | Column = 15, keys: list[str] = SLICE, id_col: str = "id") -> DataFrame:
    """Cut each slice with more distinct campaigns than ``max_offers`` (a number, or a column) to its
    best offers: each campaign's smallest-id row, then the top ``max_offers``
    by CPM (null and NaN last), ties by id.  Rows without a campaign are no offers and
    leave such a slice.  All input columns are kept."""
    over = slices_over_offers(rows, max_offers, keys)
    named = _slices(rows, keys)
    limit = F.lit(max_offers) if isinstance(max_offers, int) else max_offers
    firsts = (named.join(over, "_slice", "left_semi").where(F.col("campaign_name").isNotNull())
              .groupBy("_slice", "campaign_name")
              .agg(F.min(F.struct(id_col, *[c for c in rows.columns if c != id_col])).alias("row")))
    cpm = F.when(~F.isnan("row.cpm"), F.col("row.cpm"))
    rank = F.row_number().over(Window.partitionBy("_slice").orderBy(cpm.desc_nulls_last(), F.col(f"row.{id_col}")))
    best = (firsts.withColumn("_rank", rank).select("_rank", *[F.col("row").getField(c).alias(c) for c in rows.columns])
            .where(F.col("_rank") <= limit).drop("_rank"))
    return named.join(over, "_slice", "left_anti").select(*rows.columns).unionByName(best)


def contract_violations(history: DataFrame) -> DataFrame:
    """Per stored row, the required plan fields that are null, in field order."""
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in PLAN_FIELDS]
    v = F.array_compact(F.array(*checks))
    return history.select("id", v.alias("violations"), (F.size(v) == 0).alias("valid"))


def display_format(history: DataFrame) -> DataFrame:
    """Stored rows rendered for display: CPM with two decimals and volume with
    thousands separators."""
    cpm_text = F.regexp_replace(F.format_number("cpm", 2), ",", "")
    return history.select("id", "campaign_name", "datafile", "isp_name", F.col("category").alias("Category"),
                          cpm_text.alias("cpm_text"), F.format_number("volume", 0).alias("volume_text"), "priority")

"""Scope-wide statistics: percentiles, counts, budget tiers and the
cross-ISP winner pool."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.operators.merge import ROW_KEY
from mailplan.params import RECENT_MIN_CPM, PlanParams

THRESHOLD_COLUMNS = ["revenue_p50", "revenue_p75", "cpm_p50", "cpm_p75"]
MAX_BROADCAST_ROWS = 100_000
BUCKETS = 512


def exact_quantiles_of(df: DataFrame, wanted: dict[str, list[float]], copies: str | None = None
                       ) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of several columns (null and NaN
    ignored), ``{column: [p, ...]}`` -> ``{column: [value, ...]}``.  A row counts as often
    as its column ``copies`` says, or once.

    Radix selection: values are counted by their sign and binary exponent, and
    only the buckets that hold a wanted rank are looked at again, cut into
    BUCKETS even parts, until such a bucket holds one value.  Each pass is
    a small aggregate with partial sums over the measured columns, and a few hundred counts
    reach the driver, whatever the size of the table.  There are few
    passes: each divides the open ranges by BUCKETS."""
    cols = list(wanted)
    times = F.col(copies) if copies else F.lit(1)
    vals = df.select(times.alias("_times"), *[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    pair = F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in cols]))
    rows = vals.select("_times", pair.alias("p")).select("_times", "p.k", "p.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    v = F.col("v")

    def counted(place: Column) -> dict[str, list]:
        """For each column its buckets (place, rows, smallest value, largest value), in order."""
        found = rows.select("_times", "k", "v", place.alias("at")).where(F.col("at").isNotNull()).groupBy("k", "at").agg(
            F.sum("_times").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        return {c: sorted((r.low, r.high, r.n) for r in found if r.k == c) for c in cols}

    try:
        exponent = F.floor(F.log2(F.abs(v))) + 2000  # positive for every double but 0
        buckets = counted(F.when(v > 0, exponent).when(v < 0, -exponent).otherwise(F.lit(0).cast("long")))
        total = {c: sum(n for *_, n in buckets[c]) for c in cols}
        # Each open range with the number of values below it.
        ranges = {(c, low, high): below for c in cols for (low, high, n), below in _below(buckets[c], 0)}
        ranks = {(c, r) for c in cols if total[c] for p in wanted[c] for r in (
            math.floor(p * (total[c] - 1)), math.ceil(p * (total[c] - 1)))}
        value: dict[tuple[str, int], float] = {}
        while True:
            holding = {}
            for c, r in ranks - value.keys():
                place = max((below, low, high) for (k, low, high), below in ranges.items() if k == c and below <= r)
                if place[1] == place[2]:
                    value[c, r] = place[1]
                else:
                    holding[c, place[1], place[2]] = place[0]
            if not holding:
                break
            part = F
            for c, low, high in holding:
                inside = (F.col("k") == c) & v.between(low, high)
                part = part.when(inside, F.struct(F.lit(low).alias("low"), F.floor((v - low) / (high - low) * BUCKETS).alias("n")))
            buckets = counted(part)
            ranges = {(c, a, b): below for (c, low, high), start in holding.items()
                      for (a, b, n), below in _below([x for x in buckets[c] if low <= x[0] <= high], start)}
    finally:
        vals.unpersist()

    def quantile(c: str, p: float) -> float | None:
        if not total[c]:
            return None
        place = p * (total[c] - 1)
        low, high = value[c, math.floor(place)], value[c, math.ceil(place)]
        return low + (place - math.floor(place)) * (high - low)

    return {c: [quantile(c, p) for p in wanted[c]] for c in cols}


def _below(buckets: list[tuple], start: int) -> Iterator[tuple[tuple, int]]:
    """Each bucket with the number of values below it."""
    for bucket in buckets:
        yield bucket, start
        start += bucket[-1]


def exact_quantiles(df: DataFrame, col: str, ps: list[float]) -> list[float | None]:
    """Exact, linearly interpolated ``ps`` quantiles of one column; see :func:`exact_quantiles_of`."""
    return exact_quantiles_of(df, {col: ps})[col]


def threshold_values(scoped: DataFrame, copies: str | None = None) -> dict[str, float | None]:
    """The four thresholds as numbers (None when there are no rows)."""
    q = exact_quantiles_of(scoped, {"revenue": [0.5, 0.75], "cpm": [0.5, 0.75]}, copies)
    return dict(zip(THRESHOLD_COLUMNS, [*q["revenue"], *q["cpm"]]))


def thresholds(scoped: DataFrame) -> DataFrame:
    """One row: exact, linearly interpolated median and 75th percentile of
    revenue and CPM over every scoped row (all null when there are none).

    Computed with :func:`exact_quantiles_of`, so no single task or buffer holds
    all distinct values; :func:`approx_thresholds` is the one-pass sketch."""
    v = threshold_values(scoped)
    return scoped.sparkSession.createDataFrame(
        [tuple(v[c] for c in THRESHOLD_COLUMNS)], ", ".join(f"{n} double" for n in THRESHOLD_COLUMNS))


def approx_thresholds(scoped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`thresholds` from mergeable quantile sketches, with rank error
    about 1/accuracy; each value returned is a value of the column."""
    r = F.percentile_approx("revenue", [0.5, 0.75], accuracy)
    c = F.percentile_approx("cpm", [0.5, 0.75], accuracy)
    return scoped.agg(r.alias("r"), c.alias("c")).select(
        F.col("r")[0].cast("double").alias("revenue_p50"), F.col("r")[1].cast("double").alias("revenue_p75"),
        F.col("c")[0].cast("double").alias("cpm_p50"), F.col("c")[1].cast("double").alias("cpm_p75"))


def _double(v: float | None):
    return F.lit(v).cast("double")


def top_quartile(scoped: DataFrame, th: dict | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Scoped rows whose revenue or CPM is strictly above its 75th percentile.
    The thresholds enter the plan as literals, so the filter runs in the scan's stage."""
    th = threshold_values(scoped) if th is None else th
    cond = (F.col("revenue") > _double(th["revenue_p75"])) | (F.col("cpm") > _double(th["cpm_p75"]))
    return scoped.where(cond).select(*ROW_KEY, "isp_name", "campaign_name", "revenue", "cpm", *carry)


def recent_count(scoped: DataFrame, params: PlanParams, copies: str | None = None) -> DataFrame:
    """One row: scoped rows (all, not only first offers) that are recent and high-CPM, each
    counted as often as its column ``copies`` says, or once."""
    cond = (F.col("offer_date") >= F.to_timestamp(F.lit(params.cutoff))) & (F.col("cpm") >= RECENT_MIN_CPM)
    times = F.when(cond, F.col(copies) if copies else F.lit(1))
    return scoped.agg(F.coalesce(F.sum(times), F.lit(0)).cast("long").alias("recent_count"))


def budget_tiers(scoped: DataFrame, params: PlanParams) -> DataFrame:
    """Per ISP in scope, the offer quotas of the run's budget tier."""
    t = params.tier
    isps = scoped.select("isp_name").distinct()
    if t.recent_limit is None:
        n = recent_count(scoped, params).first()["recent_count"]
        isps = isps.withColumn("recent_limit", F.lit(n).cast("long"))
    else:
        isps = isps.withColumn("recent_limit", F.lit(t.recent_limit).cast("long"))
    return isps.select(
        "isp_name", F.lit(params.projection_volume).cast("long").alias("budget"), "recent_limit",
        F.lit(t.historical_limit).cast("int").alias("historical_limit"),
        F.lit(t.new_limit).cast("int").alias("new_limit"), F.lit(t.min_offers).cast("int").alias("min_offers"),
        F.lit(t.max_offers).cast("int").alias("max_offers"))


def small_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast after checking it holds at most ``max_rows`` rows;
    beyond that it is returned as is and Spark plans a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def cross_isp_candidates(scoped: DataFrame, send_log: DataFrame, targets: DataFrame | None = None,
                         th: dict | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """For each target ISP, each campaign's first top-quartile row from another
    ISP, minus campaigns the log shows on any ISP other than the target.

    Only each campaign's two earliest rows on distinct ISPs can ever be
    chosen.  The winner pool shrinks to one row for each campaign and ISP, combined
    map-side, and then to those two, before it meets the targets."""
    tq = top_quartile(scoped, th, carry)
    fields = [*ROW_KEY, "isp_name", "cpm", "revenue", *carry]
    firsts = (tq.groupBy("campaign_name", "isp_name")
              .agg(F.min(F.struct(*fields)).alias("row")).groupBy("campaign_name")
              .agg(F.sort_array(F.collect_list("row")).alias("rows")))  # as many as there are ISPs at most
    pool = firsts.select("campaign_name", F.get("rows", 0).alias("a"), F.get("rows", 1).alias("b"))
    if targets is None:
        targets = scoped.select(F.col("isp_name").alias("target_isp")).distinct()
    t = small_dimension(targets)
    chosen = F.when(F.col("a.isp_name") != F.col("target_isp"), F.col("a")).otherwise(F.col("b"))
    cand = (pool.join(t, (F.col("a.isp_name") != F.col("target_isp")) | F.col("b").isNotNull())
            .select("target_isp", "campaign_name", chosen.alias("c")))
    logged = (send_log.where(F.col("campaign_name").isNotNull() & F.col("isp_name").isNotNull())
              .select("campaign_name", F.lower("isp_name").alias("log_isp")).distinct())
    # A campaign logged on at least two ISPs is logged "elsewhere" for every target.
    per_name = logged.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("n_isps"), F.min("log_isp").alias("only_isp"))
    c = cand.join(per_name, "campaign_name", "left")
    elsewhere = (F.col("n_isps") >= 2) | ((F.col("n_isps") == 1)
                                          & ~F.col("only_isp").eqNullSafe(F.col("target_isp")))
    return c.where(~F.coalesce(elsewhere, F.lit(False))).select(
        "target_isp", "campaign_name", F.col("c.isp_name").alias("source_isp"),
        *[F.col("c")[k].alias(k) for k in ROW_KEY], F.col("c.cpm").alias("cpm"), F.col("c.revenue").alias("revenue"),
        *[F.col("c")[k].alias(k) for k in carry])


def count_by_isp(df: DataFrame, name: str, isp_col: str = "isp_name") -> DataFrame:
    return df.groupBy(F.col(isp_col).alias("isp_name")).agg(F.count(F.lit(1)).alias(name))


def candidate_counts(isps: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """Per ISP, the size of each candidate set in ``parts`` (0 when absent)."""
    out = isps
    for name, df in parts.items():
        out = out.join(df, "isp_name", "left")
    return out.fillna(0, subset=list(parts))

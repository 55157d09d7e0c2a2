"""Recipient lists: their past performance, shortlists and cooldown blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailplan.functions import file_category
from mailplan.operators.merge import row_order
from mailplan.params import FILES_PER_OFFER, PlanParams

PIECE = 3


def inventory_in_scope(inventory: DataFrame, scoped: DataFrame) -> DataFrame:
    """Inventory rows of ISPs that have scoped rows."""
    return inventory.join(scoped.select("isp_name").distinct(), "isp_name", "left_semi")


def file_categories(inventory: DataFrame) -> DataFrame:
    return inventory.select("inventory_id", "isp_name", "datafile", file_category("datafile").alias("file_category"))


def list_performance(scoped: DataFrame) -> DataFrame:
    """Best past CPM and clicks per (ISP, file) over scoped rows (aggregated map-side)."""
    return scoped.groupBy("isp_name", "datafile").agg(F.max("cpm").alias("max_cpm"),
                                                      F.max("clicks").alias("max_clicks"))


def file_performance(inventory: DataFrame, scoped: DataFrame | None, perf: DataFrame | None = None) -> DataFrame:
    """One row per (ISP, file) of the in-scope inventory: attributes of its
    first inventory row and its best past CPM and clicks, 0 when never sent.

    A null file name is one value, matched null-safe.  ``perf`` may hold the
    per-(ISP, file) maxima already (as a stream publishes them); its ISPs
    are then the ISPs in scope."""
    perf = list_performance(scoped) if perf is None else perf
    inv = inventory.join(perf.select("isp_name").distinct(), "isp_name", "left_semi")
    first = inv.groupBy("isp_name", "datafile").agg(
        F.min(F.struct("inventory_id", "df_count", "file_type")).alias("f"))
    perf = perf.withColumnsRenamed({"isp_name": "_isp", "datafile": "_file"})
    j = first.join(perf, (first["isp_name"] == perf["_isp"]) & first["datafile"].eqNullSafe(perf["_file"]), "left")
    return j.select(
        "isp_name", "datafile", F.col("f.inventory_id").alias("inventory_id"),
        F.coalesce(F.col("f.df_count"), F.lit(0)).cast("long").alias("df_count"),
        F.col("f.file_type").alias("file_type"), file_category("datafile").alias("file_category"),
        F.coalesce("max_cpm", F.lit(0.0)).alias("max_cpm"), F.coalesce("max_clicks", F.lit(0.0)).alias("max_clicks"))


def file_performance_as_written(inventory: DataFrame, scoped: DataFrame) -> DataFrame:
    """As-written list performance: every in-scope inventory row joined to
    every scoped row of the same ISP and file, or one row with zeros."""
    inv = inventory_in_scope(inventory, scoped)
    s = scoped.select(F.col("isp_name").alias("_isp"), F.col("datafile").alias("_file"), "report_id", "catalog_id",
                      F.col("inventory_id").alias("report_inventory_id"), "cpm", "clicks")
    j = inv.join(s, (inv["isp_name"] == s["_isp"]) & inv["datafile"].eqNullSafe(s["_file"]), "left")
    return j.select("inventory_id", "isp_name", "datafile",
                    F.coalesce("df_count", F.lit(0)).cast("long").alias("df_count"), "file_type",
                    "report_id", "catalog_id", "report_inventory_id",
                    F.coalesce("cpm", F.lit(0.0)).alias("cpm"), F.coalesce("clicks", F.lit(0.0)).alias("clicks"))


def _first_of_list(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy("isp_name", "datafile").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def best_sends_as_written(inventory: DataFrame, scoped: DataFrame) -> DataFrame:
    """The rows of :func:`file_performance_as_written` that a plan can use: each
    list's first five by CPM and its first by clicks.

    Those rows pair the first inventory rows of a list with its first sends, so both sides
    are cut before they are joined; the whole join grows with their product."""
    ties = [F.col(c).asc_nulls_first() for c in ["inventory_id", "report_id", "catalog_id", "report_inventory_id"]]

    def best(measure: str, k: int) -> DataFrame:
        score = F.coalesce(measure, F.lit(0.0)).desc()
        pairs = file_performance_as_written(_first_of_list(inventory, ties[:1], k), _first_of_list(scoped, [score, *row_order()], k))
        return _first_of_list(pairs, [score, *ties], k)

    return best("cpm", FILES_PER_OFFER).unionByName(best("clicks", 1)).dropDuplicates()


def shortlist(files: DataFrame, k: int = 5) -> DataFrame:
    """The k best lists per ISP by past CPM, ties by inventory id: the
    shortlist every offer sees before any list is retired."""
    w = Window.partitionBy("isp_name").orderBy(F.col("max_cpm").desc(), F.col("inventory_id").asc())
    return files.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def best_per_category(files: DataFrame) -> DataFrame:
    """Per ISP and list category, the best CLS list by clicks and the best OPS
    and Normal lists by CPM, ties by inventory id."""
    score = F.when(F.col("file_category") == "CLS", F.col("max_clicks")).otherwise(F.col("max_cpm"))
    w = Window.partitionBy("isp_name", "file_category").orderBy(score.desc(), F.col("inventory_id").asc())
    return (files.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 1)
            .select("isp_name", "file_category", "datafile", "inventory_id", "max_cpm", "max_clicks"))


def cooling_log(send_log: DataFrame, params: PlanParams) -> DataFrame:
    """Distinct log entries recent enough to block: (isp_name lower-cased,
    datafile, campaign_name as written)."""
    return (send_log.where(F.col("send_date").isNotNull()
                           & (F.col("send_date").cast("timestamp") >= F.to_timestamp(F.lit(params.cooldown_start)))
                           & F.col("campaign_name").isNotNull() & F.col("datafile").isNotNull())
            .select(F.lower("isp_name").alias("isp_name"), "datafile", F.col("campaign_name").alias("log_name"))
            .distinct())


def _pieces(name: str) -> Column:
    """The distinct pieces of ``size`` letters of a name; none if it is shorter."""
    last = F.length(name) - F.col("size") + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col(name), i, F.col("size")))))


def containing(names: DataFrame, parts: DataFrame) -> DataFrame:
    """(isp_name, campaign_name, log_name) for each campaign of ``names`` and each
    non-empty log name of ``parts`` on the same ISP that its name contains."""
    sized = parts.where(F.col("log_name") != "").withColumn("size", F.least(F.length("log_name"), F.lit(PIECE)))
    filed = sized.select("isp_name", "log_name", F.explode(_pieces("log_name")).alias("piece"))
    index = (names.join(sized.select("isp_name", "size").distinct(), "isp_name")
             .select("isp_name", "campaign_name", F.explode(_pieces("campaign_name")).alias("piece")))
    index = index.join(filed.select("isp_name", "piece").distinct(), ["isp_name", "piece"], "left_semi")
    common = index.groupBy("isp_name", "piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = (filed.join(common, ["isp_name", "piece"], "left").groupBy("isp_name", "log_name")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece")).alias("key")).where("key.n > 0"))
    return (rarest.select("isp_name", "log_name", F.col("key.piece").alias("piece")).join(index, ["isp_name", "piece"])
            .where(F.contains("campaign_name", "log_name")).select("isp_name", "campaign_name", "log_name"))


def blocked_pairs(pairs: DataFrame, files: DataFrame, send_log: DataFrame, params: PlanParams) -> DataFrame:
    """Distinct (isp_name, campaign_name, datafile) blocked by the cooldown rule.

    A pair of ``pairs`` (isp_name, campaign_name) with a file of ``files``
    (isp_name, datafile) is blocked when a recent log row on that file and
    ISP names a campaign that is a substring of the pair's campaign.

    The substring test is an index lookup: every log name is filed under the piece
    of three letters (or the whole name, if shorter) that the fewest campaigns
    of its ISP have, and only campaigns with that piece are compared with it.
    A name of which no campaign has some piece is found in none."""
    lg = cooling_log(send_log, params).join(files.select("isp_name", "datafile").distinct(),
                                            ["isp_name", "datafile"], "left_semi")
    names = pairs.select("isp_name", "campaign_name").distinct()
    hits = containing(names, lg.select("isp_name", "log_name").distinct()).join(lg, ["isp_name", "log_name"]).select(
        "isp_name", "campaign_name", "datafile")
    empty_names = lg.where(F.col("log_name") == "").select("isp_name", "datafile")
    # An empty log name is a substring of every campaign on that file and ISP.
    hits_empty = names.join(empty_names, "isp_name").select("isp_name", "campaign_name", "datafile")
    return hits.unionByName(hits_empty).distinct()

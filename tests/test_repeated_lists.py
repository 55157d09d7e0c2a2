"""Lists with many inventory rows and many sends, as those without a file name have, give the planner few rows."""

import pytest
from pyspark.sql import functions as F

from mailplan.operators.files import best_sends_as_written, file_performance_as_written
from mailplan.operators.merge import build_merged, build_merged_brief, row_order
from mailplan.operators.stats import threshold_values
from mailplan.plans.recommend import planning_table

SIZE = 30


@pytest.fixture(scope="module")
def tables(spark):
    report = spark.range(SIZE).select(
        F.col("id").alias("report_id"), F.lit("sun").alias("campaign_name"), F.lit("north").alias("isp_name"),
        F.when(F.col("id") % 5 == 0, "a").alias("datafile"), F.lit("x").alias("offer_code"), F.current_timestamp().alias("offer_date"),
        *[(F.col("id") * 7 % 11).cast("double").alias(c) for c in ["cpm", "clicks", "revenue", "sent", "opens", "epc"]])
    campaigns = spark.createDataFrame([("sun", 1, 1.0, "S", "new")], "campaign_name string, catalog_id long, payout double, sponsor string, tags string")
    inventory = spark.range(SIZE).select(
        F.col("id").alias("inventory_id"), F.lit("north").alias("isp_name"), F.when(F.col("id") == 3, "a").alias("datafile"),
        F.lit(5).cast("long").alias("df_count"), F.lit("t").alias("file_type"))
    return report, campaigns, inventory


@pytest.mark.parametrize("rows_per_list", [1, 5])
def test_the_brief_table_counts_the_rows_it_leaves_out(tables, rows_per_list):
    whole, brief = build_merged(*tables, True), build_merged_brief(*tables, True, rows_per_list)
    assert brief.count() <= SIZE * rows_per_list < whole.count() == brief.agg(F.sum("copies")).first()[0]
    assert threshold_values(brief, "copies") == threshold_values(whole)


def test_the_best_past_sends_are_found_without_joining_all(tables):
    _, _, inventory = tables
    whole = file_performance_as_written(inventory, build_merged(*tables, True))
    best = best_sends_as_written(inventory, build_merged_brief(*tables, True, 5))
    assert whole.count() > SIZE ** 2 and best.count() <= 12
    for measure, k in (("cpm", 5), ("clicks", 1)):
        order = [F.col(measure).desc(), F.col("inventory_id"), *row_order()[:2], "report_inventory_id"]
        for name in (F.col("datafile").isNull(), F.col("datafile") == "a"):
            assert best.where(name).orderBy(*order).limit(k).collect() == whole.where(name).orderBy(*order).limit(k).collect()


def test_branches_of_a_plan_read_only_their_columns(tables):
    brief = build_merged_brief(*tables, True)
    written = planning_table(brief)
    kept = [c for c in written.columns if c != "offer_date"]  # the rows' time is that of each run
    assert sorted(written.select(*kept).collect()) == sorted(brief.select(*kept).collect())
    plan = written.groupBy("isp_name").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<isp_name:string>" in plan

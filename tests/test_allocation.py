"""Hand-worked allocation cases over one ISP ('rr') with three lists.

Inventory of rr, in order: a_cls 100,000; b_ops 200,000; c_all 50,000.
Report rows: alpha (tags 'top') on a_cls, 2025-04-29, CPM 3; beta
('evergreen') on a_cls, 2025-04-10, CPM 2; gamma ('new, must try') on b_ops,
2025-04-05, CPM 1.  The run date is 2025-04-30 12:00 and cooldown 15 days.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mailplan.operators.merge import MERGED_COLUMNS
from mailplan.params import PlanParams
from mailplan.plans.recommend import recommend

MERGED_SCHEMA = ("report_id long, catalog_id long, inventory_id long, campaign_name string, isp_name string, "
                 "datafile string, offer_code string, offer_date timestamp, cpm double, sent double, opens double, "
                 "clicks double, revenue double, epc double, payout double, sponsor string, tags string, "
                 "df_count long, file_type string")
INVENTORY = [(1, "rr", "a_cls", 100_000, "T"), (2, "rr", "b_ops", 200_000, "T"), (3, "rr", "c_all", 50_000, "T")]
SIZES = {"a_cls": 100_000, "b_ops": 200_000, "c_all": 50_000}
ROWS = [(1, "alpha", "top", "rr", "a_cls", datetime(2025, 4, 29), 3.0, 300.0),
        (2, "beta", "evergreen", "rr", "a_cls", datetime(2025, 4, 10), 2.0, 200.0),
        (3, "gamma", "new, must try", "rr", "b_ops", datetime(2025, 4, 5), 1.0, 100.0)]


def merged_of(spark, rows, inventory):
    sizes = {(i, f): (inv_id, n) for inv_id, i, f, n, _ in inventory}
    out = []
    for rid, name, tags, isp, f, date, cpm, rev in rows:
        inv_id, n = sizes.get((isp, f), (None, 0))
        out.append((rid, rid, inv_id, name, isp, f, f"OC{rid}", date, cpm, 1000.0, 100.0, 0.0, rev, 0.1, 5.0,
                    "S1", tags, n, "T"))
    return spark.createDataFrame(out, MERGED_SCHEMA).select(*MERGED_COLUMNS)


def plan_of(spark, mode, volume, log_rows=(), rows=ROWS, inventory=INVENTORY, isps=("All ISPs",)):
    merged = merged_of(spark, rows, inventory)
    inv = spark.createDataFrame(list(inventory), "inventory_id long, isp_name string, datafile string, "
                                                 "df_count long, file_type string")
    log = spark.createDataFrame(list(log_rows), "campaign_name string, datafile string, isp_name string, "
                                                "send_date date")
    params = PlanParams(projection_volume=volume, mode=mode, selected_isps=isps)
    plan = recommend(spark, merged, inv, log, params).orderBy("isp_position", "placement").collect()
    return plan


def summary(plan):
    out = {}
    for r in plan:
        out.setdefault((r.isp_name, r.campaign_name), []).append(r.datafile[0])
    return {k: "".join(sorted(v)) for k, v in out.items()}


def test_as_written_places_a_list_twice_for_one_offer(spark):
    plan = plan_of(spark, "as_written", 700_000)
    assert summary(plan) == {("rr", "alpha"): "abc", ("rr", "beta"): "bc"}
    assert sum(r.volume for r in plan) == 600_000
    assert {r.category for r in plan if r.campaign_name == "alpha"} == {"Recent High CPM Offer"}
    assert {r.category for r in plan if r.campaign_name == "beta"} == {"Historical Best Offer"}


def test_repaired_fills_the_budget_exactly(spark):
    plan = plan_of(spark, "repaired", 700_000)
    assert summary(plan) == {("rr", "alpha"): "abc", ("rr", "beta"): "abc"}
    assert sum(r.volume for r in plan) == 700_000


def test_as_written_large_budget_loses_the_isp(spark):
    assert plan_of(spark, "as_written", 1_500_000) == []


def test_repaired_large_budget_keeps_rows(spark):
    plan = plan_of(spark, "repaired", 1_500_000)
    assert summary(plan) == {("rr", "alpha"): "abc", ("rr", "beta"): "abc"}


def test_logged_offer_skips_history_and_new_offer_is_tested(spark):
    log_rows = [("beta", "zzz", "RR", datetime(2020, 1, 1).date())]
    plan = plan_of(spark, "repaired", 1_500_000, log_rows)
    assert summary(plan) == {("rr", "alpha"): "abc", ("rr", "gamma"): "abc"}
    assert {r.priority for r in plan if r.campaign_name == "gamma"} == {2}
    assert {r.category for r in plan if r.campaign_name == "gamma"} == {"New Test Offer"}
    assert sum(r.volume for r in plan) == 700_000


def test_substring_cooldown_and_backfill(spark):
    log_rows = [("alp", "b_ops", "RR", datetime(2025, 4, 20).date())]
    plan = plan_of(spark, "repaired", 700_000, log_rows)
    assert summary(plan) == {("rr", "alpha"): "ac", ("rr", "beta"): "abc", ("rr", "gamma"): "b"}
    assert {r.category for r in plan if r.campaign_name == "gamma"} == {"Additional Historical Offer"}
    assert sum(r.volume for r in plan) == 700_000


@pytest.mark.parametrize("mode", ["repaired", "as_written"])
def test_file_cap_spans_isps(spark, mode):
    inventory = [(1, "x", "s", 10, "T"), (2, "y", "s", 10, "T"), (3, "z", "s", 10, "T")]
    rows = [(i + 1, "alpha", "top", isp, "s", datetime(2025, 4, 29), 3.0, 300.0) for i, isp in enumerate("xyz")]
    plan = plan_of(spark, mode, 700_000, rows=rows, inventory=inventory)
    assert summary(plan) == {("x", "alpha"): "s", ("y", "alpha"): "s"}
    assert sum(r.volume for r in plan) == 20


def test_caller_order_and_spelling(spark):
    inventory = [(1, "x", "s", 10, "T"), (2, "y", "s", 10, "T"), (3, "z", "s", 10, "T")]
    rows = [(i + 1, "alpha", "top", isp, "s", datetime(2025, 4, 29), 3.0, 300.0) for i, isp in enumerate("xyz")]
    plan = plan_of(spark, "repaired", 700_000, rows=rows, inventory=inventory, isps=("Z", "X", "Y"))
    assert [(r.isp_name, r.isp_position) for r in plan] == [("Z", 1), ("X", 2)]


def test_plan_properties_on_landed_tables(spark, data_dir):
    from mailplan import jobs
    plan = jobs.recommend_plan_large_budget(spark, f"{data_dir}/sf0.01")
    rows = plan.collect()
    assert rows
    by_isp = {}
    for r in rows:
        by_isp.setdefault(r.isp_name, []).append(r)
    for isp, rs in by_isp.items():
        assert sum(r.volume for r in rs) <= 5_000_000
        assert len({r.campaign_name for r in rs}) <= 23
    keys = [(r.campaign_name, r.datafile, r.isp_name) for r in rows]
    assert len(keys) == len(set(keys))
    uses = plan.groupBy("datafile").count().where(F.col("count") > 2).count()
    assert uses == 0
    labels = {"Recent High CPM Offer", "Historical Best Offer", "New Test Offer", "Other ISP Selected Offer",
              "Additional Historical Offer", "Additional Recent Offer"}
    assert {r.category for r in rows} <= labels


def plans_equal(a, b):
    key = lambda r: (r.isp_position, r.placement)
    return [tuple(r) for r in sorted(a, key=key)] == [tuple(r) for r in sorted(b, key=key)]


@pytest.mark.parametrize("mode,volume", [("repaired", 800_000), ("repaired", 5_000_000), ("as_written", 800_000)])
def test_input_cut_is_exact_on_landed_tables(spark, data_dir, mode, volume):
    from mailplan import jobs
    params = PlanParams(projection_volume=volume, mode=mode)
    i = jobs.Inputs(spark, f"{data_dir}/sf0.01", params)
    cut = recommend(spark, i.merged, i.inventory, i.send_log, params).collect()
    full = recommend(spark, i.merged, i.inventory, i.send_log, params, cut=False).collect()
    assert cut and plans_equal(cut, full)


@pytest.mark.parametrize("mode", ["repaired", "as_written"])
def test_input_cut_is_exact_with_many_lists_and_blocks(spark, mode):
    # Made-up data: two ISPs sharing some of 150 lists, 60 campaigns, size-0 lists and cooldown blocks.
    inventory, rows = [], []
    for isp_i, isp in enumerate(["p", "q"]):
        for f in range(150):
            size = 0 if f % 37 == 0 else 1_000 + (f * 7919) % 20_000
            name = f"f{f}_{'cls' if f % 3 == 0 else 'ops' if f % 3 == 1 else 'all'}" if f < 40 else f"{isp}{f}"
            inventory.append((len(inventory) + 1, isp, name, size, "T"))
    rid = 0
    for c in range(60):
        for k in range(3):
            rid += 1
            isp = "p" if (c + k) % 2 else "q"
            f = (c * 13 + k * 29) % 150
            name = inventory[f][2] if isp == "p" else inventory[150 + f][2]
            day = 1 + (c * 7 + k) % 29
            tags = ["new, top", "evergreen", "New, Top, Must Try", "top"][c % 4]
            rows.append((rid, f"camp {c}", tags, isp, name, datetime(2025, 4, day), 0.5 + (c * 37 % 40) / 10,
                         10.0 + c))
    log_rows = [(f"camp {c}", inventory[(c * 13) % 150][2], "P", datetime(2025, 4, 25).date())
                for c in range(0, 60, 5)]
    for volume in (700_000, 2_000_000):
        merged = merged_of(spark, rows, inventory)
        inv = spark.createDataFrame(inventory, "inventory_id long, isp_name string, datafile string, "
                                               "df_count long, file_type string")
        log = spark.createDataFrame(log_rows, "campaign_name string, datafile string, isp_name string, "
                                              "send_date date")
        params = PlanParams(projection_volume=volume, mode=mode)
        cut = recommend(spark, merged, inv, log, params).collect()
        full = recommend(spark, merged, inv, log, params, cut=False).collect()
        assert plans_equal(cut, full)
        # As written, a large budget drops every ISP whose new-offer tests placed under two rows.
        assert cut or (mode == "as_written" and volume >= 1_500_000)


def test_an_empty_log_name_does_not_fill_the_walk(spark, monkeypatch):
    # Made-up data: 3,000 campaigns on one ISP, one list blocked for all of them and another for some.
    from mailplan.plans import recommend as planner
    inventory = [(f + 1, "p", f"f{f}_ops", 5_000, "T") for f in range(30)]
    rows = [(i + 1, f"camp {i}", "new, top", "p", f"f{i % 30}_ops", datetime(2025, 4, 1 + i % 29), 0.5 + (i * 37 % 40) / 10, 10.0)
            for i in range(3_000)]
    log_rows = [("", "f1_ops", "P", datetime(2025, 4, 25).date()), ("camp 1", "f2_ops", "P", datetime(2025, 4, 25).date())]
    inv = spark.createDataFrame(inventory, "inventory_id long, isp_name string, datafile string, df_count long, file_type string")
    log = spark.createDataFrame(log_rows, "campaign_name string, datafile string, isp_name string, send_date date")
    seen = []
    offers_of = planner._kernel_offers
    monkeypatch.setattr(planner, "_kernel_offers", lambda *a: seen.append(offers_of(*a).count()) or offers_of(*a))
    merged = merged_of(spark, rows, inventory)
    for volume in (100_000, 2_000_000):
        params = PlanParams(projection_volume=volume)
        cut = recommend(spark, merged, inv, log, params).collect()
        assert cut and plans_equal(cut, recommend(spark, merged, inv, log, params, cut=False).collect())
        assert seen[0] < 300 and seen.pop() >= 3_000 and seen.pop() < 300

"""ISP groups against a brute-force union-find over the same inventory."""

import os

import pytest

from mailplan.operators.clean import load_inventory
from mailplan.operators.graph import components
from mailplan.sources.tables import read_table


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_file = {}
    for isp, f in pairs:
        find(isp)
        if f is not None:
            by_file.setdefault(f, []).append(isp)
    for isps in by_file.values():
        for other in isps[1:]:
            a, b = find(isps[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for isp in parent:
        members.setdefault(find(isp), []).append(isp)
    return {isp: (min(m), len(m)) for m in members.values() for isp in m}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_components_match_union_find(spark, data_dir, folder):
    inv = load_inventory(read_table(spark, os.path.join(data_dir, folder), "list_inventory"))
    want = brute_components([(r.isp_name, r.datafile) for r in inv.select("isp_name", "datafile").collect()])
    got = {r.isp_name: (r.group_id, r.group_size) for r in components(inv).collect()}
    assert got == want


def test_chains_link_through_intermediate_isps(spark):
    # a-b share f1, b-c share f2, d shares nothing, e lists only a null file name.
    rows = [("a", "f1"), ("b", "f1"), ("b", "f2"), ("c", "f2"), ("d", "f3"), ("e", None)]
    df = spark.createDataFrame(rows, "isp_name string, datafile string")
    got = {r.isp_name: (r.group_id, r.group_size) for r in components(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def test_null_names_link_only_on_request(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("c", "f")], "isp_name string, datafile string")
    assert {r.isp_name: r.group_id for r in components(df).collect()} == {"a": "a", "b": "b", "c": "c"}
    assert {r.isp_name: r.group_id for r in components(df, null_links=True).collect()} == {"a": "a", "b": "a", "c": "c"}


@pytest.mark.parametrize("isps", [80, 1000])
def test_long_chains_are_one_group(spark, isps):
    rows = [(f"isp{i:04d}", f"f{i + k}") for i in range(isps) for k in (0, 1)]
    df = spark.createDataFrame(rows, "isp_name string, datafile string")
    assert {(r.group_id, r.group_size) for r in components(df).collect()} == {("isp0000", isps)}

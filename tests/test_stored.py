"""Lasting tables: rising ids, single partitions replaced, other files left alone."""

import os
import tempfile

import pytest

from mailplan.operators.history import slices_over_volume, trim_volume
from mailplan.operators.runs import audit_plan
from mailplan.params import PlanParams
from mailplan.sinks.stored import StoredTable


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.fixture
def table():
    path = os.path.join(tempfile.mkdtemp(prefix="stored-"), "t")
    return StoredTable(path, "id long, day string, isp_name string, cpm double, volume long", "id", "day")


def rows(spark, *items):
    return spark.createDataFrame(list(items), "id long, day string, isp_name string, cpm double, volume long")


def test_appends_give_new_ids_and_rewrite_nothing(spark, table):
    table.create(spark, rows(spark, (7, "a", "x", 1.0, 5)))
    before = files(table.path)
    new = rows(spark, (None, "a", "y", 2.0, 9), (None, "b", "z", None, 1)).drop("id")
    for n in (1, 2):
        table.append(spark, new, ["volume"])
        now = files(table.path)
        assert before.items() <= now.items() and len(now) > len(before)
        before = now
    assert table.append(spark, new.limit(0), ["volume"]).count() == 5
    assert sorted((r.id, r.isp_name) for r in table.create(spark, None).collect()) == [(7, "x"), (8, "z"), (9, "y"), (10, "z"), (11, "y")]


def test_two_writers_cannot_take_the_same_ids(spark, table):
    table.create(spark)
    table._hand_out(spark, 1, 3)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        table._hand_out(spark, 1, 9)


def test_a_trim_touches_affected_days_only(spark, table):
    keys = ["day", "isp_name"]
    table.create(spark, rows(spark, (1, "a", "x", 3.0, 60), (2, "a", "x", 2.0, 50), (3, "a", "y", 1.0, 40), (4, "b", "x", 1.0, 90),
                             (5, "c", "x", 1.0, 500)))
    before = files(table.path)
    over = slices_over_volume(table.read(spark), 100, keys)
    days = [r[0] for r in over.select("_slice.day").distinct().collect()]
    kept = table.replace(spark, days, lambda h: trim_volume(h, 100, keys))
    assert sorted(days) == ["a", "c"]
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]  # the day "c" has lost its only row
    assert {k: v for k, v in before.items() if "day=b" in k}.items() <= files(table.path).items()
    assert not {k for k in before if "day=b" not in k} & set(files(table.path))


def test_a_large_slice_is_trimmed_in_order(spark):
    big = spark.range(300_000).selectExpr("id", "'a' AS day", "'x' AS isp_name", "CAST(id % 1000 AS double) AS cpm", "1 + id % 7 AS volume")
    found = trim_volume(big, 50_000, ["day", "isp_name"]).collect()
    used, kept = 0, set()
    for i in sorted(range(300_000), key=lambda i: (-(i % 1000), -(i % 7), i)):
        if used + 1 + i % 7 <= 50_000:
            used, _ = used + 1 + i % 7, kept.add(i)
    assert {r.id for r in found} == kept


def test_a_fresh_plan_is_audited_for_every_asked_isp(spark):
    plan = spark.createDataFrame([(1, 1, "x", "c1", "f", 700_000), (1, 2, "x", "c1", "g", 200_000), (1, 3, "x", "c1", "g", 9)],
                                 "isp_position int, placement int, isp_name string, campaign_name string, datafile string, volume long")
    got = sorted(map(tuple, audit_plan(plan, ["x", "y"], PlanParams()).collect()))
    assert got == [("x", 900_000, 1, 10, 15, True, True, False), ("y", 0, 0, 10, 15, False, True, False)]


def test_a_partition_gets_few_files_however_many_tasks_write(spark, table):
    many = spark.range(400).selectExpr("id", "string(id % 4) as day", "'x' as isp_name", "1.0D as cpm", "1L as volume").repartition(16)
    table.create(spark, many)
    assert len(files(table.path)) == 4
    table.replace(spark, ["0", "1"], lambda h: h.where("id > 100").repartition(16))
    assert len(files(table.path)) == 4

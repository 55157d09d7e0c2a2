"""Labels, class report and training quality of the performance classifiers."""

import os

import pytest
from pyspark.sql import functions as F

from mailplan.operators import ml


def test_labels_use_the_interpolated_median(spark):
    rows = [(i, i, i, 1.0, 1.0, 1.0, 1.0, float(v), 5.0) for i, v in enumerate([1, 2, 3, 9])]
    scoped = spark.createDataFrame(rows, "report_id long, catalog_id long, inventory_id long, sent double, "
                                         "opens double, clicks double, payout double, revenue double, cpm double")
    got = {(r.basis, r.report_id): r.label for r in ml.label_rows(scoped).collect()}
    assert [got[("revenue", i)] for i in range(4)] == [0, 0, 1, 1]
    # Equal values: nothing is above the median.
    assert [got[("cpm", i)] for i in range(4)] == [0, 0, 0, 0]


def test_class_report_divides_safely(spark):
    preds = spark.createDataFrame([("b", 0, 0), ("b", 0, 0), ("b", 1, 0), ("b", 1, 0)],
                                  "basis string, label int, prediction int")
    got = {r.class_label: (r.precision, r.recall, r.f1, r.support) for r in ml.class_report(preds, ["basis"]).collect()}
    assert got["0"] == pytest.approx((0.5, 1.0, 2 / 3, 2))
    assert got["1"] == (0.0, 0.0, 0.0, 2)
    assert got["macro avg"] == pytest.approx((0.25, 0.5, 1 / 3, 4))
    assert got["weighted avg"] == pytest.approx((0.25, 0.5, 1 / 3, 4))


def test_training_quality_split_and_repeatability(spark, data_dir):
    from mailplan import jobs
    folder = os.path.join(data_dir, "sf0.01")
    rows = ml.label_rows(jobs.Inputs(spark, folder).scoped).where("basis = 'revenue'")
    n = rows.count()
    first = jobs.train_revenue_classifier(spark, folder)
    again = jobs.train_revenue_classifier(spark, folder)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in again.collect())
    assert 0.18 <= len(a) / n <= 0.22
    assert sum(r[3] == r[4] for r in a) / len(a) >= 0.70
    acc = {r.basis: r.accuracy for r in jobs.classifier_accuracy(spark, folder).collect()}
    assert acc["revenue"] >= 0.70 and acc["cpm"] >= 0.60
    report = {r.class_label: r.support for r in
              jobs.classifier_class_report(spark, folder).where(F.col("basis") == "revenue").collect()}
    assert report["0"] == sum(1 for r in a if r[3] == 0) and report["macro avg"] == len(a)


def test_training_rows_are_bounded_and_repeatable(spark):
    rows = (spark.range(20_000).selectExpr("id report_id", "1L catalog_id", "1L inventory_id", "double(id % 7) sent",
                                           "int(id % 7 > 3) label"))
    runs = []
    for parts in (2, 5):
        model, pred = ml.train_and_predict(rows.repartition(parts), ["sent"], most=2_000)
        tree = model.stages[-1].trees[0].toDebugString.split("\n", 1)[1]  # without its random name
        learnt = model.stages[-1].summary.predictions.count()
        runs.append((learnt, sorted(tuple(r) for r in pred.collect()), tree))
    assert runs[0] == runs[1]
    assert all(r[3] == r[4] for r in runs[0][1])
    assert 1_800 < runs[0][0] < 2_200 and 3_800 < len(runs[0][1]) < 4_200

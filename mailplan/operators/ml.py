"""Above-median performance classifiers on the scoped rows, with MLlib.

The plan does not use these models; they report how predictable revenue and
CPM are from the send counts and payout."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailplan.operators.merge import ROW_KEY
from mailplan.operators.stats import threshold_values

FEATURES = ["sent", "opens", "clicks", "payout"]
BASES = ("revenue", "cpm")
MAX_TRAINING_ROWS = 1_000_000


def label_rows(scoped: DataFrame, th: dict | None = None) -> DataFrame:
    """One row per scoped row and basis: features, target and label
    (target strictly above its exact median over all scoped rows)."""
    th = threshold_values(scoped) if th is None else th
    med = {k: F.lit(th[f"{k}_p50"]).cast("double") for k in ("revenue", "cpm")}
    per_basis = F.explode(F.array(
        F.struct(F.lit("revenue").alias("basis"), F.col("revenue").alias("target"), med["revenue"].alias("m")),
        F.struct(F.lit("cpm").alias("basis"), F.col("cpm").alias("target"), med["cpm"].alias("m"))))
    return (scoped.select(*ROW_KEY, *FEATURES, per_basis.alias("b"))
            .select(*ROW_KEY, "b.basis", *FEATURES, "b.target",
                    F.coalesce((F.col("b.target") > F.col("b.m")).cast("int"), F.lit(0)).alias("label")))


def row_draw(seed: int = 42) -> Column:
    """A number from 0 to 1 for each row: a seeded hash of its key, so what is
    drawn does not depend on partitioning or row order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ROW_KEY])
    return F.pmod(h, F.lit(1_000_000)) / 1_000_000.0


def forest(features: list[str], seed: int = 42) -> Pipeline:
    """20 trees of depth at most 10, seed 42, over ``features``."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    rf = RandomForestClassifier(numTrees=20, maxDepth=10, seed=seed, featureSubsetStrategy="sqrt",
                                labelCol="label", featuresCol="features", predictionCol="prediction")
    return Pipeline(stages=[assembler, rf])


def train_and_predict(rows: DataFrame, features: list[str], seed: int = 42,
                      fraction: float = 0.2, most: int = MAX_TRAINING_ROWS) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows, predict the held-out rows.

    The ``fraction`` of rows with the smallest draws is held out.  The model learns from
    those with the next draws, about ``most`` rows however many there are (all others if these are fewer).
    Returns the model and (row key, label, prediction) per held-out row."""
    draw, total = row_draw(seed), rows.count()
    learning = rows.where((draw >= fraction) & (draw < fraction + most / max(total, 1)))
    # Tree bagging draws per partition in row order, so the training rows get a
    # layout that depends on nothing but their keys: the model is the same on every run.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = forest(features, seed).fit(learning.repartition(parts, *ROW_KEY).sortWithinPartitions(*ROW_KEY))
    pred = model.transform(rows.where(draw < fraction))
    return model, pred.select(*ROW_KEY, "label", F.col("prediction").cast("int").alias("prediction"))


def accuracy(predictions: DataFrame, by: list[str]) -> DataFrame:
    """Held-out rows and the share predicted correctly, per ``by`` group."""
    return predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def class_report(predictions: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class (0, 1) with macro and
    weighted means; any division by zero gives 0."""
    lab, pred = F.col("label"), F.col("prediction")
    agg = predictions.groupBy(*by).agg(
        *[F.count_if((lab == c) & (pred == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(pred == c).alias(f"p{c}") for c in (0, 1)],
        *[F.count_if(lab == c).alias(f"l{c}") for c in (0, 1)],
        F.count(F.lit(1)).alias("n"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    for c in (0, 1):
        agg = agg.withColumn(f"P{c}", ratio(f"tp{c}", f"p{c}")).withColumn(f"R{c}", ratio(f"tp{c}", f"l{c}"))
        pr = F.col(f"P{c}") + F.col(f"R{c}")
        agg = agg.withColumn(f"F{c}", F.when(pr > 0, 2 * F.col(f"P{c}") * F.col(f"R{c}") / pr).otherwise(0.0))

    def weighted(m):
        return F.coalesce(F.try_divide(F.col(f"{m}0") * F.col("l0") + F.col(f"{m}1") * F.col("l1"),
                                       F.col("n").cast("double")), F.lit(0.0))

    rows = F.array(
        *[F.struct(F.lit(str(c)).alias("class_label"), F.col(f"P{c}").alias("precision"),
                   F.col(f"R{c}").alias("recall"), F.col(f"F{c}").alias("f1"),
                   F.col(f"l{c}").cast("long").alias("support")) for c in (0, 1)],
        F.struct(F.lit("macro avg").alias("class_label"), ((F.col("P0") + F.col("P1")) / 2).alias("precision"),
                 ((F.col("R0") + F.col("R1")) / 2).alias("recall"), ((F.col("F0") + F.col("F1")) / 2).alias("f1"),
                 F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_label"), weighted("P").alias("precision"),
                 weighted("R").alias("recall"), weighted("F").alias("f1"), F.col("n").cast("long").alias("support")))
    return agg.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")

"""Comparing sentiment labelers with the true labels.

All evaluation works on a long table of ``(model, actual, predicted, n)``
pair counts, so any number of models is compared in one aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.labels import THREE_LABELS


def pair_counts(df: DataFrame, truth_col: str, predictions: Mapping[str, str]) -> DataFrame:
    """Unpivot one prediction column per model into ``(model, actual,
    predicted, n)`` counts."""
    stacked = df.select(
        F.col(truth_col).alias("actual"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("predicted"))
                            for m, c in predictions.items()])).alias("_p"))
    return (stacked.select(F.col("_p.model").alias("model"), "actual",
                           F.col("_p.predicted").alias("predicted"))
            .groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(pairs: DataFrame, models: Sequence[str],
                     labels: Sequence[str] = THREE_LABELS) -> DataFrame:
    """Counts per (model, actual, predicted) over the label grid; pairs with
    a label outside ``labels`` are left out and empty cells are 0."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(m, a, p) for m in models for a in labels for p in labels],
                                 "model string, actual string, predicted string")
    inside = pairs.filter(F.col("actual").isin(*labels) & F.col("predicted").isin(*labels))
    return (grid.join(inside, ["model", "actual", "predicted"], "left")
            .select("model", "actual", "predicted",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def model_accuracy(matrix: DataFrame) -> DataFrame:
    """Diagonal share of each model's confusion matrix."""
    agg = matrix.groupBy("model").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
        .cast("bigint").alias("correct"))
    return agg.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("n")).cast("double"))


def classification_report(pairs: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus the accuracy, macro
    and weighted-average rows of each model.

    Classes are every label seen as truth or prediction; 0/0 counts as 0.
    The three summary rows carry the model's total row count as support."""
    p = pairs.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    support = p.groupBy("model", F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    predicted = p.groupBy("model", F.col("predicted").alias("label")).agg(F.sum("n").alias("pred"))
    hits = (p.filter(F.col("actual") == F.col("predicted"))
            .groupBy("model", F.col("actual").alias("label")).agg(F.sum("n").alias("tp")))
    per = (support.join(predicted, ["model", "label"], "full_outer")
           .join(hits, ["model", "label"], "left")
           .fillna(0, subset=["support", "pred", "tp"]))
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select("model", "label", "support", "tp", prec.cast("double").alias("precision"),
                     rec.cast("double").alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    per = per.withColumn("f1", f1.cast("double"))

    totals = per.groupBy("model").agg(
        F.sum("support").alias("total"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    tot = F.col("total")
    null = F.lit(None).cast("double")

    def row(label, precision, recall, f1):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"))

    summary = totals.select("model", F.explode(F.array(
        row("accuracy", null, null, F.try_divide(F.col("correct"), tot)),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.try_divide(F.col("wp"), tot), F.try_divide(F.col("wr"), tot),
            F.try_divide(F.col("wf"), tot)),
    )).alias("_s"), tot.alias("support"))
    summary = summary.select("model", "_s.label", "_s.precision", "_s.recall", "_s.f1",
                             F.col("support").cast("bigint").alias("support"))
    return per.select("model", "label", "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support")).unionByName(summary)

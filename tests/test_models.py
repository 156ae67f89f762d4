import math

import pytest
import regex
from pyspark.sql import functions as F

import python_rules as ref
from chartpulse.operators import evaluation as ev


def test_evaluation_small_case(spark):
    pairs = [("Positive", "Positive")] * 3 + [("Positive", "Negative")] + [("Negative", "Negative")] * 2 \
        + [("Negative", "Neutral")] + [("Neutral", "Positive")] + [("Neutral", "Neutral")] \
        + [("Other", "Positive")]
    df = spark.createDataFrame(pairs, "actual string, pred string")
    counts = ev.pair_counts(df, "actual", {"m": "pred"})
    matrix = ev.confusion_matrix(counts, ["m"])
    assert matrix.count() == 9 and matrix.agg(F.sum("n")).first()[0] == 9
    acc = ev.model_accuracy(matrix).first()
    assert (acc["n"], acc["correct"]) == (9, 6)
    report = {r["label"]: r for r in ev.classification_report(counts).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(0.6) and report["accuracy"]["support"] == 10
    assert report["Positive"]["precision"] == pytest.approx(3 / 5)
    assert report["Positive"]["recall"] == pytest.approx(3 / 4)
    assert report["Positive"]["f1"] == pytest.approx(2 / 3)
    assert report["Other"]["precision"] == 0 and report["Other"]["support"] == 1

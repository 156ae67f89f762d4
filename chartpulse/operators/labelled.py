"""Checks of hand-labelled posts before a model learns from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.text import clean_text

TRAINING, VALIDATION = "training", "validation"


def comparable_text(tweet: Column) -> Column:
    """A post's cleaned text in lower case, with single spaces, so that trivial differences don't hide a repeated text."""
    return F.trim(F.regexp_replace(F.lower(clean_text(tweet)), r"(?U)\s+", " "))


def leaks_and_conflicts(posts: DataFrame) -> DataFrame:
    """Texts that stand in both data sets or carry different labels.

    ``posts`` has ``tweet, sentiment, dataset``.  Returns ``text``, its rows in
    ``training`` and ``validation``, and its distinct ``labels`` in order.
    """
    per_text = (posts.filter(F.col("tweet") != "").select(comparable_text(F.col("tweet")).alias("text"), "sentiment", "dataset")
                .filter(F.col("text") != "").groupBy("text")
                .agg(*(F.count_if(F.col("dataset") == name).alias(name) for name in (TRAINING, VALIDATION)),
                     F.array_sort(F.collect_set("sentiment")).alias("labels")))
    return per_text.filter(((F.col(TRAINING) > 0) & (F.col(VALIDATION) > 0)) | (F.size("labels") > 1))

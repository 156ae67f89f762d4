"""Which songs climb after their chart debut.

A song's debut in a region is its first day on the top200 there.  What is known
of it on that day predicts whether it will reach the region's top 50.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.operators.charts import filter_chart

HIT_RANK = 50
FEATURES = ("log_rank", "log_streams", "log_best_rank", "log_artist_hits")


def debuts(charts: DataFrame, known_until: dt.date) -> DataFrame:
    """Debuts below the top 50, except those on a region's first chart day.

    Returns ``region, title, artist, debut_date, debut_rank, hit``, the
    ``FEATURES``, which use chart rows up to the debut only, and ``known_hit``:
    whether the song had become a hit before ``known_until``."""
    song = ["title", "artist"]
    days = (filter_chart(charts).groupBy("region", *song, "date")
            .agg(F.min("rank").cast("bigint").alias("rank"), F.max("streams").alias("streams")))
    so_far = Window.partitionBy(*song).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    top_day = F.when(F.col("rank") <= HIT_RANK, F.col("date"))
    songs = (days.withColumn("best_rank", F.min("rank").over(so_far))
             .groupBy("region", *song)
             .agg(F.min("date").alias("debut_date"), F.min_by(F.struct("rank", "streams", "best_rank"), "date").alias("first"),
                  F.max(top_day).alias("top"), F.max(F.when(F.col("date") < F.lit(known_until), top_day)).alias("known_top")))
    # One row for each artist and day, so an artist with many rows stays small.
    earlier = Window.partitionBy("credit").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    artists = (days.groupBy(F.col("artist").alias("credit"), F.col("date").alias("day")).agg(F.count(top_day).alias("hits"))
               .select("credit", "day", F.coalesce(F.sum("hits").over(earlier), F.lit(0)).alias("artist_hits")))
    opening = days.groupBy("region").agg(F.min("date").alias("opening"))
    return (songs.filter(F.col("first.rank") > HIT_RANK).join(opening, "region").filter(F.col("debut_date") > F.col("opening"))
            .join(artists, F.col("artist").eqNullSafe(F.col("credit")) & (F.col("debut_date") == F.col("day")))
            .select("region", *song, "debut_date", F.col("first.rank").alias("debut_rank"),
                    F.coalesce(F.col("top") > F.col("debut_date"), F.lit(False)).alias("hit"),
                    F.coalesce(F.col("known_top") > F.col("debut_date"), F.lit(False)).alias("known_hit"),
                    F.log("first.rank").alias("log_rank"), F.log1p(F.coalesce("first.streams", F.lit(0))).alias("log_streams"),
                    F.log("first.best_rank").alias("log_best_rank"), F.log1p("artist_hits").alias("log_artist_hits")))


def fit_hits(known: DataFrame) -> PipelineModel | None:
    """Fit a logistic model of ``known_hit``; None if all debuts turned out the same way."""
    if known.select("known_hit").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_predicted", regParam=0.001),
    ]).fit(known.withColumn("_label", F.col("known_hit").cast("double")))


def hit_probability(model: PipelineModel | None, songs: DataFrame) -> DataFrame:
    """Add the ``probability`` of a hit to debuts; null without a model."""
    if model is None:
        return songs.withColumn("probability", F.lit(None).cast("double"))
    return model.transform(songs).select(*songs.columns, F.get(vector_to_array("_probability"), 1).alias("probability"))

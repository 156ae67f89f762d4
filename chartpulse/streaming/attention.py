"""Sudden attention for tracks, followed on the stream of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartpulse import schemas
from chartpulse.operators.posts import match_posts, utc_date
from chartpulse.sources.files import is_file
from chartpulse.sources.store import KeyedStore, Reducer
from chartpulse.streaming.jobs import run


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed posts as a stream; each new file is new data."""
    reader = spark.readStream.schema(schemas.POST_CORPUS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream watches a folder or a pattern, so a single file becomes a pattern.
    return reader.parquet(path + "*" if is_file(spark, path) else path)


class Attention:
    """The posts about each track by day, kept in a store below ``path``.

    A post is stored under its track and id, so one that is delivered again
    counts once, in whichever batch it comes.  Spikes are worked out from the
    store, so a late post counts on its own day and corrects earlier results.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.posts = KeyedStore(spark, f"{path}/posts", ["track", "artist", "post_id"])
        self.start = KeyedStore(spark, f"{path}/start", ["stream"])

    def follow(self, posts: DataFrame, tracks: DataFrame, **run_args) -> StreamingQuery:
        """Add the stream's posts about ``tracks`` (track, artist); a restart goes on where the last run stopped."""
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            day = utc_date(F.col("created_at"))
            found = match_posts(tracks, batch).select("track", "artist", "post_id", day.alias("day"))
            self.posts.merge(found, batch_id, Reducer(self.posts.key, mins=["day"]))
            first = batch.groupBy(F.lit("posts").alias("stream")).agg(F.min(day).alias("first_day"))
            self.start.merge(first, batch_id, Reducer(self.start.key, mins=["first_day"]))
        return run(posts, on_batch, f"{self.path}/checkpoint", **run_args)

    def spikes(self, days: int = 7, least: int = 5, factor: float = 2.0) -> DataFrame | None:
        """Days with at least ``least`` posts and ``factor`` times the daily mean of the ``days`` before; None before any batch.

        The stream's first ``days`` have no full baseline and give no rows."""
        posts, start = self.posts.read(), self.start.read()
        if posts is None or start is None:
            return None
        before = Window.partitionBy("track", "artist").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
        daily = (posts.groupBy("track", "artist", "day").agg(F.count(F.lit(1)).alias("posts"))
                 .withColumn("baseline", F.coalesce(F.sum("posts").over(before), F.lit(0)) / F.lit(days)))
        # The start is one row.
        return (daily.crossJoin(F.broadcast(start.select("first_day"))).filter(F.col("day") >= F.date_add("first_day", days))
                .filter((F.col("posts") >= least) & (F.col("posts") >= factor * F.col("baseline")))
                .select("track", "artist", "day", "posts", "baseline"))

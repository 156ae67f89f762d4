"""Which track each post text belongs to, remembered in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which keyed state needs."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before) if before else spark.conf.unset(_PROVIDER)


class LatestTrack(StatefulProcessor):
    """Keeps the latest message of one text, and tells when the text comes to or leaves a track."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "at long, part long, place long, track string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        old = tuple(self.latest.get()) if self.latest.exists() else None
        new, text = old, None
        for row in rows:
            text = row.tweet
            message = (row.at, row.part, row.place, row.track)
            if new is None or message[:3] > new[:3]:
                new = message
        if new is old:
            return
        self.latest.update(new)
        before, after = old and old[3], new[3]
        if before != after:
            if before is not None:
                yield Row(tweet=text, track=before, change=-1)
            if after is not None:
                yield Row(tweet=text, track=after, change=1)

    def close(self) -> None:
        pass


def text_moves(posts: DataFrame) -> DataFrame:
    """A stream of ``tweet, track, change``: 1 where a text comes to a track and -1 where it leaves one.

    A text belongs to the track of its latest message by (published_at,
    partition, offset).  Two hashes stand for the text in the state, which so
    has the same small size for each."""
    keys = [F.xxhash64("tweet").alias("key"), F.xxhash64(F.lit(1), "tweet").alias("key2")]
    order = [F.coalesce(c.cast("long"), F.lit(-1)).alias(name) for name, c in (
        ("at", F.unix_micros("published_at")), ("part", F.col("kafka_partition")), ("place", F.col("kafka_offset")))]
    return (posts.select(*keys, "tweet", "track", *order).groupBy("key", "key2")
            .transformWithState(LatestTrack(), "tweet string, track string, change long", "Append", "None"))

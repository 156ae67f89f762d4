"""Playlist snapshots: flattening, latest snapshots and changes.

A snapshot is one landed API response holding ``tracks.items``; the same
response may land twice.  Flattening picks the fields it returns first, so
that only those are read, and then keeps one row for each item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _once(items: DataFrame) -> DataFrame:
    """One row per item (copies of a landed response are identical)."""
    return items.dropDuplicates(["snapshot_id", "position"])


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each playlist's snapshot with the greatest ``fetched_at`` (ties: the
    larger snapshot id).  The choice is made on three narrow columns and
    applied with a semi join, so only the chosen responses are read whole."""
    keys = (snapshots.groupBy("playlist_id")
            .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_m"))
            .select(F.col("_m.snapshot_id").alias("snapshot_id")))
    return snapshots.join(keys, "snapshot_id", "left_semi")


def playlist_items(snapshots: DataFrame) -> DataFrame:
    """One row per element of ``tracks.items``: ``snapshot_id, playlist_id,
    fetched_at, position`` (0-based) and the ``item`` struct."""
    return snapshots.select("snapshot_id", "playlist_id", "fetched_at",
                            F.posexplode("tracks.items").alias("position", "item"))


def primary_artists(items: DataFrame) -> DataFrame:
    """Track title and first listed artist per item with a track."""
    return _once(items.filter(F.col("item.track").isNotNull())
                 .select("snapshot_id", "position", F.col("item.track.name").alias("track"),
                         F.get(F.col("item.track.artists.name"), 0).alias("artist")))


def track_names(items: DataFrame) -> DataFrame:
    return _once(items.select("playlist_id", "snapshot_id", "position",
                              F.col("item.track.name").alias("track")))


def search_tracks(items: DataFrame) -> DataFrame:
    """Distinct (track, artist) pairs to search posts for: the title and the
    first artist's name, skipping items without a track, title or artist."""
    pa = primary_artists(items)
    return (pa.filter(F.col("track").isNotNull() & F.col("artist").isNotNull())
            .select("track", "artist").distinct())


def parse_utc_timestamp(text: Column) -> Column:
    """Read ISO-8601 text as a UTC instant; a date alone means midnight UTC,
    and a time without an offset is taken as UTC.  Unreadable text gives
    null, whatever the session time zone."""
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    no_zone = text.rlike(r"T\d{2}:\d{2}(:\d{2}(\.\d+)?)?$")
    normalised = (F.when(date_only, F.concat(text, F.lit("T00:00:00Z")))
                  .when(no_zone, F.concat(text, F.lit("Z")))
                  .otherwise(text))
    # A time alone would be read as one of today.
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), normalised.try_cast("timestamp"))


def flatten_items(items: DataFrame) -> DataFrame:
    """The item rows of the chart-items store: typed, with the track's
    fields lifted out and the artist names as an array."""
    t = F.col("item.track")
    names = F.transform(t["artists"], lambda a: a["name"])
    return _once(items.select(
        "snapshot_id", "playlist_id", "fetched_at", "position",
        parse_utc_timestamp(F.col("item.added_at")).alias("added_at"),
        F.col("item.added_by.id").alias("added_by"),
        t["id"].alias("track_id"), t["name"].alias("track_name"),
        t["album"]["id"].alias("album_id"),
        F.get(names, 0).alias("first_artist"), names.alias("artist_names"),
        t["popularity"].alias("popularity"), t["duration_ms"].alias("duration_ms"),
        t["explicit"].alias("explicit"), F.col("item.is_local").alias("is_local"),
        t["type"].alias("item_type")))


def ingest_counts(snapshots: DataFrame) -> DataFrame:
    """Snapshots, items and null-track items received, and how many
    snapshot ids landed more than once."""
    items = F.col("tracks.items")
    per = snapshots.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.coalesce(F.size(items), F.lit(0))).alias("items"),
        F.max(F.coalesce(F.size(F.filter(items, lambda x: x["track"].isNull())), F.lit(0)))
        .alias("null_tracks"))
    return per.agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("null_tracks"), F.lit(0)).cast("bigint").alias("null_tracks"),
        F.count_if(F.col("copies") > 1).alias("landed_twice"))


def track_changes(snapshots: DataFrame) -> DataFrame:
    """Track ids added or removed between consecutive snapshots of a playlist.

    The snapshot order is computed on a narrow (playlist, snapshot, time)
    table.  Each snapshot's id set is compared with the previous one's by a
    full outer join on (snapshot, track id): present only now means
    ``added``, present only before means ``removed``.
    """
    order = (snapshots.select("playlist_id", "snapshot_id", "fetched_at").distinct()
             .withColumn("prev_snapshot_id", F.lag("snapshot_id").over(
                 Window.partitionBy("playlist_id").orderBy("fetched_at", "snapshot_id")))
             .filter(F.col("prev_snapshot_id").isNotNull())
             .select("playlist_id", "snapshot_id", "prev_snapshot_id"))
    sets = (playlist_items(snapshots)
            .select("snapshot_id", F.col("item.track.id").alias("track_id"))
            .filter(F.col("track_id").isNotNull()).distinct())
    now = sets.join(order.select("snapshot_id"), "snapshot_id", "left_semi").withColumn("_now", F.lit(True))
    before = (sets.withColumnRenamed("snapshot_id", "prev_snapshot_id")
              .join(order.select("snapshot_id", "prev_snapshot_id"), "prev_snapshot_id")
              .select("snapshot_id", "track_id").withColumn("_before", F.lit(True)))
    diff = (now.join(before, ["snapshot_id", "track_id"], "full_outer")
            .filter(F.col("_now").isNull() | F.col("_before").isNull())
            .select("snapshot_id", "track_id",
                    F.when(F.col("_now").isNull(), "removed").otherwise("added").alias("change")))
    return diff.join(order, "snapshot_id").select(
        "playlist_id", "snapshot_id", "prev_snapshot_id", "track_id", "change")


def export_rows(items: DataFrame) -> DataFrame:
    """Playlist items as all-text columns, nested values as JSON."""
    return _once(items.select(
        F.col("snapshot_id").cast("string").alias("snapshot_id"),
        F.col("position").cast("string").alias("position"),
        F.col("item.added_at").alias("added_at"),
        F.to_json("item.added_by").alias("added_by"),
        F.col("item.is_local").cast("string").alias("is_local"),
        F.col("item.primary_color").alias("primary_color"),
        F.to_json("item.track").alias("track")))


def suggest_tracks(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Per playlist, the ``k`` tracks it lacks that other playlists list most often together with its own.

    A playlist's own tracks are those of its latest snapshot.  A track scores
    one for each of them beside it, in every snapshot of another playlist.
    The scores come from how often two tracks share a snapshot at all, less
    the playlist's own snapshots; so work grows with the length of the
    snapshots, and playlists are never compared with each other.
    Returns ``playlist_id, pos, track_id, score, playlists``.
    """
    ids = F.array_sort(F.array_distinct(F.filter("tracks.items.track.id", lambda i: i.isNotNull())))
    listed = (snapshots.select("snapshot_id", "playlist_id", "fetched_at", F.coalesce(ids, F.array().cast("array<string>")).alias("ids"))
              .dropDuplicates(["snapshot_id"]))
    # Snapshots between which a playlist didn't change are one row.
    lists = listed.groupBy("playlist_id", "ids").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("fetched_at", "snapshot_id")).alias("last"))
    latest = lists.groupBy("playlist_id").agg(F.max_by("ids", "last").alias("own"))

    together = (lists.select(F.explode("ids").alias("own_id"), "ids", "n").select("own_id", F.explode("ids").alias("track_id"), "n")
                .filter(F.col("own_id") != F.col("track_id")).groupBy("own_id", "track_id").agg(F.sum("n").alias("n")))
    scores = (latest.select("playlist_id", F.explode("own").alias("own_id")).join(together, "own_id")
              .groupBy("playlist_id", "track_id").agg(F.sum("n").alias("score")))
    # What the playlist's own snapshots, old ones included, have added to its scores.
    itself = (lists.join(latest, "playlist_id")
              .select("playlist_id", "own", F.explode("ids").alias("track_id"), (F.size(F.array_intersect("ids", "own")) * F.col("n")).alias("n"))
              .groupBy("playlist_id", "track_id").agg(F.sum("n").alias("itself"), F.max(F.array_contains("own", F.col("track_id"))).alias("is_own")))
    playlists = itself.groupBy("track_id").agg(F.count(F.lit(1)).alias("playlists"))
    others = (scores.join(itself, ["playlist_id", "track_id"], "left").filter(~F.coalesce("is_own", F.lit(False)))
              .withColumn("score", F.col("score") - F.coalesce("itself", F.lit(0))).filter(F.col("score") > 0))
    order = Window.partitionBy("playlist_id").orderBy(F.col("score").desc(), "track_id")
    return (others.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= k).join(playlists, "track_id")
            .select("playlist_id", "pos", "track_id", "score",
                    (F.col("playlists") - F.col("itself").isNotNull().cast("int")).alias("playlists")))

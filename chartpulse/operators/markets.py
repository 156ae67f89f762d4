"""How markets differ and influence each other, from chart rows.

A market is a region with a chart of its own; ``global`` is the worldwide
chart.  Chart rows are reduced to one row per song first, so joins and pairs
work on songs and not on days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.words import credited_names, trim_unicode
from chartpulse.operators.charts import filter_chart, track_id_from_url
from chartpulse.operators.posts import utc_date

WORLDWIDE = "global"
_SONG = ("title", "artist")


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def market_rows(charts: DataFrame) -> DataFrame:
    """Top200 rows of single markets."""
    return filter_chart(charts).filter(F.col("region") != WORLDWIDE)


def artist_reach(charts: DataFrame) -> DataFrame:
    """Per credited artist and month: the markets where they chart, and their best rank there."""
    credits = (market_rows(charts).groupBy("artist", month_of(F.col("date")).alias("month"), "region")
               .agg(F.min("rank").alias("rank")))
    return (credits.select(F.explode(credited_names(F.col("artist"))).alias("artist"), "month", "region", "rank")
            .groupBy("artist", "month").agg(F.count_distinct("region").alias("regions"), F.min("rank").alias("best_rank")))


def _pairs(items: Column) -> Column:
    """All pairs of an array's elements, each in the array's order."""
    return F.flatten(F.transform(items, lambda a, i: F.transform(
        F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def lead_lag(charts: DataFrame) -> DataFrame:
    """Per pair of markets: shared songs, their share of all songs of the two, and which market charts them first.

    Each song is one row with its debut in every market, so no chart rows are
    joined with each other; the pairs of a song are at most those of all markets.
    """
    debuts = market_rows(charts).groupBy("region", *_SONG).agg(F.min("date").alias("debut"))
    songs = debuts.groupBy("region").agg(F.count(F.lit(1)).alias("songs"))
    markets = F.array_sort(F.collect_set("region"))  # one element for each market
    every_pair = (songs.agg(markets.alias("m")).select(F.explode(_pairs(F.col("m"))).alias("p"))
                  .select(F.col("p.a").alias("region_a"), F.col("p.b").alias("region_b")))
    lead = F.date_diff(F.col("p.b.debut"), F.col("p.a.debut"))
    shared = (debuts.groupBy(*_SONG).agg(F.array_sort(F.collect_list(F.struct("region", "debut"))).alias("m"))
              .select(F.explode(_pairs(F.col("m"))).alias("p"))
              .groupBy(F.col("p.a.region").alias("region_a"), F.col("p.b.region").alias("region_b"))
              .agg(F.count(F.lit(1)).alias("shared"), F.count_if(lead > 0).alias("a_first"), F.count_if(lead < 0).alias("b_first"),
                   F.avg(lead).alias("lead_days")))
    of_a = songs.select(F.col("region").alias("region_a"), F.col("songs").alias("songs_a"))
    of_b = songs.select(F.col("region").alias("region_b"), F.col("songs").alias("songs_b"))
    counts = ["shared", "a_first", "b_first"]
    return (every_pair.join(shared, ["region_a", "region_b"], "left").fillna(0, counts).join(of_a, "region_a").join(of_b, "region_b")
            .select("region_a", "region_b", "shared",
                    (F.col("shared") / (F.col("songs_a") + F.col("songs_b") - F.col("shared"))).alias("similarity"),
                    "a_first", "b_first", "lead_days"))


def artist_genres(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Each credit string with every genre of the catalog artists that it names, once.

    Names match when they are equal after trimming and lower-casing."""
    def key(name: Column) -> Column:
        return F.lower(trim_unicode(name))

    genres = (artists.select(key(F.col("name")).alias("name"), F.explode("genres").alias("genre"))
              .filter((F.col("name") != "") & F.col("genre").isNotNull()).distinct())
    names = credits.select("artist").distinct().select("artist", F.explode(credited_names(F.col("artist"))).alias("name"))
    return names.withColumn("name", key(F.col("name"))).join(genres, "name").select("artist", "genre").distinct()


def genre_trends(charts: DataFrame, artists: DataFrame) -> DataFrame:
    """Per region, month and genre: top200 rows, songs and the share of streams.

    ``artists`` holds the current catalog record of each artist.  A row counts
    once for each genre of its artists, so shares may sum above one.
    """
    by_month = ["region", "month"]
    songs = (filter_chart(charts).groupBy("region", month_of(F.col("date")).alias("month"), *_SONG)
             .agg(F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("streams")))
    totals = songs.groupBy(*by_month).agg(F.sum("streams").alias("total"))
    found = (songs.join(artist_genres(songs, artists), "artist").groupBy(*by_month, "genre")
             .agg(F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("songs"), F.sum("streams").alias("streams")))
    return found.join(totals, by_month).select(*by_month, "genre", "entries", "songs", "streams",
                                               F.try_divide("streams", "total").cast("double").alias("stream_share"))


def playlist_overlap(snapshots: DataFrame, charts: DataFrame, days: int = 7) -> DataFrame:
    """Per playlist snapshot: how many of its tracks chart worldwide within ``days`` of the fetch, and how many ever did.

    Chart days and the days around a fetch meet in blocks of dates, so tracks
    and dates are joined by equality and then compared exactly.
    """
    block = 2 * days + 1

    def number(day: Column) -> Column:
        return F.floor(F.unix_date(day) / block)

    listed = (snapshots.select("snapshot_id", utc_date(F.col("fetched_at")).alias("day"), F.explode("tracks.items.track.id").alias("track_id"))
              .filter(F.col("track_id").isNotNull()).distinct())
    charted = (filter_chart(charts).filter(F.col("region") == WORLDWIDE)
               .groupBy(track_id_from_url(F.col("url")).alias("track_id"), "date").agg(F.min("rank").alias("rank")))
    first, last = F.date_sub("day", days), F.date_add("day", days)
    near = (listed.withColumn("block", F.explode(F.array_distinct(F.array(number(first), number(last)))))
            .join(charted.withColumn("block", number(F.col("date"))), ["track_id", "block"])
            .filter(F.col("date").between(first, last))
            .groupBy("snapshot_id", "track_id").agg(F.min("rank").alias("rank")))
    ever = charted.select("track_id").distinct().withColumn("ever", F.lit(True))
    counts = (listed.join(near, ["snapshot_id", "track_id"], "left").join(ever, "track_id", "left").groupBy("snapshot_id")
              .agg(F.count(F.lit(1)).alias("tracks"), F.count("rank").alias("charted"), F.min("rank").alias("best_rank"),
                   F.count("ever").alias("ever_charted")))
    return (snapshots.select("snapshot_id", "playlist_id", "fetched_at").dropDuplicates(["snapshot_id"])
            .join(counts, "snapshot_id", "left").fillna(0, ["tracks", "charted", "ever_charted"])
            .select("snapshot_id", "playlist_id", "fetched_at", "tracks", "charted", "best_rank", "ever_charted"))

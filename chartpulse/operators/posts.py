"""Social posts: matching them to tracks, capping, deduplicating, counting.

Matching is a set-containment join: a post matches a track when every word
of the title and of the artist occurs among the post's words.  Comparing
every post with every track would be a nested loop, so the join is driven
by one *anchor* word per track, the track word that fewest posts contain.
Posts are joined to tracks on that word only (an equi-join), and the few
candidates are then checked for the remaining words.  The candidate count
is bounded by the rarest word's frequency, not by posts x tracks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.functions.words import words
from chartpulse.session import checkpoint_root, spread
from chartpulse.sources.files import append_new

STORED_COLUMNS = ("_id", "track", "artist", "tweet")
# The track side of the joins is broadcast up to this many bytes of titles,
# artists and their words; beyond it the joins shuffle both sides instead.
BROADCAST_BYTES = 64 << 20


def filter_track(posts: DataFrame, track: str) -> DataFrame:
    """Posts collected for one title, compared exactly; artist ignored."""
    return posts.filter(F.col("track") == F.lit(track))


def dedup_stored(posts: DataFrame) -> DataFrame:
    """One row per distinct (track, artist, tweet) with first and last id."""
    return posts.groupBy("track", "artist", "tweet").agg(
        F.min("_id").alias("first_id"), F.max("_id").alias("last_id"),
        F.count(F.lit(1)).alias("copies"))


def count_posts(posts: DataFrame) -> DataFrame:
    """Per title: rows, distinct texts and distinct artists."""
    return posts.groupBy("track").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("tweet").alias("texts"),
        F.countDistinct("artist").alias("artists"))


def cap_posts(posts: DataFrame, n: int = 30, group: Sequence[str] = ("track", "artist"),
              order: Sequence | None = None) -> DataFrame:
    """At most ``n`` rows per group, the first ones in ``order`` (by default
    the newest, i.e. the largest ``_id``).

    ``row_number() <= n`` lets Spark keep only the top ``n`` of each group
    inside every task before the shuffle, so a hot track moves at most
    ``n`` rows per task."""
    w = Window.partitionBy(*group).orderBy(*(order or [F.col("_id").desc()]))
    return posts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def encode_posts(posts: DataFrame, columns: Sequence[str] = STORED_COLUMNS) -> DataFrame:
    """The whole record as one JSON value; null fields are left out."""
    return posts.select("_id", F.to_json(F.struct(*columns)).alias("value"))


def search_phrase(track, artist):
    return F.concat(track, F.lit(" AND "), artist)


def match_posts(tracks: DataFrame, corpus: DataFrame) -> DataFrame:
    """Tag every post naming a track's title and artist with that track.

    ``tracks`` has ``track, artist``; ``corpus`` has ``post_id, created_at,
    author, text``.  Re-delivered posts (same ``post_id``) count once.  With
    a track side of broadcast size, only matches are ever shuffled.
    Returns ``track, artist, post_id, search, created_at, author, text``.
    """
    need = (tracks.select("track", "artist").distinct()
            .withColumn("_tw", words(F.col("track")))
            .withColumn("_aw", words(F.col("artist")))
            .filter((F.size("_tw") > 0) & (F.size("_aw") > 0))
            .select("track", "artist", F.array_union("_tw", "_aw").alias("need")))
    # One row per track, read several times below: checkpoint it once to the
    # shared checkpoint folder instead of re-deriving it from the playlists.
    checkpoint_root(tracks.sparkSession)
    need = need.checkpoint()
    posts = spread(corpus.select("post_id", "created_at", "author", "text"))
    # One row per (post, distinct word); narrow, straight from the scan.
    post_words = posts.select("post_id", F.explode(words(F.col("text"))).alias("word"))

    text_bytes = F.octet_length("track") + F.octet_length("artist") + F.octet_length(F.array_join("need", " "))
    small = (need.agg(F.sum(text_bytes)).first()[0] or 0) <= BROADCAST_BYTES

    def track_side(df):
        return F.broadcast(df) if small else df

    track_words = need.select("track", "artist", F.explode("need").alias("word"))
    # How many posts contain each word that some track needs (partial
    # aggregation keeps the shuffle to one row per word and task).
    word_freq = (post_words.join(track_side(track_words.select("word").distinct()), "word", "left_semi")
                 .groupBy("word").agg(F.count(F.lit(1)).alias("freq")))
    anchors = (track_words.join(word_freq, "word", "left")
               .groupBy("track", "artist")
               .agg(F.min_by("word", F.struct(F.coalesce("freq", F.lit(0)), "word")).alias("anchor"))
               .join(need, ["track", "artist"]))
    with_words = posts.withColumn("_pw", words(F.col("text")))
    if small:
        named = (with_words.withColumn("word", F.explode("_pw"))
                 .join(F.broadcast(anchors), F.col("word") == F.col("anchor")))
    else:
        # Only ids and words meet the tracks; the texts follow for the candidates.
        named = (post_words.join(anchors, F.col("word") == F.col("anchor"))
                 .select("post_id", "track", "artist", "need").join(with_words, "post_id"))
    # Copies of a post are identical rows; any of them will do, so take the smallest.
    return (named.filter(F.size(F.array_except("need", "_pw")) == 0)
            .groupBy("track", "artist", "post_id")
            .agg(F.min(F.struct("created_at", "author", "text")).alias("post"))
            .select("track", "artist", "post_id", search_phrase(F.col("track"), F.col("artist")).alias("search"),
                    "post.*"))


def collect_posts(tracks: DataFrame, corpus: DataFrame, store: str, n: int = 30) -> int:
    """Append the ``n`` newest posts about each track to the stored posts, unless they are there; return how many are new."""
    kept = cap_posts(match_posts(tracks, corpus), n=n, group=("track", "artist"),
                     order=(F.col("created_at").desc(), F.col("post_id").desc()))
    posts = kept.select("track", "artist", "search", "post_id", "created_at", F.col("text").alias("tweet"))
    return append_new(posts, store, ["track", "artist", "post_id"])


def utc_date(ts) -> F.Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> F.Column:
    """An instant truncated to its UTC hour."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def week_start(day) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def daily_volume(matches: DataFrame) -> DataFrame:
    """Per track and UTC day: posts, distinct authors and retweets."""
    return (matches.withColumn("day", utc_date(F.col("created_at")))
            .groupBy("track", "artist", "day").agg(
                F.count(F.lit(1)).alias("posts"),
                F.countDistinct("author").alias("authors"),
                F.count_if(F.coalesce(F.col("text").startswith("RT @"), F.lit(False)))
                .alias("retweets")))


def approx_authors(matches: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per track: exact post count and a HyperLogLog estimate of authors."""
    agg = matches.groupBy("track", "artist").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("author", rsd).alias("authors"))
    return agg.select("track", "artist", "posts", F.least("authors", "posts").alias("authors"))

"""Post collection and stored-post jobs.

Posts come from a search firehose (``post_corpus``) and, once collected
per chart track, from the document store (``stored_posts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartpulse.functions.text import clean_text
from chartpulse.operators import playlists as pl
from chartpulse.operators import posts as ops
from chartpulse.operators import sentiment as sent
from chartpulse.plans.playlists import PLAYLIST_ITEMS_SQL
from chartpulse.session import work_dir
from chartpulse.sources import files, messages, tables

HOT_TRACK = "Paper Moon"

# Reference SQL pieces.  Unicode white space as a character-class body (RE2's
# \s is ASCII only), the cleaning steps as one nested expression over
# ``$TEXT``, and a text's distinct lower-cased words.
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
CLEAN_TEXT_SQL_EXPR = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace("
    "regexp_replace($TEXT, 'http[^" + WHITE_SPACE_CLASS + "]+', '', 'g'), "
    "'(?s)bit.ly/[^" + WHITE_SPACE_CLASS + "]+', '', 'g'), '[link]'), "
    "'RT[" + WHITE_SPACE_CLASS + "]@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), "
    "'@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), "
    "'[!\"$%&''()*+,\\-./:;<=>?@\\[\\]^_`{|}~•â]+', ' ', 'g'), "
    "'#[A-Za-z][A-Za-z0-9_-]+', '', 'g')")
WORDS_SQL_EXPR = ("list_distinct(list_transform(regexp_extract_all($TEXT, '[\\pL\\p{Nd}]+'), "
                  "lambda w: lower(w)))")


def stored_posts_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct (track, artist, tweet) with first/last id and copies."""
    return ops.dedup_stored(tables.stored_posts(spark, base_dir))


STORED_POSTS_DEDUP_SQL = """
SELECT track, artist, tweet, min(_id) AS first_id, max(_id) AS last_id, count(*) AS copies
FROM stored_posts GROUP BY track, artist, tweet
"""


def clean_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored post with its cleaned text."""
    posts = tables.stored_posts(spark, base_dir)
    return posts.select("_id", "track", "tweet", clean_text(F.col("tweet")).alias("processed_text"))


CLEAN_POST_TEXT_SQL = f"""
SELECT _id, track, tweet, {CLEAN_TEXT_SQL_EXPR.replace("$TEXT", "tweet")} AS processed_text
FROM stored_posts
"""


def all_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The titles and first artists in all playlist snapshots."""
    return pl.search_tracks(pl.playlist_items(tables.playlist_snapshots(spark, base_dir)))


def latest_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The titles and first artists in each playlist's latest snapshot."""
    latest = pl.latest_snapshots(tables.playlist_snapshots(spark, base_dir))
    return pl.search_tracks(pl.playlist_items(latest))


def _matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.match_posts(all_tracks(spark, base_dir), tables.post_corpus(spark, base_dir))


def match_posts_to_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus post naming a playlist track's title and first artist."""
    return _matches(spark, base_dir).select("track", "artist", "post_id", "search",
                                            "created_at", "author")


MATCHED_POSTS_SQL_TEMPLATE = """
WITH items AS ($ITEMS),
tr AS (SELECT DISTINCT item.track.name AS track, item.track.artists[1].name AS artist FROM items
       WHERE item.track IS NOT NULL AND item.track.name IS NOT NULL
         AND item.track.artists[1].name IS NOT NULL),
tw AS (SELECT track, artist, $WORDS_TRACK AS tw, $WORDS_ARTIST AS aw FROM tr),
need AS (SELECT track, artist, list_concat(tw, aw) AS need FROM tw WHERE len(tw) > 0 AND len(aw) > 0),
p AS (SELECT post_id, created_at, author, text, $WORDS_TEXT AS pw
      FROM (SELECT DISTINCT post_id, created_at, author, text FROM post_corpus))
SELECT track, artist, post_id, track || ' AND ' || artist AS search, created_at, author, text
FROM need, p WHERE list_has_all(pw, need)
""".replace("$WORDS_TRACK", WORDS_SQL_EXPR.replace("$TEXT", "track")) \
   .replace("$WORDS_ARTIST", WORDS_SQL_EXPR.replace("$TEXT", "artist")) \
   .replace("$WORDS_TEXT", WORDS_SQL_EXPR.replace("$TEXT", "text"))

# Matches over the items of all snapshots.
MATCHED_POSTS_SQL = MATCHED_POSTS_SQL_TEMPLATE.replace("$ITEMS", PLAYLIST_ITEMS_SQL)

MATCH_POSTS_TO_TRACKS_SQL = f"""
SELECT track, artist, post_id, search, created_at, author FROM ({MATCHED_POSTS_SQL})
"""

DAILY_TRACK_POST_VOLUME_SQL = f"""
SELECT track, artist, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
       count(DISTINCT author) AS authors,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) AS retweets
FROM ({MATCHED_POSTS_SQL}) GROUP BY ALL
"""


STREAM_ATTENTION_SPIKES_SQL = f"""
WITH d AS (SELECT track, artist, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts
           FROM ({MATCHED_POSTS_SQL}) GROUP BY ALL),
b AS (SELECT d.*, coalesce((SELECT sum(e.posts) FROM d e WHERE e.track = d.track AND e.artist = d.artist
                                                       AND e.day BETWEEN d.day - 7 AND d.day - 1), 0) / 7 AS baseline FROM d)
SELECT track, artist, day, posts, baseline FROM b
WHERE posts >= 5 AND posts >= 2 * baseline
  AND day >= (SELECT min(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) + 7 FROM post_corpus)
"""


def cap_posts_per_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most the 30 newest stored posts per (track, artist)."""
    return ops.cap_posts(tables.stored_posts(spark, base_dir), n=30)


CAP_POSTS_PER_TRACK_SQL = """
SELECT _id, track, artist, tweet FROM (
  SELECT *, row_number() OVER (PARTITION BY track, artist ORDER BY _id DESC) AS rn FROM stored_posts)
WHERE rn <= 30
"""


def posts_for_track(spark: SparkSession, base_dir: str, track: str = HOT_TRACK) -> DataFrame:
    """All stored posts collected for one title, regardless of artist."""
    return ops.filter_track(tables.stored_posts(spark, base_dir), track)


POSTS_FOR_TRACK_SQL = """
SELECT _id, track, artist, tweet FROM stored_posts WHERE track = 'Paper Moon'
"""


def count_posts_per_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title: stored posts, distinct texts and distinct artists."""
    return ops.count_posts(tables.stored_posts(spark, base_dir))


COUNT_POSTS_PER_TRACK_SQL = """
SELECT track, count(*) AS n, count(DISTINCT tweet) AS texts, count(DISTINCT artist) AS artists
FROM stored_posts GROUP BY track
"""


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored post as one JSON message value."""
    return ops.encode_posts(tables.stored_posts(spark, base_dir))


def post_publish(spark: SparkSession, base_dir: str, track: str | None = HOT_TRACK,
                 topic_dir: str | None = None) -> DataFrame:
    """Publish one track's stored posts (all tracks when ``track`` is None)
    to the posts topic, one JSON message each, and return them."""
    posts = tables.stored_posts(spark, base_dir)
    if track is not None:
        posts = ops.filter_track(posts, track)
    encoded = ops.encode_posts(posts)
    path = f"{topic_dir or work_dir(spark, 'post_publish')}/{messages.POSTS_TOPIC}"
    messages.write_messages(encoded, messages.POSTS_TOPIC, path)
    return encoded


def post_collection(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Collect the 30 newest matching posts for every track of each
    playlist's latest snapshot and append those not yet in the stored-posts store."""
    store = f"{store_dir or work_dir(spark, 'post_collection')}/stored_posts"
    ops.collect_posts(latest_tracks(spark, base_dir), tables.post_corpus(spark, base_dir), store)
    return spark.read.parquet(store)


LATEST_TITLES_SQL = f"""
SELECT DISTINCT item.track.name AS track FROM ({PLAYLIST_ITEMS_SQL})
WHERE item.track.name IS NOT NULL AND item.track.artists[1].name IS NOT NULL AND snapshot_id IN (
  SELECT arg_max(snapshot_id, (fetched_at, snapshot_id)) FROM playlist_snapshots GROUP BY playlist_id)
"""

POST_COLLECTION_SQL = """
WITH latest AS (SELECT arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
                FROM playlist_snapshots GROUP BY playlist_id),
m AS ($MATCHED),
r AS (SELECT *, row_number() OVER (PARTITION BY track, artist ORDER BY created_at DESC, post_id DESC) AS rn
      FROM m)
SELECT track, artist, search, post_id, created_at, text AS tweet FROM r WHERE rn <= 30
""".replace("$MATCHED", MATCHED_POSTS_SQL_TEMPLATE.replace(
    "$ITEMS", f"SELECT * FROM ({PLAYLIST_ITEMS_SQL}) WHERE snapshot_id IN (SELECT snapshot_id FROM latest)"))


def approx_distinct_authors_per_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist track: exact matching posts and approximate distinct authors."""
    return ops.approx_authors(_matches(spark, base_dir))


def daily_track_post_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist track and UTC day: posts, distinct authors and retweets."""
    return ops.daily_volume(_matches(spark, base_dir))


def track_sentiment_vs_rank_change(spark: SparkSession, base_dir: str,
                                   region: str = "global") -> DataFrame:
    """Per playlist track and week: the valence mix of matching corpus posts
    next to the title's best top200 rank in ``region`` that week and in the
    title's previous charted week, to see whether audience mood leads or
    follows chart moves.

    Weeks start on Monday (UTC).  The chart side is one row per (title,
    week); ``rank_change`` is the previous charted week's best rank minus
    this week's (positive means up), null when the title did not chart that
    week or had not charted before."""
    from chartpulse.operators import charts as chart_ops
    weekly = weekly_track_sentiment(spark, base_dir)
    top = chart_ops.filter_chart(tables.charts(spark, base_dir)).filter(F.col("region") == region)
    ranks = (top.groupBy(F.col("title").alias("track"), ops.week_start(F.col("date")).alias("week"))
             .agg(F.min("rank").alias("best_rank")))
    # One row per charted week of a title, so the window per title is small.
    w = Window.partitionBy("track").orderBy("week")
    ranks = (ranks.withColumn("prev_week", F.lag("week").over(w))
             .withColumn("prev_best_rank", F.lag("best_rank").over(w)))
    return (weekly.join(ranks, ["track", "week"], "left")
            .select("track", "artist", "week", "posts", "positive_share", "best_rank", "prev_week",
                    "prev_best_rank", (F.col("prev_best_rank") - F.col("best_rank")).alias("rank_change")))


WEEKLY_TRACK_SENTIMENT_SQL_TEMPLATE = """
WITH s AS ($SCORED)
SELECT track, artist,
       CAST(date_trunc('week', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
       count(*) AS posts,
       count(*) FILTER (WHERE vader_sentiment = 'Positive') AS positive,
       count(*) FILTER (WHERE vader_sentiment = 'Negative') AS negative,
       count(*) FILTER (WHERE vader_sentiment = 'Neutral') AS neutral,
       count(*) FILTER (WHERE vader_sentiment = 'Positive') / count(*) AS positive_share
FROM s GROUP BY ALL
"""


def _labelled_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts about playlist tracks with their valence ``label``."""
    lex = sent.load_lexicon(tables.sentiment_lexicon(spark, base_dir), sent.VALENCE)
    m = _matches(spark, base_dir).withColumn("processed_text", clean_text(F.col("text")))
    return sent.score_valence(m, lex, label_col="label")


def author_balanced_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist track, the audience's mood by posts and by authors, to expose bots and loud accounts."""
    return sent.author_balance(_labelled_matches(spark, base_dir))


def weekly_track_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist track and week: the valence-label mix of matching posts."""
    scored = _labelled_matches(spark, base_dir)
    week = ops.week_start(ops.utc_date(F.col("created_at")))
    agg = scored.groupBy("track", "artist", week.alias("week")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == "Positive").alias("positive"),
        F.count_if(F.col("label") == "Negative").alias("negative"),
        F.count_if(F.col("label") == "Neutral").alias("neutral"))
    return agg.withColumn("positive_share", (F.col("positive") / F.col("posts")).cast("double"))

"""Lexicon sentiment jobs over the stored posts.

Posts are cleaned, then scored by the valence and the polarity lexicon;
both scorers read the cleaned text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.functions.labels import NEGATIVE, POSITIVE
from chartpulse.functions.text import clean_text
from chartpulse.operators import charts as chart_ops
from chartpulse.operators import sentiment as sent
from chartpulse.plans.posts import (CLEAN_TEXT_SQL_EXPR, MATCHED_POSTS_SQL, WEEKLY_TRACK_SENTIMENT_SQL_TEMPLATE,
                                    WHITE_SPACE_CLASS)
from chartpulse.session import spread
from chartpulse.sources import files, tables


# Reference SQL for both lexicon scorers over documents ``(doc, t)`` given in
# place of ``$DOCS``: tokens are the white-space separated pieces of ``t``;
# each word token takes its weight, then the rules of the three (valence) or
# two (polarity) preceding tokens are applied in order, nearest first.
LEXICON_SCORES_SQL = """
WITH docs AS MATERIALIZED ($DOCS),
toks AS (SELECT doc, list_filter(string_split_regex(t, '[$WS]+'), lambda x: x <> '') AS tk FROM docs),
u AS (SELECT doc, unnest(tk) AS tok, generate_subscripts(tk, 1) AS i FROM toks),
vl AS (SELECT lower(term) AS term, role, weight FROM sentiment_lexicon WHERE lexicon = 'valence'),
pl AS (SELECT lower(term) AS term, role, weight FROM sentiment_lexicon WHERE lexicon = 'polarity'),
vj AS (SELECT u.*, vl.role, vl.weight,
              bool_or(regexp_matches(tok, '\\p{Ll}')) OVER (PARTITION BY doc) AS has_lower,
              min(CASE WHEN lower(tok) = 'but' THEN i END) OVER (PARTITION BY doc) AS contrast,
              lag(vl.role, 1) OVER w AS r1, lag(vl.weight, 1) OVER w AS w1,
              lag(vl.role, 2) OVER w AS r2, lag(vl.weight, 2) OVER w AS w2,
              lag(vl.role, 3) OVER w AS r3, lag(vl.weight, 3) OVER w AS w3
       FROM u LEFT JOIN vl ON lower(u.tok) = vl.term
       WINDOW w AS (PARTITION BY doc ORDER BY i)),
v0 AS (SELECT *, weight + CASE WHEN has_lower AND NOT regexp_matches(tok, '\\p{Ll}')
                                    AND regexp_matches(tok, '\\p{Lu}')
                               THEN sign(weight) * 0.733 ELSE 0 END AS a0
       FROM vj WHERE role = 'word'),
v1 AS (SELECT *, CASE WHEN r1 = 'booster' THEN a0 + CASE WHEN a0 >= 0 THEN w1 ELSE -w1 END ELSE a0 END AS b1 FROM v0),
v2 AS (SELECT *, CASE WHEN r1 = 'negator' THEN b1 * w1 ELSE b1 END AS a1 FROM v1),
v3 AS (SELECT *, CASE WHEN r2 = 'booster' THEN a1 + CASE WHEN a1 >= 0 THEN 0.95 * w2 ELSE -0.95 * w2 END
                      ELSE a1 END AS b2 FROM v2),
v4 AS (SELECT *, CASE WHEN r2 = 'negator' THEN b2 * w2 ELSE b2 END AS a2 FROM v3),
v5 AS (SELECT *, CASE WHEN r3 = 'booster' THEN a2 + CASE WHEN a2 >= 0 THEN 0.9 * w3 ELSE -0.9 * w3 END
                      ELSE a2 END AS b3 FROM v4),
v6 AS (SELECT *, CASE WHEN r3 = 'negator' THEN b3 * w3 ELSE b3 END AS a3 FROM v5),
vs AS (SELECT doc, sum(a3 * CASE WHEN contrast IS NULL THEN 1.0 WHEN i < contrast THEN 0.5
                                 WHEN i > contrast THEN 1.5 ELSE 1.0 END) AS s FROM v6 GROUP BY doc),
pt AS (SELECT doc, unnest(tk) AS tok, generate_subscripts(tk, 1) AS i FROM (
         SELECT doc, list_filter(string_split_regex(lower(t), '[$WS]+'), lambda x: x <> '') AS tk FROM docs)),
pj AS (SELECT pt.*, pl.role, pl.weight, lag(pl.role, 1) OVER w AS r1, lag(pl.weight, 1) OVER w AS w1,
              lag(pl.role, 2) OVER w AS r2, lag(pl.weight, 2) OVER w AS w2
       FROM pt LEFT JOIN pl ON pt.tok = pl.term WINDOW w AS (PARTITION BY doc ORDER BY i)),
pv AS (SELECT doc,
              CASE WHEN r1 = 'booster' THEN greatest(-1.0, least(1.0, weight * w1)) ELSE weight END AS vb,
              CASE WHEN r1 = 'negator' THEN w1 WHEN r1 = 'booster' AND r2 = 'negator' THEN w2 END AS nw
       FROM pj WHERE role = 'word'),
ps AS (SELECT doc, avg(CASE WHEN nw IS NOT NULL THEN vb * nw ELSE vb END) AS score FROM pv GROUP BY doc),
scores AS (
  SELECT docs.* EXCLUDE (t), docs.t AS processed_text,
         round(coalesce(vs.s, 0) / sqrt(coalesce(vs.s, 0) * coalesce(vs.s, 0) + 15), 4) AS vader_sentiment_score,
         coalesce(ps.score, 0.0) AS textblob_sentiment_score
  FROM docs LEFT JOIN vs ON docs.doc = vs.doc LEFT JOIN ps ON docs.doc = ps.doc)
SELECT *,
       CASE WHEN vader_sentiment_score > 0.05 THEN 'Positive'
            WHEN vader_sentiment_score < -0.05 THEN 'Negative' ELSE 'Neutral' END AS vader_sentiment,
       CASE WHEN vader_sentiment_score >= 0.05 THEN 'Positive'
            WHEN vader_sentiment_score <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS vader_inclusive,
       CASE WHEN textblob_sentiment_score > 0 THEN 'Positive'
            WHEN textblob_sentiment_score < 0 THEN 'Negative' ELSE 'Neutral' END AS textblob_sentiment
FROM scores
""".replace("$WS", WHITE_SPACE_CLASS)

STORED_POST_SCORES_SQL = f"""
SELECT sp._id, sp.track, sp.artist, sp.tweet, s.* EXCLUDE (doc) FROM stored_posts sp JOIN ({
    LEXICON_SCORES_SQL.replace("$DOCS", "SELECT _id AS doc, " + CLEAN_TEXT_SQL_EXPR.replace("$TEXT", "tweet")
                               + " AS t FROM stored_posts WHERE tweet IS NOT NULL")}) s ON sp._id = s.doc
"""

VALENCE_SCORES_SQL = f"""
SELECT _id, processed_text, vader_sentiment_score, vader_sentiment FROM ({STORED_POST_SCORES_SQL})
"""

POLARITY_SCORES_SQL = f"""
SELECT _id, processed_text, textblob_sentiment_score, textblob_sentiment FROM ({STORED_POST_SCORES_SQL})
"""

SENTIMENT_SHARE_SQL = f"""
SELECT track, count(*) AS n,
       round_even(100.0 * count(*) FILTER (WHERE vader_sentiment = 'Positive') / count(*), 2) AS positive,
       round_even(100.0 * count(*) FILTER (WHERE vader_sentiment = 'Negative') / count(*), 2) AS negative,
       round_even(100.0 * count(*) FILTER (WHERE vader_sentiment NOT IN ('Positive', 'Negative'))
                  / count(*), 2) AS neutral
FROM ({STORED_POST_SCORES_SQL}) GROUP BY track
"""

LEXICON_LABEL_AGREEMENT_SQL = f"""
SELECT track, count(*) AS n, count(*) FILTER (WHERE vader_sentiment = textblob_sentiment) AS agree,
       count(*) FILTER (WHERE vader_sentiment = 'Positive' AND textblob_sentiment = 'Positive') AS both_positive,
       count(*) FILTER (WHERE vader_sentiment = 'Negative' AND textblob_sentiment = 'Negative') AS both_negative,
       count(*) FILTER (WHERE vader_sentiment = textblob_sentiment) / count(*) AS agree_share
FROM ({STORED_POST_SCORES_SQL}) GROUP BY track
"""

CHART_SENTIMENT_JOIN_SQL = f"""
WITH mood AS (SELECT track, count(*) AS posts,
                     count(*) FILTER (WHERE vader_sentiment = 'Positive') / count(*) AS positive_share,
                     count(*) FILTER (WHERE vader_sentiment = 'Negative') / count(*) AS negative_share
              FROM ({STORED_POST_SCORES_SQL}) GROUP BY track),
chart AS (SELECT title, min(rank) AS best_rank, count(DISTINCT date) AS chart_dates
          FROM chart_entries WHERE chart = 'top200' GROUP BY title)
SELECT track, posts, positive_share, negative_share, best_rank, coalesce(chart_dates, 0) AS chart_dates
FROM mood LEFT JOIN chart ON mood.track = chart.title
"""

# Valence labels of the corpus posts matched to playlist tracks, per week.
WEEKLY_TRACK_SENTIMENT_SQL = WEEKLY_TRACK_SENTIMENT_SQL_TEMPLATE.replace("$SCORED", LEXICON_SCORES_SQL.replace(
    "$DOCS", "SELECT row_number() OVER () AS doc, track, artist, created_at, "
    + CLEAN_TEXT_SQL_EXPR.replace("$TEXT", "text") + f" AS t FROM ({MATCHED_POSTS_SQL})"))

AUTHOR_BALANCED_SENTIMENT_SQL = """
WITH s AS ($SCORED),
a AS (SELECT track, artist, author, count(*) AS n, count(*) FILTER (vader_sentiment = 'Positive') AS pos,
             count(*) FILTER (vader_sentiment = 'Negative') AS neg
      FROM s WHERE author IS NOT NULL GROUP BY ALL)
SELECT track, artist, CAST(sum(n) AS BIGINT) AS posts, count(*) AS authors, sum(pos) / sum(n) AS positive_share,
       sum(neg) / sum(n) AS negative_share, avg(pos / n) AS balanced_positive, avg(neg / n) AS balanced_negative,
       max(n) / sum(n) AS top_author_share
FROM a GROUP BY track, artist
""".replace("$SCORED", LEXICON_SCORES_SQL.replace(
    "$DOCS", "SELECT row_number() OVER () AS doc, track, artist, author, "
    + CLEAN_TEXT_SQL_EXPR.replace("$TEXT", "text") + f" AS t FROM ({MATCHED_POSTS_SQL})"))

TRACK_SENTIMENT_VS_RANK_CHANGE_SQL = f"""
WITH w AS ({WEEKLY_TRACK_SENTIMENT_SQL}),
r0 AS (SELECT title AS track, CAST(date_trunc('week', date) AS DATE) AS week, min(rank) AS best_rank
       FROM chart_entries WHERE chart = 'top200' AND region = 'global' GROUP BY ALL),
r AS (SELECT *, lag(week) OVER (PARTITION BY track ORDER BY week) AS prev_week,
             lag(best_rank) OVER (PARTITION BY track ORDER BY week) AS prev_best_rank FROM r0)
SELECT w.track, w.artist, w.week, w.posts, w.positive_share, r.best_rank, r.prev_week,
       r.prev_best_rank, r.prev_best_rank - r.best_rank AS rank_change
FROM w LEFT JOIN r ON r.track = w.track AND r.week = w.week
"""

_LEXICON_CACHE: dict = {}


def lexicons(spark: SparkSession, base_dir: str) -> tuple[sent.Lexicon, sent.Lexicon]:
    """The valence and polarity lexicons of a folder.

    Loaded once per session and kept while the lexicon table is unchanged."""
    path = tables.table_path(base_dir, "sentiment_lexicon")
    key = (id(spark), path, files.signature(spark, path))
    if key not in _LEXICON_CACHE:
        loaded = sent.load_lexicons(tables.sentiment_lexicon(spark, base_dir),
                                    [sent.VALENCE, sent.POLARITY])
        _LEXICON_CACHE.clear()
        _LEXICON_CACHE[key] = (loaded[sent.VALENCE], loaded[sent.POLARITY])
    return _LEXICON_CACHE[key]


def lexicon_scored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored posts with text, cleaned text and both lexicon scores and labels."""
    valence, polarity = lexicons(spark, base_dir)
    posts = (spread(tables.stored_posts(spark, base_dir).filter(F.col("tweet").isNotNull()))
             .withColumn("processed_text", clean_text(F.col("tweet"))))
    return sent.score_polarity(sent.score_valence(posts, valence), polarity)


def valence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based valence score and strict three-way label per stored post."""
    valence, _ = lexicons(spark, base_dir)
    posts = (spread(tables.stored_posts(spark, base_dir).filter(F.col("tweet").isNotNull()))
             .select("_id", clean_text(F.col("tweet")).alias("processed_text")))
    return sent.score_valence(posts, valence)


def polarity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean word polarity and sign label per stored post."""
    _, polarity = lexicons(spark, base_dir)
    posts = (spread(tables.stored_posts(spark, base_dir).filter(F.col("tweet").isNotNull()))
             .select("_id", clean_text(F.col("tweet")).alias("processed_text")))
    return sent.score_polarity(posts, polarity)


def sentiment_share(spark: SparkSession, base_dir: str, label: str = "vader_sentiment") -> DataFrame:
    """Per track, the percentage of stored posts per label of one label column."""
    return sent.label_shares(lexicon_scored_posts(spark, base_dir), label)


def lexicon_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per track, how often the valence and polarity labels agree."""
    return sent.label_agreement(lexicon_scored_posts(spark, base_dir))


def chart_sentiment_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collected title: audience sentiment next to top200 chart performance."""
    scored = lexicon_scored_posts(spark, base_dir)
    mood = scored.groupBy("track").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("vader_sentiment") == POSITIVE).alias("_pos"),
        F.count_if(F.col("vader_sentiment") == NEGATIVE).alias("_neg"))
    chart = (chart_ops.filter_chart(tables.charts(spark, base_dir))
             .groupBy(F.col("title").alias("track"))
             .agg(F.min("rank").alias("best_rank"), F.countDistinct("date").alias("chart_dates")))
    return mood.join(chart, "track", "left").select(
        "track", "posts",
        (F.col("_pos") / F.col("posts")).cast("double").alias("positive_share"),
        (F.col("_neg") / F.col("posts")).cast("double").alias("negative_share"),
        "best_rank", F.coalesce("chart_dates", F.lit(0)).alias("chart_dates"))


def track_aspect_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per collected title, the terms its posts like and dislike most.

    Sentiment words of both lexicons and common English stop words are not
    aspects, nor are the words of the title and artist themselves."""
    from pyspark.ml.feature import StopWordsRemover
    scored = lexicon_scored_posts(spark, base_dir)
    stop = spark.createDataFrame([(w,) for w in StopWordsRemover.loadDefaultStopWords("english")],
                                 "term string")
    lexicon_terms = tables.sentiment_lexicon(spark, base_dir).select(F.lower("term").alias("term"))
    return sent.aspect_terms(scored, lexicon_terms.unionByName(stop), k)

"""Jobs that compare markets, and playlists with the charts.

The ``*_SQL`` constants state the same results in plain SQL over the landed
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.operators import catalog, hits, markets, networks
from chartpulse.operators import charts as ops
from chartpulse.plans.playlists import LATEST_CATALOG_SQL, PLAYLIST_ITEMS_SQL
from chartpulse.session import work_dir
from chartpulse.sources import tables

MULTI_MARKET_NUMBER_ONES_SQL = """
SELECT CAST(year(date) AS INT) AS year, title, artist, count(DISTINCT region) AS markets, min(date) AS first_date
FROM charts WHERE chart = 'top200' AND rank = 1 AND region <> 'global'
GROUP BY ALL HAVING count(DISTINCT region) >= 2
"""


def chart_sql(spark: SparkSession, base_dir: str, statement: str = MULTI_MARKET_NUMBER_ONES_SQL) -> DataFrame:
    """Answer any SQL query over the chart rows, which it sees as the table ``charts``.

    By default: the songs that were number one in several markets in a year."""
    return ops.chart_sql(tables.charts(spark, base_dir), statement)


CHART_SQL_SQL = MULTI_MARKET_NUMBER_ONES_SQL.replace("FROM charts", "FROM chart_entries")


def artist_regional_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credited artist and month, in how many markets they chart and how high."""
    return markets.artist_reach(tables.charts(spark, base_dir))


ARTIST_REGIONAL_REACH_SQL = r"""
WITH r AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(artist, ', '), lambda p: trim(p)), lambda p: p <> ''))) AS artist,
                  CAST(date_trunc('month', date) AS DATE) AS month, region, rank
           FROM chart_entries WHERE chart = 'top200' AND region <> 'global')
SELECT artist, month, count(DISTINCT region) AS regions, min(rank) AS best_rank FROM r GROUP BY artist, month
"""


def market_lead_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair of markets, the songs they share and which market charts them first."""
    return markets.lead_lag(tables.charts(spark, base_dir))


MARKET_LEAD_LAG_SQL = """
WITH d AS (SELECT region, title, artist, min(date) AS debut FROM chart_entries
           WHERE chart = 'top200' AND region <> 'global' GROUP BY ALL),
n AS (SELECT region, count(*) AS songs FROM d GROUP BY region),
s AS (SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared, count(*) FILTER (a.debut < b.debut) AS a_first,
             count(*) FILTER (b.debut < a.debut) AS b_first, avg(b.debut - a.debut) AS lead_days
      FROM d a JOIN d b ON a.title = b.title AND a.artist IS NOT DISTINCT FROM b.artist AND a.region < b.region GROUP BY ALL)
SELECT a.region AS region_a, b.region AS region_b, coalesce(shared, 0) AS shared,
       coalesce(shared, 0) / (a.songs + b.songs - coalesce(shared, 0)) AS similarity,
       coalesce(a_first, 0) AS a_first, coalesce(b_first, 0) AS b_first, lead_days
FROM n a JOIN n b ON a.region < b.region LEFT JOIN s ON region_a = a.region AND region_b = b.region
"""


def regional_genre_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, month and genre, the chart rows, songs and share of streams."""
    artists = catalog.latest_records(tables.catalog_entries(spark, base_dir), kind="artist")
    return markets.genre_trends(tables.charts(spark, base_dir), artists)


REGIONAL_GENRE_TRENDS_SQL = f"""
WITH cur AS ({LATEST_CATALOG_SQL.replace("FROM catalog_entries", "FROM catalog_entries WHERE kind = 'artist'")}),
g AS (SELECT DISTINCT lower(trim(name)) AS name, genre FROM (SELECT name, unnest(genres) AS genre FROM cur)
      WHERE trim(name) <> '' AND genre IS NOT NULL),
r AS (SELECT row_number() OVER () AS id, region, CAST(date_trunc('month', date) AS DATE) AS month, title, artist, streams
      FROM chart_entries WHERE chart = 'top200'),
n AS (SELECT id, lower(trim(unnest(string_split(artist, ', ')))) AS name FROM r),
rg AS (SELECT DISTINCT id, genre FROM n JOIN g USING (name)),
t AS (SELECT region, month, sum(streams) AS total FROM r GROUP BY ALL)
SELECT region, month, genre, count(*) AS entries, count(DISTINCT (title, artist)) AS songs, CAST(sum(streams) AS BIGINT) AS streams,
       CASE WHEN any_value(total) <> 0 THEN sum(streams) / any_value(total) END AS stream_share
FROM rg JOIN r USING (id) JOIN t USING (region, month) GROUP BY region, month, genre
"""


def playlist_chart_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist snapshot, how many of its tracks chart worldwide around the time of the fetch."""
    return markets.playlist_overlap(tables.playlist_snapshots(spark, base_dir), tables.charts(spark, base_dir))


PLAYLIST_CHART_OVERLAP_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot_id, playlist_id, fetched_at FROM playlist_snapshots),
i AS (SELECT DISTINCT snapshot_id, item.track.id AS track_id FROM ({PLAYLIST_ITEMS_SQL}) WHERE item.track.id IS NOT NULL),
c AS (SELECT regexp_extract(url, '[^/]*$') AS track_id, date, rank FROM chart_entries WHERE chart = 'top200' AND region = 'global'),
m AS (SELECT snapshot_id, track_id, count(c.date) AS ever,
             min(rank) FILTER (abs(c.date - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) <= 7) AS rank
      FROM i JOIN s USING (snapshot_id) LEFT JOIN c USING (track_id) GROUP BY ALL)
SELECT snapshot_id, playlist_id, fetched_at, count(track_id) AS tracks, count(rank) AS charted, min(rank) AS best_rank,
       count(*) FILTER (ever > 0) AS ever_charted
FROM s LEFT JOIN m USING (snapshot_id) GROUP BY ALL
"""


def collaboration_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which charting artists work together, the circles they form, and who connects them."""
    return networks.collaboration_network(tables.charts(spark, base_dir))


# All columns but the influence, which is the solution of a system of equations.
COLLABORATION_NETWORK_FIXED_SQL = r"""
WITH RECURSIVE s AS (SELECT row_number() OVER () AS song, list_distinct(list_filter(list_transform(string_split(artist, ', '),
                         lambda p: trim(p)), lambda p: p <> '')) AS names
           FROM (SELECT DISTINCT title, artist FROM chart_entries WHERE chart = 'top200' AND artist IS NOT NULL)),
n AS (SELECT song, unnest(names) AS name FROM s WHERE len(names) > 1),
l AS (SELECT DISTINCT a.name, b.name AS partner FROM n a JOIN n b ON a.song = b.song AND a.name <> b.name),
reach AS (SELECT name, partner AS other FROM l UNION SELECT reach.name, l.partner FROM reach JOIN l ON l.name = reach.other)
SELECT name AS artist, (SELECT count(*) FROM l WHERE l.name = r.name) AS partners,
       (SELECT count(*) FROM n WHERE n.name = r.name) AS joint_songs, min(other) AS circle
FROM reach r GROUP BY name
"""


def hit_prediction(spark: SparkSession, base_dir: str, year: int = 2021, out_dir: str | None = None) -> DataFrame:
    """Give every chart debut of a year its probability of reaching the market's top 50.

    The model learns from the debuts before that year and from what had become
    of them by then.  It is saved to ``out_dir``/model and loaded back."""
    start = dt.date(year, 1, 1)
    out = out_dir or work_dir(spark, "hit_prediction")
    # Read for fitting and for the result.
    hits.debuts(tables.charts(spark, base_dir), start).write.mode("overwrite").parquet(f"{out}/debuts")
    songs = spark.read.parquet(f"{out}/debuts")
    model = hits.fit_hits(songs.filter(F.col("debut_date") < F.lit(start)))
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
        model = PipelineModel.load(f"{out}/model")
    return (hits.hit_probability(model, songs.filter(F.year("debut_date") == year))
            .select("region", "title", "artist", "debut_date", "debut_rank", "hit", "probability"))


# All columns but the probability, which comes from the fitted model.
HIT_PREDICTION_FIXED_SQL = """
WITH r AS (SELECT region, title, artist, date, rank FROM chart_entries WHERE chart = 'top200'),
d AS (SELECT region, title, artist, min(date) AS debut_date, arg_min(rank, (date, rank)) AS debut_rank FROM r GROUP BY ALL)
SELECT region, title, artist, debut_date, debut_rank, EXISTS (
         SELECT 1 FROM r WHERE r.region = d.region AND r.title = d.title AND r.artist IS NOT DISTINCT FROM d.artist
                           AND r.date > d.debut_date AND r.rank <= 50) AS hit
FROM d WHERE debut_rank > 50 AND year(debut_date) = 2021 AND debut_date > (SELECT min(date) FROM r WHERE r.region = d.region)
"""

"""Chart-history jobs.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the landed tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartpulse.operators import catalog as cat_ops
from chartpulse.operators import charts as ops
from chartpulse.session import checkpoint_root, work_dir
from chartpulse.sources import tables


def count_top200_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many top200 chart rows there are (repeated rows included)."""
    return ops.count_entries(tables.charts(spark, base_dir))


COUNT_TOP200_ENTRIES_SQL = """
SELECT count(*) AS n FROM chart_entries WHERE chart = 'top200'
"""


def top_artists_by_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten artist credits with the most top200 rows."""
    return ops.top_artists(tables.charts(spark, base_dir), k=10)


TOP_ARTISTS_BY_ENTRIES_SQL = """
SELECT artist, count(artist) AS count
FROM chart_entries WHERE chart = 'top200'
GROUP BY artist ORDER BY count DESC, artist ASC NULLS LAST LIMIT 10
"""


def artist_entry_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every artist's top200 row count with its weight against the largest."""
    return ops.artist_frequencies(tables.charts(spark, base_dir))


ARTIST_ENTRY_FREQUENCIES_SQL = """
WITH c AS (SELECT artist, count(*) AS count FROM chart_entries
           WHERE chart = 'top200' AND artist IS NOT NULL GROUP BY artist)
SELECT artist, count, count / (SELECT max(count) FROM c)::DOUBLE AS weight FROM c
"""


def top_songs_by_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten titles with the most streams over all charts."""
    return ops.top_songs_by_streams(tables.charts(spark, base_dir), k=10)


TOP_SONGS_BY_STREAMS_SQL = """
SELECT title, CAST(sum(streams) AS BIGINT) AS streams
FROM chart_entries WHERE streams IS NOT NULL
GROUP BY title ORDER BY streams DESC, title ASC LIMIT 10
"""


def song_chart_appearances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten (title, artist) songs with the most top200 rows."""
    return ops.song_appearances(tables.charts(spark, base_dir), k=10)


SONG_CHART_APPEARANCES_SQL = """
SELECT title, artist, count(*) AS count
FROM chart_entries WHERE chart = 'top200'
GROUP BY title, artist ORDER BY count DESC, title ASC NULLS LAST, artist ASC NULLS LAST LIMIT 10
"""


def number_one_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty songs with the most rank-1 top200 rows."""
    return ops.number_one_songs(tables.charts(spark, base_dir), k=20)


NUMBER_ONE_SONGS_SQL = """
SELECT title, artist, min(rank) AS rank, count(rank) AS count
FROM chart_entries WHERE chart = 'top200' AND rank = 1
GROUP BY title, artist ORDER BY count DESC, title ASC NULLS LAST, artist ASC NULLS LAST LIMIT 20
"""


def number_one_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty artists with the most rank-1 top200 rows."""
    return ops.number_one_artists(tables.charts(spark, base_dir), k=20)


NUMBER_ONE_ARTISTS_SQL = """
SELECT artist, count(artist) AS rank1_count
FROM chart_entries WHERE chart = 'top200' AND rank = 1
GROUP BY artist ORDER BY rank1_count DESC, artist ASC NULLS LAST LIMIT 20
"""


def rank_stream_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date, the correlation of rank and streams over top-50 top200 rows."""
    return ops.rank_stream_correlation(tables.charts(spark, base_dir), max_rank=50)


RANK_STREAM_CORRELATION_SQL = """
SELECT date,
       CASE WHEN count(streams) < 2 OR stddev_pop(CASE WHEN streams IS NOT NULL THEN rank END) = 0
                 OR stddev_pop(streams) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(CAST(rank AS DOUBLE), CAST(streams AS DOUBLE)))) END AS corr
FROM chart_entries WHERE chart = 'top200' AND rank <= 50
GROUP BY date
"""


def correlation_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-bin histogram of the per-date rank/stream correlations."""
    return ops.correlation_histogram(_checkpointed_correlations(spark, base_dir), bins=50)


def _checkpointed_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-date correlations, computed once and checkpointed to the shared
    checkpoint folder: the histogram reads them three times (bounds, counts,
    bins) and the table has one row per date, so storing it is cheap while
    recomputing it would rescan the chart rows."""
    checkpoint_root(spark)
    return ops.rank_stream_correlation(tables.charts(spark, base_dir), max_rank=50).checkpoint()


CORRELATION_HISTOGRAM_SQL = f"""
WITH c AS ({RANK_STREAM_CORRELATION_SQL}),
v AS (SELECT corr AS v FROM c WHERE corr IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS blo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS bhi FROM v),
bw AS (SELECT blo, bhi, (bhi - blo) / 50 AS w FROM b WHERE blo IS NOT NULL),
counted AS (SELECT CAST(least(floor((v - blo) / w) + 1, 50) AS INTEGER) AS bin, count(*) AS days
            FROM v, bw GROUP BY 1),
grid AS (SELECT CAST(i AS INTEGER) AS bin, blo + (i - 1) * w AS lo,
                CASE WHEN i = 50 THEN bhi ELSE blo + i * w END AS hi
         FROM bw, range(1, 51) t(i))
SELECT grid.bin, lo, hi, CAST(coalesce(days, 0) AS BIGINT) AS days
FROM grid LEFT JOIN counted USING (bin)
"""


def chart_slice(spark: SparkSession, base_dir: str, chart: str = "top200", lo: int = 1,
                hi: int = 50, streamed_only: bool = True) -> DataFrame:
    """Rows of one chart within a rank range (optionally with streams only)."""
    return ops.chart_slice(tables.charts(spark, base_dir), chart, lo, hi, streamed_only)


CHART_SLICE_SQL = """
SELECT title, rank, date, artist, region, chart, streams, url FROM chart_entries
WHERE chart = 'top200' AND rank BETWEEN 1 AND 50 AND streams IS NOT NULL
"""


def top_artists_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, the ten artists with the most top200 rows."""
    return ops.top_artists_by_region(tables.charts(spark, base_dir), k=10)


TOP_ARTISTS_BY_REGION_SQL = """
SELECT region, CAST(pos AS INTEGER) AS pos, artist, count FROM (
  SELECT region, artist, count,
         row_number() OVER (PARTITION BY region ORDER BY count DESC, artist ASC NULLS LAST) AS pos
  FROM (SELECT region, artist, count(artist) AS count FROM chart_entries
        WHERE chart = 'top200' GROUP BY region, artist))
WHERE pos <= 10
"""


def number_one_distinct_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and song, the distinct dates it held rank 1 on top200."""
    return ops.number_one_distinct_days(tables.charts(spark, base_dir))


NUMBER_ONE_DISTINCT_DAYS_SQL = """
SELECT region, title, artist, count(DISTINCT date) AS days, min(date) AS first_date,
       max(date) AS last_date
FROM chart_entries WHERE chart = 'top200' AND rank = 1
GROUP BY region, title, artist
"""


def song_rank_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each top200 song's move since the region's previous chart date."""
    return ops.song_rank_movement(tables.charts(spark, base_dir))


SONG_RANK_MOVEMENT_SQL = """
WITH s AS (SELECT region, date, title, artist, min(rank) AS rank FROM chart_entries
           WHERE chart = 'top200' GROUP BY region, date, title, artist),
d AS (SELECT region, date, lag(date) OVER (PARTITION BY region ORDER BY date) AS prev_date
      FROM (SELECT DISTINCT region, date FROM s)),
h AS (SELECT *, lag(date) OVER (PARTITION BY region, title, artist ORDER BY date) AS seen_date,
             lag(rank) OVER (PARTITION BY region, title, artist ORDER BY date) AS seen_rank FROM s)
SELECT h.region, h.date, title, artist, rank, d.prev_date,
       CASE WHEN seen_date = d.prev_date THEN seen_rank END AS prev_rank,
       CASE WHEN seen_date = d.prev_date THEN seen_rank - rank END AS movement,
       CASE WHEN seen_date IS NULL THEN 'new' WHEN seen_date = d.prev_date THEN 'stay'
            ELSE 're-entry' END AS status
FROM h JOIN d ON h.region = d.region AND h.date = d.date
"""


def song_chart_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and song: debut, peak, last date, chart days and streams."""
    return ops.song_chart_lifetimes(tables.charts(spark, base_dir))


SONG_CHART_LIFETIMES_SQL = """
SELECT region, title, artist, min(date) AS first_date,
       arg_min(rank, (date, rank)) AS debut_rank, min(rank) AS peak_rank,
       arg_min(date, (rank, date)) AS peak_date, max(date) AS last_date,
       count(DISTINCT date) AS chart_dates, CAST(sum(streams) AS BIGINT) AS total_streams
FROM chart_entries WHERE chart = 'top200'
GROUP BY region, title, artist
"""


def number_one_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of adjacent chart dates with the same rank-1 song per region."""
    return ops.number_one_streaks(tables.charts(spark, base_dir))


NUMBER_ONE_STREAKS_SQL = """
WITH t AS (SELECT * FROM chart_entries WHERE chart = 'top200'),
d AS (SELECT region, date, row_number() OVER (PARTITION BY region ORDER BY date) AS idx
      FROM (SELECT DISTINCT region, date FROM t)),
h AS (SELECT region, date, min(title) AS title, min(artist) AS artist FROM t WHERE rank = 1
      GROUP BY region, date
      HAVING count(DISTINCT (title, coalesce(artist, chr(0)) || '|' || (artist IS NULL)::VARCHAR)) = 1),
r AS (SELECT d.region, d.date, title, artist,
             idx - row_number() OVER (PARTITION BY d.region, title, artist ORDER BY d.date) AS grp
      FROM d JOIN h ON d.region = h.region AND d.date = h.date)
SELECT region, title, artist, min(date) AS start_date, max(date) AS end_date, count(*) AS length
FROM r GROUP BY region, title, artist, grp
"""


def viral_to_top200_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from a song's first viral50 entry to its first top200 entry."""
    return ops.viral_to_top200_lead(tables.charts(spark, base_dir))


VIRAL_TO_TOP200_LEAD_SQL = """
SELECT region, title, artist, first_viral, first_top,
       CAST(first_top - first_viral AS INTEGER) AS lead_days, best_viral_rank FROM (
  SELECT region, title, artist,
         min(CASE WHEN chart = 'viral50' THEN date END) AS first_viral,
         min(CASE WHEN chart = 'top200' THEN date END) AS first_top,
         min(CASE WHEN chart = 'viral50' THEN rank END) AS best_viral_rank
  FROM chart_entries WHERE chart IN ('top200', 'viral50') GROUP BY region, title, artist)
WHERE first_viral IS NOT NULL AND first_top IS NOT NULL
"""


def monthly_streams_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and month: top200 streams, rows, songs and chart dates."""
    return ops.monthly_streams_by_region(tables.charts(spark, base_dir))


MONTHLY_STREAMS_BY_REGION_SQL = """
SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS entries,
       CAST(sum(streams) AS BIGINT) AS streams,
       count(DISTINCT (title, coalesce(artist, chr(0)), artist IS NULL)) AS songs,
       count(DISTINCT date) AS chart_dates
FROM chart_entries WHERE chart = 'top200' GROUP BY 1, 2
"""


def region_chart_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and month: the share of top200 streams taken by the ten most
    streamed songs and by the single largest artist credit."""
    return ops.region_concentration(tables.charts(spark, base_dir), k=10)


REGION_CHART_CONCENTRATION_SQL = """
WITH r AS (SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, title, artist, streams
           FROM chart_entries WHERE chart = 'top200' AND streams IS NOT NULL),
songs AS (SELECT region, month, title, artist, sum(streams) AS s FROM r GROUP BY ALL),
top_songs AS (SELECT region, month, sum(s) AS top_songs_streams FROM (
                SELECT *, row_number() OVER (PARTITION BY region, month
                                             ORDER BY s DESC, title ASC NULLS LAST, artist ASC NULLS LAST) AS rn
                FROM songs) WHERE rn <= 10 GROUP BY ALL),
artists AS (SELECT region, month, artist, sum(streams) AS s FROM r GROUP BY ALL),
top_artist AS (SELECT region, month, sum(s) OVER (PARTITION BY region, month) AS streams, artist, s,
                      row_number() OVER (PARTITION BY region, month ORDER BY s DESC, artist ASC NULLS FIRST) AS rn
               FROM artists)
SELECT t.region, t.month, CAST(t.streams AS BIGINT) AS streams,
       CAST(ts.top_songs_streams AS BIGINT) AS top_songs_streams,
       CASE WHEN t.streams = 0 THEN NULL ELSE ts.top_songs_streams / t.streams END AS top_songs_share,
       t.artist AS top_artist, CAST(t.s AS BIGINT) AS top_artist_streams,
       CASE WHEN t.streams = 0 THEN NULL ELSE t.s / t.streams END AS top_artist_share
FROM top_artist t JOIN top_songs ts ON t.region = ts.region AND t.month = ts.month
WHERE t.rn = 1
"""


def stream_quantiles_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of streams at each rank."""
    return ops.stream_quantiles_by_rank(tables.charts(spark, base_dir))


def chart_track_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per top200 track link, chart presence next to its current catalog record."""
    latest = cat_ops.latest_records(tables.catalog_entries(spark, base_dir), kind="track")
    return ops.chart_track_popularity(tables.charts(spark, base_dir), latest)


CHART_TRACK_POPULARITY_SQL = """
WITH t AS (SELECT regexp_extract(url, '[^/]*$') AS track_id, rank, region
           FROM chart_entries WHERE chart = 'top200'),
a AS (SELECT track_id, count(*) AS entries, min(rank) AS best_rank,
             count(DISTINCT region) AS regions FROM t GROUP BY track_id),
c AS (SELECT id, name AS catalog_name, popularity AS catalog_popularity FROM (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS fetches,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, kind DESC NULLS LAST,
                            name DESC NULLS LAST, popularity DESC NULLS LAST,
                            followers DESC NULLS LAST, release_date DESC NULLS LAST) AS rn
  FROM catalog_entries
  WHERE kind = 'track') WHERE rn = 1))
SELECT a.*, c.catalog_name, c.catalog_popularity FROM a LEFT JOIN c ON a.track_id = c.id
"""


def credited_artist_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top200 rows per individual artist after splitting credit strings."""
    return ops.credited_artist_entries(tables.charts(spark, base_dir))


CREDITED_ARTIST_ENTRIES_SQL = """
WITH r AS (SELECT list_distinct(list_filter(list_transform(string_split(artist, ', '),
                                                          lambda p: trim(p)),
                                           lambda p: p <> '')) AS names, rank
           FROM chart_entries WHERE chart = 'top200' AND artist IS NOT NULL),
e AS (SELECT unnest(names) AS artist, len(names) = 1 AS sole, rank FROM r)
SELECT artist, count(*) AS entries, count(*) FILTER (WHERE sole) AS sole,
       count(*) FILTER (WHERE rank = 1) AS number_ones
FROM e GROUP BY artist
"""


def chart_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw chart rows and write the typed chart table.

    The table is written partitioned by chart and year below ``out_dir``
    (a fresh folder under the checkpoint root by default) in the same pass
    that sets invalid rows aside with a reason; the valid rows are read back.
    """
    out = out_dir or work_dir(spark, "chart_ingest")
    table, _ = ops.ingest_charts(tables.charts(spark, base_dir), f"{out}/charts")
    return table


CHART_INGEST_SQL = """
SELECT title, rank, date, artist, region, chart, streams, url, CAST(year(date) AS INTEGER) AS year
FROM chart_entries
WHERE title IS NOT NULL AND date IS NOT NULL AND region IS NOT NULL
  AND chart IN ('top200', 'viral50') AND rank >= 1
  AND rank <= CASE chart WHEN 'top200' THEN 200 ELSE 50 END
  AND (streams IS NULL OR streams >= 0)
"""


def chart_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chart notebook as one job, in one long table.

    ``question`` names the answer: ``entries`` (the top200 row count),
    ``top_artists``, ``top_songs_by_streams``, ``song_appearances``,
    ``number_one_songs``, ``number_one_artists`` and ``correlation_histogram``
    (the rank/stream question, as days per correlation bin).  ``position``
    is the row's place in its answer, ``subject`` what it is about and
    ``value`` the measure.  Every part is a bounded top-k or the 50 bins.
    """
    charts = tables.charts(spark, base_dir)

    def part(name, df, subject, value, order):
        w = Window.partitionBy("question").orderBy(*order)
        return (df.withColumn("question", F.lit(name))
                .select("question", F.row_number().over(w).alias("position"),
                        subject.alias("subject"), value.cast("double").alias("value")))

    song = F.concat_ws(" / ", F.col("title"), F.coalesce(F.col("artist"), F.lit("")))
    by_count = [F.col("count").desc(), F.col("title").asc_nulls_last(),
                F.col("artist").asc_nulls_last()]
    parts = [
        part("entries", ops.count_entries(charts), F.lit("top200 rows"), F.col("n"), [F.col("n")]),
        part("top_artists", ops.top_artists(charts), F.col("artist"), F.col("count"),
             [F.col("count").desc(), F.col("artist").asc_nulls_last()]),
        part("top_songs_by_streams", ops.top_songs_by_streams(charts), F.col("title"),
             F.col("streams"), [F.col("streams").desc(), F.col("title")]),
        part("song_appearances", ops.song_appearances(charts), song, F.col("count"), by_count),
        part("number_one_songs", ops.number_one_songs(charts), song, F.col("count"), by_count),
        part("number_one_artists", ops.number_one_artists(charts), F.col("artist"),
             F.col("rank1_count"), [F.col("rank1_count").desc(), F.col("artist").asc_nulls_last()]),
        part("correlation_histogram",
             ops.correlation_histogram(_checkpointed_correlations(spark, base_dir)),
             F.format_string("[%.4f, %.4f)", F.col("lo"), F.col("hi")), F.col("days"),
             [F.col("bin")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Chart-history analytics over ``title, rank, date, artist, region, chart,
streams, url`` rows.

All functions are lazy DataFrame transformations.  Aggregates run as a
partial (map-side) aggregate followed by a final one, so a hot key such as
the superstar's credit is combined inside each task before the shuffle.
Top-k results end in ``orderBy(...).limit(k)``, which plans as a
``TakeOrderedAndProject`` instead of a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.functions.words import credited_names
from chartpulse.sources.files import path_exists

TOP200 = "top200"
VIRAL50 = "viral50"
CHART_LIMITS = {TOP200: 200, VIRAL50: 50}


# --- filters -------------------------------------------------------------

def filter_chart(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    """Rows of one chart, compared exactly (case-sensitive)."""
    return charts.filter(F.col("chart") == F.lit(chart))


def filter_rank(charts: DataFrame, lo: int = 1, hi: int = 50) -> DataFrame:
    return charts.filter(F.col("rank").between(lo, hi))


def filter_streamed(charts: DataFrame) -> DataFrame:
    return charts.filter(F.col("streams").isNotNull())


def chart_slice(charts: DataFrame, chart: str = TOP200, lo: int = 1, hi: int = 50,
                streamed_only: bool = True) -> DataFrame:
    """The rows of one chart within a rank range, optionally streamed only."""
    out = filter_rank(filter_chart(charts, chart), lo, hi)
    return filter_streamed(out) if streamed_only else out


def chart_sql(charts: DataFrame, query: str, view: str = "charts") -> DataFrame:
    """Register the chart rows as a temporary view and run SQL over it."""
    charts.createOrReplaceTempView(view)
    return charts.sparkSession.sql(query)


# --- ordering ------------------------------------------------------------

def _order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending, ties broken by the group keys ascending, nulls last."""
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def order_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*_order(measure, keys))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by ``measure``; planned as a bounded top-k."""
    return order_by_measure(df, measure, keys).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str],
                    k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows of every group.  The rank filter lets Spark apply
    a partial per-group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return df.withColumn(pos_col, F.row_number().over(w)).filter(F.col(pos_col) <= k)


# --- the notebook questions ------------------------------------------------

def count_entries(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    return filter_chart(charts, chart).agg(F.count(F.lit(1)).alias("n"))


def artist_counts(charts: DataFrame, chart: str = TOP200, by: Sequence[str] = ()) -> DataFrame:
    """Chart rows per artist credit (not split); a null artist counts 0."""
    return (filter_chart(charts, chart)
            .groupBy(*by, "artist").agg(F.count("artist").alias("count")))


def top_artists(charts: DataFrame, k: int = 10, chart: str = TOP200) -> DataFrame:
    return top_k(artist_counts(charts, chart), "count", ["artist"], k)


def top_artists_by_region(charts: DataFrame, k: int = 10, chart: str = TOP200) -> DataFrame:
    ranked = top_k_per_group(artist_counts(charts, chart, by=["region"]),
                             ["region"], "count", ["artist"], k)
    return ranked.select("region", "pos", "artist", "count")


def artist_frequencies(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    """Every artist's row count and its weight relative to the largest count."""
    counts = (filter_chart(charts, chart).filter(F.col("artist").isNotNull())
              .groupBy("artist").agg(F.count(F.lit(1)).alias("count")))
    # The maximum is a single aggregate row; attaching it is a one-row broadcast
    # rather than an unpartitioned window that would pull every artist into one task.
    top = F.broadcast(counts.agg(F.max("count").alias("max_count")))
    return counts.crossJoin(top).select(
        "artist", "count", (F.col("count") / F.col("max_count")).cast("double").alias("weight"))


def top_songs_by_streams(charts: DataFrame, k: int = 10,
                         keys: Sequence[str] = ("title",)) -> DataFrame:
    """Total streams per title over all charts; same-titled songs merge."""
    sums = (filter_streamed(charts).groupBy(*keys)
            .agg(F.sum("streams").cast("bigint").alias("streams")))
    return top_k(sums, "streams", keys, k)


def song_appearances(charts: DataFrame, k: int = 10, chart: str = TOP200) -> DataFrame:
    counts = (filter_chart(charts, chart).groupBy("title", "artist")
              .agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, "count", ["title", "artist"], k)


def number_one_songs(charts: DataFrame, k: int = 20, chart: str = TOP200,
                     distinct_days: bool = False) -> DataFrame:
    """Songs by rank-1 rows (one date in several regions counts several
    times), or by distinct rank-1 dates with ``distinct_days``."""
    ones = filter_chart(charts, chart).filter(F.col("rank") == 1)
    measure = F.countDistinct("date") if distinct_days else F.count("rank")
    counts = ones.groupBy("title", "artist").agg(F.min("rank").alias("rank"), measure.alias("count"))
    return top_k(counts, "count", ["title", "artist"], k)


def number_one_artists(charts: DataFrame, k: int = 20, chart: str = TOP200) -> DataFrame:
    ones = filter_chart(charts, chart).filter(F.col("rank") == 1)
    counts = ones.groupBy("artist").agg(F.count("artist").alias("rank1_count"))
    return top_k(counts, "rank1_count", ["artist"], k)


def rank_stream_correlation(charts: DataFrame, max_rank: int = 50,
                            chart: str = TOP200) -> DataFrame:
    """Pearson correlation of rank and streams per date, pooling regions.

    Computed as covariance over the product of standard deviations, so a
    date with one pair or a constant column yields null instead of failing.
    """
    rows = filter_chart(charts, chart).filter(F.col("rank") <= max_rank)
    x = F.when(F.col("streams").isNotNull(), F.col("rank").cast("double"))
    y = F.col("streams").cast("double")
    stats = rows.groupBy("date").agg(
        F.covar_pop(x, y).alias("cov"), F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"))
    corr = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    # Clamp rounding overshoot; least/greatest skip nulls, so keep null explicit.
    clamped = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    return stats.select("date", clamped.alias("corr"))


def correlation_histogram(corrs: DataFrame, bins: int = 50, value: str = "corr") -> DataFrame:
    """Equal-width histogram of the non-null ``value`` column.

    Bins span the observed range (widened by 0.5 on each side when it is a
    single point); the last bin is closed.  Empty bins are reported with 0.
    """
    vals = corrs.select(F.col(value).alias("v")).filter(F.col("v").isNotNull())
    raw = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    same = F.col("mn") == F.col("mx")
    bounds = raw.select(
        F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("blo"),
        F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("bhi"),
    ).filter(F.col("blo").isNotNull())
    bounds = bounds.withColumn("w", (F.col("bhi") - F.col("blo")) / bins)
    # ``bounds`` is a single aggregate row, so attaching it is a one-row broadcast.
    one = F.broadcast(bounds)
    counted = (vals.crossJoin(one)
               .select(F.least(F.floor((F.col("v") - F.col("blo")) / F.col("w")) + 1, F.lit(bins))
                       .cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("days")))
    grid = (F.broadcast(bounds).crossJoin(
        corrs.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
        .select("bin",
                (F.col("blo") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
                F.when(F.col("bin") == bins, F.col("bhi"))
                .otherwise(F.col("blo") + F.col("bin") * F.col("w")).alias("hi")))
    return (grid.join(counted, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("days", F.lit(0)).cast("bigint").alias("days")))


# --- regional and song-level history -------------------------------------

def number_one_distinct_days(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    ones = filter_chart(charts, chart).filter(F.col("rank") == 1)
    return ones.groupBy("region", "title", "artist").agg(
        F.countDistinct("date").alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def _region_dates(songs: DataFrame) -> DataFrame:
    """Distinct chart dates per region with the region's previous chart date.
    The table is regions x days, small next to the chart rows."""
    w = Window.partitionBy("region").orderBy("date")
    return (songs.select("region", "date").distinct()
            .withColumn("prev_date", F.lag("date").over(w)))


def song_rank_movement(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    """Each song's rank against its rank on the region's previous chart date.

    The rows are sorted once, by song, date and rank: the first row of a date
    has the song's best rank there, and the same order gives the date before.
    So a task holds its rows once, in a sort that can spill, and no tables of
    groups beside them (a song has about one row per chart date, so there is
    little to combine)."""
    top = filter_chart(charts, chart)
    song = Window.partitionBy("region", "title", "artist")
    last = F.lag("date").over(song.orderBy("date", F.col("rank").asc_nulls_last()))
    songs = (top.select("region", "date", "title", "artist", "rank", last.alias("last_date"))
             .filter(F.col("last_date").isNull() | (F.col("last_date") != F.col("date"))).drop("last_date"))
    w = song.orderBy("date")
    seen = (songs.withColumn("seen_date", F.lag("date").over(w))
            .withColumn("seen_rank", F.lag("rank").over(w)))
    on_prev = F.col("seen_date") == F.col("prev_date")
    prev_rank = F.when(on_prev, F.col("seen_rank"))
    return (seen.join(_region_dates(top), ["region", "date"])
            .select("region", "date", "title", "artist", "rank", "prev_date",
                    prev_rank.alias("prev_rank"),
                    (prev_rank - F.col("rank")).alias("movement"),
                    F.when(F.col("seen_date").isNull(), "new")
                    .when(on_prev, "stay").otherwise("re-entry").alias("status")))


def song_chart_lifetimes(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    """Debut, peak, last date and chart days per (region, title, artist).

    A song's rows of 64 days are first reduced to one, where a number has a bit
    for each date.  All that is kept for a song has a fixed size: a date and a
    rank stand in one number, so its smallest value is the first date with the
    best rank of that date, or the best rank with its first date.  So tasks
    combine the rows as they read them, and neither hold nor sort them all."""
    song = ["region", "title", "artist"]
    day, rank = F.unix_date("date"), F.col("rank").cast("decimal(20,0)")
    by_day, by_rank = (F.lit(Decimal(2 ** bits)) for bits in (64, 32))
    spans = (filter_chart(charts, chart).groupBy(*song, F.shiftright(day, 6).alias("span")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.min("rank").alias("peak_rank"),
        F.min(day.cast("decimal(10,0)") * by_day + rank).alias("debut"),
        F.min(rank * by_rank + day.cast("decimal(10,0)")).alias("peak"),
        F.bit_or(F.expr("shiftleft(1L, unix_date(date) & 63)")).alias("dates"), F.sum("streams").alias("streams")))
    agg = spans.groupBy(*song).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.min("peak_rank").alias("peak_rank"),
        F.min("debut").alias("debut"), F.min("peak").alias("peak"),
        F.coalesce(F.sum(F.bit_count("dates")), F.lit(0)).alias("chart_dates"), F.sum("streams").cast("bigint").alias("total_streams"))
    debut_rank = F.col("debut") - F.unix_date("first_date").cast("decimal(10,0)") * by_day
    peak_day = F.col("peak") - F.col("peak_rank").cast("decimal(20,0)") * by_rank
    return agg.select(*song, "first_date", debut_rank.try_cast("bigint").alias("debut_rank"), "peak_rank",
                      F.date_from_unix_date(peak_day.cast("int")).alias("peak_date"), "last_date", "chart_dates", "total_streams")


def number_one_streaks(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    """Maximal runs of adjacent chart dates of a region with one rank-1 song.

    Gaps and islands: a date's index among the region's dates minus its
    index among the holder's dates is constant along a streak.  A date with
    two different rank-1 songs, or none, has no holder and breaks streaks.
    """
    top = filter_chart(charts, chart)
    dates = top.select("region", "date").distinct().withColumn(
        "idx", F.row_number().over(Window.partitionBy("region").orderBy("date")))
    holder = F.struct("title", "artist")
    holders = (top.filter(F.col("rank") == 1).groupBy("region", "date")
               .agg(F.min(holder).alias("lo"), F.max(holder).alias("hi"))
               .filter(F.col("lo.title").eqNullSafe(F.col("hi.title"))
                       & F.col("lo.artist").eqNullSafe(F.col("hi.artist")))
               .select("region", "date", F.col("lo.title").alias("title"),
                       F.col("lo.artist").alias("artist")))
    held = dates.join(holders, ["region", "date"])
    w = Window.partitionBy("region", "title", "artist").orderBy("date")
    runs = held.withColumn("grp", F.col("idx") - F.row_number().over(w))
    return (runs.groupBy("region", "title", "artist", "grp")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("length"))
            .drop("grp"))


def viral_to_top200_lead(charts: DataFrame) -> DataFrame:
    """Days from a song's first viral50 entry to its first top200 entry."""
    rows = charts.filter(F.col("chart").isin(TOP200, VIRAL50))
    is_viral = F.col("chart") == VIRAL50
    agg = rows.groupBy("region", "title", "artist").agg(
        F.min(F.when(is_viral, F.col("date"))).alias("first_viral"),
        F.min(F.when(~is_viral, F.col("date"))).alias("first_top"),
        F.min(F.when(is_viral, F.col("rank"))).alias("best_viral_rank"))
    return (agg.filter(F.col("first_viral").isNotNull() & F.col("first_top").isNotNull())
            .select("region", "title", "artist", "first_viral", "first_top",
                    F.datediff("first_top", "first_viral").cast("int").alias("lead_days"),
                    "best_viral_rank"))


def monthly_streams_by_region(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    rows = filter_chart(charts, chart).withColumn("month", F.trunc("date", "month"))
    return rows.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("streams").cast("bigint").alias("streams"),
        F.countDistinct(F.struct("title", "artist")).alias("songs"),
        F.countDistinct("date").alias("chart_dates"))


def region_concentration(charts: DataFrame, k: int = 10, chart: str = TOP200) -> DataFrame:
    """Per region and month: how much of the streams go to the top songs and
    to the single largest artist credit.

    ``streams`` is the month's total; ``top_songs_streams`` the total of its
    ``k`` most streamed (title, artist) songs (ties by title, artist);
    ``top_artist`` the credit with the most streams (ties by name) and
    ``top_artist_streams`` its total.  Shares are of ``streams``.  Months
    without streams give null shares.  Songs are first summed per region
    and month, so the hot credit is combined before any shuffle and the
    per-month top-k keeps only ``k`` rows per task."""
    rows = filter_streamed(filter_chart(charts, chart)).withColumn("month", F.trunc("date", "month"))
    songs = rows.groupBy("region", "month", "title", "artist").agg(F.sum("streams").alias("s"))
    w = Window.partitionBy("region", "month").orderBy(
        F.col("s").desc(), F.col("title").asc_nulls_last(), F.col("artist").asc_nulls_last())
    top_songs = (songs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
                 .groupBy("region", "month").agg(F.sum("s").alias("top_songs_streams")))
    artists = rows.groupBy("region", "month", "artist").agg(F.sum("streams").alias("s"))
    # Largest streams first; among equal totals the smallest name wins.
    top_artist = artists.groupBy("region", "month").agg(
        F.sum("s").alias("streams"),
        F.min_by(F.struct("artist", "s"), F.struct(-F.col("s"), F.col("artist"))).alias("_top"))
    out = top_artist.join(top_songs, ["region", "month"])
    return out.select(
        "region", "month", F.col("streams").cast("bigint").alias("streams"),
        F.col("top_songs_streams").cast("bigint").alias("top_songs_streams"),
        F.try_divide(F.col("top_songs_streams"), F.col("streams")).cast("double").alias("top_songs_share"),
        F.col("_top.artist").alias("top_artist"),
        F.col("_top.s").cast("bigint").alias("top_artist_streams"),
        F.try_divide(F.col("_top.s"), F.col("streams")).cast("double").alias("top_artist_share"))


def stream_quantiles_by_rank(charts: DataFrame, accuracy: int = 10000,
                             chart: str = TOP200) -> DataFrame:
    """Approximate median and 90th percentile of streams at each rank.

    ``percentile_approx`` keeps a bounded sketch per rank, so a rank with
    billions of rows never gathers its values in one place."""
    rows = filter_streamed(filter_chart(charts, chart))
    agg = rows.groupBy("rank").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("streams", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("rank", "n", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"))


def track_id_from_url(url: Column) -> Column:
    """The text after the last '/' of a track link."""
    return F.substring_index(url, "/", -1)


def chart_track_popularity(charts: DataFrame, catalog_latest_tracks: DataFrame,
                           chart: str = TOP200) -> DataFrame:
    """Per track link: chart presence joined with the current catalog record.

    ``catalog_latest_tracks`` holds one row per track id (see
    ``operators.catalog.latest_records``); the join is left so chart rows
    without a catalog record are kept."""
    per_track = (filter_chart(charts, chart)
                 .withColumn("track_id", track_id_from_url(F.col("url")))
                 .groupBy("track_id").agg(
                     F.count(F.lit(1)).alias("entries"), F.min("rank").alias("best_rank"),
                     F.countDistinct("region").alias("regions")))
    cat = catalog_latest_tracks.select(F.col("id").alias("track_id"),
                                       F.col("name").alias("catalog_name"),
                                       F.col("popularity").alias("catalog_popularity"))
    return per_track.join(cat, "track_id", "left")


def credited_artist_entries(charts: DataFrame, chart: str = TOP200) -> DataFrame:
    """Rows per individual credited artist after splitting credit strings."""
    rows = (filter_chart(charts, chart).filter(F.col("artist").isNotNull())
            .select(credited_names(F.col("artist")).alias("names"), "rank"))
    per_name = rows.select(F.explode("names").alias("artist"),
                           (F.size("names") == 1).alias("sole"), "rank")
    return per_name.groupBy("artist").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("sole")).alias("sole"),
        F.count_if(F.col("rank") == 1).alias("number_ones"))


# --- ingest -----------------------------------------------------------------

def chart_completeness(charts: DataFrame) -> DataFrame:
    """How complete each chart is, per region and date: rows, distinct ranks within the chart's limit, and how many are missing."""
    limit = F.coalesce(*(F.when(F.col("chart") == chart, n) for chart, n in CHART_LIMITS.items()))
    known = charts.filter(F.col("chart").isin(list(CHART_LIMITS)))
    return (known.groupBy("chart", "region", "date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.when(F.col("rank").between(1, limit), F.col("rank"))).alias("positions"),
        F.sum("streams").alias("streams"))
        .select("chart", "region", "date", "entries", "positions", (limit - F.col("positions")).cast("bigint").alias("missing"), "streams"))


def invalid_reason(charts: DataFrame) -> Column:
    """Why a raw chart row is invalid, or null for a valid row."""
    limit = F.when(F.col("chart") == TOP200, CHART_LIMITS[TOP200]).otherwise(CHART_LIMITS[VIRAL50])
    return (F.when(F.col("title").isNull(), "null title")
            .when(F.col("date").isNull(), "null date")
            .when(F.col("region").isNull(), "null region")
            .when(F.col("chart").isNull(), "null chart")
            .when(~F.col("chart").isin(TOP200, VIRAL50), "unknown chart")
            .when(F.col("rank").isNull(), "null rank")
            .when((F.col("rank") < 1) | (F.col("rank") > limit), "rank out of range")
            .when(F.col("streams") < 0, "negative streams"))


def ingest_charts(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw chart rows and (re)write the typed chart table.

    The chart table is ``<out_dir>/status=valid``, partitioned by chart and
    year so that queries on one of them read only its folders.  Invalid rows
    with their ``reason`` are ``<out_dir>/status=quarantine``, where every
    column keeps the text that it came with.  The write replaces earlier
    output, so a rerun never duplicates rows.  Returns both tables read back.
    """
    checked = raw.withColumns({"reason": invalid_reason(raw), "year": F.year("date")})
    (checked.filter("reason is null").drop("reason").write.mode("overwrite").partitionBy("chart", "year")
     .parquet(f"{out_dir}/status=valid"))
    checked.filter("reason is not null").write.mode("overwrite").parquet(f"{out_dir}/status=quarantine")
    spark = raw.sparkSession
    columns = ["title", "rank", "date", "artist", "region", "chart", "streams", "url"]

    def part(status: str, extra: list[str]) -> DataFrame:
        schema = checked.select(*columns, *extra, "year").schema
        return spark.read.schema(schema).parquet(f"{out_dir}/status={status}").select(*schema.names)

    return part("valid", []), part("quarantine", ["reason"])

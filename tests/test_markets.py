import datetime as dt

import pytest
from comparing import data_dir, diff, duck, rows_of_duck, rows_of_spark

from chartpulse import schemas
from chartpulse.operators import markets as ops
from chartpulse.plans import markets


def day(text):
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", ["chart_sql", "artist_regional_reach", "market_lead_lag", "regional_genre_trends", "playlist_chart_overlap"])
def test_jobs_match_their_sql(spark, folder, job):
    base = data_dir(folder)
    found = rows_of_spark(getattr(markets, job)(spark, base))
    assert not diff(found, rows_of_duck(duck(base), getattr(markets, f"{job.upper()}_SQL")))


def chart_rows(spark, rows):
    """Chart rows from (title, artist, region, date, rank, streams, url)."""
    return spark.createDataFrame([(t, k, day(d), a, r, "top200", s, u) for t, a, r, d, k, s, u in rows], schemas.CHART_ENTRIES)


def test_a_row_counts_once_for_a_genre_that_two_of_its_artists_share(spark):
    charts = chart_rows(spark, [("S", "Ann, bob ", "de", "2021-01-31", 1, 30, "u"), ("T", "Cy", "de", "2021-01-01", 2, 10, "u"),
                                ("T", None, "de", "2021-01-02", 2, None, "u")])
    artists = spark.createDataFrame([(" ann", ["pop", "pop", None]), ("Bob", ["pop", "rock"]), ("", ["none"]), (None, ["none"])],
                                    "name string, genres array<string>")
    assert sorted(map(tuple, ops.genre_trends(charts, artists).collect())) == [
        ("de", day("2021-01-01"), "pop", 1, 1, 30, 0.75), ("de", day("2021-01-01"), "rock", 1, 1, 30, 0.75)]


def test_pairs_of_markets_without_a_shared_song_appear(spark):
    charts = chart_rows(spark, [("S", None, "de", "2021-01-03", 1, 1, "u"), ("S", None, "at", "2021-01-01", 1, 1, "u"),
                                ("S", "x", "fr", "2021-01-01", 1, 1, "u"), ("S", None, "global", "2020-01-01", 1, 1, "u")])
    found = {(r.region_a, r.region_b): tuple(r)[2:] for r in ops.lead_lag(charts).collect()}
    assert found == {("at", "de"): (1, 1.0, 1, 0, 2.0), ("at", "fr"): (0, 0.0, 0, 0, None), ("de", "fr"): (0, 0.0, 0, 0, None)}


def test_both_ends_of_the_days_around_a_fetch_count(spark):
    charts = chart_rows(spark, [("A", "a", "global", "2021-03-01", 9, 1, "x/a"), ("B", "b", "global", "2021-03-15", 8, 1, "x/b"),
                                ("C", "c", "global", "2021-03-16", 1, 1, "x/c"), ("D", "d", "de", "2021-03-08", 1, 1, "x/d")])
    item = {"track": {"id": None}}
    tracks = {"items": [{"track": {"id": i}} for i in "aabcd"] + [item]}
    snapshots = spark.createDataFrame([(1, "p", dt.datetime(2021, 3, 8, 23), tracks), (2, "p", dt.datetime(2021, 3, 8), None)],
                                      schemas.PLAYLIST_SNAPSHOTS)
    out = ops.playlist_overlap(snapshots, charts)
    assert [tuple(r)[3:] for r in out.orderBy("snapshot_id").collect()] == [(4, 2, 8, 3), (0, 0, None, 0)]
    assert "NestedLoop" not in out._jdf.queryExecution().executedPlan().toString()

"""Jobs that look for what comes next: partners, hits, suggestions, and sudden or lopsided attention."""

import datetime as dt

import numpy as np
import pytest
from comparing import data_dir, diff, duck, rows_of_duck, rows_of_spark

from chartpulse import schemas
from chartpulse.operators import hits, networks
from chartpulse.operators import playlists as playlist_ops
from chartpulse.operators import sentiment as sent
from chartpulse.plans import markets, playlists, posts, sentiment
from chartpulse.streaming.attention import Attention, read_post_stream

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])


@FOLDERS
@pytest.mark.parametrize("job, sql", [
    (playlists.playlist_suggestions, playlists.PLAYLIST_SUGGESTIONS_SQL),
    (posts.author_balanced_sentiment, sentiment.AUTHOR_BALANCED_SENTIMENT_SQL),
    ])
def test_jobs_match_their_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert not diff(rows_of_spark(job(spark, base)), rows_of_duck(duck(base), sql))


@FOLDERS
def test_circles_and_partners_match_their_sql(spark, folder):
    base = data_dir(folder)
    found = markets.collaboration_network(spark, base).cache()
    assert not diff(rows_of_spark(found.drop("influence")), rows_of_duck(duck(base), markets.COLLABORATION_NETWORK_FIXED_SQL))
    total, n = found.selectExpr("sum(influence)", "count(*)").first()
    assert n == 0 or total == pytest.approx(n, rel=1e-3)


def test_influence_solves_its_equations(spark):
    rng = np.random.default_rng(5)
    n = 40
    w = np.triu(rng.integers(0, 9, (n, n)) * (rng.random((n, n)) < 0.08), 1)
    w[np.arange(n - 1), np.arange(1, n)] += 1  # a chain, so that every name has a partner
    w = w + w.T
    links = spark.createDataFrame([(f"n{i:02}", f"n{j:02}", int(w[i, j])) for i, j in zip(*np.nonzero(w))], "name string, partner string, songs long")
    exact = np.linalg.solve(np.eye(n) - 0.85 * w / w.sum(0), np.full(n, 0.15))
    found = dict(map(tuple, networks.influence(links).collect()))
    assert [found[f"n{i:02}"] for i in range(n)] == pytest.approx(exact.tolist(), rel=1e-4)
    assert {r.circle for r in networks.circles(links).collect()} == {"n00"}


@FOLDERS
def test_debuts_match_their_sql(spark, folder, tmp_path):
    base = data_dir(folder)
    found = markets.hit_prediction(spark, base, out_dir=str(tmp_path))
    assert not diff(rows_of_spark(found.drop("probability")), rows_of_duck(duck(base), markets.HIT_PREDICTION_FIXED_SQL))


def chart(spark, rows):
    """Top200 rows of one region from (title, date, rank)."""
    return spark.createDataFrame([(t, k, dt.date.fromisoformat(d), None, "de", "top200", 100, "u") for t, d, k in rows], schemas.CHART_ENTRIES)


def test_hits_are_told_apart_by_what_is_known_at_the_debut(spark):
    days = [f"20{y}-03-{d:02}" for y in (19, 20, 21) for d in range(2, 28)]
    rows = [("first", "2019-01-01", 1)]
    for i, day in enumerate(days):  # songs that start in the upper half climb
        rows += [(f"s{i}", day, 60 + i % 20 if i % 2 else 150 + i % 20), (f"s{i}", day[:4] + "-04-01", 10 if i % 2 else 160)]
    start = dt.date(2021, 1, 1)
    songs = hits.debuts(chart(spark, rows), start).cache()
    model = hits.fit_hits(songs.filter(songs.debut_date < start))
    scored = hits.hit_probability(model, songs.filter(songs.debut_date >= start)).collect()
    assert len(scored) == 26 and not any(r.known_hit for r in scored)
    assert min(r.probability for r in scored if r.hit) > max(r.probability for r in scored if not r.hit)
    # Later rows change no probability.
    later = hits.debuts(chart(spark, rows + [("s51", "2021-12-31", 1), ("s50", "2021-12-31", 1)]), start)
    again = hits.hit_probability(hits.fit_hits(later.filter(later.debut_date < start)), later.filter(later.debut_date >= start)).collect()
    assert {r.title: r.probability for r in again} == pytest.approx({r.title: r.probability for r in scored})
    assert hits.fit_hits(songs.filter("known_hit")) is None and hits.fit_hits(songs.limit(0)) is None


def test_suggestions_leave_out_a_playlists_own_snapshots(spark):
    def snapshot(number, playlist, day, ids):
        return number, playlist, dt.datetime(2021, 1, day), {"items": [{"track": {"id": i}} for i in ids]}
    rows = [snapshot(1, "p", 1, "abx"), snapshot(2, "p", 2, "ab"), snapshot(3, "q", 1, "abcc"), snapshot(4, "q", 2, ["b", "d", None]),
            snapshot(5, "r", 1, "xa"), snapshot(5, "r", 1, "xa"), (6, "s", dt.datetime(2021, 1, 1), None)]
    order = schemas.PLAYLIST_SNAPSHOTS.names
    named = [dict(zip(("snapshot_id", "playlist_id", "fetched_at", "tracks"), r)) for r in rows]
    snapshots = spark.createDataFrame([tuple(r.get(c) for c in order) for r in named], schemas.PLAYLIST_SNAPSHOTS)
    found = [tuple(r)[1:] for r in playlist_ops.suggest_tracks(snapshots).filter("playlist_id = 'p'").orderBy("pos").collect()]
    assert found == [(1, "c", 2, 1), (2, "d", 1, 1), (3, "x", 1, 1)]


def test_a_loud_author_has_one_vote(spark):
    rows = [("t", "a", "loud", "Positive")] * 6 + [("t", "a", "x", "Negative"), ("t", "a", "y", "Neutral"), ("t", "a", None, "Negative")]
    found = sent.author_balance(spark.createDataFrame(rows, "track string, artist string, author string, label string")).first()
    assert tuple(found) == ("t", "a", 8, 3, 0.75, 0.125, pytest.approx(1 / 3), pytest.approx(1 / 3), 0.75)


def test_late_and_repeated_posts_correct_the_spikes(spark, tmp_path):
    names = schemas.POST_CORPUS.names
    tracks = spark.createDataFrame([("Moon", "Ann")], "track string, artist string")

    def land(part, posts):
        rows = [{"post_id": i, "created_at": dt.datetime(2021, 1, day, 12), "text": text} for i, day, text in posts]
        spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schemas.POST_CORPUS).coalesce(1).write.parquet(f"{tmp_path}/posts/{part}")

    def follow():
        attention = Attention(spark, f"{tmp_path}/attention")
        attention.follow(read_post_stream(spark, f"{tmp_path}/posts/*", 1), tracks)
        return [(r.day.day, r.posts, round(r.baseline * 7)) for r in attention.spikes().orderBy("day").collect()]

    about = "moon by ANN"
    land("a", [(0, 1, "nothing")] + [(i, 8, about) for i in range(1, 6)] + [(i, 7, about) for i in range(20, 29)])
    assert follow() == [(8, 5, 9)]
    land("b", [(i, 8, about) for i in range(1, 6)])  # delivered again
    assert follow() == [(8, 5, 9)]
    land("c", [(i, 7, about) for i in range(30, 40)])  # late, and ends the spike
    assert follow() == []
    land("d", [(i, 8, about) for i in range(40, 45)])
    assert follow() == [(8, 10, 19)]

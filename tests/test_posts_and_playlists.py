import json

from pyspark.sql import functions as F

import python_rules as ref
from chartpulse import schemas
from chartpulse.operators import playlists as pl
from chartpulse.operators import posts as ops
from chartpulse.plans import playlists as pl_plans
from chartpulse.plans import posts as plans
from chartpulse.sources import files, tables
from comparing import diff, duck, rows_of_duck, rows_of_spark

POST_QUERIES = [
    ("stored_posts_dedup", plans.STORED_POSTS_DEDUP_SQL),
    ("cap_posts_per_track", plans.CAP_POSTS_PER_TRACK_SQL),
    ("posts_for_track", plans.POSTS_FOR_TRACK_SQL),
    ("count_posts_per_track", plans.COUNT_POSTS_PER_TRACK_SQL),
    ("clean_post_text", plans.CLEAN_POST_TEXT_SQL),
    ("match_posts_to_tracks", plans.MATCH_POSTS_TO_TRACKS_SQL),
    ("daily_track_post_volume", plans.DAILY_TRACK_POST_VOLUME_SQL),
    ("post_collection", plans.POST_COLLECTION_SQL),
]
PLAYLIST_QUERIES = [
    ("primary_artists", pl_plans.PRIMARY_ARTISTS_SQL),
    ("playlist_track_names", pl_plans.PLAYLIST_TRACK_NAMES_SQL),
    ("catalog_lookup", pl_plans.CATALOG_LOOKUP_SQL),
    ("playlist_track_changes", pl_plans.PLAYLIST_TRACK_CHANGES_SQL),
    ("catalog_search", pl_plans.CATALOG_SEARCH_SQL),
    ("album_lookup", pl_plans.ALBUM_LOOKUP_SQL),
    ("catalog_latest", pl_plans.CATALOG_LATEST_SQL),
    ("ingested_item_count", pl_plans.INGESTED_ITEM_COUNT_SQL),
    ("playlist_landing", pl_plans.PLAYLIST_LANDING_SQL),
]


def test_matches_reference_sql(spark, odd_dir, small_dir):
    for base in (small_dir, odd_dir):
        con = duck(base)
        for name, sql in POST_QUERIES:
            assert not diff(rows_of_spark(getattr(plans, name)(spark, base)), rows_of_duck(con, sql)), name
        for name, sql in PLAYLIST_QUERIES:
            assert not diff(rows_of_spark(getattr(pl_plans, name)(spark, base)),
                            rows_of_duck(con, sql)), name


def brute_force_matches(spark, base):
    snaps = {}
    for r in tables.playlist_snapshots(spark, base).collect():
        snaps[r["snapshot_id"]] = r
    tracks = set()
    for s in snaps.values():
        for item in (s["tracks"]["items"] or []):
            t = item["track"]
            if t is None or t["name"] is None or not t["artists"]:
                continue
            artist = t["artists"][0]["name"]
            if artist is not None:
                tracks.add((t["name"], artist))
    posts = {r["post_id"]: r["text"] for r in tables.post_corpus(spark, base).collect()}
    out = set()
    for track, artist in tracks:
        tw, aw = ref.words(track), ref.words(artist)
        if not tw or not aw:
            continue
        need = tw | aw
        for pid, text in posts.items():
            if need <= ref.words(text):
                out.add((track, artist, pid))
    return out


def test_matching_equals_brute_force(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        got = plans.match_posts_to_tracks(spark, base).select("track", "artist", "post_id").collect()
        assert len(got) == len(set(map(tuple, got)))
        assert set(map(tuple, got)) == brute_force_matches(spark, base)


def test_matching_small_case_and_plan(spark):
    tracks = spark.createDataFrame([("Alpha", "Ann"), ("Beta", "Bob")], "track string, artist string")
    # Invented posts: a match in other case, a partial mention, and one naming both songs.
    corpus = spark.createDataFrame(
        [(1, None, "u1", "ALPHA by ann"), (2, None, "u2", "alpha only"),
         (3, None, "u3", "Ann Alpha vs Bob Beta"), (3, None, "u3", "Ann Alpha vs Bob Beta"),
         (4, None, None, None)],
        "post_id bigint, created_at timestamp, author string, text string")
    m = ops.match_posts(tracks, corpus)
    assert sorted((r["track"], r["post_id"]) for r in m.collect()) == [
        ("Alpha", 1), ("Alpha", 3), ("Beta", 3)]
    assert m.filter("post_id = 1").first()["search"] == "Alpha AND Ann"
    plan = m._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cap_keeps_newest(spark):
    rows = [(f"{i:024x}", "T", "A", f"t{i}") for i in range(31)] + [("f" * 24, "T", None, "x")]
    df = spark.createDataFrame(rows, schemas.STORED_POSTS)
    kept = ops.cap_posts(df, 30).collect()
    ids = sorted(r["_id"] for r in kept if r["artist"] == "A")
    assert len(ids) == 30 and ids[0] == f"{1:024x}"
    assert any(r["artist"] is None for r in kept)


def test_encode_round_trip(spark, small_dir):
    enc = plans.encode_messages(spark, small_dir).collect()
    orig = {r["_id"]: r.asDict() for r in tables.stored_posts(spark, small_dir).collect()}
    for r in enc:
        parsed = json.loads(r["value"])
        assert {k: parsed.get(k) for k in ("_id", "track", "artist", "tweet")} == orig[r["_id"]]
        assert None not in parsed.values()


def test_publish_writes_one_message_per_post(spark, small_dir, tmp_path):
    out = plans.post_publish(spark, small_dir, topic_dir=str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "twitter"))
    assert written.count() == out.count() == plans.posts_for_track(spark, small_dir).count()
    assert {r["topic"] for r in written.collect()} == {"twitter"}


def test_collection_caps_and_appends(spark, small_dir, tmp_path):
    out = plans.post_collection(spark, small_dir, store_dir=str(tmp_path))
    per = out.groupBy("track", "artist").count().collect()
    assert all(r["count"] <= 30 for r in per)
    assert out.count() == out.select("track", "artist", "post_id").distinct().count()


def test_volume_and_authors_laws(spark, small_dir):
    matches = plans.match_posts_to_tracks(spark, small_dir)
    per_track = {(r["track"], r["artist"]): r["count"] for r in matches.groupBy("track", "artist").count().collect()}
    daily = plans.daily_track_post_volume(spark, small_dir).groupBy("track", "artist").agg(F.sum("posts").alias("p"))
    assert {(r["track"], r["artist"]): r["p"] for r in daily.collect()} == per_track
    for r in plans.approx_distinct_authors_per_track(spark, small_dir).collect():
        assert r["authors"] <= r["posts"] == per_track[(r["track"], r["artist"])]
    weekly = plans.weekly_track_sentiment(spark, small_dir).collect()
    assert all(r["positive"] + r["negative"] + r["neutral"] == r["posts"] for r in weekly)
    assert all(r["week"].weekday() == 0 for r in weekly)


def test_flatten_first_artist(spark):
    track = {"name": "S", "artists": [{"id": "1", "name": "Ann"}, {"id": "2", "name": "Bob"}]}
    items = [{"track": track}, {"track": {"name": "T", "artists": []}}, {"track": None}]
    snap = spark.createDataFrame([(1, "p", None, {"items": items})], schemas.PLAYLIST_SNAPSHOTS)
    got = pl.primary_artists(pl.playlist_items(snap)).orderBy("position").collect()
    assert [(r["position"], r["track"], r["artist"]) for r in got] == [(0, "S", "Ann"), (1, "T", None)]
    flat = pl.flatten_items(pl.playlist_items(snap)).orderBy("position").collect()
    assert flat[0]["artist_names"] == ["Ann", "Bob"] and flat[1]["artist_names"] == []
    assert flat[2]["artist_names"] is None and flat[2]["first_artist"] is None


def test_added_at_parsing(spark):
    df = spark.createDataFrame([("2021-05-30T01:59:48Z",), ("2021-05-30",), ("1970-01-01T00:00:00Z",),
                                ("garbage",), (None,)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(pl.parse_utc_timestamp(F.col("t")))).collect()]
    assert got == [1622339988000000, 1622332800000000, 0, None, None]


def test_csv_export_reads_back(spark, small_dir, tmp_path):
    out = pl_plans.playlist_items_csv_export(spark, small_dir, out_dir=str(tmp_path / "a"))
    items = pl.playlist_items(tables.playlist_snapshots(spark, small_dir).dropDuplicates(["snapshot_id"]))
    assert out.count() == items.count()
    # Invented text with delimiters, quotes, line breaks and edge spaces.
    tricky = spark.createDataFrame([("1", "0", ' a,"b"\nc ', None, "true", "", '{"x": 1}')],
                                   ", ".join(f"{c} string" for c in pl_plans.EXPORT_COLUMNS))
    files.write_csv_export(tricky, str(tmp_path / "b"))
    back = files.read_csv_export(spark, str(tmp_path / "b"), pl_plans.EXPORT_COLUMNS).first()
    assert back["added_at"] == ' a,"b"\nc ' and back["added_by"] is None and back["track"] == '{"x": 1}'


def test_track_changes_brute_force(spark, mid_dir):
    snaps = {r["snapshot_id"]: r for r in tables.playlist_snapshots(spark, mid_dir).collect()}
    by_pl = {}
    for s in snaps.values():
        by_pl.setdefault(s["playlist_id"], []).append(s)
    expected = set()
    for pid, ss in by_pl.items():
        ss.sort(key=lambda s: (s["fetched_at"], s["snapshot_id"]))
        sets = [{i["track"]["id"] for i in (s["tracks"]["items"] or []) if i["track"] and i["track"]["id"]}
                for s in ss]
        for k in range(1, len(ss)):
            for t in sets[k] - sets[k - 1]:
                expected.add((pid, ss[k]["snapshot_id"], ss[k - 1]["snapshot_id"], t, "added"))
            for t in sets[k - 1] - sets[k]:
                expected.add((pid, ss[k]["snapshot_id"], ss[k - 1]["snapshot_id"], t, "removed"))
    got = set(map(tuple, pl_plans.playlist_track_changes(spark, mid_dir).collect()))
    assert got == expected


def test_landing_is_idempotent(spark, small_dir, tmp_path):
    snaps = tables.playlist_snapshots(spark, small_dir)
    store = str(tmp_path / "items")
    flat, n1 = pl_plans.land_playlists(spark, snaps, store)
    _, n2 = pl_plans.land_playlists(spark, snaps, store)
    assert n1 == flat.count() > 0 and n2 == 0
    assert spark.read.parquet(store).count() == n1


def test_lookup_never_drops_items(spark, small_dir):
    items = pl.playlist_items(tables.playlist_snapshots(spark, small_dir).dropDuplicates(["snapshot_id"]))
    with_track = items.filter(F.col("item.track").isNotNull())
    expected = with_track.select(F.greatest(F.size("item.track.artists"), F.lit(1)).alias("n")) \
        .agg(F.sum("n")).first()[0]
    assert pl_plans.catalog_lookup(spark, small_dir).count() == expected


def test_added_at_needs_a_date(spark):
    texts = spark.createDataFrame([("12:30",), ("2021-03-04",), ("2021-03-04T05:06:07Z",), ("soon",)], "t string")
    got = [r[0] for r in texts.select(pl.parse_utc_timestamp(F.col("t")).isNotNull()).collect()]
    assert got == [False, True, True, False]


def test_collecting_twice_stores_posts_once(spark, small_dir, tmp_path):
    first = plans.post_collection(spark, small_dir, str(tmp_path)).count()
    assert plans.post_collection(spark, small_dir, str(tmp_path)).count() == first > 0


def test_chart_csv_is_read_by_name(spark, tmp_path):
    from chartpulse.sources.files import read_charts_csv
    (tmp_path / "c.csv").write_text("url,extra,region,title,rank\nu/1,x,US,\"A, b\",3.0\n")
    row = read_charts_csv(spark, str(tmp_path / "c.csv")).first()
    assert (row["url"], row["region"], row["title"], row["rank"], row["streams"]) == ("u/1", "US", "A, b", 3, None)


def test_catalog_merge_is_idempotent(spark, odd_dir):
    from chartpulse.operators import catalog as cat_ops
    once = cat_ops.latest_records(tables.catalog_entries(spark, odd_dir))
    twice = cat_ops.latest_records(once.drop("fetches"))
    cols = [c for c in once.columns if c != "fetches"]
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == \
        sorted(map(tuple, twice.select(cols).collect()), key=repr)
    assert twice.filter("fetches <> 1").count() == 0


def test_approximate_authors_within_bound(spark, mid_dir):
    matches = plans.match_posts_to_tracks(spark, mid_dir)
    exact = {(r["track"], r["artist"]): r["a"] for r in
             matches.groupBy("track", "artist").agg(F.countDistinct("author").alias("a")).collect()}
    for r in plans.approx_distinct_authors_per_track(spark, mid_dir).collect():
        a = exact[(r["track"], r["artist"])]
        assert abs(r["authors"] - a) <= max(2, 0.1 * a) and r["authors"] <= r["posts"]

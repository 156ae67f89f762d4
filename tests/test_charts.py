import datetime as dt

import pytest

from chartpulse import schemas
from chartpulse.operators import charts as ops
from chartpulse.plans import charts as plans
from comparing import diff, duck, rows_of_duck, rows_of_spark

CHART_QUERIES = [
    ("count_top200_entries", plans.COUNT_TOP200_ENTRIES_SQL),
    ("top_artists_by_entries", plans.TOP_ARTISTS_BY_ENTRIES_SQL),
    ("artist_entry_frequencies", plans.ARTIST_ENTRY_FREQUENCIES_SQL),
    ("top_songs_by_streams", plans.TOP_SONGS_BY_STREAMS_SQL),
    ("song_chart_appearances", plans.SONG_CHART_APPEARANCES_SQL),
    ("number_one_songs", plans.NUMBER_ONE_SONGS_SQL),
    ("number_one_artists", plans.NUMBER_ONE_ARTISTS_SQL),
    ("rank_stream_correlation", plans.RANK_STREAM_CORRELATION_SQL),
    ("correlation_histogram", plans.CORRELATION_HISTOGRAM_SQL),
    ("chart_slice", plans.CHART_SLICE_SQL),
    ("top_artists_by_region", plans.TOP_ARTISTS_BY_REGION_SQL),
    ("number_one_distinct_days", plans.NUMBER_ONE_DISTINCT_DAYS_SQL),
    ("song_rank_movement", plans.SONG_RANK_MOVEMENT_SQL),
    ("song_chart_lifetimes", plans.SONG_CHART_LIFETIMES_SQL),
    ("number_one_streaks", plans.NUMBER_ONE_STREAKS_SQL),
    ("viral_to_top200_lead", plans.VIRAL_TO_TOP200_LEAD_SQL),
    ("monthly_streams_by_region", plans.MONTHLY_STREAMS_BY_REGION_SQL),
    ("chart_track_popularity", plans.CHART_TRACK_POPULARITY_SQL),
    ("chart_ingest", plans.CHART_INGEST_SQL),
    ("credited_artist_entries", plans.CREDITED_ARTIST_ENTRIES_SQL),
    ("region_chart_concentration", plans.REGION_CHART_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("name,sql", CHART_QUERIES, ids=[q[0] for q in CHART_QUERIES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    got = rows_of_spark(getattr(plans, name)(spark, base))
    assert not diff(got, rows_of_duck(duck(base), sql))


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def tiny(spark):
    # Invented chart rows that pin down the notebook questions' quirks.
    rows = [
        ("Alpha", 1, d("2021-01-01"), "Ann", "US", "top200", 300, "u/a1"),
        ("Beta", 2, d("2021-01-01"), "Bob", "US", "top200", 200, "u/b"),
        ("Alpha", 3, d("2021-01-01"), "Cy", "US", "top200", 100, "u/a2"),
        ("Alpha", 1, d("2021-01-01"), "Ann", "GB", "top200", 300, "u/a1"),
        ("Beta", 1, d("2021-01-02"), "Bob", "US", "top200", 500, "u/b"),
        ("Alpha", 2, d("2021-01-02"), "Ann", "US", "top200", 500, "u/a1"),
        ("Gamma", 51, d("2021-01-02"), "Ann, Bob", "US", "top200", 10, "u/g"),
        ("Alpha", 1, d("2021-01-03"), "Ann", "US", "top200", 400, "u/a1"),
        ("Omega", 60, d("2021-01-03"), None, "US", "top200", 5, "u/o"),
        ("Delta", 1, d("2021-01-03"), "Dee", "US", "viral50", None, "u/d"),
    ]
    return spark.createDataFrame(rows, schemas.CHART_ENTRIES)


def test_notebook_questions_on_small_rows(tiny):
    assert ops.count_entries(tiny).first()["n"] == 9
    assert [tuple(r) for r in ops.top_artists(tiny).collect()] == [
        ("Ann", 4), ("Bob", 2), ("Ann, Bob", 1), ("Cy", 1), (None, 0)]
    assert [tuple(r) for r in ops.top_songs_by_streams(tiny).collect()] == [
        ("Alpha", 1600), ("Beta", 700), ("Gamma", 10), ("Omega", 5)]
    assert [tuple(r)[:2] + (r["count"],) for r in ops.number_one_songs(tiny).collect()] == [
        ("Alpha", "Ann", 3), ("Beta", "Bob", 1)]
    assert [tuple(r) for r in ops.number_one_artists(tiny).collect()] == [("Ann", 3), ("Bob", 1)]
    corr = {r["date"]: r["corr"] for r in ops.rank_stream_correlation(tiny).collect()}
    assert corr[d("2021-01-01")] == pytest.approx(-1.0)
    assert corr[d("2021-01-02")] is None and corr[d("2021-01-03")] is None


def test_histogram_counts_every_correlation(tiny, spark):
    corrs = spark.createDataFrame([(0.1,), (0.5,), (0.5,), (0.9,), (None,)], "corr double")
    hist = ops.correlation_histogram(corrs, bins=4).orderBy("bin").collect()
    assert len(hist) == 4
    assert sum(r["days"] for r in hist) == 4
    assert hist[-1]["hi"] == pytest.approx(0.9) and hist[-1]["days"] == 1
    single = ops.correlation_histogram(spark.createDataFrame([(0.3,)], "corr double"), bins=50)
    rows = single.collect()
    assert len(rows) == 50 and sum(r["days"] for r in rows) == 1
    assert min(r["lo"] for r in rows) == pytest.approx(-0.2)
    empty = ops.correlation_histogram(spark.createDataFrame([(None,)], "corr double"))
    assert empty.count() == 0


def test_credits_are_split_and_trimmed(spark):
    rows = [("S", 1, d("2021-01-01"), "Ann,  Bob , Ann", "US", "top200", 1, "u"),
            ("T", 2, d("2021-01-01"), "Bob", "US", "top200", 1, "u"),
            ("U", 3, d("2021-01-01"), None, "US", "top200", 1, "u")]
    df = spark.createDataFrame(rows, schemas.CHART_ENTRIES)
    got = {r["artist"]: tuple(r)[1:] for r in ops.credited_artist_entries(df).collect()}
    assert got == {"Ann": (1, 0, 1), "Bob": (2, 1, 1)}


def test_quantiles_are_values_of_the_rank(spark, small_dir):
    q = plans.stream_quantiles_by_rank(spark, small_dir)
    charts = ops.filter_streamed(ops.filter_chart(plans.tables.charts(spark, small_dir)))
    values = {}
    for r in charts.select("rank", "streams").collect():
        values.setdefault(r["rank"], []).append(r["streams"])
    for r in q.collect():
        vals = sorted(values[r["rank"]])
        assert r["n"] == len(vals) and r["p50"] <= r["p90"]
        for qq, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = max(1, -(-int(qq * len(vals) * 1000) // 1000))
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(p - target) for p in positions) <= 0.01 * len(vals) + 1


def test_ingest_quarantines_and_replaces(spark, tmp_path):
    rows = [("A", 1, d("2021-01-01"), "x", "US", "top200", 5, "u"),
            ("B", 201, d("2021-01-01"), "x", "US", "top200", 5, "u"),
            ("C", 10, d("2021-01-01"), "x", "US", "viral50", None, "u"),
            ("D", 60, d("2021-01-01"), "x", "US", "viral50", None, "u"),
            ("E", 1, d("2021-01-01"), "x", "US", "Top200", 5, "u"),
            ("F", 1, d("2021-01-01"), "x", "US", "top200", -1, "u"),
            (None, 1, d("2021-01-01"), "x", "US", "top200", 5, "u")]
    raw = spark.createDataFrame(rows, schemas.CHART_ENTRIES)
    table, quarantine = ops.ingest_charts(raw, str(tmp_path / "t"))
    assert sorted(r["title"] for r in table.collect()) == ["A", "C"]
    assert quarantine.count() == 5 and quarantine.filter("reason IS NULL").count() == 0
    table, _ = ops.ingest_charts(raw, str(tmp_path / "t"))
    assert table.count() == 2
    assert dict(table.dtypes)["year"] == "int"


def test_chart_scan_pushes_filters_and_prunes(spark, small_dir):
    plan = plans.top_artists_by_entries(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(chart), EqualTo(chart,top200)]" in plan
    assert "ReadSchema: struct<artist:string,chart:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_artist_weights_use_no_global_window(spark, small_dir):
    plan = plans.artist_entry_frequencies(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    rows = plans.artist_entry_frequencies(spark, small_dir).collect()
    assert max(r["weight"] for r in rows) == 1.0 and min(r["weight"] for r in rows) > 0


def test_csv_landing_is_typed_without_inference(spark, tmp_path):
    from chartpulse.sources import files
    path = tmp_path / "charts.csv"
    # Invented chart rows, one with unreadable numbers and a decimal-formatted integer.
    path.write_text("title,rank,date,artist,region,chart,streams,url\n"
                    "A,1,2021-01-01,\"Ann, Bob\",US,top200,12.0,u\n"
                    "B,x,not-a-date,Cy,US,top200,,u\n")
    rows = files.read_charts_csv(spark, str(path)).orderBy("title").collect()
    assert (rows[0]["rank"], rows[0]["streams"], rows[0]["artist"]) == (1, 12, "Ann, Bob")
    assert rows[1]["rank"] is None and rows[1]["date"] is None and rows[1]["streams"] is None
    out = ops.chart_sql(files.read_charts_csv(spark, str(path)),
                        "SELECT count(*) AS n FROM charts WHERE chart = 'top200'")
    assert out.first()["n"] == 2


def test_chart_questions_holds_every_answer(spark, small_dir):
    rows = plans.chart_questions(spark, small_dir).collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r["question"], []).append(r)
    assert set(by_q) == {"entries", "top_artists", "top_songs_by_streams", "song_appearances",
                         "number_one_songs", "number_one_artists", "correlation_histogram"}
    assert by_q["entries"][0]["value"] == plans.count_top200_entries(spark, small_dir).first()["n"]
    assert len(by_q["correlation_histogram"]) == 50
    for answer in by_q.values():
        assert sorted(r["position"] for r in answer) == list(range(1, len(answer) + 1))
    top = [r["artist"] for r in plans.top_artists_by_entries(spark, small_dir).collect()]
    assert [r["subject"] for r in sorted(by_q["top_artists"], key=lambda r: r["position"])] == top


def test_number_ones_by_distinct_days(tiny):
    got = [(r["title"], r["count"]) for r in ops.number_one_songs(tiny, distinct_days=True).collect()]
    assert got == [("Alpha", 2), ("Beta", 1)]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    base = plans.tables.charts(spark, small_dir)
    operators = [ops.top_artists, ops.artist_frequencies, ops.number_one_streaks,
                 ops.song_rank_movement, ops.song_chart_lifetimes, ops.credited_artist_entries,
                 ops.rank_stream_correlation, ops.region_concentration, ops.viral_to_top200_lead]
    def rows(df):
        # Float sums may differ in the last bits with the summation order.
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()),
                      key=repr)
    for op in operators:
        results = [rows(op(base.repartition(n))) for n in (1, 3, 7)]
        assert results[0] == results[1] == results[2], op.__name__


def test_song_lifetimes_combine_rows_before_they_move(spark, capsys):
    # Made-up rows: repeated dates, dates before 1970 and over 64 days apart, and ranks beyond any chart.
    far = 1 << 40
    rows = [("A", rank, d(day), artist, "US", "top200", streams, "u") for rank, day, artist, streams in [
        (far, "1969-12-30", "X", 5), (far + 1, "1969-12-30", "X", None), (7, "1970-01-02", "X", 1), (7, "1970-06-01", "X", 1),
        (9, "1970-06-02", "X", 1), (3, "2021-01-01", None, None)]]
    out = ops.song_chart_lifetimes(spark.createDataFrame(rows, schemas.CHART_ENTRIES))
    assert sorted(map(tuple, out.collect()), key=repr) == [
        ("US", "A", "X", d("1969-12-30"), far, 7, d("1970-01-02"), d("1970-06-02"), 4, 8),
        ("US", "A", None, d("2021-01-01"), 3, 3, d("2021-01-01"), d("2021-01-01"), 1, None)]
    out.explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and plan.count("partial_") >= 2 and "REPARTITION" not in plan


def test_song_movement_sorts_rows_once_and_groups_none(spark, capsys):
    # Made-up rows: repeated dates with several ranks, a null artist, and a date on which only another song charted.
    rows = [(title, rank, d(day), artist, "US", "top200", 1, "u") for title, rank, day, artist in [
        ("A", 5, "2021-01-01", "X"), ("A", 3, "2021-01-01", "X"), ("A", 9, "2021-01-02", "X"), ("A", 4, "2021-01-02", "X"),
        ("A", 4, "2021-01-02", "X"), ("B", 1, "2021-01-03", None), ("A", 2, "2021-01-04", "X"), ("B", 7, "2021-01-04", None)]]
    out = ops.song_rank_movement(spark.createDataFrame(rows, schemas.CHART_ENTRIES))
    out.explain()
    plan = capsys.readouterr().out
    assert "min(rank" not in plan and len([line for line in plan.splitlines() if "Sort [region" in line and "title" in line]) == 1
    first, second, third, fourth = (d(f"2021-01-0{i}") for i in range(1, 5))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([
        ("US", first, "A", "X", 3, None, None, None, "new"), ("US", second, "A", "X", 4, first, 3, -1, "stay"),
        ("US", third, "B", None, 1, second, None, None, "new"), ("US", fourth, "A", "X", 2, third, None, None, "re-entry"),
        ("US", fourth, "B", None, 7, third, 1, -6, "stay")], key=repr)


def test_slice_without_stream_filter_is_a_superset(spark, odd_dir):
    from collections import Counter
    strict = Counter(map(tuple, plans.chart_slice(spark, odd_dir).collect()))
    loose = Counter(map(tuple, plans.chart_slice(spark, odd_dir, streamed_only=False).collect()))
    assert not strict - loose and sum(loose.values()) >= sum(strict.values())

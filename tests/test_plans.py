"""Physical-plan checks: the shapes that keep the jobs scalable."""

from chartpulse.plans import charts, posts, sentiment


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    text = plan(charts.top_artists_by_region(spark, small_dir))
    assert "WindowGroupLimit" in text
    assert "WindowGroupLimit" in plan(posts.cap_posts_per_track(spark, small_dir))


def test_no_unpartitioned_windows_or_cartesian_products(spark, small_dir):
    for df in (charts.song_rank_movement(spark, small_dir), charts.number_one_streaks(spark, small_dir),
               charts.artist_entry_frequencies(spark, small_dir),
               charts.correlation_histogram(spark, small_dir),
               posts.match_posts_to_tracks(spark, small_dir)):
        text = plan(df)
        assert "CartesianProduct" not in text
        assert "SinglePartition" not in text or "BroadcastExchange" in text


def test_scoring_stays_in_the_jvm(spark, small_dir):
    text = plan(sentiment.lexicon_scored_posts(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Exchange hashpartitioning" not in text


def test_aggregates_are_partial_then_final(spark, small_dir):
    text = plan(charts.song_chart_appearances(spark, small_dir))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    import pytest
    from chartpulse.__main__ import find_job, main
    assert find_job("number_one_artists") is charts.number_one_artists
    with pytest.raises(SystemExit):
        find_job("_items")
    main(["number_one_artists", small_dir, "--out", str(tmp_path / "out")])
    written = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, written.collect())) == \
        sorted(map(tuple, charts.number_one_artists(spark, small_dir).collect()))

import datetime as dt

from chartpulse.operators.charts import chart_completeness
from chartpulse.plans.landing import audit_labelled_files, load_playlist_files
from chartpulse.sources.files import write_csv_export
from chartpulse.streaming.feeds import load_chart_files

DAY = dt.date(2021, 1, 1)
ROWS = [("Line\nbreak, \"quoted\" ", 1, DAY, "A, B", "de", "top200", 10, "u/1"), ("", 2, DAY, None, "de", "top200", None, "u/2"),
        ("C", 2, DAY, "", "de", "top200", 5, "u/3"), ("D", 60, DAY, "D", "de", "viral50", None, "u/4"), ("E", 1, DAY, "E", "de", "other", 1, "u/5")]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "title string, rank long, date date, artist string, region string, chart string, streams long, url string")


def test_chart_files_load_once_whatever_their_column_order(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "charts")
    one, two = _rows(spark, ROWS[:3]).coalesce(1), _rows(spark, ROWS[3:]).coalesce(1)
    write_csv_export(one, f"{feed}/a")
    write_csv_export(two.select(*reversed(two.columns)), f"{feed}/b")
    loaded = load_chart_files(spark, feed, table, files_per_batch=1)
    assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, ROWS))
    # The same rows again, under another name and in another column order, and one new file after a restart.
    write_csv_export(one.select(*reversed(one.columns)), f"{feed}/again")
    write_csv_export(_rows(spark, [("F", 3, DAY, "F", "de", "top200", 1, "u/6")]).coalesce(1), f"{feed}/new")
    (tmp_path / "feed" / "empty.csv").write_text("")
    loaded = load_chart_files(spark, feed, table)
    assert loaded.count() == len(ROWS) + 1
    assert load_chart_files(spark, feed, table).count() == len(ROWS) + 1
    assert sorted(map(tuple, chart_completeness(loaded).collect())) == [
        ("top200", "de", DAY, 4, 3, 197, 16), ("viral50", "de", DAY, 1, 0, 50, None)]


def test_nothing_to_load(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert load_chart_files(spark, str(tmp_path / "none"), str(tmp_path / "charts")).count() == 0


def test_leaks_and_conflicts_of_labelled_files(spark, tmp_path):
    def write(name, rows):
        write_csv_export(spark.createDataFrame(rows, "Sentiment string, Tweet string").coalesce(1), str(tmp_path / name))

    # Invented posts; the quoted line break and the link don't make a different text.
    write("one", [("Positive", 'Good\nsong, "really"'), ("Positive", "only here"), ("Neutral", "twice"), ("Negative", "TWICE "), ("Neutral", None), ("Neutral", "")])
    write("two", [("Positive", "good song  really https://x.y/z"), ("Irrelevant", "@handle"), ("Positive", "other")])
    found = audit_labelled_files(spark, str(tmp_path / "one"), str(tmp_path / "two"), str(tmp_path / "t"))
    assert sorted(map(tuple, found.collect())) == [("good song really", 1, 1, ["Positive"]), ("twice", 2, 0, ["Negative", "Neutral"])]
    assert spark.read.parquet(str(tmp_path / "t")).where("tweet = 'Good\\nsong, \"really\"'").count() == 1
    swapped = audit_labelled_files(spark, str(tmp_path / "two"), str(tmp_path / "one"), str(tmp_path / "s"))
    assert sorted((t, b, a, x) for t, a, b, x in swapped.collect()) == sorted(map(tuple, found.collect()))


def test_playlist_files_load_once_and_failed_ones_are_set_aside(spark, tmp_path):
    folder, store = tmp_path / "files", str(tmp_path / "store")
    folder.mkdir()
    one = '{"snapshot_id": 1, "playlist_id": "p", "fetched_at": "2021-03-08T10:00:00Z", "tracks": {"total": 5, "items": [{"track": null}, {"track": {"id": "a"}}]}}'
    for name, text in {"a": one, "copy": one, "b": '{"snapshot_id": 2, "playlist_id": "q", "tracks": {"items": null}}', "c": "{}", "d": '{"snapshot_id": 3, "pl'}.items():
        (folder / f"{name}.json").write_text(text)
    expected = [(1, "p", 2, 5, 2, 2, 3), (2, "q", 1, None, 0, 0, None)]
    for _ in range(2):
        assert sorted(map(tuple, load_playlist_files(spark, str(folder), store).collect())) == expected
    assert spark.read.parquet(f"{store}/failed").count() == 2

import pytest
from pyspark.sql import functions as F

import python_rules as ref
from chartpulse.functions.labels import sign_label, threshold_label
from chartpulse.functions.text import clean_text
from chartpulse.operators import sentiment as sent
from chartpulse.plans import sentiment as plans
from chartpulse.sources import tables

CLEANING_CASES = [
    ("RT @fan_1: Great song! http://t.co/x", "  Great song  "),
    ("love this pink", "ove this p"),
    ("Don't stop", "Don t stop"),
    ("#new_song is #1", " song is #1"),
    ("Hi @a and @bob", "Hi  a and "),
    ("See bitXly/abc now", "See  now"),
    ("A\\B [x]", "A\\B  x"),
    ("Château • 24", "Ch teau   24"),
    ("http://a good", " good"),
    ("WOW!!! 🔥", "WOW  🔥"),
    ("[link]", ""),
    (None, None),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame(CLEANING_CASES, "tweet string, expected string")
    for r in df.select(clean_text(F.col("tweet")).alias("got"), "expected").collect():
        assert r["got"] == r["expected"]


def test_cleaning_matches_python_rules_on_stored_posts(spark, mid_dir):
    posts = tables.stored_posts(spark, mid_dir).select("tweet", clean_text(F.col("tweet")).alias("c"))
    bad = [(r["tweet"], r["c"]) for r in posts.collect() if ref.clean(r["tweet"]) != r["c"]]
    assert not bad[:3]


@pytest.mark.parametrize("score,strict,inclusive,sign", [
    (-0.06, "Negative", "Negative", "Negative"), (-0.05, "Neutral", "Negative", "Negative"),
    (0.0, "Neutral", "Neutral", "Neutral"), (0.01, "Neutral", "Neutral", "Positive"),
    (0.05, "Neutral", "Positive", "Positive"), (0.06, "Positive", "Positive", "Positive")])
def test_label_boundaries(spark, score, strict, inclusive, sign):
    df = spark.createDataFrame([(score,)], "s double")
    r = df.select(threshold_label(F.col("s")).alias("a"),
                  threshold_label(F.col("s"), inclusive=True).alias("b"),
                  sign_label(F.col("s")).alias("c")).first()
    assert (r["a"], r["b"], r["c"]) == (strict, inclusive, sign)


def _lex(spark, base, name):
    rows = tables.sentiment_lexicon(spark, base).filter(F.col("lexicon") == name).collect()
    return {r["term"].lower(): (r["role"], r["weight"]) for r in rows}


def test_scores_match_python_rules(spark, mid_dir):
    scored = plans.lexicon_scored_posts(spark, mid_dir).collect()
    val, pol = _lex(spark, mid_dir, "valence"), _lex(spark, mid_dir, "polarity")
    assert scored
    for r in scored:
        assert r["vader_sentiment_score"] == pytest.approx(ref.valence(r["processed_text"], val), abs=1e-4)
        assert r["textblob_sentiment_score"] == pytest.approx(ref.polarity(r["processed_text"], pol),
                                                              abs=1e-9)
        assert r["vader_sentiment"] == ref.label_strict(r["vader_sentiment_score"])
        assert r["textblob_sentiment"] == ref.label_sign(r["textblob_sentiment_score"])


def test_rules_on_invented_texts(spark):
    # Made-up lexicon and texts exercising boosters, negators, caps and "but".
    lex_rows = [("valence", "good", "word", 1.9), ("valence", "bad", "word", -2.5),
                ("valence", "very", "booster", 0.293), ("valence", "slightly", "booster", -0.293),
                ("valence", "not", "negator", -0.74),
                ("polarity", "good", "word", 0.7), ("polarity", "bad", "word", -0.7),
                ("polarity", "very", "booster", 1.3), ("polarity", "not", "negator", -0.5)]
    lex = spark.createDataFrame(lex_rows, "lexicon string, term string, role string, weight double")
    texts = ["very good", "not very good", "GOOD song", "GOOD", "good but bad", "slightly not bad",
             "nothing here", "", "not good at all but very VERY good", "good good  bad"]
    df = spark.createDataFrame([(t,) for t in texts], "processed_text string")
    v = sent.load_lexicon(lex, "valence")
    p = sent.load_lexicon(lex, "polarity")
    got = sent.score_polarity(sent.score_valence(df, v), p).collect()
    vd = {r["term"]: (r["role"], r["weight"]) for r in lex.filter("lexicon = 'valence'").collect()}
    pd_ = {r["term"]: (r["role"], r["weight"]) for r in lex.filter("lexicon = 'polarity'").collect()}
    for r in got:
        assert r["vader_sentiment_score"] == pytest.approx(ref.valence(r["processed_text"], vd), abs=1e-4)
        assert r["textblob_sentiment_score"] == pytest.approx(ref.polarity(r["processed_text"], pd_))


def test_large_lexicon_keeps_every_term(spark):
    # Made-up lexicon of 8,000 terms; "zebra" sorts last, and case variants repeat.
    rows = [("valence", f"{w}{i}", "word", 0.5) for i in range(4000) for w in ("term", "TERM")]
    lex = spark.createDataFrame([*rows, ("valence", "zebra", "word", 3.0)], "lexicon string, term string, role string, weight double")
    scored = sent.score_valence(spark.createDataFrame([("a Zebra",)], "processed_text string"), sent.load_lexicon(lex, "valence"))
    assert scored.first()["vader_sentiment_score"] == pytest.approx(0.6124, abs=1e-4)


def test_lexicon_lookup_moves_no_text(spark, mid_dir):
    posts = tables.stored_posts(spark, mid_dir).withColumn("processed_text", clean_text(F.col("tweet")))
    scored = sent.score_valence(posts, sent.load_lexicon(tables.sentiment_lexicon(spark, mid_dir), "valence"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "SortMergeJoin" not in plan


def test_shares_sum_to_100_and_round_half_even(spark, mid_dir):
    shares = plans.sentiment_share(spark, mid_dir).collect()
    for r in shares:
        assert abs(r["positive"] + r["negative"] + r["neutral"] - 100) <= 0.02
    labels = ["Positive", "Positive", "Negative", "Neutral", "Other", "Other"]
    df = spark.createDataFrame([("A", x) for x in labels], "track string, label string")
    r = sent.label_shares(df, "label").first()
    assert (r["n"], r["positive"], r["negative"], r["neutral"]) == (6, 33.33, 16.67, 50.0)
    one_of_32 = spark.createDataFrame([("B", "Positive")] + [("B", "x")] * 31, "track string, label string")
    assert sent.label_shares(one_of_32, "label").first()["positive"] == 3.12


def test_agreement_and_chart_join(spark, small_dir):
    agree = plans.lexicon_label_agreement(spark, small_dir).collect()
    assert all(r["agree"] <= r["n"] and r["both_positive"] + r["both_negative"] <= r["agree"]
               for r in agree)
    joined = plans.chart_sentiment_join(spark, small_dir).collect()
    assert sum(r["posts"] for r in joined) == tables.stored_posts(spark, small_dir) \
        .filter(F.col("tweet").isNotNull()).count()
    assert all(r["chart_dates"] >= 0 for r in joined)


def test_aspect_terms_brute_force(spark, small_dir):
    import regex
    from pyspark.ml.feature import StopWordsRemover
    got = plans.track_aspect_terms(spark, small_dir, k=3).collect()
    scored = plans.lexicon_scored_posts(spark, small_dir).collect()
    excluded = {r["term"].lower() for r in tables.sentiment_lexicon(spark, small_dir).collect()}
    excluded |= set(StopWordsRemover.loadDefaultStopWords("english"))
    counts = {}
    for r in scored:
        own = ref.words(r["track"]) | ref.words(r["artist"])
        for t in set(regex.findall(r"[\p{L}\p{Nd}_]{2,}", r["processed_text"].lower())) - own - excluded:
            c = counts.setdefault((r["track"], t), [0, 0])
            c[0] += r["vader_sentiment"] == "Positive"
            c[1] += r["vader_sentiment"] == "Negative"
    expected = set()
    by_side = {}
    for (track, term), (p, n) in counts.items():
        if p != n:
            by_side.setdefault((track, "liked" if p > n else "disliked"), []).append((-abs(p - n), term, p, n))
    for (track, side), items in by_side.items():
        for pos, (_, term, p, n) in enumerate(sorted(items)[:3], start=1):
            expected.add((track, side, pos, term, p, n, p - n))
    assert set(map(tuple, got)) == expected


def test_scores_and_summaries_match_reference_sql(spark, odd_dir):
    from comparing import diff, duck, rows_of_duck, rows_of_spark
    from chartpulse.plans import posts as post_plans
    con = duck(odd_dir)
    for name, fn, sql in (
            ("valence_scores", plans.valence_scores, plans.VALENCE_SCORES_SQL),
            ("polarity_scores", plans.polarity_scores, plans.POLARITY_SCORES_SQL),
            ("sentiment_share", plans.sentiment_share, plans.SENTIMENT_SHARE_SQL),
            ("lexicon_label_agreement", plans.lexicon_label_agreement, plans.LEXICON_LABEL_AGREEMENT_SQL),
            ("chart_sentiment_join", plans.chart_sentiment_join, plans.CHART_SENTIMENT_JOIN_SQL),
            ("weekly_track_sentiment", post_plans.weekly_track_sentiment, plans.WEEKLY_TRACK_SENTIMENT_SQL),
            ("track_sentiment_vs_rank_change", post_plans.track_sentiment_vs_rank_change,
             plans.TRACK_SENTIMENT_VS_RANK_CHANGE_SQL)):
        assert not diff(rows_of_spark(fn(spark, odd_dir)), rows_of_duck(con, sql)), name


def test_literal_link_marker_mode(spark):
    df = spark.createDataFrame([("love this pink [link]",), ("[link] in the middle [link] x",)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"), literal_link_marker=True)).collect()]
    assert got == ["love this pink ", " in the middle  x"]


def test_repeated_lexicon_terms_are_tolerated(spark):
    # Made-up lexicon with one term listed twice.
    lex = spark.createDataFrame([("valence", "good", "word", 1.9), ("valence", "good", "word", 1.9),
                                 ("valence", "bad", "word", -2.5)],
                                "lexicon string, term string, role string, weight double")
    df = spark.createDataFrame([("good good bad",)], "processed_text string")
    r = sent.score_valence(df, sent.load_lexicon(lex, "valence")).first()
    assert r["vader_sentiment_score"] == pytest.approx(ref.valence(
        "good good bad", {"good": ("word", 1.9), "bad": ("word", -2.5)}), abs=1e-4)


def test_a_large_lexicon_gives_the_same_scores(spark, small_dir, monkeypatch):
    from chartpulse.operators import sentiment
    from chartpulse.sources import tables
    posts = tables.stored_posts(spark, small_dir).select("_id", F.col("tweet").alias("processed_text"))
    found = []
    for size in (sentiment.BROADCAST_BYTES, 0):
        monkeypatch.setattr(sentiment, "BROADCAST_BYTES", size)
        both = sentiment.load_lexicons(tables.sentiment_lexicon(spark, small_dir), (sentiment.VALENCE, sentiment.POLARITY))
        assert all(lexicon.small == (size > 0) for lexicon in both.values())
        scored = sentiment.score_polarity(sentiment.score_valence(posts, both[sentiment.VALENCE]), both[sentiment.POLARITY])
        found.append(sorted(map(repr, scored.collect())))
    assert found[0] == found[1]


def test_digits_go_but_words_stay(spark):
    from chartpulse.functions.text import strip_digits
    rows = spark.createDataFrame([("top 40 hit4u ٣",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(strip_digits(F.col("t"))).collect()][1:] == ["", None]
    assert not any(c in "0123456789" for c in rows.select(strip_digits(F.col("t"))).first()[0])

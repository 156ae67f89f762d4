import hashlib

import numpy as np
from chartpulse.llm.chat import format_conversations, formatted_conversations, read_turns
from chartpulse.llm.neighbours import nearest
from pyspark.sql import functions as F

# Made-up turns with control strings, a null role and text, a repeated row and replies in a row.
TURNS = [(1, 0, "system", "<turn user>"), (1, 1, "user", r"\### </turn> \\"), (1, 2, "assistant", "</turn>\n<ok>"), (1, 3, "user", "bye"),
         (2, 0, "user", None), (2, None, None, "first"), (3, 0, "assistant", ""), (3, 1, "assistant", "b\\"), (3, 1, "assistant", "b\\"),
         (None, 0, "assistant", "lost id")]


def test_chat_round_trip(spark, tmp_path):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("example", F.lit("clash"))
    out = {r.conv_id: r for r in formatted_conversations(table, str(tmp_path / "c")).collect()}
    assert set(out) == {1, 2, 3, None}
    for conv_id, row in out.items():
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv_id))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    examples = format_conversations(table).where("conv_id = 3").orderBy("example").collect()
    assert [len(read_turns(e.text)) for e in examples] == [1, 2, 3]
    assert format_conversations(table.limit(0)).count() == 0


def test_search_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(3000, 12)))]
    rows += [(5000 + i, [1.0] * 12) for i in range(40)]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12), (9080, [1.0]), (None, [1.0] * 12), (9100, [])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>").withColumn("rank", F.lit(0))
    out = nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = 0
    for query, found in out.groupby("query_id"):
        scores = vectors @ vectors[ids == query][0]
        others = ids != query
        best = ids[others][np.lexsort((ids[others], -scores[others]))][:10]
        hits += len(set(best) & set(found.vec_id))
        assert sorted(found["rank"]) == list(range(1, 11)) and not set(found.vec_id) & {query, 9020, 9040, 9060}
    assert hits / len(out) >= 0.9 and out.query_id.nunique() == (ids % 20 == 0).sum()
    assert nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest(table.where("vec_id < 3"), F.lit(True), k=10).count() == 6

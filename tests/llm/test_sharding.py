import zlib
from collections import defaultdict

from chartpulse.llm.sharding import shard_documents, tree_shard, uniform_tree
from pyspark.sql import functions as F

# Made-up rows: a null id, a null text, an empty text and repeated rows.
ODD = [(None, "x"), (None, None), (7, ""), (8, "é"), (8, "é"), (8, "other")]


def test_slots_sizes_and_growth(docs_of):
    rows = ODD + [(i, f"text {i}") for i in range(100, 1100)]
    docs = docs_of(rows).withColumn("shard", F.lit("clash")).withColumn("slot", F.lit(1))
    out = shard_documents(docs, uniform_tree(24), uniform_tree(25)).collect()
    assert len(out) == len(rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) <= set(range(24)) and any(r.grown_shard == 24 for r in out)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in out) == sorted(
        (i or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert shard_documents(docs.limit(0), uniform_tree(3)).count() == 0


def test_weights_and_confined_moves(spark):
    before = {0: {0: {0: 1.0, 1: 3.0}}, 1: {1: {2: 2.0}, 2: {3: 2.0, 4: 0.0}}}
    after = {0: {0: {0: 1.0, 1: 3.0}}, 1: {1: {2: 2.0}, 2: {3: 4.0, 4: 0.0}}}
    moved = (spark.range(20000).select(tree_shard(F.col("id"), before).alias("a"), tree_shard(F.col("id"), after).alias("b"))
             .groupBy("a", "b").count().collect())
    share = defaultdict(int)
    for r in moved:
        share[r.a] += r["count"]
        assert r.a == r.b or r.b == 3
    assert all(abs(share[s] / 20000 - w / 8) < 0.02 for s, w in ((0, 1), (1, 3), (2, 2), (3, 2)))
    assert share[4] == 0

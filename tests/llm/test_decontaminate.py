import re

from chartpulse.llm.decontaminate import find_contamination, find_proximity
from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text, items, size=10):
    have, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        length = min(size, len(item))
        for i in range(len(item) - length + 1) if item else ():
            for j in range(len(have) - length + 1):
                if have[j:j + length] == item[i:i + length]:
                    hit |= set(range(j, j + length))
                    ids |= {str(item_id)} if item_id is not None else set()
    return len(have), len(hit), sorted(ids)


def test_matches_brute_force_on_odd_rows(spark, docs_of):
    # Made-up passages; É and é differ on purpose, since only A-Z is lowered.
    item = "one Two three four FIVE six seven eight nine ten eleven twelve Éa"
    items = [(1, item), (2, "Short item"), (3, "the the the the the the the the the the the"), (4, None), (5, "..."),
             (None, "lonely"), (2, "Short item"), (10, "short ITEM")]
    texts = [item.lower(), item, "x " + item.replace(" ", "-- ") + " y", "two three four five six seven eight nine ten",
             "zwei two three four five six seven eight nine ten eleven", "the " * 25, "a short item, short item", None, "",
             "!!", "lonely", "short", "word " * 3000 + item]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, item), (1, "other short item"), (None, item)]
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("start", F.lit(0))
    found = find_contamination(docs_of(rows).withColumn("words", F.lit("clash")), bench).collect()
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_words, r.n_hit, r.item_ids) for r in found)
    assert got == sorted((i if i is not None else -1, *expected(t, items)) for i, t in rows)


def test_empty_tables(spark, docs_of):
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_contamination(docs_of([(1, "a b")]).limit(0), bench).count() == 0
    assert [r.n_hit for r in find_contamination(docs_of([(1, "a b")]), bench.limit(0)).collect()] == [0]


def test_proximity_finds_reordered_passages(spark, docs_of):
    bench = spark.createDataFrame([(1, "the zebra ate purple lettuce")], "item_id long, text string")
    docs = docs_of([(1, "lettuce so purple that a zebra ate it"), (2, "zebra " + "x " * 50 + "purple lettuce ate"),
                    (3, "the the ate the")])
    assert {(r.doc_id, r.item_id) for r in find_proximity(docs, bench).collect()} >= {(1, 1)}
    assert 3 not in {r.doc_id for r in find_proximity(docs, bench).collect()}

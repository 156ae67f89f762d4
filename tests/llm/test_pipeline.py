import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN_NAMES = ("id", "key", "spans", "text_key", "quality", "root")


@pytest.fixture(scope="module")
def folder(spark, docs_of, tmp_path_factory):
    """Made-up labelled texts and one benchmark item."""
    base = str(tmp_path_factory.mktemp("corpus"))
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghi", k=5)) for _ in range(500)]
    rows = [(i, " ".join(pick.choices(words, k=60)) if i % 2 else "".join(pick.choices("#$%&0123", k=300))) for i in range(120)]
    docs_of(rows).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(words[:12]))], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_keep_columns_named_like_their_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id % 2 = 1")
    for name in OWN_NAMES:
        docs = docs.withColumn(f"_{name}", F.concat(F.lit(f"{name} "), "doc_id"))
    docs = docs.toDF(*[c.removeprefix("_") for c in docs.columns])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert len(rows) >= 50, name
        assert all(tuple(r)[5:] == tuple(f"{own} {r[0]}" for own in OWN_NAMES) for r in rows), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= 50

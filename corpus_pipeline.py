"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of landed tables, and returns a
DataFrame.  Between stages the documents are written as Parquet and read
again.  All stages but the last return the columns of ``documents``.

    from corpus_pipeline import run
    sequences = run(spark, "/data/landed")
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.llm import decontaminate, packing, quality, queries, simhash, suffix_dedup
from chartpulse.session import work_dir
from chartpulse.sources.tables import table_path


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_other_columns(stage: Callable) -> Callable:
    """Run a stage with all columns beside those of ``documents`` under names that can't clash with its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in COLUMNS else f"other_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)
    return run_stage


@keeping_other_columns
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    scored = quality.score_quality(docs, queries.trained_quality(spark, sf_dir))
    return scored.where(F.col("quality") >= queries.GOOD).select(docs.columns)


@keeping_other_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of close fingerprints.

    It is the one with the smallest document id; rows without an id come last,
    and a hash of the text decides between different texts of one id.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = (simhash.near_duplicates(keyed, 4, 4, "text_key")
            .groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("times")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = rows.groupBy("root").agg(F.min(place).alias("first"))
    path = work_dir(spark, "near-copies")
    (rows.join(first, "root").withColumn("stays", place.eqNullSafe(F.col("first"))).where("not stays or times > 1")
     .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "stays").write.parquet(path))
    copies = spark.read.schema("id long, key long, stays boolean").parquet(path)
    same = docs["doc_id"].eqNullSafe(F.col("id")) & (F.xxhash64(docs["text"]) == F.col("key"))
    left = docs.join(copies, same, "left_anti").select(docs.columns)
    repeated = copies.where("stays")
    if repeated.isEmpty():
        return left
    return left.union(docs.join(repeated, same, "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


@keeping_other_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has.

    Characters that are cut through go as a whole.  Documents of which
    nothing is left are dropped.
    """
    passages = suffix_dedup.repeated_passages(docs, length=50).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "spans").dropDuplicates(["id", "key"])
    joined = docs.join(passages, docs["doc_id"].eqNullSafe(F.col("id")) & (F.xxhash64(docs["text"]) == F.col("key")), "left")
    place = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if not s else suffix_dedup.kept_bytes(t.encode(), s).decode("utf-8", "ignore")
                     for t, s in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    left = joined.select(*docs.columns, "spans")
    left = left.mapInArrow(cut, left.schema).where((F.col("text") != "") | F.col("spans").isNull() | F.col("text").isNull())
    length = F.when(F.col("spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeping_other_columns
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or all words, of a benchmark item."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias("id"), "text_key").distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(F.col("id")) & (F.xxhash64(docs["text"]) == F.col("text_key")),
                     "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and lay them out in sequences of 2048 ids."""
    return packing.pack_documents(docs, queries.byte_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The training-data operators applied to the landed tables of a folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.llm import (alignment, decontaminate, exact_search, language_model, neighbours, packing, quality, sharding,
                            simhash, suffix_dedup, token_files, whitening)
from chartpulse.session import work_dir
from chartpulse.sources.tables import table_path

GOOD = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(doc_id: str, folds: int) -> Column:
    """A steady fold number for each document id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def trained_quality(spark: SparkSession, base_dir: str) -> quality.ByteNetwork:
    """A quality network fitted on four fifths of the labelled documents."""
    labels = _table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0)
    return quality.train_quality(_table(spark, base_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score; one labelled document in five is held out of training."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return quality.score_quality(documents, trained_quality(spark, base_dir)).select(
        "doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a language model; one in seven is held out of training."""
    return language_model.score_texts(_table(spark, base_dir, "documents"), _fold("doc_id", 7) == 2)


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more from earlier ones."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[], [], [], []]
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw, spans = (text.as_py() or "").encode(), spans.as_py()
                left = suffix_dedup.kept_bytes(raw, spans)
                for column, value in zip(rows, (len(raw), len(raw) - len(left), len(spans) // 2, hashlib.sha256(left).hexdigest())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in rows[:3]), pa.array(rows[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return suffix_dedup.repeated_passages(_table(spark, base_dir, "documents"), length=50).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, by inner product."""
    return neighbours.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 4-word SimHash fingerprints at most 4 bits apart."""
    groups = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document pieces packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), byte_tokenizer())


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus written as binary token files and read back."""
    manifest = token_files.write_token_files(_table(spark, base_dir, "documents"), byte_tokenizer(),
                                             work_dir(spark, "token-files"))
    return token_files.read_token_files(spark, manifest)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents on 24 shards, and where they would lie with one shard more."""
    placed = sharding.shard_documents(_table(spark, base_dir, "documents"),
                                      sharding.uniform_tree(24), sharding.uniform_tree(25))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the words and items of the benchmark that they repeat."""
    found = decontaminate.find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer correspond in each document."""
    found = alignment.align_tokenizers(_table(spark, base_dir, "documents"), byte_tokenizer(), piece_tokenizer())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings' four main components, each with unit variance."""
    return whitening.whiten_embeddings(_table(spark, base_dir, "embeddings"), components=4)


def exact_nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best rows of every fiftieth embedding, by inner product of whole numbers."""
    return exact_search.exact_nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)

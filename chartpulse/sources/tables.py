"""Reading the landed tables of a folder.

Every table is one Parquet data set named ``<name>.parquet`` below a base
folder, read with its declared schema so that filters and projections are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartpulse import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def charts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chart_entries")


def playlist_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "playlist_snapshots")


def catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_entries")


def post_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_corpus")


def stored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_posts")


def post_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_messages")


def labelled_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_posts")


def sentiment_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentiment_lexicon")

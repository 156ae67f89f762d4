"""Jobs that load files as they are delivered, and report what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.operators import labelled
from chartpulse.plans.playlists import land_playlists
from chartpulse.sources import files


def audit_labelled_files(spark: SparkSession, training: str, validation: str, table: str) -> DataFrame:
    """Load both CSV sets of labelled posts into ``table``, and list the texts that leak between them or have conflicting labels.

    The table has ``tweet, sentiment`` and is partitioned by ``dataset``; loading again replaces it."""
    sets = [files.read_labelled_csv(spark, path).withColumn("dataset", F.lit(name))
            for name, path in ((labelled.TRAINING, training), (labelled.VALIDATION, validation))]
    sets[0].unionByName(sets[1]).write.mode("overwrite").partitionBy("dataset").parquet(table)
    return labelled.leaks_and_conflicts(spark.read.schema("tweet string, sentiment string, dataset string").parquet(table))


def load_playlist_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load playlist responses, one JSON file each, and report what was declared, received and stored.

    Items go to ``store``/items, which takes each snapshot once.  Responses
    without a snapshot id, such as those of failed fetches, are listed in
    ``store``/failed with the file they came from.
    """
    responses = files.read_playlists_json(spark, folder).withColumn("file", F.col("_metadata.file_path")).persist()
    try:
        fetched = responses.filter(F.col("snapshot_id").isNotNull())
        responses.filter(F.col("snapshot_id").isNull()).select("file").write.mode("overwrite").parquet(f"{store}/failed")
        land_playlists(spark, fetched, f"{store}/items")
        received = F.coalesce(F.size("tracks.items"), F.lit(0))
        fetched.groupBy("snapshot_id").agg(
            F.min("playlist_id").alias("playlist_id"), F.count(F.lit(1)).alias("files"), F.max("tracks.total").cast("bigint").alias("declared"),
            F.max(F.greatest(received, F.lit(0))).cast("bigint").alias("received")).write.mode("overwrite").parquet(f"{store}/received")
    finally:
        responses.unpersist()
    stored = spark.read.parquet(f"{store}/items").groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("stored"))
    return (spark.read.parquet(f"{store}/received").join(stored, "snapshot_id", "left").fillna(0, ["stored"])
            .select("snapshot_id", "playlist_id", "files", "declared", "received", "stored",
                    (F.col("declared") - F.col("received")).alias("missing")))

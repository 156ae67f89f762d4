"""Files that arrive in a folder, loaded into a table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse import schemas
from chartpulse.sources.files import path_exists, read_charts_files
from chartpulse.streaming.jobs import run, write_batch

_FILES = "path string, modificationTime timestamp, length long, content binary"
_LOADED = "file string, rows long, fingerprint string, batch_id long"


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Per file: its number of rows, and a value that depends on their content only, not on their or the columns' order."""
    columns = [f.name for f in schemas.CHART_ENTRIES]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.concat_ws("/", *sums, F.count(F.lit(1))).alias("fingerprint"))


def load_chart_files(spark: SparkSession, folder: str, table: str, files_per_batch: int = 200, **run_args) -> DataFrame:
    """Append the rows of the chart CSV files in ``folder`` to ``table``, each file once; return the table.

    New files are found by a checkpointed stream, so a restart goes on where
    the last run stopped.  A file counts as loaded if one with the same rows
    was, whatever its name, so offering it again changes nothing.  Each batch
    has its own folder in the table, which a replay overwrites.

    Files should be moved into the folder when they are complete.  Below
    ``table`` lie the ``rows``, the list of ``loaded`` files and the checkpoint.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = read_charts_files(spark, [r["path"] for r in batch.collect()]).persist()
        try:
            offered = _fingerprints(rows)
            if path_exists(spark, f"{table}/loaded"):
                earlier = spark.read.schema(_LOADED).parquet(f"{table}/loaded").where(F.col("batch_id") < batch_id)
                offered = offered.join(earlier.select("fingerprint"), "fingerprint", "left_anti")
            new = offered.groupBy("fingerprint").agg(F.min("file").alias("file"), F.first("rows").alias("rows")).collect()
            write_batch(rows.where(F.col("file").isin([r["file"] for r in new])), f"{table}/rows", batch_id)
            write_batch(spark.createDataFrame([(r["file"], r["rows"], r["fingerprint"]) for r in new], "file string, rows long, fingerprint string"),
                        f"{table}/loaded", batch_id)
        finally:
            rows.unpersist()

    # The content isn't selected, so the stream only lists the files.
    found = (spark.readStream.format("binaryFile").schema(_FILES).option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*")
             .option("maxFilesPerTrigger", files_per_batch).load(folder).select("path"))
    run(found, on_batch, f"{table}/checkpoint", **run_args)
    if not path_exists(spark, f"{table}/rows"):
        return spark.createDataFrame([], schemas.CHART_ENTRIES)
    return spark.read.schema(schemas.CHART_ENTRIES).parquet(f"{table}/rows").select(*schemas.CHART_ENTRIES.names)

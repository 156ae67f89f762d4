"""File sources and sinks: raw CSV / JSON landings, CSV export, appends.

All paths go through Spark (and Hadoop's file-system layer), so the same
code runs against a local folder, HDFS or an object store.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartpulse import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's FileSystem API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def signature(spark: SparkSession, path: str) -> str:
    """Identify the current content of ``path`` by size, file count and
    modification time (one metadata call, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    stamp = fs.getFileStatus(hpath).getModificationTime()
    return f"{summary.getLength()}-{summary.getFileCount()}-{stamp}"


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, compressed or not; empty for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
        content = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(content, "UTF-8")).readLine() or ""
    finally:
        stream.close()


# --- raw landings ----------------------------------------------------------

# Quotes are doubled, and only an empty field without quotes is null: the parser
# gives such a field this value, which no text has.
_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\x00"}


def _read_csv(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool) -> DataFrame:
    """The named columns of a header CSV as text, in any order; missing ones are null."""
    raw = spark.read.options(**_CSV_OPTIONS).option("multiLine", multi_line).csv(path)
    return raw.select(*[F.col(f"`{c}`") if c in raw.columns else F.lit(None).cast("string").alias(c) for c in columns])


def read_collection(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Scan a whole collection (any Spark data source) with a declared schema."""
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(path)


def normalize_charts(raw: DataFrame) -> DataFrame:
    """Type raw chart text: ``rank`` and ``streams`` as 64-bit integers,
    ``date`` as a date, other columns unchanged.

    ``try_cast`` turns a bad value into null instead of failing the job;
    integers written as ``12.0`` are read through a decimal."""
    def as_long(c):
        return F.coalesce(F.col(c).try_cast("bigint"),
                          F.col(c).try_cast("decimal(38,6)").try_cast("bigint"))
    return raw.withColumns({"rank": as_long("rank"), "date": F.col("date").try_cast("date"),
                            "streams": as_long("streams")})


def read_charts_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a header CSV of chart rows by column name and type it.

    ``multi_line`` allows line breaks inside quotes, but gives each file to one task."""
    return normalize_charts(_read_csv(spark, path, [f.name for f in schemas.CHART_ENTRIES], multi_line))


def read_charts_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Typed chart rows of header CSV files whose column orders may differ, with each row's ``file``.

    Files with the same header are read together.  A column that a file lacks
    is null, and unknown ones are dropped.  Quoted text may hold line breaks,
    so a file is read by one task."""
    columns = [f.name for f in schemas.CHART_ENTRIES]
    by_header = defaultdict(list)
    for path in paths:
        by_header[first_line(spark, path)].append(path)
    out = spark.createDataFrame([], T.StructType([*schemas.CHART_ENTRIES, T.StructField("file", T.StringType())]))
    for header, files in by_header.items():
        names = next(csv.reader([header.removeprefix("\ufeff")]), [])
        # Positions are given names of their own, since a header may repeat one.
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        if not names:
            continue
        raw = spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", True).csv(files)
        values = [F.col(f"_c{names.index(c)}") if c in names else F.lit(None).cast("string") for c in columns]
        out = out.unionByName(normalize_charts(raw.select(
            *(v.alias(c) for v, c in zip(values, columns)), F.col("_metadata.file_path").alias("file"))))
    return out


def read_labelled_csv(spark: SparkSession, path: str, text_col: str = "Tweet",
                      label_col: str = "Sentiment") -> DataFrame:
    """Read a labelled-posts CSV (quoted, multi-line text) as ``tweet, sentiment``."""
    raw = _read_csv(spark, path, [text_col, label_col], multi_line=True)
    return raw.select(F.col(text_col).alias("tweet"), F.col(label_col).alias("sentiment"))


def read_playlists_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed playlist API responses (one JSON document per file) with
    the declared nested schema."""
    return spark.read.schema(schemas.PLAYLIST_SNAPSHOTS).option("multiLine", True).json(path)


# --- sinks -----------------------------------------------------------------

def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a header CSV that reads back unchanged.

    Quotes are doubled (RFC 4180), white space is never trimmed and empty
    strings stay distinguishable from nulls.  Each task writes its own part
    file with a header, so the export is parallel and never funnels all rows
    through one task."""
    (df.write.mode("error").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", True).csv(path)


def append_new(df: DataFrame, store_path: str, key: Sequence[str]) -> int:
    """Append rows whose ``key`` is not yet in the store; return how many.

    Re-landing the same keys appends nothing, so a retried landing is safe."""
    spark = df.sparkSession
    new = df
    if path_exists(spark, store_path):
        stored = spark.read.parquet(store_path).select(*key).distinct()
        new = df.join(stored, list(key), "left_anti")
    return append_records(new, store_path)


def append_records(df: DataFrame, store_path: str) -> int:
    """Plain append (no deduplication), returning the number of rows.

    The rows are kept while they are counted and written, so the landing is
    computed once."""
    rows = df.persist()
    try:
        n = rows.count()
        rows.write.mode("append").parquet(store_path)
    finally:
        rows.unpersist()
    return n

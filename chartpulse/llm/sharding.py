"""Place documents on storage shards with a weighted hash tree.

Shards hang below racks and racks below regions.  Every shard draws a number
for every document: an exponential variate, made from a hash of the document
id and the shard, divided by the shard's weight.  A rack's draw is the
smallest draw below it, and so is a region's.  The document descends from
the root to the region, rack and shard with the smallest draw.

The smallest of several such variates is distributed like a single one whose
weight is their sum.  Each level is therefore chosen in proportion to the
weight below it, and a change of weight somewhere changes only the draws of
the nodes above it: documents move into a subtree that grew or out of one
that shrank, and nowhere else.  A new shard takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.session import work_dir

# Region -> rack -> shard -> weight.
Tree = dict[int, dict[int, dict[int, float]]]


def uniform_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, filled rack by rack.

    A shard's place depends on its number alone, so a larger tree extends a
    smaller one.
    """
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _draw(key: Column, shard: int, weight: float) -> Column:
    """An exponential variate with rate ``weight`` for each key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def tree_shard(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` descends to.  Shards of weight 0 take nothing."""
    def smallest(nodes: list[Column]) -> Column:
        return F.array_min(F.array(*nodes)) if len(nodes) > 1 else nodes[0]

    regions = []
    for racks in tree.values():
        below = []
        for shards in racks.values():
            leaves = [F.struct(_draw(key, s, w).alias("draw"), F.lit(s).alias("shard"))
                      for s, w in shards.items() if w > 0]
            if leaves:
                below.append(smallest(leaves))
        if below:
            regions.append(smallest(below))
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    return smallest(regions)["shard"]


def shard_documents(documents: DataFrame, tree: Tree, grown_tree: Tree | None = None) -> DataFrame:
    """Give every row of ``documents`` (doc_id, text) a shard and a slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... within the shard) and
    ``grown_shard``, the shard under ``grown_tree`` (null without one).

    A null text counts as no bytes; rows with a null id share one shard, and
    repeated rows share a shard but have slots of their own.  Other columns
    are ignored, and an empty table gives an empty result.

    Slots are numbered within the parts in which the rows were first read,
    and each part's first slot follows from a running sum over the parts, so
    no task ever holds a whole shard.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        F.col("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        tree_shard(F.col("doc_id"), tree).alias("shard"),
        (tree_shard(F.col("doc_id"), grown_tree) if grown_tree else F.lit(None).cast("int")).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"))
    # Parts and row numbers must not change between the two uses below.
    path = work_dir(spark, "shard-documents")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
             .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (placed.withColumn("within", within).join(first, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("within") - 1).alias("slot"), "grown_shard"))

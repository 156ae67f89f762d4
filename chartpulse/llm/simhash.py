"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it.  To find close fingerprints, each one gets a row in a pivot
table: its Hamming distances to a fixed set of reference fingerprints.  Two
fingerprints within ``d`` bits differ by at most ``d`` in every such distance,
so pairs with a larger difference anywhere are discarded, and only the rest
are compared bit by bit.

The tables are searched within buckets.  Fingerprints are cut into ``d + 1``
bit ranges; two within ``d`` bits agree on one of them at least, so each range
deals the fingerprints to buckets and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.llm.components import connected_components
from chartpulse.session import work_dir

SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 24, dtype=np.uint64)
# Fingerprints of a bucket that are compared in one go; larger buckets are tiled.
TILE = 4096
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash over shingles of ``shingle`` words; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    last = ends[min(shingle, len(words)) - 1:]
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at:min(n, at + (1 << 16))].tolist(), last[at:at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int, *more: str) -> DataFrame:
    """doc_id, fingerprint (a signed long with the same bits) and the columns ``more`` of every row."""
    chosen = documents.select(F.col("doc_id").cast("long"), "text", *more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "fingerprint", *more])

    return chosen.mapInArrow(run, ", ".join(["doc_id long, fingerprint long", *(f"{c} {chosen.schema[c].dataType.simpleString()}" for c in more)]))


def _find(parent: np.ndarray, i: np.ndarray) -> np.ndarray:
    root = parent[i]
    while True:
        above = parent[root]
        if np.array_equal(above, root):
            return root
        root = above


def close_links(bucket: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each bucket that lie within ``distance`` bits.

    ``bucket`` numbers the buckets.  Returns at most one link for each
    fingerprint: enough to connect whatever close pairs connect.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    key = bucket.astype(np.int64) * 256 + table[:, 0]
    order = np.argsort(key, kind="stable")
    key, prints, table = key[order], prints[order], table[order]
    # Partners further on in the same bucket whose first distance is near enough.
    partners = np.searchsorted(key, key + distance, side="right") - np.arange(len(key)) - 1
    parent = np.arange(len(key))
    done = np.concatenate(([0], np.cumsum(partners)))
    at = 0
    while at < len(key):
        to = max(at + 1, int(np.searchsorted(done, done[at] + _PAIRS_AT_ONCE, side="right")) - 1)
        n = partners[at:to]
        i = np.repeat(np.arange(at, to), n)
        j = i + 1 + np.arange(len(i)) - np.repeat(done[at:to] - done[at], n)
        for pivot in range(1, len(PIVOTS)):
            near = np.abs(table[i, pivot] - table[j, pivot]) <= distance
            i, j = i[near], j[near]
        close = np.bitwise_count(prints[i] ^ prints[j]) <= distance
        i, j = i[close], j[close]
        while len(i):
            a, b = _find(parent, i), _find(parent, j)
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        at = to
    root = _find(parent, np.arange(len(key)))
    linked = root != np.arange(len(key))
    return prints[linked], prints[root[linked]]


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between ``distinct`` fingerprints within ``distance`` bits.

    They connect what all close pairs connect, without listing every pair.
    Buckets above ``TILE`` fingerprints are dealt to tiles, and each pair of
    tiles meets in a task of its own.
    """
    cuts = [64 * k // (distance + 1) for k in range(distance + 2)]
    ranges = F.array(*[F.struct(F.lit(k).alias("range"), F.shiftrightunsigned(F.col("fingerprint"), low).bitwiseAND(
        F.lit((1 << (high - low)) - 1)).alias("bits")) for k, (low, high) in enumerate(zip(cuts, cuts[1:]))])
    dealt = distinct.select("fingerprint", F.inline(ranges))
    large = dealt.groupBy("range", "bits").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    tiled = (dealt.join(large, ["range", "bits"], "left")
             .withColumn("tiles", F.coalesce(F.ceil(F.col("n") / TILE), F.lit(1)))
             .withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("range", "bits", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "fingerprint"))
    columns = ["range", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            changes = np.any(rows[1:] != rows[:-1], axis=1)
            a, b = close_links(np.concatenate(([0], np.cumsum(changes))), prints, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        rows, prints = np.empty((0, 4), dtype=np.int64), np.empty(0, dtype=np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate((rows, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(4)], axis=1)))
            prints = np.concatenate((prints, batch.column(4).to_numpy().view(np.uint64)))
            # The last bucket may go on in the next batch.
            whole = int(np.flatnonzero(np.any(rows != rows[-1], axis=1))[-1]) + 1 if np.any(rows != rows[-1]) else 0
            if whole:
                yield links(rows[:whole], prints[:whole])
                rows, prints = rows[whole:], prints[whole:]
        if len(rows):
            yield links(rows, prints)

    return tiled.repartition(*columns).sortWithinPartitions(*columns).mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, *more: str) -> DataFrame:
    """Group ``documents`` (doc_id, text) by chains of close fingerprints.

    Returns for each row ``doc_id``, ``fingerprint`` (a signed long),
    ``component_id``, the smallest doc_id that chains of fingerprints within
    ``distance`` bits reach, ``root``, a fingerprint that no other group has,
    and the columns ``more``.

    Null, empty and blank texts have fingerprint 0 and are grouped like any
    other.  Null ids never name a group unless all its ids are null.  Repeated
    rows each get their row.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "fingerprints")
    found = fingerprints(documents, shingle, *more)
    found.write.parquet(path)
    prints = spark.read.schema(found.schema).parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "root", *more)

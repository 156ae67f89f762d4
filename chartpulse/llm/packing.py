"""Pack documents into training sequences of a fixed length.

Every document becomes token ids plus an end id.  It is cut into pieces of at
most one sequence, and the pieces are packed by first-fit decreasing: from
the longest to the shortest, each goes into the first sequence with room.
A tournament tree over the free room of all sequences finds that one in
logarithmic time.  Packing runs in random groups of pieces, whose size is
bounded, so groups are independent of each other and of the corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.llm.tokens import broadcast_tokenizer, worker_encoder
from chartpulse.session import work_dir

END_ID = 1
SEQUENCE = 2048
# Pieces that are packed together, on average.
GROUP = 20_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every length; ties keep their order."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    # Each node holds the most free room of the bins below it.
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        node //= 2
        while node:
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
            node //= 2
    return bins, offsets


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Cut every document into pieces of at most ``sequence`` ids.

    Returns one row for each piece: doc_id, start (its document's ids before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers) and doc_tokens (all ids of the document, the end id included).
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows: list[list] = [[], [], [], [], []]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), sequence):
                        piece = ids[start:start + sequence]
                        for column, value in zip(rows, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_documents(documents: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of ``sequence`` ids.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the place of the piece's first id in that sequence.  Offsets
    leave no gap from 0 on.

    A null or empty text is a document of its end id alone.  Repeated rows
    are packed as often as they occur, a null id stays null, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "token-pieces")
    token_pieces(documents, tokenizer_path, sequence, end_id).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.schema(PIECES + ", row long").parquet(path)
    groups = max(1, -(-pieces.count() // GROUP))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence)
        number = group["group"].to_numpy() * (1 << 32) + bins
        return group.assign(sequence_id=number, offset=offsets).drop(columns=["row", "group"])

    return (pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("long"))
            .groupBy("group").applyInPandas(pack, PIECES + ", sequence_id long, offset long"))

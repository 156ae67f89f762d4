"""Write a tokenised corpus as flat binary files, and read it back.

Each part of the corpus is three files of little-endian numbers:

``<part>.ids``      unsigned token ids one after the other, 16 or 32 bits wide
``<part>.offsets``  64-bit offsets: where each document starts in the part, then its end
``<part>.docs``     64-bit document ids

Parts follow each other in ascending document order (null ids first).  The
place of a part in the whole corpus is the sum of the lengths of the parts
before it.  Readers map the files into memory.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.llm.tokens import broadcast_tokenizer, worker_encoder

END_ID = 0
PARTS = "part long, path string, width long, null_ids long, documents long, tokens long"
_INT64 = "<i8"


def _numbers(path: str, kind: str) -> np.ndarray:
    """The numbers in a file, mapped into memory where its file system allows that."""
    store, name = fs.FileSystem.from_uri(path)
    if store.get_file_info(name).size == 0:
        return np.empty(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(name).read_buffer(), dtype=kind)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_buffer(), dtype=kind)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> list[dict]:
    """Encode ``documents`` (doc_id, text), append ``end_id`` to each, and write the files.

    Returns the manifest: a row for each part, in order, with ``base``, the
    number of ids before it.  A repeated task writes files with new names, and
    only the ones in the manifest count.  ``folder`` must be shared by all
    executors.  A null text is an empty one; repeated rows are written as
    often as they occur; other columns are ignored.
    """
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rsplit("/", 1)[0])
        count = total = nulls = 0
        with (store.open_output_stream(f"{name}.ids") as ids_file, store.open_output_stream(f"{name}.offsets") as offsets_file,
              store.open_output_stream(f"{name}.docs") as docs_file):
            offsets_file.write(np.zeros(1, dtype=_INT64).tobytes())
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    rows = batch.slice(at, 256)
                    encoded = encoder.encode([t or "" for t in rows.column(1).to_pylist()])
                    for ids in encoded:
                        ids_file.write(np.append(ids, end_id).astype(kind).tobytes())
                    ends = total + np.cumsum([len(ids) + 1 for ids in encoded])
                    offsets_file.write(ends.astype(_INT64).tobytes())
                    docs_file.write(rows.column(0).fill_null(0).to_numpy().astype(_INT64).tobytes())
                    count, total, nulls = count + len(encoded), int(ends[-1]), nulls + rows.column(0).null_count
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "width": int(kind[-1]), "null_ids": nulls,
                                           "documents": count, "tokens": total}])

    ordered = documents.select(F.col("doc_id").cast("long"), "text", F.crc32(F.col("text").cast("binary")).alias("tie"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    manifest = sorted((r.asDict() for r in ordered.mapInArrow(run, PARTS).collect()), key=lambda r: r["part"])
    bases = accumulate((r["tokens"] for r in manifest), initial=0)
    return [r | {"base": base} for r, base in zip(manifest, bases)]


def read_token_files(spark: SparkSession, manifest: list[dict]) -> DataFrame:
    """One row for each document in the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = _numbers(f"{part['path']}.ids", f"<u{part['width']}")
                offsets = _numbers(f"{part['path']}.offsets", _INT64)
                docs = _numbers(f"{part['path']}.docs", _INT64)
                for at in range(0, len(docs), 4096):
                    bounds = offsets[at:at + 4097]
                    crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                    rows = np.arange(at, at + len(crcs))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[at:at + 4096], mask=rows < part["null_ids"]), pa.array(part["base"] + bounds[:-1]),
                         pa.array(np.diff(bounds)), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.createDataFrame([tuple(r.values()) for r in manifest], PARTS + ", base long")
    return parts.repartition(max(1, len(manifest))).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

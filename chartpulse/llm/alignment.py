"""Line up the tokens of two tokenizers over the same texts.

The first tokenizer is a byte-level BPE (``tokenizers`` JSON file), the second
a sentencepiece BPE model.  Both see a text with one space before it.  Where
tokens of both end at the same byte, a group ends; tokens whose byte ranges
overlap are linked.  For each linked pair of ids it is counted how many
documents have it, so that the usual counterpart of an id stands out.

Two passes align the texts:

1. Each task counts the documents of its pairs.  Every distinct pair then gets
   a number by a minimal perfect hash, built in ``BUCKETS`` parts.  The tasks'
   counts become dense vectors in the order of these numbers, which are summed
   up a tree.
2. The texts are aligned again, and the counts of their links looked up.  A
   number only counts if the pair stored under it is the one looked for.

The table of pairs is used ``PAIRS_AT_ONCE`` at a time, whatever its size.

Neither tokenizer merges across a space or line break between two other
characters, so texts are cut there, and a worker aligns each segment once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.session import work_dir

BUCKETS = 256
PAIRS_AT_ONCE = 4_000_000
# Segments that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 700_000, 60
# Characters that are aligned together, and pairs that a task gathers before it passes them on.
TEXT_AT_ONCE, GATHERED = 4_000_000, 2_000_000
FAN_IN = 16
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
_MARK = "\x00"
# How a byte-level BPE splits a text before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """The bytes of each token in a byte-level tokenizer file, without special tokens.

    Such files write a byte as its Latin-1 character if that is visible, and
    number the other bytes upwards from U+0100.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    content = json.loads(definition)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for: U+2581 is a space, and ``<0xHH>`` one byte."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


@dataclass
class Aligned:
    """Segments in a row: per segment its tokens, groups and links, and whether both tokenizers keep its bytes."""

    figures: np.ndarray  # n_a, n_b, n_groups, n_links, 1 if the bytes differ
    pairs: np.ndarray  # of all links, segment by segment
    groups: list[str]


class Aligner:
    """Aligns texts, each distinct segment once."""

    def __init__(self, definition: str, model: bytes):
        tokens = byte_level_tokens(definition)
        self.a = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.a_bytes[i] = token
        self.b_bytes = piece_bytes(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.written = [np.array([f"{i}{end}" for i in range(n)], dtype=object)
                        for n, end in ((len(self.a_bytes), ","), (len(self.a_bytes), "|"), (len(self.b_bytes), ","), (len(self.b_bytes), ";"))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.figures = np.zeros((0, 5), dtype=np.int64)
        self.starts, self.pairs = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.groups: list[str] = []

    def align(self, segments: list[str]) -> Aligned:
        """Align segments that follow each other safely."""
        text = " ." + "".join(segments)  # the first segment may start with a line break, which a leading space would change
        a, b = np.array(self.a.encode_ordinary(text)), np.array(self.b.encode(text[1:]))
        raw = text.encode()
        if b"".join([self.a_bytes[i] for i in a]) != raw or b"".join([self.b_bytes[i] for i in b]) != raw:
            if len(segments) == 1:
                return Aligned(np.array([[0, 0, 0, 0, 1]]), np.zeros(0, dtype=np.int64), [""])
            half = len(segments) // 2
            one, other = self.align(segments[:half]), self.align(segments[half:])
            return Aligned(np.concatenate([one.figures, other.figures]), np.concatenate([one.pairs, other.pairs]), one.groups + other.groups)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        either = _distinct(np.concatenate([ends_a, ends_b]))
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        at = 2 + np.cumsum([0] + [len(s.encode()) for s in segments])
        counts = [np.searchsorted(ends, at, "right") for ends in (ends_a, ends_b, both, either)]
        pairs = a[np.searchsorted(ends_a, either)] << 32 | b[np.searchsorted(ends_b, either)]
        figures = np.stack([*(np.diff(c) for c in counts), np.zeros(len(segments), dtype=np.int64)], axis=1)
        return Aligned(figures, pairs[counts[3][0]:], self._write_groups(a, b, ends_a, ends_b, both, counts))

    def _write_groups(self, a, b, ends_a, ends_b, both, counts) -> list[str]:
        """``a1,a2|b1;a3|b2``: the ids of each group in a segment."""
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        last_a, last_b = both[group_a] == ends_a, both[group_b] == ends_b
        comma_a, bar, comma_b, semicolon = self.written
        ids = np.concatenate([np.where(last_a, bar[a], comma_a[a]), np.where(last_b, semicolon[b], comma_b[b])])
        ids = ids[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        places = (counts[0] + counts[1]).tolist()
        return ["".join(ids[start:end])[:-1] for start, end in zip(places, places[1:])]

    def _learn(self, segments: Iterable[str]) -> None:
        """Align new segments.  One that ends in white space can't be followed by another."""
        segments = list(segments)
        inner = [s for s in segments if not s[-1].isspace()]
        for run in ([inner] if inner else []) + [[s] for s in segments if s[-1].isspace()]:
            found = self.align(run)
            self.known.update(zip(run, range(len(self.groups), len(self.groups) + len(run))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(found.figures[:, 3])])
            self.figures = np.concatenate([self.figures, found.figures])
            self.pairs = np.concatenate([self.pairs, found.pairs])
            self.groups += found.groups

    def segments(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's segments, in order; an empty text has none."""
        if len(self.groups) > REMEMBERED:
            self.forget()
        cut = [[] if not t else [_MARK] if _MARK in t else f" {t}".replace(" ", _MARK + " ").replace("\n", _MARK + "\n").split(_MARK)[1:]
               for t in texts]
        new = {s for segments in cut for s in segments if s not in self.known}
        # White space that touches white space can't be cut everywhere.
        odd = {s for s in new if len(s) < 2 or s[1].isspace() or s[-1].isspace()}
        passing = set()
        if odd:
            new -= odd
            for i, segments in enumerate(cut):
                if not odd.isdisjoint(segments):
                    cut[i] = _SAFE_CUT.split(f" {texts[i]}")
                    passing.update(s for s in cut[i] if s not in self.known)
        self._learn(new | passing)
        numbers = [np.fromiter(map(self.known.__getitem__, segments), dtype=np.int64, count=len(segments)) for segments in cut]
        for segment in passing | {s for s in new if len(s) > LONGEST}:
            del self.known[segment]
        return numbers

    def pairs_of(self, numbers: np.ndarray) -> np.ndarray:
        """The distinct pairs of some segments."""
        numbers = _distinct(numbers)
        if self.figures[numbers, 4].any():
            return self.pairs[:0]
        sizes = self.figures[numbers, 3]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return _distinct(self.pairs[np.repeat(self.starts[numbers], sizes) + within])


_aligners: dict[int, Aligner] = {}


def _worker_aligner(files) -> Aligner:
    """The aligner of this Python worker."""
    key = hash(files.value)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*files.value)
    return _aligners[key]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of the batches with a bounded length of text, which is the last column; null is empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
        start, length = 0, 0
        for i, text in enumerate(texts):
            length += len(text)
            if length > TEXT_AT_ONCE or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start:i + 1]
                start, length = i + 1, 0


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-mixed 64-bit values of ``keys``, different for each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, -1) % np.uint64(BUCKETS)).astype(np.int32)


def build_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct keys.

    On each level, every key left has a place, and those alone at theirs set
    its bit; the others go on.  A key's number is the count of bits before
    its own.  Returns the sizes of the levels, all bits, and the keys in the
    order of their numbers.
    """
    sizes, bits, ordered = [], [], []
    while len(keys):
        size = 2 * len(keys)
        place = (_hash(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        stays = alone[place]
        ordered.append(keys[stays][np.argsort(place[stays])])
        sizes.append(size)
        bits.append(alone)
        keys = keys[~stays]
    return sizes, np.concatenate(bits), np.concatenate(ordered)


class PairTable:
    """Finds the numbers of pairs in some buckets, and holds what is stored under them."""

    def __init__(self, rows: list):
        levels = max((len(r["sizes"]) for r in rows), default=0)
        self.sizes, self.starts = np.zeros((BUCKETS, levels), dtype=np.int64), np.zeros((BUCKETS, levels), dtype=np.int64)
        at = 0
        for row in rows:
            count = len(row["sizes"])
            self.sizes[row["bucket"], :count] = row["sizes"]
            self.starts[row["bucket"], :count] = at + np.cumsum([0, *row["sizes"][:-1]])
            at += sum(row["sizes"])
        self.bits = np.concatenate([np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=sum(r["sizes"])) for r in rows] or [np.zeros(0, np.uint8)])
        self.before = np.cumsum(self.bits, dtype=np.int32) - self.bits
        self.keys = np.concatenate([np.frombuffer(r["keys"], np.int64) for r in rows] or [np.zeros(0, np.int64)])
        self.buckets = {r["bucket"]: len(r["keys"]) // 8 for r in rows}
        self.counts = self.best = np.zeros(0, np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's number, or -1 if it isn't in the table."""
        found, left, bucket = np.full(len(pairs), -1, dtype=np.int64), np.arange(len(pairs)), _bucket(pairs)
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[bucket[left], level] > 0]
            place = self.starts[bucket[left], level] + (
                _hash(pairs[left], level) % self.sizes[bucket[left], level].astype(np.uint64)).astype(np.int64)
            here = self.bits[place] == 1
            number = self.before[place[here]]
            same = self.keys[number] == pairs[left[here]]
            found[left[here][same]] = number[same]
            left = left[~here]
        return found


def _count_pairs(docs: DataFrame, files) -> DataFrame:
    """For each task and pair, the number of the task's documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, gathered, size = _worker_aligner(files), [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            pairs, counts = (np.concatenate(c) for c in zip(*gathered))
            distinct, place = np.unique(pairs, return_inverse=True)
            return distinct, np.bincount(place, weights=counts).astype(np.int64)

        def rows() -> pa.RecordBatch:
            pairs, counts = summed()
            return pa.RecordBatch.from_arrays([pa.array(_bucket(pairs)), pa.array(pairs), pa.array(counts)], ["bucket", "pair", "docs"])

        for _, texts in _portions(batches):
            found = np.concatenate([aligner.pairs_of(numbers) for numbers in aligner.segments(texts)])
            gathered.append(np.unique(found, return_counts=True))
            size += len(gathered[-1][0])
            if size > GATHERED:
                gathered = [summed()]
                size = len(gathered[0][0])
                if size > GATHERED // 2:
                    yield rows()
                    gathered, size = [], 0
        if size:
            yield rows()

    return docs.select("text").mapInArrow(count, "bucket int, pair long, docs long")


def _hash_buckets(pairs: DataFrame) -> DataFrame:
    """The minimal perfect hash of each bucket's distinct pairs."""
    def build(table: pa.Table) -> pa.Table:
        sizes, bits, keys = build_hash(table.column("pair").to_numpy())
        return pa.table({"bucket": table.column("bucket")[:1], "sizes": pa.array([sizes], pa.list_(pa.int64())),
                         "bits": pa.array([np.packbits(bits).tobytes()]), "keys": pa.array([keys.tobytes()])})

    return pairs.select("bucket", "pair").distinct().groupBy("bucket").applyInArrow(
        build, "bucket int, sizes array<long>, bits binary, keys binary")


def _sum_counts(partial: DataFrame, table: PairTable) -> DataFrame:
    """The counts of all tasks for the pairs of ``table``: one dense vector for each bucket, summed up a tree."""
    shared = partial.sparkSession.sparkContext.broadcast(table)

    def spread_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        dense = np.zeros(len(table.keys), dtype=np.int64)
        for batch in batches:
            number = table.find(batch.column(1).to_numpy())
            np.add.at(dense, number[number >= 0], batch.column(2).to_numpy()[number >= 0])
        parts = np.split(dense, np.cumsum(list(table.buckets.values()))[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(table.buckets), pa.int32()), pa.array([TaskContext.get().partitionId()] * len(parts), pa.int32()),
             pa.array([p.tobytes() for p in parts], pa.binary())], ["bucket", "branch", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
        return pa.table({"bucket": table.column("bucket")[:1], "branch": table.column("branch")[:1], "counts": pa.array([total.tobytes()])})

    schema = "bucket int, branch int, counts binary"
    chosen = partial.where(F.col("bucket").isin(list(table.buckets)))
    branches, vectors = chosen.rdd.getNumPartitions(), chosen.mapInArrow(spread_out, schema)
    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = (vectors.withColumn("branch", (F.col("branch") / FAN_IN).cast("int"))
                   .groupBy("bucket", "branch").applyInArrow(add, schema))
    return vectors.select("bucket", "counts")


def _highest_counts(stored: DataFrame) -> dict[int, int]:
    """For each first id, its highest count with any second id: at most one row for each id of the vocabulary."""
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0), batch.column(1)):
                ids, place = np.unique(np.frombuffer(keys.as_py(), np.int64) >> 32, return_inverse=True)
                most = np.zeros(len(ids), dtype=np.int64)
                np.maximum.at(most, place, np.frombuffer(counts.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(most)], ["id", "most"])

    rows = stored.select("keys", "counts").mapInArrow(highest, "id long, most long").groupBy("id").agg(F.max("most").alias("most"))
    return {r["id"]: r["most"] for r in rows.collect()}


def _look_up(shared, files, last: bool) -> Callable:
    """Align texts again and add up the counts of their links; ``last`` gives the figures instead of the text."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, table = _worker_aligner(files), shared.value
        aligner.forget()
        values = np.zeros((0, 2), dtype=np.int64)
        for batch, texts in _portions(batches):
            numbers = aligner.segments(texts)
            if len(values) > len(aligner.groups):
                values = values[:0]
            if len(values) < len(aligner.groups):  # the counts of segments aligned just now
                start = aligner.starts[len(values)]
                place = table.find(aligner.pairs[start:])
                of_link = np.where(place[:, None] >= 0, np.stack([table.best, table.counts], axis=1)[place] if len(table.keys) else 0, 0)
                sums = np.concatenate([np.zeros((1, 2), dtype=np.int64), np.cumsum(of_link, axis=0)])
                values = np.concatenate([values, np.diff(sums[aligner.starts[len(values):] - start], axis=0)])
            figures = np.array([aligner.figures[n].sum(axis=0) for n in numbers])
            found = np.array([values[n].sum(axis=0) for n in numbers])
            lost = figures[:, 4] > 0
            figures[lost], found[lost] = 0, 0
            n_best, count_sum = (pa.array(found[:, i] + batch.column(1 + i).to_numpy()) for i in (0, 1))
            if not last:
                yield pa.RecordBatch.from_arrays([batch.column(0), n_best, count_sum, batch.column(3)], batch.schema.names)
                continue
            groups = ["" if none else ";".join([aligner.groups[i] for i in n.tolist()]) for none, n in zip(lost, numbers)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(figures[:, i]) for i in range(4)), n_best, count_sum, pa.array(groups, pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return look_up


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the tokens of both tokenizers in each text of ``docs`` (doc_id, text).

    Returns for every row ``doc_id``; the numbers of tokens (``n_a``, ``n_b``),
    groups and links; ``n_best``, the links whose pair is the most common one
    of its first id (ties included); ``count_sum``, the documents that have
    the pair, summed over links; and ``groups``, the ids as
    ``a1,a2|b1;a3|b2``.

    Special strings are ordinary text.  Texts that are null or empty, or whose
    bytes a tokenizer doesn't keep (such as U+2581, which reads back as a
    space), have no tokens: zeros and an empty string.  Repeated rows count
    each time; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(byte_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        files = spark.sparkContext.broadcast((definition.read(), model.read()))
    path = work_dir(spark, "token-alignment")
    _count_pairs(docs, files).write.parquet(f"{path}/partial")
    partial = spark.read.schema("bucket int, pair long, docs long").parquet(f"{path}/partial")
    _hash_buckets(partial).write.parquet(f"{path}/hash")
    hashed = spark.read.schema("bucket int, sizes array<long>, bits binary, keys binary").parquet(f"{path}/hash")

    portions, size = [[]], 0
    for row in hashed.select("bucket", (F.length("keys") / 8).cast("long").alias("n")).orderBy("bucket").collect():
        if portions[-1] and size + row["n"] > pairs_at_once:
            portions.append([])
            size = 0
        portions[-1].append(row["bucket"])
        size += row["n"]
    for i, buckets in enumerate(portions):
        chosen = hashed.where(F.col("bucket").isin(buckets))
        counts = _sum_counts(partial, PairTable(chosen.orderBy("bucket").collect())) if buckets else chosen.select("bucket", F.col("keys").alias("counts"))
        chosen.join(counts, "bucket").write.parquet(f"{path}/counts/portion={i}")
    stored = spark.read.parquet(f"{path}/counts")
    highest = _highest_counts(stored)
    most = np.zeros(max(highest, default=0) + 1, dtype=np.int64)
    most[list(highest)] = list(highest.values())

    zero = F.lit(0).cast("long")
    rows = docs.select("doc_id", zero.alias("n_best"), zero.alias("count_sum"), "text")
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in figures)}, groups string"
    for i in range(len(portions)):
        content = stored.where(F.col("portion") == i).orderBy("bucket").collect()
        table = PairTable(content)
        table.counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in content] or [table.counts])
        table.best = (table.counts == most[table.keys >> 32]).astype(np.int64)
        last = i == len(portions) - 1
        rows = rows.mapInArrow(_look_up(spark.sparkContext.broadcast(table), files, last), schema if last else rows.schema)
        if not last:
            rows.write.parquet(f"{path}/rows-{i}")
            rows = spark.read.parquet(f"{path}/rows-{i}")
    return rows

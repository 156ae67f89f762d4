"""Remove passages that documents repeat, by sorting suffixes across the corpus.

A byte is removed when it lies in a string of ``length`` bytes that also
starts in a document with a smaller id.

Sorting the suffix at every byte of a large corpus would move it many times
over, so suffixes that can't match anything are left out first.  Every
window of ``length`` bytes has an anchor: its short substring with the smallest
hash.  Equal windows have equal anchors, so a window matters only if another
document has the same anchor.  A sieve remembers the shared ones; it grows with
the corpus up to a fixed size.  What it lets through by accident is sorted too
and matches nothing.

The suffixes that are left are dealt to buckets in order of their anchor's
leading bytes, at splitters taken from a sample.  Each bucket sorts its
suffixes by multikey quicksort, eight bytes at a time, and compares
neighbours.  Equal leading bytes never part, so no match crosses from one
bucket to the next; removed stretches that do are joined by document at the end.

A passage that very many documents share would fill its bucket.  So each task
first settles equal stretches of its own texts: only those of the smallest id
go to the bucket, and the others are known to be repeated.

The text around a common line differs from document to document, so this leaves
most stretches of the line's anchor.  An anchor with more stretches than a
bucket should hold is therefore taken apart: each of its windows goes to a bucket
by a hash of all its bytes, where only equal windows need to meet, and each task
sends a window for its smallest document only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
_ANCHOR = 20
# Windows that one record stands for, at most.
_STRETCH = 32
_FIRST = np.iinfo(np.int64).min
_LAST = np.iinfo(np.uint64).max
# The sieve has 2 to the power of these many bits (16 to 64 MB): about one for each 8 bytes of text, as far as that goes.
SIEVE_BITS = 27, 29
BUCKET_RECORDS = 60_000
# Stretches that are taken apart into windows at a time.
_PIECE = 8192
_BATCH_BYTES = 5 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15


def _substring_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``size`` bytes, built from those of half the size."""
    part, part_size = text.astype(np.uint64) + np.uint64(1), 1
    whole, whole_size = np.zeros(len(text) + 1, dtype=np.uint64), 0
    while True:
        if size & part_size:
            n = len(text) - whole_size - part_size + 1
            shift = np.uint64(pow(_MULTIPLIER, part_size, 1 << 64))
            whole, whole_size = whole[:n] * shift + part[whole_size:whole_size + n], whole_size + part_size
        if 2 * part_size > size:
            break
        part = part[:-part_size] * np.uint64(pow(_MULTIPLIER, part_size, 1 << 64)) + part[part_size:]
        part_size *= 2
    whole ^= whole >> np.uint64(31)
    whole *= np.uint64(0xD6E8FEB86659FD93)
    return whole ^ (whole >> np.uint64(32))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    least, covered = values, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    return np.minimum(least[:len(least) - (width - covered)], least[width - covered:]) if covered < width else least


def stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, number of windows, anchor hash."""
    if len(text) < length:
        none = np.empty(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    hashes = _substring_hashes(text, _ANCHOR)
    width = length - _ANCHOR + 1
    least = _least_in_windows(hashes, width)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    count = np.diff(np.append(first, len(least)))
    if count.max() > _STRETCH:  # repetitive text
        pieces = -(-count // _STRETCH)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(first, pieces) + nth * _STRETCH
        count = np.minimum(np.repeat(count, pieces) - nth * _STRETCH, _STRETCH)
    return first, count, least[first]


def leading_bits(anchor: np.ndarray, bits: int) -> np.ndarray:
    """An even number from 0 for each anchor hash.  The hashes are the smallest of many, so their own leading bits are mostly zeros."""
    return (anchor * np.uint64(_MULTIPLIER)) >> np.uint64(64 - bits)


def _anchor_keys(text: np.ndarray, first: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """The bytes of each anchor."""
    hashes = _substring_hashes(text, _ANCHOR)
    at = first + np.argmax(hashes[first[:, None] + np.arange(length - _ANCHOR + 1)] == anchor[:, None], axis=1)
    return np.ascontiguousarray(text[at[:, None] + np.arange(_ANCHOR)]).view(f"S{_ANCHOR}").ravel()


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of 64-bit words; only rows that tie so far look at the next word.

    Returns the order and, for each place in it, whether the row differs from
    the one before.
    """
    order = np.argsort(words[:, 0], kind="stable")
    first = words[order, 0]
    new = np.concatenate(([True], first[1:] != first[:-1]))
    for column in range(1, words.shape[1]):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        group, key = np.cumsum(new)[tied], words[order[tied], column]
        by = np.lexsort((key, group))
        order[tied], key = order[tied][by], key[by]
        new[tied[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    return order, new


def _as_words(rows: np.ndarray) -> np.ndarray:
    """Byte rows as big-endian 64-bit words, padded with zeros."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), dtype=np.uint8)
    padded[:, :rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each byte row."""
    words = _as_words(rows)
    factors = np.array([pow(_MULTIPLIER, k + 1, 1 << 64) for k in range(words.shape[1])], dtype=np.uint64)
    return (words * factors).sum(axis=1, dtype=np.uint64) >> np.uint64(32)


def _windows(texts: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the records: its record, its place there and its bytes."""
    row, offset = np.nonzero(np.arange(_STRETCH) < count[:, None])
    return row, offset, np.lib.stride_tricks.sliding_window_view(texts, length, axis=1)[row, offset]


def repeated_windows(rows: np.ndarray, count: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Which windows of each record also occur in one with a smaller document id.

    ``rows`` has the text of each record, padded with zeros, and ``count`` its
    windows.  The result has a column for each window.
    """
    # Records with equal text stand together, with their smallest document.
    order, new = multikey_sort(np.column_stack((_as_words(rows), count.astype(np.uint64))))
    text_of = np.empty(len(rows), dtype=np.int64)
    text_of[order] = np.cumsum(new) - 1
    at = np.flatnonzero(new)
    texts, counts, docs = rows[order[at]], count[order[at]], np.minimum.reduceat(doc[order], at)

    row, offset, windows = _windows(texts, counts, length)
    order, new = multikey_sort(_as_words(windows))
    at = np.flatnonzero(new)
    smallest = np.full((len(texts), _STRETCH), np.iinfo(np.int64).max)
    least = np.repeat(np.minimum.reduceat(docs[row[order]], at), np.diff(np.append(at, len(order))))
    smallest[row[order], offset[order]] = least
    return smallest[text_of] < doc[:, None]


def repeated_stretches(text: np.ndarray, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which records equal one with a smaller document id as a whole."""
    order, new = multikey_sort(np.column_stack((_as_words(text), count.astype(np.uint64))))
    smallest = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    repeated = np.empty(len(doc), dtype=bool)
    repeated[order] = doc[order] > smallest[np.cumsum(new) - 1]
    return repeated


def joined(start: np.ndarray, end: np.ndarray, *owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last of each run of stretches that have the same owner and touch."""
    order = np.lexsort((start, *owner))
    apart = start[order[1:]] > end[order[:-1]]
    for part in owner:
        apart |= part[order[1:]] != part[order[:-1]]
    edge = np.flatnonzero(apart) + 1
    return order[np.append(0, edge)[:len(order)]], order[np.append(edge, len(order))[:len(order)] - 1]


def lone_windows(text: np.ndarray, count: np.ndarray, doc: np.ndarray, tie: np.ndarray, first: np.ndarray,
                 length: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Take records apart into single windows and settle the equal ones.

    Returns the stretches that repeat a smaller document (doc, tie, start, end)
    and the windows that are left (text, doc, tie, first, more).  Equal windows
    of one text that touch are one, which covers ``more`` bytes behind the window.
    """
    row, offset, windows = _windows(text, count, length)
    doc, tie, first = doc[row], tie[row], first[row] + offset
    order, new = multikey_sort(_as_words(windows))
    same = np.empty(len(order), dtype=np.int64)
    same[order] = np.cumsum(new) - 1
    known = doc > np.minimum.reduceat(doc[order], np.flatnonzero(new))[same]
    at, last = (np.flatnonzero(known)[k] for k in joined(first[known], first[known] + length, tie[known], doc[known]))
    settled = doc[at], tie[at], first[at], first[last] + length
    left = ~known
    at, last = (np.flatnonzero(left)[k] for k in joined(first[left], first[left] + length, tie[left], doc[left], same[left]))
    return settled, (windows[at], doc[at], tie[at], first[at], first[last] - first[at])


def packed(values: np.ndarray) -> bytes:
    """Compress a column; the first bytes of all numbers come first, then the second ones, so small numbers take little room."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes())


def unpacked(column: bytes, kind: str) -> np.ndarray:
    """The values that :func:`packed` compressed."""
    raw = np.frombuffer(zstandard.decompress(column), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def _spans_by_block(doc: np.ndarray, tie: np.ndarray, start: np.ndarray, end: np.ndarray, blocks: int) -> Iterator[tuple[int, bytes]]:
    """The stretches to remove, as packed rows for each block of documents."""
    block = (doc * 1_000_003 + tie) % blocks
    order = np.argsort(block, kind="stable")
    spans = np.column_stack((doc, tie, start, end)).astype("<i8")[order]
    for rows in np.split(np.arange(len(order)), np.flatnonzero(np.diff(block[order])) + 1):
        if len(rows):
            yield int(block[order[rows[0]]]), spans[rows].tobytes()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Lists of (doc_id, text checksum, bytes) with a bounded total size; null ids come first in order."""
    held, size = [], 0
    for batch in batches:
        for doc_id, tie, text in zip(*(batch.column(c) for c in range(3))):
            raw = np.frombuffer(text.as_buffer(), dtype=np.uint8) if text.is_valid and len(text.as_buffer()) else np.empty(0, np.uint8)
            held.append((_FIRST if not doc_id.is_valid else doc_id.as_py(), tie.as_py(), raw))
            size += len(raw)
            if size >= _BATCH_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _anchor_sieve(texts: DataFrame, length: int, slice_bits: int, sieve_bits: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One bit for each hash range; set if anchors in it occur in several documents.

    Also returns the leading hash bits of the anchors that have more stretches than
    a bucket should hold, in order and with a largest number at the end, and how
    many stretches these have.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _texts(batches):
            found = [stretches(raw, length)[2] for _, _, raw in held]
            codes = leading_bits(np.concatenate(found), 32 + slice_bits)
            doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
            order = np.argsort(codes, kind="stable")
            codes, doc = codes[order], doc[order]
            at = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.empty(0, np.int64)
            several = doc[at] != doc[np.append(at[1:], len(codes)) - 1] if len(at) else np.empty(0, bool)
            codes, times = codes[at], (np.diff(np.append(at, len(codes))) << 1 | several).astype("<u4")
            ends = np.searchsorted(codes >> np.uint64(32), np.arange((1 << slice_bits) + 1))
            # The codes are in order, so the steps between them are small.
            rows = [(k, packed(np.diff(codes[a:b].astype("<u4"), prepend=np.uint32(0))), packed(times[a:b]))
                    for k, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["slice", "codes", "times"])

    def mark(key: tuple, table: pa.Table) -> pa.Table:
        codes = np.concatenate([np.cumsum(unpacked(c.as_py(), "<u4"), dtype="<u4") for c in table.column("codes")])
        times = np.concatenate([unpacked(t.as_py(), "<u4") for t in table.column("times")])
        both = np.sort(codes.astype(np.uint64) << np.uint64(32) | times)
        codes, times = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        at = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        shared = (np.diff(np.append(at, len(codes))) > 1) | (np.bitwise_or.reduceat(times, at) & np.uint64(1) == 1)
        bits = np.zeros(1 << (sieve_bits - slice_bits), dtype=bool)
        bits[codes[at[shared]] >> np.uint64(32 - sieve_bits + slice_bits)] = True
        total = np.add.reduceat(times >> np.uint64(1), at)
        common = total > BUCKET_RECORDS
        leading = np.uint64(key[0].as_py() << 32) | codes[at[common]]
        return pa.table({"slice": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()],
                         "common": [leading.astype("<u8").tobytes()], "records": [int(total[common].sum())]})

    marked = (texts.mapInArrow(gather, "slice long, codes binary, times binary")
              .groupBy("slice").applyInArrow(mark, "slice long, bits binary, common binary, records long"))
    sieve = np.zeros((1 << slice_bits, 1 << (sieve_bits - slice_bits - 3)), dtype=np.uint8)
    common, records = [np.array([_LAST], dtype="<u8")], 0
    for row in marked.toLocalIterator():
        sieve[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
        common.append(np.frombuffer(row["common"], dtype="<u8"))
        records += row["records"]
    return sieve.ravel(), np.sort(np.concatenate(common)), records


def _kept(sieve: np.ndarray, raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first, count, anchor = stretches(raw, length)
    cell = leading_bits(anchor, len(sieve).bit_length() + 2).astype(np.int64)
    kept = (sieve[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return first[kept], count[kept], anchor[kept]


def repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Find what every document of ``documents`` (doc_id, text) repeats from smaller ids.

    Returns ``doc_id``, ``text`` and ``spans``: the starts and ends, in turn,
    of the stretches of UTF-8 bytes to remove, in order and apart from each
    other.  Other columns are ignored.

    A null text has no bytes, and texts shorter than ``length`` repeat nothing.
    A null id counts as smaller than any other.  Rows with the same id never
    shorten each other, so repeated rows keep the same bytes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.crc32(F.col("text").cast("binary")).alias("tie"), "text")
    total, rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    slice_bits = min(16, max(5, ((total or 0) >> 24).bit_length()))
    sieve_bits = min(SIEVE_BITS[1], max(SIEVE_BITS[0], ((total or 0) >> 3).bit_length()))
    found_sieve, found_common, common_records = _anchor_sieve(texts, length, slice_bits, sieve_bits)
    sieve, common = spark.sparkContext.broadcast(found_sieve), spark.sparkContext.broadcast(found_common)

    def is_common(anchor: np.ndarray) -> np.ndarray:
        leading = leading_bits(anchor, 32 + slice_bits)
        return common.value[np.searchsorted(common.value, leading)] == leading

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _texts(batches):
            for _, _, raw in held:
                first, _, anchor = _kept(sieve.value, raw, length)
                rare = ~is_common(anchor)
                first, anchor = first[rare], anchor[rare]
                pick = np.linspace(0, len(first) - 1, min(100, len(first))).astype(np.int64)
                keys = _anchor_keys(raw, first[pick], anchor[pick], length) if len(pick) else []
                yield pa.RecordBatch.from_arrays([pa.array([len(first)]), pa.array([b"".join(k.ljust(_ANCHOR, b"\0") for k in keys)])],
                                                 ["records", "leading"])

    sampled = texts.sample(min(1.0, 2000 / max(1, rows)), 1).mapInArrow(sample, "records long, leading binary").collect()
    expected = sum(r["records"] for r in sampled) * max(1.0, rows / 2000)
    buckets = int(expected // BUCKET_RECORDS) + 1
    leading = np.sort(np.frombuffer(b"".join(r["leading"] for r in sampled), dtype=f"S{_ANCHOR}"))
    splitters = leading[np.arange(1, buckets) * len(leading) // buckets] if len(leading) else leading
    width = length + _STRETCH - 1
    # A stretch has half of the most windows on average; a single one takes a fraction of a stretch's memory.
    windows = common_records * _STRETCH // 2
    window_buckets = windows // (4 * BUCKET_RECORDS) + 1
    blocks = max(1, int((expected + windows) // 200_000))

    # A row of a bucket has packed records; a row with a negative bucket has stretches that are settled already.
    dealt = ["bucket", "spans", "text", "count", "doc", "tie", "first", "more"]

    def settled(doc: np.ndarray, tie: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
        for block, found in _spans_by_block(doc, tie.astype(np.int64), start, end, blocks):
            yield pa.RecordBatch.from_arrays([pa.array([-1 - block]), pa.array([found])] + [pa.array([b""])] * 6, dealt)

    def sent(bucket: np.ndarray, text: np.ndarray, count: np.ndarray, doc: np.ndarray, tie: np.ndarray, first: np.ndarray,
             more: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(bucket, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(rows):
                bytes_of = np.arange(text.shape[1]) < (count[rows] + length - 1)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(bucket[rows[0]])]), pa.array([b""])] + [pa.array([packed(c)]) for c in (
                        text[rows][bytes_of], count[rows].astype("u1"), doc[rows].astype("<i8"), tie[rows].astype("<u4"),
                        first[rows].astype("<i8"), more[rows].astype("<i8"))], dealt)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _texts(batches):
            parts = []
            for row, (doc_id, tie, raw) in enumerate(held):
                first, count, anchor = _kept(sieve.value, raw, length)
                if len(first):
                    bucket = np.searchsorted(splitters, _anchor_keys(raw, first, anchor, length), side="right")
                    text = np.append(raw, np.zeros(width, dtype=np.uint8))[first[:, None] + np.arange(width)]
                    text[np.arange(width) >= (count + length - 1)[:, None]] = 0
                    n = len(first)
                    parts.append((bucket, text, count, np.full(n, doc_id), np.full(n, tie), first, np.full(n, row), anchor))
            if not parts:
                continue
            bucket, text, count, doc, tie, first, row, anchor = (np.concatenate(c) for c in zip(*parts))
            known = repeated_stretches(text, count, doc)
            end = first + count + length - 1
            at, last = (np.flatnonzero(known)[k] for k in joined(first[known], end[known], row[known]))
            yield from settled(doc[at], tie[at], first[at], end[last])
            apart = is_common(anchor)
            left = ~known & ~apart
            yield from sent(*(c[left] for c in (bucket, text, count, doc, tie, first)), np.zeros(left.sum(), dtype=np.int64))
            # In order of the anchor, so that equal windows come together.
            apart = np.flatnonzero(~known & apart)
            apart = apart[np.argsort(anchor[apart], kind="stable")]
            for k in range(0, len(apart), _PIECE):
                found, lone = lone_windows(*(c[apart[k:k + _PIECE]] for c in (text, count, doc, tie, first)), length)
                yield from settled(*found)
                by_window = buckets + (_row_hashes(lone[0]) % np.uint64(window_buckets)).astype(np.int64)
                yield from sent(by_window, lone[0], np.ones(len(by_window), dtype=np.int64), *lone[1:])

    def compare(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            return pa.table({"block": [-1 - bucket], "spans": [b"".join(table.column("spans").to_pylist())]})

        def column(name: str, kind: str) -> np.ndarray:
            return np.concatenate([unpacked(c, kind) for c in table.column(name).to_pylist()])

        count, doc, tie, first, more = (column(n, k) for n, k in (
            ("count", "u1"), ("doc", "<i8"), ("tie", "<u4"), ("first", "<i8"), ("more", "<i8")))
        count = count.astype(np.int64)
        text = np.zeros((len(count), width), dtype=np.uint8)
        text[np.arange(width) < (count + length - 1)[:, None]] = column("text", "u1")
        repeated = repeated_windows(text, count, doc, length) & (np.arange(_STRETCH) < count[:, None])
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        record, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] + length - 1 + more[record]
        found = list(_spans_by_block(doc[record], tie[record].astype(np.int64), first[record] + start, first[record] + end, blocks))
        return pa.table({"block": pa.array([b for b, _ in found], pa.int64()), "spans": pa.array([s for _, s in found], pa.binary())})

    def join_spans(frame: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(s, dtype="<i8").reshape(-1, 4) for s in frame["spans"]])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        other = np.concatenate(([True], np.any(rows[1:, :2] != rows[:-1, :2], axis=1)))
        at = np.flatnonzero(other)
        found = []
        for part in np.split(rows, at[1:]):
            reach = np.maximum.accumulate(part[:, 3])
            new = np.flatnonzero(np.concatenate(([True], part[1:, 2] > reach[:-1])))
            ends = reach[np.append(new[1:], len(part)) - 1]
            found.append((part[0, 0], part[0, 1], np.column_stack((part[new, 2], ends)).ravel()))
        return pd.DataFrame(found, columns=["id", "id_tie", "spans"])

    spans = (texts.mapInArrow(deal, "bucket long, " + ", ".join(f"{c} binary" for c in dealt[1:]))
             .groupBy("bucket").applyInArrow(compare, "block long, spans binary")
             .groupBy("block").applyInPandas(join_spans, "id long, id_tie long, spans array<long>"))
    same = (F.coalesce(F.col("doc_id"), F.lit(_FIRST)) == F.col("id")) & (F.col("tie") == F.col("id_tie"))
    return texts.join(spans, same, "left").select("doc_id", "text", F.coalesce("spans", F.array().cast("array<long>")).alias("spans"))


def kept_bytes(raw: bytes, spans: list[int]) -> bytes:
    """``raw`` without the given stretches."""
    bounds = [0, *spans, len(raw)]
    return b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2]))

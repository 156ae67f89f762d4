"""Score texts with a hidden Markov language model trained on the corpus.

Words fall into a fixed number of classes by a hash of their bytes.  A hidden
state moves from word to word and emits classes; within its class, a word's
probability follows from its smoothed count.  The states pick up what words
keep company, such as languages and registers.

Training is Baum-Welch: every pass runs the forward and backward recursions over all
training texts inside Spark tasks, and sums the expected counts of all tasks.
Word counts stay a distributed table; texts look their words up block by
block.  A text's likelihood is exact: the scaled forward recursion runs over
all of its words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartpulse.session import work_dir

CLASSES, STATES = 4096, 8
# Words of a training sequence; long texts are cut into several.
_SEQUENCE = 64
# Sequences that go through the recursions together, which bounds their memory.
_TOGETHER = 4096
# Distinct texts from which the states take their starting values, and the characters taken from each.
STARTING_TEXTS, STARTING_LENGTH = 600, 10_000
_STARTING_PASSES, _PASSES = 12, 2
_BLOCK_BYTES = 6 << 20
_HASHED_BYTES = 2 << 20
_END = np.uint64(1)
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and end mark, and how many each text has.

    Words are runs of bytes between white space, with A-Z in lower case.
    """
    # A few MB at a time: the sums below take some fifty times the text's size.
    batch = np.cumsum([len(t) for t in texts]) // _HASHED_BYTES
    found = [_hashes_of(texts[a:b]) for a, b in itertools.pairwise([0, *(np.flatnonzero(np.diff(batch)) + 1), len(texts)])]
    return tuple(np.concatenate(c) for c in zip(*found))


def _hashes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    space = _SPACE[raw]
    edges = np.diff(np.concatenate(([1], space, [1])).astype(np.int8))
    begin, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    # Sums over a word come from running sums over all bytes, shifted to the word's place.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(raw)))))
    hashes = (sums[end] - sums[begin]) * _powers(_INVERSE, len(raw) + 1)[begin]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    stops = np.cumsum([len(t) + 1 for t in texts])
    words = np.diff(np.concatenate(([0], np.searchsorted(begin, stops))))
    return np.insert(hashes, np.cumsum(words), _END), words + 1


def _classes(hashes: np.ndarray) -> np.ndarray:
    """Class 0 is the end mark's own."""
    return np.where(hashes == _END, 0, 1 + hashes % np.uint64(CLASSES - 1)).astype(np.int64)


@dataclass
class HiddenStates:
    """start[state], move[from, to] and emit[class, state]."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, classes: np.ndarray) -> HiddenStates:
        """Normalised counts; a state's classes lean on their shares in the whole corpus."""
        background = (classes + 0.5) / (classes + 0.5).sum()
        emit = emit + 200 * background[:, None]
        return cls((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def expected_counts(model: HiddenStates, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One Baum-Welch pass over the words of some texts: start, move and emit counts.

    Sequences begin where texts begin.  Those that go on in a long text start
    from the states' usual shares, and don't count for the start."""
    parts = -(-lengths // _SEQUENCE)
    first = np.zeros(parts.sum(), dtype=bool)
    first[np.cumsum(parts) - parts] = True
    place = np.arange(len(classes)) + np.repeat((np.cumsum(parts) - parts) * _SEQUENCE - (np.cumsum(lengths) - lengths), lengths)
    padded = np.full(len(first) * _SEQUENCE, -1, dtype=np.int16)
    padded[place] = classes
    padded = padded.reshape(-1, _SEQUENCE)
    usual = np.linalg.matrix_power(model.move, 256)[0]
    sums = [np.zeros(len(model.start)), np.zeros_like(model.move), np.zeros_like(model.emit)]
    for at in range(0, len(first), _TOGETHER):
        some = slice(at, at + _TOGETHER)
        for total, found in zip(sums, _expected(model, padded[some], first[some], usual)):
            total += found
    return tuple(sums)


def _expected(model: HiddenStates, classes: np.ndarray, first: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of sequences of equal length, whose ends may be filled up with -1."""
    n, states = len(classes), len(model.start)
    real = classes.T >= 0
    seen = model.emit[np.maximum(classes, 0).T]
    seen[~real] = 1
    forward = np.empty_like(seen)
    scale = np.empty((_SEQUENCE, n, 1))
    now = np.where(first[:, None], model.start, usual)
    for t in range(_SEQUENCE):
        now = (now @ model.move if t else now) * seen[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        now = now / scale[t]
        forward[t] = now
    move = np.zeros((states, states))
    later = np.ones((n, states))
    for t in range(_SEQUENCE - 1, 0, -1):
        forward[t] *= later
        ahead = later * seen[t] / scale[t]
        move += (forward[t - 1] * real[t][:, None]).T @ ahead
        later = ahead @ model.move.T
    forward[0] *= later
    words = classes.T[real]
    emit = np.stack([np.bincount(words, forward[:, :, k][real], CLASSES) for k in range(states)], axis=1)
    return forward[0][first].sum(axis=0), move * model.move, emit


def sequence_log10(model: HiddenStates, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 likelihood of the class sequence of every text, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max() if len(lengths) else 0), side="left")
    total = np.zeros(len(lengths))
    now = np.broadcast_to(model.start, (len(lengths), len(model.start)))
    for t, n in enumerate(active.tolist()):
        now = (now[:n] @ model.move if t else now[:n]) * model.emit[classes[begin[:n] + t]]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        now = now / scale[:, None]
    out = np.empty(len(lengths))
    out[order] = total
    return out


def _batches(batches: Iterator[pa.RecordBatch], most: int = _BLOCK_BYTES) -> Iterator[list[bytes]]:
    held, size = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.append((text or "").encode())
            size += len(held[-1])
            if size >= most:
                yield held
                held, size = [], 0
    if held:
        yield held


def word_counts(texts: DataFrame) -> DataFrame:
    """word (its hash) and n over a column of texts; each task adds up what it has seen before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _batches(batches, 4 * _BLOCK_BYTES):
            words, n = np.unique(word_hashes(held)[0], return_counts=True)
            for at in range(0, len(words), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(words[at:at + 100_000].view(np.int64)), pa.array(n[at:at + 100_000])], ["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_states(texts: DataFrame, class_counts: np.ndarray) -> HiddenStates:
    """Fit the hidden states to a column of texts.

    Starting values come from a bounded sample of distinct texts, of long ones
    a piece from anywhere; then every pass goes over all texts.  Expected
    counts are summed on the executors; only the model itself, whose size is
    fixed, reaches the driver.
    """
    # Each text has one end mark, in a class of its own.  About four times the texts needed are looked at.
    share = min(1.0, 4 * STARTING_TEXTS / max(class_counts[0], 1))
    begin = 1 + F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - STARTING_LENGTH, F.lit(1))).cast("int")
    pieces = (texts.where((F.length("text") > 0) & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))))
              .select(F.substr("text", begin, F.lit(STARTING_LENGTH)).alias("piece")).distinct())
    sample = [r["piece"].encode() for r in pieces.orderBy(F.xxhash64("piece"), "piece").limit(STARTING_TEXTS).collect()] or [b""]
    hashes, lengths = word_hashes(sample)
    together = _classes(hashes)
    random = np.random.default_rng(5)
    sampled = np.split(together, np.cumsum(lengths)[:-1])
    # Each state starts out with the words of a few texts, and with its own liking for each class.
    emit = np.stack([np.bincount(np.concatenate([sampled[i] for i in random.integers(0, len(sampled), 3)]), minlength=CLASSES)
                     for _ in range(STATES)], axis=1).astype(float)
    emit += random.exponential(size=emit.shape) * 200 * (class_counts / max(class_counts.sum(), 1))[:, None]
    model = HiddenStates.from_counts(np.ones(STATES), np.eye(STATES) * 500, emit, class_counts)
    for _ in range(_STARTING_PASSES):
        model = HiddenStates.from_counts(*expected_counts(model, together, lengths), class_counts)

    for _ in range(_PASSES):
        sent = texts.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for held in _batches(batches):
                hashes, lengths = word_hashes(held)
                found = expected_counts(sent.value, _classes(hashes), lengths)
                sums = found if sums is None else [a + b for a, b in zip(sums, found)]
            if sums is not None:
                rows = np.concatenate([sums[0][None, :], sums[1], sums[2]])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), *(pa.array(c) for c in rows.T)],
                                                 ["row", *(f"s{k}" for k in range(STATES))])

        schema = "row long, " + ", ".join(f"s{k} double" for k in range(STATES))
        sums = texts.mapInArrow(count, schema).groupBy("row").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)))
        rows = np.zeros((1 + STATES + CLASSES, STATES))
        for r in sums.collect():
            rows[r[0]] = r[1:]
        model = HiddenStates.from_counts(rows[0], rows[1:1 + STATES], rows[1 + STATES:], class_counts)
    return model


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score ``documents`` (doc_id, text) with a model of those that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end mark),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word counts alone) and ``score`` (log10
    probability under the hidden Markov model).

    A null text is an empty one, of the end mark alone.  Without training
    rows every word is unknown.  Repeated rows each get the same scores, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out")).select("text")
    path = work_dir(spark, "word-counts")
    word_counts(training).write.parquet(path)
    counts = spark.read.schema("word long, n long").parquet(path)

    # The end mark has hash 1 and class 0; hashes are unsigned, so their remainder is taken in two steps.
    top, low = F.shiftrightunsigned("word", 32), F.col("word").bitwiseAND(F.lit((1 << 32) - 1))
    word_class = F.when(F.col("word") == 1, 0).otherwise(
        1 + F.pmod(F.pmod(top, F.lit(CLASSES - 1)) * F.lit((1 << 32) % (CLASSES - 1)) + low, F.lit(CLASSES - 1)))
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy(word_class.alias("class")).agg(F.sum("n"), F.count("*")).collect():
        tokens[r[0]], kinds[r[0]] = r[1], r[2]
    train_tokens, vocabulary = int(tokens.sum()), int(kinds.sum())
    model = spark.sparkContext.broadcast(train_states(training, tokens))
    in_class = np.log10(tokens + kinds + 1)

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // _BLOCK_BYTES) + 1
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(1).to_numpy()
            order = np.argsort(block, kind="stable")
            hashes, lengths = word_hashes([(t or "").encode() for t in batch.column(0).take(pa.array(order)).to_pylist()])
            of = np.repeat(block[order], lengths)
            by = np.lexsort((hashes, of))
            of, hashes = of[by], hashes[by]
            new = np.concatenate(([True], (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1]))) if len(of) else np.empty(0, bool)
            for at in range(0, int(new.sum()), 100_000):
                rows_of = np.flatnonzero(new)[at:at + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(of[rows_of]), pa.array(hashes[rows_of].view(np.int64))], ["block", "word"])

    known = (blocked.select("text", "block").mapInArrow(distinct_words, "block long, word long")
             .join(counts, "word").select("block", "word", "n"))

    def score(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        vocab, n = words.column("word").to_numpy().view(np.uint64), words.column("n").to_numpy()
        order = np.argsort(vocab, kind="stable")
        vocab, n = np.append(vocab[order], np.uint64(2**64 - 1)), np.append(n[order], 0)
        hashes, lengths = word_hashes([(t or "").encode() for t in texts.column("text").to_pylist()])
        at = np.searchsorted(vocab, hashes)
        found = np.where(vocab[at] == hashes, n[at], 0)
        classes = _classes(hashes)
        begin = np.cumsum(lengths) - lengths
        log_count = np.log10(found + 1.0)
        base = np.add.reduceat(log_count, begin) - lengths * np.log10(train_tokens + vocabulary + 1.0)
        within = np.add.reduceat(log_count - in_class[classes], begin)
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": lengths.astype(np.int64),
                         "n_known": np.add.reduceat((found > 0).astype(np.int64), begin),
                         "train_tokens": np.full(len(lengths), train_tokens), "base_score": base,
                         "score": sequence_log10(model.value, classes, lengths) + within})

    def score_block(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                            ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
        return score(key, texts, words).cast(schema) if texts.num_rows else schema.empty_table()

    return blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

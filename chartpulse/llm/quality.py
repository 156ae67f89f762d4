"""Score the quality of texts with a byte-level convolutional network in numpy.

The text is read as UTF-8 bytes in overlapping chunks that cover all of it.
Learned filters slide over each chunk; their activations are averaged over
the chunk and combined by a second learned layer.  The largest value of each
unit over all chunks gives one probability for the document.

The network is fitted on a bounded sample of labelled rows and weighs a few
KB; scoring runs inside Spark tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, STEP = 256, 192
_WIDTH, _FILTERS, _UNITS = 6, 16, 12
# Labelled rows used for fitting.
TRAINING_ROWS = 1600
_STEPS, _BATCH, _RATE = 360, 48, 0.012


def _byte_features() -> np.ndarray:
    """What the first layer sees of each byte: its kind and its bits."""
    byte = np.arange(256)
    kinds = [byte == 0, byte == 10, byte == 32, (byte >= 48) & (byte < 58), (byte >= 65) & (byte < 91), (byte >= 97) & (byte < 123),
             (byte >= 128) & (byte < 192), byte >= 192, np.isin(byte, list(b".,;:!?")), np.isin(byte, list(b"\"'()-")),
             np.isin(byte, list(b"#$%&*+/<=>@[\\]^_`{|}~"))]
    return np.column_stack([*kinds, *((byte >> k) & 1 for k in range(8))]).astype(np.float32)


_FEATURES = _byte_features()


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover every byte, the last one padded with zeros; one for an empty text."""
    n = max(1, -(-(len(text) - CHUNK) // STEP) + 1)
    padded = np.zeros((n - 1) * STEP + CHUNK, dtype=np.uint8)
    padded[:len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.as_strided(padded, (n, CHUNK), (STEP, 1))


@dataclass
class ByteNetwork:
    """The weights; ``filters`` has one row for each byte feature at each place of a filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    mix: np.ndarray
    mix_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, random: np.random.Generator) -> ByteNetwork:
        inputs = _WIDTH * _FEATURES.shape[1]
        draw = lambda *shape: random.normal(0, np.sqrt(2 / shape[0]), shape).astype(np.float32)
        return cls(draw(inputs, _FILTERS), np.zeros(_FILTERS, np.float32), draw(_FILTERS, _UNITS) * 3,
                   np.full(_UNITS, 0.1, np.float32), draw(_UNITS, 1)[:, 0], np.zeros(1, np.float32))

    def tables(self) -> np.ndarray:
        """The first layer as a table: place in the filter, byte -> filter sums."""
        return np.stack([_FEATURES @ w for w in np.split(self.filters, _WIDTH)])

    def densities(self, rows: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Mean activation of every filter over each chunk."""
        n = CHUNK - _WIDTH + 1
        total = np.take(tables[0], rows[:, :n], axis=0)
        for place in range(1, _WIDTH):
            total += np.take(tables[place], rows[:, place:place + n], axis=0)
        total += self.filter_bias
        np.maximum(total, 0, out=total)
        return total.mean(axis=1)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        tables, most = self.tables(), np.full((len(texts), _UNITS), -np.inf, dtype=np.float32)
        held, owner, size = [], [], 0

        def flush() -> None:
            if held:
                units = self.densities(np.concatenate(held), tables) @ self.mix + self.mix_bias
                np.maximum.at(most, np.concatenate(owner), units)

        for i, text in enumerate(texts):
            rows = chunks(text)
            for at in range(0, len(rows), 256):
                held.append(rows[at:at + 256])
                owner.append(np.full(len(held[-1]), i))
                size += len(held[-1])
                if size >= 256:
                    flush()
                    held, owner, size = [], [], 0
        flush()
        logit = np.maximum(most, 0) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def fit(examples: list[tuple[np.ndarray, int]], seed: int = 1) -> ByteNetwork:
    """Fit by gradient descent (Adam) on (chunks, label) pairs; both labels weigh the same."""
    random = np.random.default_rng(seed)
    net = ByteNetwork.start(random)
    names = list(ByteNetwork.__dataclass_fields__)
    if not examples:
        return net
    moments = {n: (np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))) for n in names}
    labels = np.array([label for _, label in examples], dtype=np.float32)
    share = np.clip(labels.mean(), 0.02, 0.98)
    n = CHUNK - _WIDTH + 1
    order = np.concatenate([random.permutation(len(examples)) for _ in range(_STEPS * _BATCH // len(examples) + 1)])
    for step in range(1, _STEPS + 1):
        batch = order[(step - 1) * _BATCH:step * _BATCH]
        rows = np.concatenate([examples[i][0] for i in batch])
        ends = np.cumsum([len(examples[i][0]) for i in batch])
        begins = np.concatenate(([0], ends[:-1]))
        density = net.densities(rows, net.tables())
        units = density @ net.mix + net.mix_bias
        best = np.stack([a + units[a:b].argmax(axis=0) for a, b in zip(begins, ends)])
        top = np.maximum(units[best, np.arange(_UNITS)], 0)
        error = 1 / (1 + np.exp(-np.clip(top @ net.out + net.out_bias, -30, 30))) - labels[batch]
        error = error * np.where(labels[batch] == 1, 0.5 / share, 0.5 / (1 - share)) / len(batch)
        # Only the chunk with the largest value of a unit passes its error down.
        back = error[:, None] * net.out * (top > 0)
        used, place = np.unique(best, return_inverse=True)
        unit_error = np.zeros((len(used), _UNITS), dtype=np.float32)
        np.add.at(unit_error, (place.reshape(best.shape), np.arange(_UNITS)), back)
        seen = np.lib.stride_tricks.sliding_window_view(rows[used], _WIDTH, axis=1)
        inputs = _FEATURES[seen].reshape(len(used) * n, -1)
        active = (inputs @ net.filters + net.filter_bias > 0).reshape(len(used), n, _FILTERS)
        filter_error = ((unit_error @ net.mix.T / n)[:, None, :] * active).reshape(-1, _FILTERS)
        gradients = {"filters": inputs.T @ filter_error, "filter_bias": filter_error.sum(axis=0),
                     "mix": density[used].T @ unit_error, "mix_bias": unit_error.sum(axis=0),
                     "out": top.T @ error, "out_bias": error.sum(keepdims=True)}
        rate = _RATE * min(1.0, 2 * (1 - step / (_STEPS + 1)))
        for name in names:
            first, second = moments[name]
            gradient = gradients[name].astype(np.float32)
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient * gradient - second)
            change = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
            setattr(net, name, (getattr(net, name) - change).astype(np.float32))
    return net


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Fit the network on ``documents`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most ``rows`` labelled documents are used, picked by a hash of their
    id, and of each the whole text, as in scoring: the largest value over all
    chunks grows with their number.  The driver holds these texts.  Null ids
    and labels are left out; of repeated labels the smallest counts.  Without
    examples the network stays at its random start.
    """
    picked = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks((text or "").encode()).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["doc_id", "label", "chunks"])

    joined = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
    sample = joined.select("doc_id", "text", F.col("label").cast("int")).mapInArrow(
        cut, documents.select("doc_id").schema.simpleString()[7:-1].replace(":", " ") + ", label int, chunks binary").collect()
    sample.sort(key=lambda r: r["doc_id"])
    return fit([(np.frombuffer(r["chunks"], dtype=np.uint8).reshape(-1, CHUNK), r["label"]) for r in sample])


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``documents`` with a column ``quality``: the probability that the label is 1.

    Every byte of every text counts.  Null and empty texts get the score of a
    blank chunk; repeated texts get equal scores; other columns stay as they are,
    but for one that is already named ``quality``.
    """
    kept = documents.drop("quality")
    schema = kept.withColumn("quality", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            column = batch.column(batch.schema.get_field_index("text"))
            for at in range(0, batch.num_rows, 128):
                scores.append(network.probabilities([(t or "").encode() for t in column.slice(at, 128).to_pylist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             [*batch.schema.names, "quality"])

    return kept.mapInArrow(run, schema)

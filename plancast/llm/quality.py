"""Quality of a text from random-indexing word vectors and a small network.

Every word has a sparse random index vector.  A word's vector is its own index
vector plus the normalised sum of those of its neighbours over the whole corpus.
Words share a fixed number of slots by their hash, so the table of vectors has the
same size for any corpus.  Runs of punctuation count as words, and a word that
repeats the one before it takes a slot of its own.  The mean vector of a document
feeds a network with one hidden layer, whose probabilities a temperature calibrates
on rows that the weights weren't fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.text import CASED, LETTERS_AND_MARKS, pieces, prefix_hash, span_hash, word_spans
from plancast.llm.training import labelled_sample

SLOTS, WIDTH, MARKED = 1 << 14, 32, 2
WINDOW = 2
HIDDEN = 32
#: Labelled rows that the network is fitted on, at most.
SAMPLE_ROWS = 16_384

_rng = np.random.default_rng(11)
_PLACES = np.stack([_rng.permutation(WIDTH)[:MARKED] for _ in range(SLOTS)])
_SIGNS = _rng.choice([-1.0, 1.0], (SLOTS, MARKED))


def _slots(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots of the words of some rows, and where each row's words begin."""
    for _, data, offsets in pieces(column):
        starts, ends, first = word_spans(data, offsets, LETTERS_AND_MARKS)
        hashes = span_hash(prefix_hash(data, CASED), starts, ends)
        slots = (hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        slots[again] = 0
        yield slots, first


def word_vectors(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """The vectors of all slots, from every text of the corpus.

    Each task sums the contexts of its rows in a table of fixed size; the tables'
    parts are then added up by slot range, one part at a time.
    """
    parts = 16

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for slots, first in _slots(batch.column(0)):
                row = np.searchsorted(first, np.arange(len(slots)), "right")
                at, value = [], []
                for gap in range(1, WINDOW + 1):
                    near = row[gap:] == row[:-gap]
                    left, right = slots[:-gap][near], slots[gap:][near]
                    for word, other in ((left, right), (right, left)):
                        at.append((word[:, None] * WIDTH + _PLACES[other]).ravel())
                        value.append(_SIGNS[other].ravel())
                total += np.bincount(np.concatenate(at), np.concatenate(value), len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()), pa.array(list(total.reshape(parts, -1)), pa.list_(pa.float64()))],
            ["part", "sums"],
        )

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + values.values.to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["part", "sums"]
        )

    schema = "part int, sums array<double>"
    tables = documents.select(text_column).mapInArrow(contexts, schema).repartition(parts, "part").mapInArrow(added, schema)
    sums = np.zeros((parts, SLOTS * WIDTH // parts))
    table = tables.toArrow()
    for part, values in zip(table["part"].to_pylist(), table["sums"]):
        sums[part] = values.values.to_numpy()
    sums = sums.reshape(SLOTS, WIDTH)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    np.add.at(vectors, (np.arange(SLOTS)[:, None], _PLACES), _SIGNS)
    return vectors.astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and length of every row; zeros for a row without words."""
    out = []
    for slots, first in _slots(column):
        rows = np.zeros((len(first) - 1, WIDTH + 1), np.float32)
        words = np.diff(first)
        full = np.flatnonzero(words)
        if len(full):
            rows[full, :WIDTH] = np.add.reduceat(vectors[slots], first[full]) / words[full, None]
        rows[:, WIDTH] = np.log1p(words)
        out.append(rows)
    return np.concatenate(out) if out else np.zeros((0, WIDTH + 1), np.float32)


@dataclass(frozen=True)
class Network:
    """Scaling of the inputs, two layers, and the temperature of the output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, good: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.01) -> Network:
    """Train the network by Adam; every fifth row serves the temperature only.

    Without rows, or with one kind of label, the score is the smoothed share of good rows.
    """
    rng = np.random.default_rng(5)
    share = (good.sum() + 1) / (len(good) + 2)
    size = x.shape[1]
    weights = [rng.normal(0, size**-0.5, (size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(size), np.ones(size))
    if len(set(good.tolist())) < 2:
        return Network(mean, scale, *weights)
    order = rng.permutation(len(x))
    spare, order = order[::5], np.delete(order, np.s_[::5])
    inputs, first, second, step = (x - mean) / scale, [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        rng.shuffle(order)
        for k in range(0, len(order), batch):
            rows = order[k : k + batch]
            hidden = np.tanh(inputs[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - good[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            slopes = [inputs[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                now = rate * (1 - epoch / epochs) * first[i] / (1 - 0.9**step)
                weights[i] = weights[i] - now / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights)
    logits, truth = network.logits(x[spare]), good[spare]
    loss = lambda t: np.logaddexp(0, np.where(truth, -logits, logits) / t).mean()
    return Network(mean, scale, *weights, temperature=float(min(np.geomspace(0.25, 8, 61), key=loss)))


def train(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label: str = "quality", rows: int = SAMPLE_ROWS,
) -> tuple[np.ndarray, Network]:
    """Word vectors of the whole corpus, and the network fitted on a bounded labelled sample."""
    vectors = word_vectors(documents, text_column)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(pooled(batch.column(0), shared.value)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([x, batch.column(1)], ["x", "label"])

    sample = labelled_sample(documents, labels, label, id_column, text_column, rows)
    sample = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(described, "x array<float>, label int")
    table = sample.toArrow()
    x = np.array(table["x"].to_pylist(), np.float64).reshape(-1, WIDTH + 1)
    return vectors, fit(x, table["label"].to_numpy() > 0)


def quality_score(documents: DataFrame, vectors: np.ndarray, network: Network, text_column: str = "text") -> DataFrame:
    """The documents with ``score``, the probability that a text is of good quality.

    A null or empty text is scored as a document without words.  A column named
    ``score`` in the input is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vectors, network))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors, network = shared.value
        return pa.array(network.score(pooled(texts, vectors)), pa.float64())

    return documents.withColumn("score", score(F.col(text_column)))

"""Severity of toxic language by ordinal regression on the words of a text.

The model is a cumulative-link one: a single weight for each word and ordered
thresholds between the grades.  Labels tell only toxic from clean rows, so toxic
training rows are graded 1 to 3 by how many words typical of toxic rows they hold.
The result for a text is its expected severity, from 0 to 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.text import LETTERS, pieces, prefix_hash, span_hash, word_spans
from plancast.llm.training import labelled_sample

GRADES = 3
#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 8_192
#: Besides whole words, these numbers of leading bytes count: they catch inflected
#: and compound forms.
BEGINNINGS = (4, 5, 6, 7)
#: A row is toxic when grade 1 or more is likelier than not.
LIMIT = 0.5
#: Toxic rows are the rarer ones; each counts as so many clean ones in the fit.
TOXIC_WEIGHT = 3.0
STEPS, RATE, PENALTY = 600, 0.5, 1e-4


@dataclass(frozen=True)
class Model:
    """Word hashes in ascending order, their weights, and one threshold for each grade from 1."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all words and of their first bytes, and the row of each."""
    starts, ends, first = word_spans(data, offsets, LETTERS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    sums = prefix_hash(data)
    hashes, places = [span_hash(sums, starts, ends)], [rows]
    for n in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > n)
        hashes.append(span_hash(sums, starts[longer], starts[longer] + n) + np.uint64(1 << 32))
        places.append(rows[longer])
    return (np.concatenate(hashes) >> np.uint64(32)).astype(np.uint32), np.concatenate(places)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Weights from each row's distinct words and its label.

    Only words that toxic rows hold clearly more or less often than clean ones enter
    the fit.  Without two kinds of labels every text scores as the clean side.
    """
    none = Model(np.zeros(0, np.uint32), np.zeros(0), np.array([5.0, 6.0, 7.0]))
    bad, good = int(toxic.sum()), int((~toxic).sum())
    if not bad or not good:
        return none
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    words, column = np.unique(np.concatenate(rows), return_inverse=True)
    in_bad = np.bincount(column[toxic[row]], minlength=len(words))
    total = np.bincount(column, minlength=len(words))
    share = total / (bad + good)
    spread = np.sqrt(bad * share * (1 - share)) + 1e-9
    # A word kept by chance among so many would need more than this many deviations.
    used = np.flatnonzero((total >= 3) & (np.abs(in_bad - bad * share) > spread * np.sqrt(2 * np.log(len(words) + 2))))
    if not len(used):
        return none
    place = np.full(len(words), -1)
    place[used] = np.arange(len(used))
    keep = place[column] >= 0
    row, column = row[keep], place[column[keep]]

    typical = in_bad[used] > 0.6 * total[used]
    held = np.bincount(row[typical[column]], minlength=len(rows))
    cuts = np.quantile(held[toxic], [1 / 3, 2 / 3])
    grade = np.where(toxic, 1 + (held[:, None] > cuts).sum(axis=1), 0)
    above = grade[:, None] >= np.arange(1, GRADES + 1)

    weights, thresholds = np.zeros(len(used)), np.array([2.0, 3.0, 4.0])
    square_w, square_t = np.full(len(used), 1e-8), np.full(GRADES, 1e-8)
    each = np.where(toxic, TOXIC_WEIGHT, 1.0)[:, None] / len(rows)
    for _ in range(STEPS):
        score = np.bincount(row, weights[column], len(rows))
        error = (_sigmoid(score[:, None] - thresholds) - above) * each
        slope = np.bincount(column, error.sum(axis=1)[row], len(used))
        square_w += slope**2
        square_t += error.sum(axis=0) ** 2
        step = RATE / np.sqrt(square_w)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * PENALTY, 0)
        thresholds = np.maximum.accumulate(thresholds + RATE * error.sum(axis=0) / np.sqrt(square_t))
    return Model(words[used], weights, thresholds)


def train(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label: str = "toxic", rows: int = SAMPLE_ROWS,
) -> Model:
    """Fit the model on a bounded sample of the labelled documents."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in pieces(batch.column(0)):
                hashes, rows = _features(data, offsets)
                found += [np.unique(hashes[rows == row]).view(np.int32) for row in range(len(offsets) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["words", "label"])

    sample = labelled_sample(documents, labels, label, id_column, text_column, rows)
    found = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(words, "words array<int>, label int")
    table = found.toArrow()
    lists = [x.values.to_numpy().view(np.uint32) for x in table["words"]]
    return fit(lists, table["label"].to_numpy() > 0)


def severity(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents with ``severity`` (0 to 3), ``toxic_probability`` and ``toxic``.

    A null or empty text has the severity of one without telling words.  Columns of
    these names in the input are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        model, out = shared.value, []
        likely = np.zeros(1 << 16, bool)
        likely[model.words & 0xFFFF] = True
        for _, data, offsets in pieces(texts):
            hashes, rows = _features(data, offsets)
            maybe = np.flatnonzero(likely[hashes & 0xFFFF])
            hashes, rows = hashes[maybe], rows[maybe]
            at = np.searchsorted(model.words, hashes)
            known = np.flatnonzero(np.append(model.words, 0)[at] == hashes)
            found = np.unique(rows[known] * len(model.words) + at[known])
            row, word = np.divmod(found, max(1, len(model.words)))
            out.append(np.bincount(row, model.weights[word], len(offsets) - 1))
        out = np.concatenate(out) if out else np.zeros(0)
        above = _sigmoid(out[:, None] - model.thresholds)
        return pa.array(list(above), pa.list_(pa.float64()))

    above = "__above__"
    scored = documents.withColumn(above, score(F.col(text_column)))
    return scored.withColumns({
        "severity": sum((F.col(above)[k] for k in range(GRADES)), F.lit(0.0)),
        "toxic_probability": F.col(above)[0],
        "toxic": F.col(above)[0] >= LIMIT,
    }).drop(above)


def without_toxic(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents that are not toxic, with their own columns."""
    scored = severity(documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), model)
    return scored.where(~F.col("toxic")).select("row.*")

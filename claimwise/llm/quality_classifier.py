"""Learned document quality: random-indexing word vectors, a small neural network, calibrated probabilities.

Words are grouped by their form (short words as they are; others by letter
case, ending and the signs around them), and forms are hashed to a fixed number
of slots. Every slot has a sparse random index vector; a slot's word vector is
the sum of the index vectors seen beside it anywhere in the corpus. A document
is the mean of its words' own and learned vectors plus two figures on its
length and variety. A two-layer network, trained on a bounded sample of
labelled rows, turns that into a probability, which a temperature fitted on
rows kept aside calibrates.

Null and empty texts have the zero vector and get the network's score for it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import labelled_sample

SLOTS = 4_096
SIZE = 32
ENTRIES = 4  # places of an index vector that are not zero
HIDDEN = 32
LABELLED_ROWS = 20_000  # the network is fitted on at most so many labelled documents
EPOCHS = 60

# Each slot's places and signs, the same in every task.
_random = np.random.default_rng(11)
PLACES = _random.integers(0, SIZE, (SLOTS, ENTRIES))
SIGNS = _random.choice([-1.0, 1.0], (SLOTS, ENTRIES))
INDEX = np.zeros((SLOTS, SIZE))
np.add.at(INDEX, (np.arange(SLOTS)[:, None], PLACES), SIGNS)


class Slots(dict):
    """The slot of each word, kept once computed."""

    def __missing__(self, word: str) -> int:
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", word)
        letters = re.sub(r"[\W\d_]+", "", word).lower()
        form = re.sub(r"\d+", "0", shape) + ":" + (letters if len(letters) <= 4 else letters[-2:])
        slot = zlib.crc32(form.encode()) % SLOTS
        if len(self) < 500_000:
            self[word] = slot
        return slot


def _codes(slots: Slots, text: str | None) -> np.ndarray:
    words = (text or "").split()
    return np.fromiter(map(slots.__getitem__, words), np.int64, len(words))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The learned vector of every slot, of length 1 (or 0 where the slot never occurs), from all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, total = Slots(), np.zeros(SLOTS * SIZE)
        for batch in batches:
            for text in batch["text"]:
                code = _codes(slots, text.as_py())
                for word, beside in ((code[1:], code[:-1]), (code[:-1], code[1:])):
                    at = (word * SIZE)[:, None] + PLACES[beside]
                    np.add.at(total, at.ravel(), SIGNS[beside].ravel())
        rows = total.reshape(SLOTS, SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), *map(pa.array, rows.T.copy())],
                                         ["slot", *names])

    names = [f"v{i}" for i in range(SIZE)]
    rows = (docs.select("text").mapInArrow(run, "slot long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("slot").agg(*[F.sum(n) for n in names]).collect())
    vectors = np.zeros((SLOTS, SIZE))
    for row in rows:
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: list[str | None], slots: Slots, vectors: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    features = np.zeros((len(texts), 2 * SIZE + 2))
    for i, text in enumerate(texts):
        code = _codes(slots, text)
        if len(code):
            share = np.bincount(code, minlength=SLOTS) / len(code)
            used = np.flatnonzero(share)
            features[i, :-2] = share[used] @ vectors[used]
            features[i, -2:] = np.log1p(len(code)) / 5, len(set(text.split())) / len(code)
    return features


def fit_network(x: np.ndarray, y: np.ndarray) -> tuple:
    """Weights of the two layers and the temperature. One class only: a constant score."""
    random = np.random.default_rng(3)
    if len(np.unique(y)) < 2:
        share = float(y.mean()) if len(y) else 0.5
        return np.zeros(x.shape[1]), np.ones(x.shape[1]), None, share
    middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z, aside = (x - middle) / scale, np.arange(len(x)) % 5 == 0
    fit = np.flatnonzero(~aside)
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
            hidden = np.maximum(z[rows] @ layers[0] + layers[1], 0)
            error = (_sigmoid(hidden @ layers[2] + layers[3]) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [z[rows].T @ back + 1e-3 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-3 * layers[2],
                      error.sum(keepdims=True)]
            step += 1
            for w, g, m, s in zip(layers, slopes, mean, square):  # Adam
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    logit = _logits(layers, z[aside])
    grid = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(y[aside] == 1, -logit, logit) / t).mean() for t in grid]
    return middle, scale, layers, float(grid[int(np.argmin(loss))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _logits(layers: list[np.ndarray], z: np.ndarray) -> np.ndarray:
    return np.maximum(z @ layers[0] + layers[1], 0) @ layers[2] + layers[3]


def probabilities(network: tuple, x: np.ndarray) -> np.ndarray:
    middle, scale, layers, last = network
    return np.full(len(x), last) if layers is None else _sigmoid(_logits(layers, (x - middle) / scale) / last)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """doc_id and score of every document of `docs`, learned from the labelled ones in `labels`."""
    spark = docs.sparkSession
    vectors = np.hstack([INDEX, word_vectors(docs)])
    known = spark.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in batches:
            rows = pool(batch["text"].to_pylist(), slots, known.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(list(rows))],
                                             ["doc_id", "label", "features"])

    sample = labelled_sample(docs, labels, label, LABELLED_ROWS).mapInArrow(
        features, "doc_id long, label int, features array<double>").orderBy("doc_id").collect()
    x = np.array([r.features for r in sample]).reshape(-1, 2 * SIZE + 2)
    model = spark.sparkContext.broadcast(fit_network(x, np.array([r.label for r in sample], dtype=float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in batches:
            rows = pool(batch["text"].to_pylist(), slots, known.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(probabilities(model.value, rows))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")

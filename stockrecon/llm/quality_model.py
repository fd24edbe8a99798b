"""Quality classifier: random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. Its meaning is the sum of the random
vectors of the words around it over the whole corpus, so one counting pass learns
all word vectors. A document is the mean and spread of its words' vectors. A
two-layer network in numpy turns that into a probability, which a temperature
calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import pieces, summed, word_hashes
from .common import first_by_hash

#: Words share this many vectors by hash, so the table is bounded and every word counts.
VECTORS = 1 << 14
WIDTH = 32


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of letters and digits and every run of other signs."""
    letter = (data >= 128) | ((data >= 48) & (data <= 57)) | (((data | 32) >= 97) & ((data | 32) <= 122))
    kind = np.zeros(len(data) + 2, np.int8)
    kind[1:-1] = np.where((data == 32) | ((data >= 9) & (data <= 13)), 0, np.where(letter, 1, 2))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    change = (kind[1:] != kind[:-1]) | edge
    starts = np.flatnonzero(change[:-1] & (kind[1:-1] > 0))
    ends = np.flatnonzero(change & (kind[:-1] > 0))
    return word_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The context vector of every word hash, from all texts; directions only, common part removed."""
    def gather(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(VECTORS * WIDTH, np.int64)
        for _, data, offsets in pieces(batches):
            hashes, text = tokens(data, offsets)
            row = (hashes & np.uint64(VECTORS - 1)).astype(np.int64) * WIDTH
            spots = [((hashes >> np.uint64(20 + 6 * k)) & np.uint64(WIDTH - 1)).astype(np.int64) for k in (0, 1)]
            signs = [1 - 2 * ((hashes >> np.uint64(40 + k)) & np.uint64(1)).astype(np.int64) for k in (0, 1)]
            for step in (1, 2):
                near = text[step:] == text[:-step]
                for spot, sign in zip(spots, signs, strict=True):
                    np.add.at(table, (row[:-step] + spot[step:])[near], sign[step:][near])
                    np.add.at(table, (row[step:] + spot[:-step])[near], sign[:-step][near])
        return table

    table = summed(texts.select("text"), gather).astype(float)
    if not len(table):
        return np.zeros((VECTORS, WIDTH), np.float32)
    table = table.reshape(VECTORS, WIDTH)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return (table - table.mean(axis=0)).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray, keep: list[str], finish, kind: str) -> DataFrame:
    """Pool the word vectors of each whole text; `finish` makes the output columns from the pooled rows."""
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            hashes, text = tokens(data, offsets)
            pooled = np.zeros((rows.num_rows, 2 * WIDTH), np.float32)
            if len(hashes):
                own = vectors[(hashes & np.uint64(VECTORS - 1)).astype(np.int64)]
                present, firsts, amount = np.unique(text, return_index=True, return_counts=True)
                mean = np.add.reduceat(own, firsts, axis=0) / amount[:, None]
                square = np.add.reduceat(own * own, firsts, axis=0) / amount[:, None]
                pooled[present, :WIDTH] = mean
                pooled[present, WIDTH:] = np.sqrt(np.maximum(square - mean**2, 0))
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in keep], *finish(pooled)], names=names)

    out = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep]
    names = [*keep, *[part.split()[0] for part in kind.split(", ")]]
    return docs.select(*keep, "text").mapInArrow(pool, ", ".join([*out, kind]))


@dataclass
class Network:
    """Two layers, with the scaling of their input and a temperature."""

    middle: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.maximum((rows - self.middle) / self.scale @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -40, 40)))


def fit_network(rows: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 3000, batch: int = 128) -> Network:
    """Train by Adam on four fifths of the rows; the rest sets the temperature."""
    order = np.random.default_rng(11)
    apart = np.arange(len(labels)) % 5 == 4
    x, y = rows[~apart], labels[~apart].astype(float)
    middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - middle) / scale
    parts = [order.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
             order.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    speed, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        pick = order.integers(0, len(x), batch)
        inner = np.maximum(x[pick] @ parts[0] + parts[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ parts[2] + parts[3], -40, 40))) - y[pick]) / batch
        back = np.outer(error, parts[2]) * (inner > 0)
        slopes = [x[pick].T @ back + 1e-4 * parts[0], back.sum(axis=0), inner.T @ error + 1e-4 * parts[2],
                  np.array([error.sum()])]
        for k, slope in enumerate(slopes):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            parts[k] -= 0.003 * (speed[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    network = Network(middle, scale, parts[0], parts[1], parts[2], float(parts[3][0]))
    if apart.any():
        logits, truth = network.logits(rows[apart]), labels[apart]
        choices = np.geomspace(0.1, 20, 81)
        losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
        network.temperature = float(choices[int(np.argmin(losses))])
    return network


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """(doc_id, score) per row: the chance that a text is of good quality.

    `labels` is a table (doc_id, quality) of the rows to learn from. Word vectors come
    from all texts. The network is fitted on the `sample_rows` labelled rows whose hashed
    ids come first. Null and empty texts have the zero vector and get its score. Without
    any label every score is 0.5. Repeated rows get equal scores. Extra columns are ignored.
    """
    vectors = word_vectors(docs)
    labelled = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    chosen = first_by_hash(
        labelled.select(F.xxhash64("doc_id").alias("key"), "doc_id", "quality").distinct(), "key", sample_rows).drop("key")
    known = document_vectors(
        docs.join(F.broadcast(chosen), "doc_id"), vectors, ["doc_id", "quality"],
        lambda pooled: [pa.array([row.tobytes() for row in pooled], pa.binary())], "pooled binary")
    rows = sorted(known.collect())  # at most the sample, 64 numbers a row
    if not rows:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    network = fit_network(np.vstack([np.frombuffer(r.pooled, np.float32) for r in rows]),
                          np.array([int(r.quality) for r in rows]))
    return document_vectors(
        docs, vectors, ["doc_id"], lambda pooled: [pa.array(network.chances(pooled), pa.float64())], "score double")

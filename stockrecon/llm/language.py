"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. Document frequencies come
from all training texts. The weights are learned from rows of every language, drawn equally
often, by the follow-the-regularised-leader rule with elastic-net penalties, which
leaves most of them at zero. The true counts of the languages then enter as prior
chances, and a temperature fitted on rows kept apart makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrays import summed
from .common import below_share, packed, small_side, stored

#: Hashed n-gram features.
FEATURES = 1 << 13
LONGEST = 3
#: Characters that are counted at once; longer texts are counted in parts.
PART = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in the whole text."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.zeros(FEATURES, np.int64)
    for first in range(0, len(letters), PART):
        part = letters[first:first + PART + LONGEST - 1]
        code = np.zeros(len(part), np.uint32)
        for length in range(1, LONGEST + 1):
            end = len(part) - length + 1
            if end <= 0:
                break
            code = code[:end] * np.uint32(0x01000193) + part[length - 1:] + np.uint32(length)
            own = code[:PART]  # n-grams that begin beyond the part belong to the next one
            found += np.bincount((own * np.uint32(2654435769)) >> np.uint32(32 - 13), minlength=FEATURES)
    return found


def weigh(found: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one; damped counts, so that long texts don't drown rare n-grams."""
    rows = np.log1p(found).astype(np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each feature occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                seen[:-1] += gram_counts(text.as_py() or "") > 0
            seen[-1] += len(batch)
        return seen

    found = summed(texts.select("text"), count)
    return (found[:-1], int(found[-1])) if len(found) else (np.zeros(FEATURES, np.int64), 0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def follow_regularised_leader(
    rows: Callable[[np.ndarray], np.ndarray], labels: np.ndarray, classes: int, steps: int = 400, rate: float = 0.5,
    l1: float = 0.02, l2: float = 0.01, batch: int = 32,
) -> tuple[np.ndarray, np.ndarray]:
    """Elastic-net weights and an unpenalised bias, one step size per weight.

    `rows` gives the vectors of row numbers. All classes are drawn equally often.
    """
    order = np.random.default_rng(7)
    weights, z, n = (np.zeros((FEATURES + 1, classes)) for _ in range(3))
    shrink = np.full((len(weights), 1), l1)
    shrink[-1] = 0
    chance = 1 / np.bincount(labels, minlength=classes)[labels]
    chance /= chance.sum()
    for _ in range(steps):
        pick = order.choice(len(labels), batch, p=chance)
        x = np.hstack([rows(pick), np.ones((batch, 1), np.float32)])
        error = _softmax(x @ weights)
        error[np.arange(batch), labels[pick]] -= 1
        slope = x.T @ error / batch
        step = (np.sqrt(n + slope**2) - np.sqrt(n)) / rate
        z += slope - step * weights
        n += slope**2
        weights = np.where(np.abs(z) <= shrink, 0, -(z - np.sign(z) * shrink) / ((1 + np.sqrt(n)) / rate + l2))
    return weights[:-1], weights[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray, prior: np.ndarray, stands_for: np.ndarray) -> float:
    """The temperature at which rows kept apart are likeliest, each counted as the rows it stands for."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.02, 20, 121)
    losses = [-np.log(_softmax(logits / t + prior)[np.arange(len(labels)), labels] + 1e-12) @ stands_for for t in choices]
    return float(choices[int(np.argmin(losses))])


def _sample(labelled: DataFrame, counts: DataFrame, rows_per_language: int) -> DataFrame:
    """(lang, key, text) of the rows of every language whose hashes come first, equal rows once.

    The hashes are ranked without their texts. A bound on the hash, from the rows of each
    language in `counts`, leaves about twice as many to rank, however large the language is.
    """
    keyed = labelled.select("lang", F.xxhash64("doc_id", "text").alias("key"), "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    share = F.lit(2.0 * rows_per_language + 100) / F.col("count")
    low = keyed.select("lang", "key").join(small_side(counts), "lang").filter(below_share(F.col("key"), share))
    first = low.withColumn("place", place).filter(F.col("place") <= rows_per_language)
    first = stored(first.select("lang", "key").distinct())
    return keyed.join(small_side(first), ["lang", "key"]).dropDuplicates(["lang", "key"])


def train(labelled: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Learn from a table (doc_id, text, lang).

    Document frequencies cover every row. The weights are fitted on up to
    `rows_per_language` rows of every language, however rare it is. A fifth of them is
    kept apart for the temperature, unless a language has fewer than five. Rows without a
    text or language are not used.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    seen, texts = document_frequencies(labelled)
    idf = (np.log((1 + texts) / (1 + seen)) + 1).astype(np.float32)
    counts = stored(labelled.groupBy("lang").count())
    true_counts = {row["lang"]: row["count"] for row in counts.collect()}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_counts(t.as_py()) for t in batch.column("text")]
            places = [np.flatnonzero(f) for f in found]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang"), batch.column("key"),
                pa.array([p.astype(np.uint16).tobytes() for p in places], pa.binary()),
                pa.array([f[p].astype(np.uint32).tobytes() for f, p in zip(found, places, strict=True)], pa.binary())],
                names=["lang", "key", "grams", "counts"])

    rows = sorted(_sample(labelled, counts, rows_per_language).mapInArrow(
        vectors, "lang string, key long, grams binary, counts binary").collect())
    languages = sorted(true_counts)
    if not rows:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros(0), 1.0)

    def vectors_of(numbers: np.ndarray) -> np.ndarray:
        found = np.zeros((len(numbers), FEATURES), np.uint32)
        for k, number in enumerate(numbers.tolist()):
            found[k, np.frombuffer(rows[number].grams, np.uint16)] = np.frombuffer(rows[number].counts, np.uint32)
        return weigh(found, idf)

    y = np.searchsorted(languages, [row.lang for row in rows])
    apart = (np.arange(len(y)) - np.searchsorted(y, y)) % 5 == 4  # every fifth row of each language
    learned, kept = np.flatnonzero(~apart), np.flatnonzero(apart)
    weights, bias = follow_regularised_leader(lambda pick: vectors_of(learned[pick]), y[learned], len(languages))
    true = np.array([true_counts[name] for name in languages], float)
    prior = np.log(true / true.sum())
    logits = [vectors_of(kept[k:k + 256]) @ weights + bias for k in range(0, len(kept), 256)]
    stands_for = (true / np.maximum(np.bincount(y[kept], minlength=len(languages)), 1))[y[kept]]
    temperature = fit_temperature(np.vstack(logits), y[kept], prior, stands_for) if logits else 1.0
    # Predictions divide by the temperature, which must not touch the prior chances.
    return LanguageModel(languages, idf, weights.astype(np.float32), bias + temperature * prior, temperature)


def identify(docs: DataFrame, model: LanguageModel, keep: str = "doc_id") -> DataFrame:
    """(`keep`, lang_pred, score) per row, from the whole text alone.

    A null text and a text without a letter are `und` with score 0, and so is every text
    if the model has seen no language. Repeated rows get equal answers. Extra columns
    are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores = [], []
            for text, lettered in zip(batch.column("text"), batch.column("lettered"), strict=True):
                if not lettered.as_py() or not model.languages:
                    named.append("und")
                    scores.append(0.0)
                    continue
                logits = weigh(gram_counts(text.as_py()), model.idf) @ model.weights + model.bias
                chances = _softmax(logits[None] / model.temperature)[0]
                named.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(keep), pa.array(named, pa.string()), pa.array(scores, pa.float64())],
                names=[keep, "lang_pred", "score"])

    kind = docs.schema[keep].dataType.simpleString()
    lettered: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(keep, "text", lettered.alias("lettered")).mapInArrow(
        predict, f"`{keep}` {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language is clear, with their columns.

    Documents without a letter go, and so do those whose likeliest language has a chance below `least`.
    """
    named = identify(docs.select(packed(docs).alias("row"), "text"), model, keep="row")
    return named.filter((F.col("lang_pred") != "und") & (F.col("score") >= least)).select("row.*")

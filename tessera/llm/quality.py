"""A text quality classifier learned from trusted good texts and unlabelled ones.

Bad texts come in more kinds than anyone has labelled, so none are used as examples. The classifier
minimises the non-negative unbiased risk of positive-unlabelled learning: what unlabelled texts
would cost as negatives, less the part that is due to the good ones among them, which the class
prior estimates. That difference is kept from turning negative, which would be overfitting.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import append, held_out
from tessera.llm.textarrays import flat, prefix_hashes, span_hashes, words
from tessera.sources.tables import read_table

#: Texts, on average over possible samples, that are drawn for learning: good and unlabelled ones.
GOOD_TEXTS, UNLABELLED_TEXTS = 20_000, 40_000
THRESHOLD = 0.3
HIDDEN, STEPS, BATCH, RATE = 24, 3000, 1024, 0.01

#: Class of each byte: every punctuation mark by itself, and seven kinds of other bytes.
CLASSES = np.full(256, len(string.punctuation) + 6, np.int64)
for _k, _bytes in enumerate([*string.punctuation, string.ascii_lowercase, string.ascii_uppercase,
                             string.digits, " ", "\n", "\t\r\x0b\x0c"]):
    CLASSES[np.frombuffer(_bytes.encode(), np.uint8)] = _k
N_CLASSES = int(CLASSES.max()) + 1
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def features(part: pa.RecordBatch) -> np.ndarray:
    """One row per text: shares of byte classes, and lengths and repetitions of its words."""
    data, offsets = flat(part.column("text"))
    n, sizes = part.num_rows, np.diff(offsets)
    owners = np.repeat(np.arange(n), sizes)
    shares = np.bincount(owners * N_CLASSES + CLASSES[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    starts, ends, of = words(data, offsets, ~SPACES)
    count = np.maximum(np.bincount(of, minlength=n), 1)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    order = np.lexsort((hashes, of))
    again = (np.diff(hashes[order]) == 0) & (np.diff(of[order]) == 0)
    repeated = np.bincount(of[order][1:][again], minlength=n) / count
    beside = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=n) / count
    length = np.bincount(of, weights=ends - starts, minlength=n) / count
    more = np.stack([repeated, beside, np.log1p(length), np.log1p(count) / 4, np.log1p(sizes) / 4], axis=1)
    return np.concatenate([shares, more], axis=1).astype(np.float32)


@dataclass
class QualityModel:
    """A small network over the scaled features; `prior` is the estimated share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk with logistic loss; `prior` is the share of good texts."""
    width, rng = unlabelled.shape[1], np.random.default_rng(seed)
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01, [
        rng.normal(size=(width, HIDDEN)) / np.sqrt(width), np.zeros(HIDDEN),
        rng.normal(size=HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)], prior)
    good, unlabelled = ((x - model.mean) / model.scale for x in (good, unlabelled))
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        a, b, c, d = model.weights
        p, u = (x[rng.integers(0, len(x), BATCH)] for x in (good, unlabelled))
        x = np.concatenate([p, u])
        hidden = np.tanh(x @ a + b)
        out = hidden @ c + d
        chance = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        cost = np.logaddexp(0, out)  # of taking a text for a bad one
        slope = np.empty(2 * BATCH)
        if cost[BATCH:].mean() - prior * cost[:BATCH].mean() >= 0:
            slope[:BATCH], slope[BATCH:] = -prior, chance[BATCH:]
        else:  # step back from what drove the difference below nought
            slope[:BATCH], slope[BATCH:] = prior * chance[:BATCH], -chance[BATCH:]
        slope /= BATCH
        back = slope[:, None] * c * (1 - hidden**2)
        rate = RATE * (1 - step / (STEPS + 1))
        for k, g in enumerate([x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the texts of `docs`; of `labels`, the rows with quality 1 are the trusted ones.

    The class prior is estimated as the share of 1 among the labels. A bounded sample of features
    reaches the driver; its rows are those with the lowest hashed ids.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    marked = docs.select("doc_id").join(marks, "doc_id", "left")
    n, n_marked, n_good = marked.agg(F.count("*"), F.count("quality"), F.count_if(F.col("quality") == 1)).first()
    if not n_good:
        raise ValueError("there are no good texts to learn from")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    other = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    drawn = marked.select("doc_id", ((F.col("quality") == 1) & (place < GOOD_TEXTS / n_good)).alias("good"),
                          (other < UNLABELLED_TEXTS / n).alias("unlabelled")).where("good or unlabelled").distinct()
    # as the sample is bounded, its ids go to the texts and not the texts to them
    drawn = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").drop("doc_id")
    table = append(drawn, "features binary", lambda part: [
        pa.array([x.tobytes() for x in features(part)], pa.binary())]).select("good", "unlabelled", "features").toArrow()
    rows = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(table.num_rows, -1)
    chosen = [rows[np.asarray(table.column(x).fill_null(False))].astype(float) for x in ("good", "unlabelled")]
    order = [x[np.lexsort(x.T)] for x in chosen]  # the same rows in the same order give the same model
    return fit(*order, prior=min(0.98, n_good / n_marked))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` with column score, the chance that the text is good. Null counts as empty."""
    return append(docs, "score double", lambda part: [
        1 / (1 + np.exp(-np.clip(model.logits(features(part)), -30, 30)))])


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs.withColumn("held_out", held_out()), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

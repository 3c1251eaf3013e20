"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a text's
the mean over its words, so a misspelt or inflected word that was never seen
gets its score from the n-grams that it shares with known ones. Embeddings and
softmax are trained together by stochastic gradient descent, on a bounded sample of
labelled texts. As everything after the n-grams is linear, a trained model is one
number for each n-gram: a word scores their mean, a text the mean of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import parts

#: Hash buckets for n-grams, and the lengths of n-grams, word marks included.
BUCKETS = 1 << 17
SIZES = range(3, 7)
DIMENSIONS = 8
#: Labelled texts of either kind used for training, chosen by a hash of their id.
SAMPLE = {1: 1500, 0: 4500}
#: A small sample is gone through more often, up to five times, for about ``STEPS`` steps.
EPOCHS, STEPS, BATCH, RATE = 8, 1500, 32, 0.5
MOST_WORDS = 1_000_000
PLACES = np.random.default_rng(11).integers(1, 1 << 62, max(SIZES) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words, each marked at both ends, and the word that each belongs to."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    points = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))  # characters to the word's end
    sums, buckets, owners = np.zeros(len(points), np.uint64), [], []
    for size in range(1, max(SIZES) + 1):
        ends = len(points) - size + 1
        if ends <= 0:
            break
        sums[:ends] += points[size - 1:] * PLACES[size - 1]
        if size in SIZES:
            at = np.flatnonzero(left >= size)
            buckets.append((sums[at] + PLACES[-1] * np.uint64(size)) * PLACES[0] >> np.uint64(64 - 17))
            owners.append(owner[at])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights, which sum to 1; none for a text without words."""
    words, counts = np.unique((text or "").lower().split(), return_counts=True)
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    buckets, owners = subwords(words.tolist())
    share = (counts / counts.sum() / np.bincount(owners, minlength=len(words)))[owners]
    found, at = np.unique(buckets, return_inverse=True)
    return found.astype(np.int32), np.bincount(at, share).astype(np.float32)


class Toxicity:
    """One weight for each n-gram bucket, and a bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self._known: dict[str, int] = {}
        self._scores = np.zeros(0)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "_known": {}, "_scores": np.zeros(0)}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a text without words has that of an empty one."""
        if len(self._known) > MOST_WORDS:
            self._known, self._scores = {}, np.zeros(0)
        cut = [(t or "").lower().split() for t in texts]
        new = list(dict.fromkeys(w for words in cut for w in words if w not in self._known))
        scores = [self._scores]
        for i in range(0, len(new), 50_000):
            buckets, owners = subwords(part := new[i:i + 50_000])
            scores.append(np.bincount(owners, self.weights[buckets], len(part)) / np.bincount(owners, minlength=len(part)))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._scores = np.concatenate(scores)
        means = [self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))].mean() if words else 0.0
                 for words in cut]
        return 1 / (1 + np.exp(-np.clip(np.array(means) + self.bias, -700, 700)))


def train(features: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, seed: int = 0) -> Toxicity:
    """Fit embeddings and softmax to texts given as ``text_features``; without both labels all texts score 0."""
    if len(set(toxic.tolist())) < 2:
        return Toxicity(np.zeros(BUCKETS, np.float32), -np.inf)
    random = np.random.default_rng(seed)
    # Vectors start at zero, so n-grams that no training text has say nothing about a text.
    vectors, bias = np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    softmax = random.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    past = [np.full(x.shape, 1e-6, np.float32) for x in (vectors[:, 0], softmax, bias)]
    batches = -(-len(features) // BATCH)
    epochs = max(EPOCHS, min(5 * EPOCHS, STEPS // batches))
    for epoch in range(epochs):
        order = random.permutation(len(features))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            own = [features[i] for i in chosen]
            buckets, weights = (np.concatenate(x) for x in zip(*own))
            rows = np.repeat(np.arange(len(own)), [len(b) for b, _ in own])
            means = np.stack([np.bincount(rows, weights * vectors[buckets, k], len(own))
                              for k in range(DIMENSIONS)], 1).astype(np.float32)
            out = means @ softmax + bias
            p = np.exp(out - out.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(own)), toxic[chosen]] -= 1
            p /= len(own)
            back = p @ softmax.T
            found, at = np.unique(buckets, return_inverse=True)
            change = np.stack([np.bincount(at, weights * back[rows, k]) for k in range(DIMENSIONS)], 1).astype(np.float32)
            rate = RATE * (1 - (epoch + start / len(order)) / epochs)
            for value, gradient, sums in ((softmax, means.T @ p, past[1]), (bias, p.sum(0), past[2])):
                sums += gradient ** 2
                value -= rate * gradient / np.sqrt(sums)
            past[0][found] += (change ** 2).mean(1)
            vectors[found] -= rate * change / np.sqrt(past[0][found])[:, None]
    return Toxicity(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def _train_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row, the model trained on all texts of ``batches``."""
    features, toxic = [], []
    for batch in parts(batches):
        features += map(text_features, batch["text"].to_pylist())
        toxic += batch["toxic"].to_pylist()
    model = train(features, np.array(toxic))
    yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def fit(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """Train on a sample of ``labels`` (``doc_id``, ``toxic``), at most ``SAMPLE`` texts of each kind.

    Rows without an id or a label are left out. Only the sample's ids are
    broadcast. One task trains on its texts, in the order of ``docs``, and only
    the trained weights are collected: the texts' n-grams take many times the
    memory of the texts, and the driver would keep it for the jobs that follow.
    """
    labels = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    kinds = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for kind, most in SAMPLE.items()]
    sample = docs.select("doc_id", "text").join(F.broadcast(kinds[0].unionByName(kinds[1])), "doc_id")
    ordered = sample.select("text", "toxic", F.monotonically_increasing_id().alias("place")).repartition(1).sortWithinPartitions("place")
    trained = ordered.select("text", "toxic").mapInArrow(_train_on, "weights binary, bias double").collect()
    if not trained:  # no partition, so no task
        return train([], np.zeros(0))
    return Toxicity(np.frombuffer(trained[0].weights, np.float32), trained[0].bias)


def with_toxicity(docs: DataFrame, model: Toxicity, name: str = "toxicity") -> DataFrame:
    """Add a column ``name``: how likely each ``text`` is toxic, from 0 to 1. The whole text counts, and nothing else."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([shared.value.scores(part["text"].to_pylist()) for part in parts([batch])]))

    return docs.withColumn(name, score("text"))

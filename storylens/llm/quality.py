"""Quality classifier on random-indexing word vectors.

Every word form has a fixed sparse random index vector.  A word's vector is the
sum of the index vectors of the words around it over the whole corpus, so words
used alike point alike, without any factorisation.  A document is the mean and
the spread of its words' vectors; a two-layer network turns that into a
probability, which one temperature calibrates on rows the network has not seen.

Word forms are hashed into a fixed number of buckets, so the vectors have a
fixed size whatever the vocabulary.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
DIMENSIONS = 32
NONZEROS = 2
WINDOW = 2
BLOCKS = 16
CHUNK_WORDS = 1 << 20

#: Runs of letters, of digits and of other signs, in UTF-8.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\x09-\x0d\x20]+")


class _Buckets(dict):
    """Word form to bucket; bucket 0 stands for the gap between documents."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        bucket = self[word] = 1 + zlib.crc32(word) % (BUCKETS - 1)
        return bucket


def word_buckets(text: str | None, buckets: _Buckets) -> np.ndarray:
    words = WORD.findall((text or "").encode("utf-8", "replace"))
    return np.fromiter(map(buckets.__getitem__, words), np.int32, len(words))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per bucket: the positions of its non-zero components and their signs."""
    rng = np.random.default_rng(7)
    places = rng.integers(0, DIMENSIONS, (BUCKETS, NONZEROS), dtype=np.int32)
    signs = rng.choice(np.array([-1.0, 1.0]), (BUCKETS, NONZEROS))
    signs[0] = 0
    return places, signs


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's context sums, cut into blocks of buckets."""
    buckets, (places, signs) = _Buckets(), _index_vectors()
    sums = np.zeros(BUCKETS * DIMENSIONS)
    gap = np.zeros(WINDOW, np.int32)

    def add(parts: list[np.ndarray]) -> None:
        words = np.concatenate(parts)
        for shift in range(1, WINDOW + 1):
            for word, near in ((words[:-shift], words[shift:]), (words[shift:], words[:-shift])):
                for k in range(NONZEROS):
                    sums[:] += np.bincount(word * DIMENSIONS + places[near, k], signs[near, k], len(sums))

    parts, held = [gap], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            words = word_buckets(text, buckets)
            parts += [words, gap]
            held += len(words)
            if held >= CHUNK_WORDS:
                add(parts)
                parts, held = [gap], 0
    if held:
        add(parts)
    rows = np.array_split(sums, BLOCKS)
    yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "sums": [r.tobytes() for r in rows]})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each block's rows in one partition."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
            total[block] = total.get(block, 0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_pydict(
        {"block": pa.array(total, pa.int32()), "sums": pa.array([x.tobytes() for x in total.values()], pa.binary())}
    )


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit word vectors, one row per bucket, from the contexts of all documents.

    The partitions' sums are added in two steps, first in groups and then over
    the groups; the driver gets one fixed-size matrix.
    """
    schema = "block int, sums binary"
    parts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_context_sums, schema)
    grouped = parts.repartition(4 * BLOCKS, "block", F.spark_partition_id() % 16).mapInArrow(_added, schema)
    total = grouped.repartition(BLOCKS, "block").mapInArrow(_added, schema).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    size = BUCKETS * DIMENSIONS // BLOCKS
    for block, sums in zip(total.column("block").to_pylist(), total.column("sums").to_pylist()):
        vectors.reshape(-1)[block * size : (block + 1) * size] = np.frombuffer(sums)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors; zeros without words."""
    if not len(words):
        return np.zeros(2 * DIMENSIONS, np.float32)
    counts = np.bincount(words)
    seen = np.flatnonzero(counts)
    share = (counts[seen] / len(words)).astype(np.float32)
    own = vectors[seen]
    mean = share @ own
    return np.concatenate([mean, np.sqrt(np.maximum(share @ (own * own) - mean * mean, 0))])


@dataclass(frozen=True)
class Classifier:
    """The fitted model: everything a task needs to score a text."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_logits((features - self.centre) / self.scale, self.layers)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def fit(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, hidden: int = 32, epochs: int = 60) -> Classifier:
    """Train on four fifths of the rows and set the temperature on the rest.

    The classes weigh alike in training; the output bias is then moved back to
    the true class shares before calibration.  Without rows of both classes
    every text gets the smoothed share of good rows.
    """
    n, width = features.shape
    good = (labels.sum() + 1) / (n + 2)
    prior = float(np.log(good / (1 - good)))
    if n < 10 or labels.min() == labels.max():
        flat = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.float64(prior))
        return Classifier(vectors, np.zeros(width), np.ones(width), flat, 1.0)
    centre, scale = features.mean(0), features.std(0) + 1e-3
    x = (features - centre) / scale
    rng = np.random.default_rng(11)
    order = rng.permutation(n)
    held, train = order[: n // 5], order[n // 5 :]
    weight = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    layers = [
        rng.normal(0, np.sqrt(2 / width), (width, hidden)),
        np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), hidden),
        np.zeros(1),
    ]
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            step += 1
            inner, logit = _logits(x[rows], tuple(layers))
            error = (_sigmoid(logit) - labels[rows]) * weight[rows] / len(rows)
            back = np.outer(error, layers[2]) * (inner > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    layers[3] = layers[3] + prior
    logit = _logits(x[held], tuple(layers))[1]
    choices = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, np.where(labels[held] == 1, -logit, logit) / t)) for t in choices]
    return Classifier(vectors, centre, scale, tuple(layers), float(choices[int(np.argmin(loss))]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Classifier:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, label)``, label 0 or 1.

    Word vectors come from all documents.  The network sees at most
    ``max_rows`` labelled ones, chosen by the hash of their id.  Rows with a
    null id or label are left out; repeated ids count once, with their largest
    label.
    """
    vectors = word_vectors(docs)
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            rows = [pooled(word_buckets(t, buckets), shared.value).astype(np.float32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "features": pa.array(rows, pa.binary())})

    found = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("text", "label")
        .mapInArrow(features, "label double, features binary")
        .toArrow()
    )
    rows = sorted(zip(found.column("features").to_pylist(), found.column("label").to_pylist()))
    x = np.frombuffer(b"".join(f for f, _ in rows), np.float32).reshape(len(rows), 2 * DIMENSIONS)
    return fit(x.astype(np.float64), np.array([y for _, y in rows], float), vectors)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score``, the probability that each text is good.

    Every row gets a score; a null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, own = _Buckets(), shared.value
        for batch in batches:
            if batch.num_rows:
                x = np.stack([pooled(word_buckets(t, buckets), own.vectors) for t in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.probability(x), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(scores, f"doc_id {kind}, score double")

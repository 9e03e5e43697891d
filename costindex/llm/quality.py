"""Quality classifier: random-indexing word vectors, pooled, in a small network.

Every word has a sparse random index vector.  The vector of a word is the sum
of the index vectors of its neighbours over the whole corpus, so words used
alike get similar vectors.  A document is the mean of its words' vectors, with
frequent words weighing less.  A network with one hidden layer turns it into a
probability, calibrated by one temperature on labelled rows held back from
training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.llm.rows import ROW, numbered, row_columns, sum_arrays, without_rows
from costindex.llm.words import slices, word_hashes
from costindex.sources.sinks import materialize

#: Words share this many vectors by hash; the table has a fixed size.
VOCABULARY = 1 << 14
DIMENSIONS = 64
NONZERO = 2
WINDOW = 2
#: Per document: the mean word vector and the share of repeated neighbours.
FEATURES = DIMENSIONS + 1
#: Labelled rows that the network is fitted on at most, chosen by hash.
TRAINING_ROWS = 20_000
ACCEPTED = 0.7


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of every word's index vector."""
    random = np.random.default_rng(17)
    return (
        random.integers(0, DIMENSIONS, (NONZERO, VOCABULARY)).astype(np.int32),
        random.choice([-1.0, 1.0], (NONZERO, VOCABULARY)),
    )


def _word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = word_hashes(data, offsets, fold_case=False, split=True)
    return rows, (hashes % np.uint64(VOCABULARY)).astype(np.int64)


def context_sums(texts: pa.Array) -> np.ndarray:
    """Summed neighbour vectors of every word, with its count in a last column."""
    places, signs = index_vectors()
    total = np.zeros(VOCABULARY * (DIMENSIONS + 1))
    sums = total[: VOCABULARY * DIMENSIONS]
    for _, data, offsets in slices(texts):
        rows, ids = _word_ids(data, offsets)
        total[VOCABULARY * DIMENSIONS :] += np.bincount(ids, minlength=VOCABULARY)
        for distance in range(1, WINDOW + 1):
            near = rows[distance:] == rows[:-distance]
            left, right = ids[:-distance][near], ids[distance:][near]
            for word, other in ((left, right), (right, left)):
                rowwise = word * DIMENSIONS
                for place, sign in zip(places, signs):
                    np.add.at(sums, rowwise + place[other], sign[other])
    return total


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all words, scaled down for frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY * (DIMENSIONS + 1))
        for batch in batches:
            total += context_sums(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], names=["sums"])

    parts = row_columns(docs, **{text: "string"}).select(text).mapInArrow(run, "sums binary")
    total = sum_arrays(parts, "float32", VOCABULARY * (DIMENSIONS + 1)).astype(np.float64)
    return scaled_vectors(total)


def scaled_vectors(total: np.ndarray) -> np.ndarray:
    vectors = total[: VOCABULARY * DIMENSIONS].reshape(VOCABULARY, DIMENSIONS)
    share = total[VOCABULARY * DIMENSIONS :] / max(total[VOCABULARY * DIMENSIONS :].sum(), 1)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return (vectors * (1e-3 / (1e-3 + share))[:, None]).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean word vector and the share of words that repeat the last.

    A text without words gets zeros.
    """
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for first, data, offsets in slices(texts):
        rows, ids = _word_ids(data, offsets)
        edges = np.searchsorted(rows, np.arange(len(offsets)))
        for row, (start, stop) in enumerate(zip(edges[:-1], edges[1:]), first):
            if start < stop:
                own = ids[start:stop]
                out[row, :-1] = vectors[own].sum(0) / len(own)
                out[row, -1] = np.count_nonzero(own[1:] == own[:-1]) / len(own)
    return out


@dataclass
class Network:
    """Two layers of weights over standardised features, and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.mean) / self.scale
        return _ones(np.tanh(_ones(x) @ self.hidden)) @ self.output

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _ones(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def fit_network(x: np.ndarray, y: np.ndarray, width: int = 32, steps: int = 1500) -> Network:
    """Train by Adam on four fifths of the rows, then set the temperature on the rest.

    Without rows of both classes every text gets the share of good rows (one
    half without any rows).
    """
    random = np.random.default_rng(5)
    size = x.shape[1]
    if len(set(y)) < 2:
        bias = np.zeros(width + 1)
        bias[-1] = 0.0 if not len(y) else (30.0 if y[0] else -30.0)
        return Network(np.zeros(size), np.ones(size), np.zeros((size + 1, width)), bias)
    order = random.permutation(len(y))
    x, y = x[order].astype(np.float64), y[order].astype(np.float64)
    held = max(1, len(y) // 5)
    net = Network(
        x.mean(0),
        x.std(0) + 1e-6,
        random.normal(0, size**-0.5, (size + 1, width)),
        random.normal(0, width**-0.5, width + 1),
    )
    inputs, wanted = _ones((x[held:] - net.mean) / net.scale), y[held:]
    weights = [net.hidden, net.output]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(wanted), min(512, len(wanted)))
        a, t = inputs[rows], wanted[rows]
        h = np.tanh(a @ net.hidden)
        error = (1 / (1 + np.exp(-np.clip(_ones(h) @ net.output, -30, 30))) - t) / len(rows)
        back = np.outer(error, net.output[:-1]) * (1 - h * h)
        for k, gradient in enumerate((a.T @ back, _ones(h).T @ error)):
            gradient = gradient + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.999 * second[k] + 0.001 * gradient**2
            rate = 0.01 * (1 - step / (steps + 1))
            weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    logits, truth = net.logits(x[:held]), y[:held]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
    net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never used for fitting: a quarter, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``_row``, doc_id, held_out, score, predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows that are null,
    contradict each other or are held out aren't learned from.  Only the text
    enters the score.  Null texts count as empty; those without words get the
    network's answer to a zero vector.
    """
    vectors = word_vectors(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for row in pooled(batch.column(2), vectors)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=[ROW, "doc_id", "vector"]
            )

    chosen = row_columns(docs, doc_id="long", **{text: "string"})
    features = materialize(chosen.mapInArrow(run, f"{ROW} long, doc_id long, vector binary"))
    known = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
        .where(F.col("quality") == F.col("_most"))
    )
    training = (
        features.join(known, "doc_id")
        .select("vector", F.col("quality").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "vector")
        .limit(TRAINING_ROWS)
        .toPandas()
    )
    x = np.frombuffer(b"".join(training["vector"]), dtype=np.float32).reshape(len(training), FEATURES)
    net = fit_network(x, training["quality"].to_numpy())

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch), dtype=np.float32).reshape(len(batch), FEATURES)
            yield pd.Series(net.probability(x))

    scored = features.select(ROW, "doc_id", held_out().alias("held_out"), probability("vector").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that the classifier rejects, all columns kept."""
    stored = numbered(docs)
    return without_rows(stored, materialize(score_documents(stored, labels, text).where("predicted = 0").select(ROW)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score and verdict for every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs, labels).drop(ROW)

"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers, ``floor(scale * x)`` per component, so
they are exact.  Most rows never get one.  Every vector is rotated and reduced to
the sign of each coordinate, one bit each, with its length and its alignment: the
inner product of the rotated unit vector and its code.  Bit counts of the code
against the bits of a query estimate their inner product.  What the code leaves
out of the vector is orthogonal to it and has a known length, so the
Cauchy-Schwarz inequality bounds the error.  Only rows whose interval reaches the
wanted scores are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costindex.llm.neighbours import ranks
from costindex.llm.vectors import BLOCK_ROWS, QUERY_ROWS, common_size, packed, search_blocks, usable_vectors

#: Bits per coordinate of a rotated query.
QUERY_BITS = 6
#: Whole numbers up to this size are exact in floating point.
EXACT = 2.0**53

HIT = np.dtype(
    [("row", "<i8"), ("anchor", "<i8"), ("pos_row", "<i8"), ("positive", "<i8"), ("pos_score", "<i8")]
    + [("vec_row", "<i8"), ("vec", "<i8"), ("score", "<i8")]
)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; an error if one needs more than 64 bits."""
    if not len(vectors) or np.abs(vectors).max() * np.abs(query).max() * len(query) < EXACT:
        return (vectors @ query).astype(np.int64)
    whole = [[int(x) for x in row] for row in vectors]
    asked = [int(x) for x in query]
    return np.array([sum(a * b for a, b in zip(row, asked)) for row in whole], dtype=np.int64)


class BitCodes:
    """One-bit codes of a block of vectors, and intervals for their inner products."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        self.width = -(-size // 64) * 64
        self.rotation = np.linalg.qr(np.random.default_rng(29).normal(size=(self.width, self.width)))[0][:size]
        self.lengths = np.linalg.norm(vectors, axis=1)
        rotated = vectors @ self.rotation / np.maximum(self.lengths, 1e-300)[:, None]
        self.codes = np.packbits(rotated > 0, axis=1, bitorder="little").view(np.uint64)
        self.ones = np.bitwise_count(self.codes).sum(1, dtype=np.int64)
        self.alignment = np.abs(rotated).sum(1) / np.sqrt(self.width)

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lowest, highest) possible inner product of ``query`` with every vector."""
        turned = query @ self.rotation
        low, top = turned.min(), turned.max()
        step = max((top - low) / (2**QUERY_BITS - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.uint64)
        counts = np.zeros(len(self.codes))
        for bit in range(QUERY_BITS):
            plane = np.packbits((levels >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64)
            counts += float(1 << bit) * np.bitwise_count(self.codes & plane).sum(1)
        rounded = low + step * levels.astype(float)
        # Inner product of the query with the code as a unit vector, up to ``slack``.
        along = (2 * (low * self.ones + step * counts) - rounded.sum()) / np.sqrt(self.width)
        slack = np.abs(turned - rounded).sum() / np.sqrt(self.width)
        across = np.sqrt(np.maximum(turned @ turned - np.maximum(np.abs(along) - slack, 0) ** 2, 0))
        apart = np.sqrt(np.maximum(1 - self.alignment**2, 0)) * across + self.alignment * slack
        # One more for rounding errors in floating point.
        error = self.lengths * (apart + 1e-9 * np.linalg.norm(query)) + 1
        middle = self.lengths * self.alignment * along
        return middle - error, middle + error


def _threshold(lowest: np.ndarray, k: int) -> float:
    """A score that at least ``k`` rows reach for certain."""
    return np.partition(lowest, -k)[-k] if len(lowest) > k else -np.inf


def _first(hits: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` hits of every anchor row and positive, by score, then id, then row."""
    order = np.lexsort((hits["vec_row"], hits["vec"], -hits["score"], hits["pos_row"], hits["positive"], -hits["pos_score"], hits["row"]))
    hits = hits[order]
    return hits[_places(hits) <= k]


def _places(hits: np.ndarray) -> np.ndarray:
    changed = (hits[1:]["row"] != hits[:-1]["row"]) | (hits[1:]["pos_row"] != hits[:-1]["pos_row"])
    return ranks(np.r_[0, np.cumsum(changed)]) if len(hits) else np.zeros(0, dtype=np.int64)


def _hits(heads: np.ndarray, scores: np.ndarray, anchor: np.void, positive: np.void | None = None) -> np.ndarray:
    hits = np.zeros(len(heads), dtype=HIT)
    hits["row"], hits["anchor"] = anchor["row"], anchor["id"]
    hits["vec_row"], hits["vec"], hits["score"] = heads["row"], heads["id"], scores
    if positive is not None:
        hits["pos_row"], hits["positive"], hits["pos_score"] = positive["vec_row"], positive["vec"], positive["score"]
    return hits


def hard_negatives(
    vectors: DataFrame,
    asked: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    embedding: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows that are ``asked``, a condition on ``vec_id``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest score,
    ties by smaller id.  Each gets the first ``negatives`` rows of other labels that
    score at most as high as it and at least ``least_percent`` of that.  Rows with a
    null id or label, with a vector that is null, empty or holds null or non-finite
    components, or of another length than most take no part.  Repeated rows count
    as rows of their own.  An empty table gives an empty result.
    """
    data = usable_vectors(vectors, embedding, "label")
    size, count, _ = common_size(data)
    data = data.where(F.col("size") == size)
    anchors = data.withColumnRenamed("id", "vec_id").where(asked).withColumnRenamed("vec_id", "id")
    base = packed(data, "block", count // BLOCK_ROWS + 1)
    questions = packed(anchors, "query_block", anchors.count() // QUERY_ROWS + 1)

    def best_positives(heads, block, query_heads, queries, _) -> np.ndarray:
        block, parts = np.floor(scale * block), [np.zeros(0, dtype=HIT)]
        codes = BitCodes(block)
        for anchor, query in zip(query_heads, np.floor(scale * queries)):
            lowest, highest = codes.intervals(query)
            same = np.flatnonzero((heads["label"] == anchor["label"]) & (heads["row"] != anchor["row"]))
            found = same[highest[same] >= _threshold(lowest[same], positives)]
            parts.append(_first(_hits(heads[found], inner_products(block[found], query), anchor), positives))
        return np.concatenate(parts)

    def best_negatives(heads, block, query_heads, queries, extra) -> np.ndarray:
        block, parts = np.floor(scale * block), [np.zeros(0, dtype=HIT)]
        codes, wanted = BitCodes(block), np.frombuffer(extra, dtype=HIT)
        wanted = wanted[np.argsort(wanted["row"], kind="stable")]
        edges = [np.searchsorted(wanted["row"], query_heads["row"], side) for side in ("left", "right")]
        for anchor, query, start, stop in zip(query_heads, np.floor(scale * queries), *edges):
            own = wanted[start:stop]
            if not len(own):
                continue
            lowest, highest = codes.intervals(query)
            reached = (highest >= least_percent / 100 * own["score"].min()) & (lowest <= own["score"].max())
            found = np.flatnonzero((heads["label"] != anchor["label"]) & reached)
            scores = inner_products(block[found], query)
            for positive in own:
                score = int(positive["score"])
                # 100 * negative >= least_percent * positive, without products that may not fit.
                near = (scores <= score) & (scores >= -(-least_percent * score // 100))
                parts.append(_first(_hits(heads[found[near]], scores[near], anchor, positive), negatives))
        return np.concatenate(parts)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["hits"]:
                hits = np.frombuffer(data, dtype=HIT)
                columns = {"anchor_id": hits["anchor"], "positive_id": hits["positive"], "rank": _places(hits)}
                yield pd.DataFrame(columns | {"negative_id": hits["vec"], "positive_score": hits["pos_score"], "negative_score": hits["score"]})

    found = search_blocks(base, questions, size, HIT, best_positives, lambda hits: _first(hits, positives))
    questions = questions.join(found.withColumnRenamed("hits", "extra"), "query_block")
    found = search_blocks(base, questions, size, HIT, best_negatives, lambda hits: _first(hits, negatives))
    return found.select("hits").mapInPandas(
        unpack, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )

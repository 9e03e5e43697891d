"""Nearest neighbours by inner product with collision-counting hashing.

Every hash function is one projection.  A block of vectors is sorted once along
each projection.  A query opens a window around its own value in every sorted
array; a vector inside a window is a collision.  Windows grow together (virtual
rehashing) until enough vectors collide often enough, and those are verified with
the original vectors.  An added coordinate gives all vectors the same length, so
that the nearest is the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.llm.vectors import BLOCK_ROWS, QUERY_ROWS, common_size, packed, search_blocks, usable_vectors

#: Projections; collisions are counted in one byte.
PROJECTIONS = 64
#: Share of a block whose collisions reach the threshold before windows stop growing.
VERIFIED = 0.05
#: Vectors verified per wanted neighbour at least, so small blocks are searched thoroughly.
LEAST_VERIFIED = 50
#: Share of all projections in which a vector must collide.
THRESHOLD = 0.8
#: First half-width of the windows, in lengths of the longest vector by the root of the dimension, and its growth.
WIDTH, GROWTH = 1.3, 1.08

HIT = np.dtype([("row", "<i8"), ("query", "<i8"), ("vec_row", "<i8"), ("vec", "<i8"), ("score", "<f8")])


def directions(size: int, projections: int) -> np.ndarray:
    """Random unit vectors (columns), orthogonal in groups of ``size``: their windows tell most together."""
    random = np.random.default_rng(11)
    groups = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-projections // size))]
    return np.concatenate(groups, axis=1)[:, :projections]


class CollisionIndex:
    """Sorted projections of one block of vectors, and every vector's place in them."""

    def __init__(self, vectors: np.ndarray, longest: float, projections: int = PROJECTIONS):
        self.directions = directions(vectors.shape[1] + 1, projections)
        rest = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        values = (np.c_[vectors, rest] @ self.directions).T
        order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, order, 1)
        self.places = np.empty(values.shape, dtype=np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=np.uint16)[None, :], 1)
        self.length = np.sqrt(longest)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[int, np.ndarray]]:
        """(query, positions of all vectors that collide with it often enough), in any order."""
        # Lengths are made equal, so the query's own length doesn't matter.
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        centres = (queries * (self.length / norms)) @ self.directions[:-1]
        needed, wanted = int(np.ceil(THRESHOLD * centres.shape[1])), min(wanted, self.places.shape[1])
        width, open_ = WIDTH * self.length / np.sqrt(queries.shape[1]), np.arange(len(queries))
        while len(open_):
            edges = [
                [np.searchsorted(values, centre + sign * width, side) for values, centre in zip(self.sorted, centres[open_].T)]
                for sign, side in ((-1, "left"), (1, "right"))
            ]
            starts, stops = (np.array(e, dtype=np.uint16).T for e in edges)
            left = []
            for query, start, stop in zip(open_, starts, stops):
                # Places before the window wrap around to large numbers.
                inside = self.places - start[:, None] < (stop - start)[:, None]
                found = np.flatnonzero(np.add.reduce(inside.view(np.uint8), 0, dtype=np.uint8) >= needed)
                if len(found) >= wanted:
                    yield query, found
                else:
                    left.append(query)
            open_, width = np.array(left, dtype=np.int64), width * GROWTH


def best_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best hits of every query row, best first."""
    hits = hits[np.lexsort((hits["vec_row"], hits["vec"], -hits["score"], hits["row"]))]
    return hits[ranks(hits["row"]) <= k]


def ranks(keys: np.ndarray) -> np.ndarray:
    """Places from 1 within runs of equal keys."""
    if not len(keys):
        return np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return np.arange(len(keys)) - np.repeat(first, np.diff(np.r_[first, len(keys)])) + 1


def nearest(vectors: DataFrame, asked: Column, k: int = 20, embedding: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest rows of each row that is ``asked``.

    ``asked`` is a condition on ``vec_id``.  Nearness is the inner product in double
    precision, ties go to the smaller id.  Only the query's own row is no candidate:
    of repeated rows, each is a query and finds the others.  Null and zero vectors,
    those with null or non-finite components and those of another length than
    most take no part.  An empty table gives an empty result.
    """
    data = usable_vectors(vectors, embedding).where("norm > 0")
    size, count, longest = common_size(data)
    data = data.where(F.col("size") == size)
    questions = data.withColumnRenamed("id", "vec_id").where(asked).withColumnRenamed("vec_id", "id")
    base = packed(data, "block", count // BLOCK_ROWS + 1)
    questions = packed(questions, "query_block", questions.count() // QUERY_ROWS + 1)

    def search(heads, block, query_heads, queries, _) -> np.ndarray:
        index, parts = CollisionIndex(block, longest), []
        for query, found in index.candidates(queries, max(LEAST_VERIFIED * k, int(VERIFIED * len(block)))):
            found = found[heads["row"][found] != query_heads["row"][query]]
            hits = np.empty(len(found), dtype=HIT)
            hits["row"], hits["query"] = query_heads["row"][query], query_heads["id"][query]
            hits["vec_row"], hits["vec"] = heads["row"][found], heads["id"][found]
            hits["score"] = np.einsum("ij,j->i", block[found], queries[query])
            if len(hits) > k:  # ties with the last one stay until all are sorted
                hits = hits[hits["score"] >= np.partition(hits["score"], -k)[-k]]
            parts.append(best_hits(hits, k))
        return np.concatenate(parts)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["hits"]:
                hits = np.frombuffer(data, dtype=HIT)
                yield pd.DataFrame({"query_id": hits["query"], "rank": ranks(hits["row"]), "vec_id": hits["vec"], "score": hits["score"]})

    found = search_blocks(base, questions, size, HIT, search, lambda hits: best_hits(hits, k))
    return found.select("hits").mapInPandas(unpack, "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

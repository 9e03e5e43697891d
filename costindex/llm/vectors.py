"""Vector tables dealt into blocks, so that a set of queries meets every vector once.

A block holds many vectors as one byte string.  Queries travel in blocks too, and
only what a task finds leaves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costindex.llm.rows import ROW
from costindex.sources.sinks import materialize

#: Vectors in a block, and queries that are sent to a block together.
BLOCK_ROWS, QUERY_ROWS = 16384, 1024
#: Tasks per block of vectors, and blocks whose hits are merged at once.
QUERY_TASKS, MERGED = 4, 64
#: Other numbers that travel with a vector.
HEAD = np.dtype([("row", "<i8"), ("id", "<i8"), ("label", "<i8")])


def usable_vectors(vectors: DataFrame, embedding: str = "embedding", label: str | None = None) -> DataFrame:
    """``_row``, id, label (0 if none is asked for), size, norm and the vector as doubles; stored.

    Left out are rows without id or wanted label, and vectors that are null, empty
    or hold null or non-finite components.  ``norm`` is the squared length.
    """
    names = [ROW, "id", "label", "size", "norm", "data"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, vec_id, kind, values in zip(*(c.to_pylist() for c in batch.columns)):
                if vec_id is not None and kind is not None and values and None not in values:
                    v = np.array(values, dtype="<f8")
                    if np.isfinite(v).all():
                        out.append((row, vec_id, kind, len(v), float(v @ v), v.tobytes()))
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    chosen = vectors.select(
        F.monotonically_increasing_id(),
        F.col("vec_id").cast("long"),
        F.col(label).cast("long") if label else F.lit(0).cast("long"),
        F.col(embedding).cast("array<double>"),
    )
    return materialize(chosen.mapInArrow(run, f"{ROW} long, id long, label long, size int, norm double, data binary"))


def packed(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    """One row per block: its number (``name``), heads and vectors as byte strings; stored."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", ROW])
        heads = np.zeros(len(rows), dtype=HEAD)
        heads["row"], heads["id"], heads["label"] = rows[ROW], rows["id"], rows["label"]
        return pd.DataFrame({name: [int(rows[name].iloc[0])], "heads": [heads.tobytes()], "data": [b"".join(rows["data"])]})

    dealt = rows.select(ROW, "id", "label", "data", F.pmod(F.xxhash64(ROW), F.lit(blocks)).alias(name))
    return materialize(dealt.groupBy(name).applyInPandas(pack, f"{name} long, heads binary, data binary"))


def common_size(rows: DataFrame) -> tuple[int, int, float]:
    """(length, rows, largest norm) of the vectors of the most frequent length; others can't be compared."""
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.max("norm").alias("longest"))
    found = sizes.orderBy(F.desc("n"), "size").first()
    return (found["size"], found["n"], found["longest"]) if found else (1, 0, 0.0)


#: Heads and vectors of a block, heads and vectors of the queries, what came with the queries.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes], np.ndarray]


def search_blocks(
    base: DataFrame,
    questions: DataFrame,
    size: int,
    hit: np.dtype,
    search: Search,
    merge: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """(query_block, hits): what ``search`` finds in all blocks of vectors, reduced by ``merge``; stored.

    Every block of queries meets every block of vectors.  Hits are merged in a
    tree, so that no task gathers more than a few blocks' worth of them.
    ``questions`` may have a binary column ``extra``, handed on to ``search``.
    """
    if "extra" not in questions.columns:
        questions = questions.withColumn("extra", F.lit(b""))
    last = base.agg(F.max("block")).first()[0] or 0
    sent = questions.select(
        "query_block",
        F.col("heads").alias("query_heads"),
        F.col("data").alias("query_data"),
        "extra",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("block"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, heads, data, query_block, query_heads, query_data, extra in zip(*(c.to_pylist() for c in batch.columns)):
                vectors, asked = (np.frombuffer(d, "<f8").reshape(-1, size) for d in (data, query_data))
                found = search(np.frombuffer(heads, HEAD), vectors, np.frombuffer(query_heads, HEAD), asked, extra)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query_block]), pa.array([block]), pa.array([found.tobytes()], pa.binary())],
                    names=["query_block", "block", "hits"],
                )

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        hits = merge(np.frombuffer(b"".join(rows["hits"]), dtype=hit))
        first = rows[["query_block", "block"]].iloc[:1].reset_index(drop=True)
        return first.assign(hits=[hits.tobytes()])

    schema = "query_block long, block long, hits binary"
    pairs = sent.join(base, "block").select("block", "heads", "data", "query_block", "query_heads", "query_data", "extra")
    tasks = (last + 1) * QUERY_TASKS
    hits, parts = pairs.repartition(tasks, "query_block", "block").mapInArrow(run, schema), last + 1
    while True:
        parts = -(-parts // MERGED)
        hits = hits.withColumn("block", F.pmod("block", F.lit(parts))).groupBy("query_block", "block").applyInPandas(reduce, schema)
        if parts == 1:
            return materialize(hits.select("query_block", "hits"))

"""Exact deduplication of documents by composable polynomial fingerprints.

Two texts are copies when they are identical after all white space (blank, tab,
line feed, vertical tab, form feed, carriage return) is deleted.  A text is cut
into chunks whose hashes don't depend on each other; the hash of the whole is
composed from them by length-shifted arithmetic:
``H(ab) = H(a) * base**len(b) + H(b)``.  Texts with equal fingerprints are then
compared chunk by chunk; should different texts ever share a fingerprint, their
digests keep them apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.llm.rows import ROW, numbered, row_columns, rows_in, without_rows
from costindex.llm.words import SPACES
from costindex.sources.sinks import materialize

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_069_069)
CHUNK = 1 << 16
#: Bytes of a text that are compared as one piece.
COMPARED = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    for k in range(1, n):
        out[k] = int(out[k - 1]) * base % PRIME
    return out[::-1].copy()


class Fingerprint:
    """Polynomial hashes of byte strings for one base, modulo a Mersenne prime."""

    def __init__(self, base: int):
        self.base, self.powers = base, _powers(base, CHUNK)

    def chunk(self, data: np.ndarray) -> np.ndarray:
        """Hash each row of a (chunks, length) array of bytes."""
        return data.astype(np.uint64) @ self.powers[CHUNK - data.shape[1] :] % np.uint64(PRIME)

    def combine(self, left: int, right: int, right_length: int) -> int:
        """The hash of two joined strings from the hashes of both."""
        return (left * pow(self.base, right_length, PRIME) + right) % PRIME

    def __call__(self, data: np.ndarray) -> int:
        full = len(data) // CHUNK
        value = 0
        for h in self.chunk(data[: full * CHUNK].reshape(full, CHUNK)) if full else ():
            value = self.combine(value, int(h), CHUNK)
        rest = data[full * CHUNK :]
        return self.combine(value, int(self.chunk(rest[None, :])[0]), len(rest)) if len(rest) else value


def _fingerprinter(modulus: int | None):
    hashes = [Fingerprint(b) for b in BASES]

    def of(data: bytes) -> int:
        array = np.frombuffer(data, dtype=np.uint8)
        value = hashes[0](array) << 31 | hashes[1](array)
        return value % modulus if modulus else value

    return of


def fingerprints(docs: DataFrame, text: str = "text", modulus: int | None = None) -> DataFrame:
    """Per row of ``docs``: ``_row``, doc_id, fingerprint, length, digest, code points.

    ``modulus`` weakens the fingerprint; tests use it to force collisions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _fingerprinter(modulus)
        for batch in batches:
            found = []
            for value in batch.column(2):
                original = value.as_py() or ""
                data = original.encode().translate(None, SPACES)
                found.append((of(data), len(data), hashlib.sha256(data).hexdigest(), len(original)))
            columns = list(zip(*found)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[ROW, "doc_id", "fingerprint", "length", "text_sha256", "n_points"],
            )

    schema = f"{ROW} long, doc_id long, fingerprint long, length long, text_sha256 string, n_points long"
    chosen = row_columns(docs, doc_id="long", **{text: "string"})
    return chosen.mapInArrow(run, schema)


def _chunks(docs: DataFrame, text: str, modulus: int | None) -> DataFrame:
    """The white-space-free bytes of every text, cut into pieces to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _fingerprinter(modulus)
        for batch in batches:
            for value in batch.column(0):
                data = (value.as_py() or "").encode().translate(None, SPACES)
                starts = range(0, max(len(data), 1), COMPARED)
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([of(data)] * n, pa.int64()),
                        pa.array([len(data)] * n, pa.int64()),
                        pa.array(list(range(n)), pa.int32()),
                        pa.array([data[s : s + COMPARED] for s in starts], pa.binary()),
                    ],
                    names=["fingerprint", "length", "part", "bytes"],
                )

    return row_columns(docs, **{text: "string"}).select(text).mapInArrow(
        run, "fingerprint long, length long, part int, bytes binary"
    )


def exact_duplicates(docs: DataFrame, text: str = "text", modulus: int | None = None) -> DataFrame:
    """One row per row of ``docs``: which document of its copies stays.

    Returns ``_row``, doc_id, keep_id, group_size, kept and text_sha256 (of the
    text without white space).  Of equal texts the row with the most code points
    in the original text stays, then the smallest doc_id (null last), then the
    first stored row.  Null texts count as empty, and all empty texts are
    copies of each other.  Exactly one row of a group is kept, also when rows
    repeat.  An empty table gives an empty result; further columns are ignored.
    """
    keys = ["fingerprint", "length"]
    marks = materialize(fingerprints(docs, text, modulus))
    repeated = materialize(marks.groupBy(*keys).count().where("count > 1").select(*keys))
    # Equal texts have the same smallest and largest bytes in every piece.
    differing = (
        rows_in(_chunks(docs, text, modulus), repeated, keys)
        .groupBy(*keys, "part")
        .agg((F.min("bytes") != F.max("bytes")).alias("_differ"))
        .where("_differ")
        .select(*keys)
        .distinct()
        .withColumn("_split", F.lit(True))
    )
    classes = [*keys, "_digest"]
    marks = marks.join(differing, keys, "left").withColumn(
        "_digest", F.when(F.col("_split"), F.col("text_sha256")).otherwise("")
    )
    order = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", ROW)
    groups = marks.groupBy(*classes).agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("_best"))
    return marks.join(groups, classes).select(
        ROW,
        "doc_id",
        F.col("_best.doc_id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == F.col(f"_best.{ROW}")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept."""
    stored = numbered(docs)
    return without_rows(stored, materialize(exact_duplicates(stored, text).where("not kept").select(ROW)))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(ROW)

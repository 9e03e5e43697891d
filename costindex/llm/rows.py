"""Row handling shared by the operators: row numbers, bounded broadcasts, sums of arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costindex.sources.sinks import materialize

ROW, DOC = "_row", "_doc"
#: Keys that may be broadcast.  Their hash table passes through the driver, which
#: holds it several times over: about 13 MB each time for this many.
BROADCAST_KEYS = 200_000


def numbered(docs: DataFrame) -> DataFrame:
    """``_row``, a number per physical row, and ``_doc``, the whole row as a struct.

    Numbers made anew by every scan would change with the way Spark splits the
    files.  A table read from files is numbered by file and place in the file
    instead; any other is written once together with its numbers.  Inside the
    struct, no column of ``docs`` can clash with the columns of an operator.
    """
    try:
        files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct()
        placed = docs.select(
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"), F.struct("*").alias(DOC)
        )
    except AnalysisException:
        return materialize(docs.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias(DOC)))
    number = (F.row_number().over(Window.orderBy("_file")) - 1).cast("long")
    # One row per file, fewer than the listing that Spark keeps of them.
    files = F.broadcast(materialize(files.select("_file", number.alias("_number"))))
    return placed.join(files, "_file").select((F.col("_number") * (1 << 40) + F.col("_index")).alias(ROW), DOC)


def row_columns(docs: DataFrame, **columns: str) -> DataFrame:
    """``_row`` and the named columns of ``docs``, cast to the given types.

    Rows from ``numbered`` keep their number.  Others get one that holds until
    the result is written, so the caller stores what it derives before reading it twice.
    """
    known = docs.columns == [ROW, DOC]
    row = F.col(ROW) if known else F.monotonically_increasing_id().alias(ROW)
    place = f"{DOC}." if known else ""
    return docs.select(row, *[F.col(f"{place}`{name}`").cast(kind).alias(name) for name, kind in columns.items()])


def without_rows(stored: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``numbered`` docs whose number isn't in ``dropped``, with their own columns."""
    return rows_not_in(stored, dropped, ROW).select(f"{DOC}.*")


def _hinted(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def rows_in(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (distinct, stored).

    A key list of proven small size is broadcast, so ``df`` isn't shuffled; a
    longer one is joined by shuffle with the same result.
    """
    return df.join(_hinted(keys), on, "left_semi")


def rows_not_in(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key isn't in ``keys``; see ``rows_in``."""
    return df.join(_hinted(keys), on, "left_anti")


def sum_arrays(
    parts: DataFrame, dtype: str, length: int, add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add
) -> np.ndarray:
    """Add up one binary column of equally long numpy arrays, one per task.

    The sums are combined in a tree on the executors; the result has ``length``
    entries whatever the number of rows behind it.  ``add`` replaces the plain sum.
    """
    arrays = parts.rdd.map(lambda row: np.frombuffer(row[0], dtype=dtype).copy())
    if arrays.getNumPartitions() == 0 or arrays.isEmpty():
        return np.zeros(length, dtype=dtype)
    return arrays.treeAggregate(np.zeros(length, dtype=dtype), add, add, depth=3)

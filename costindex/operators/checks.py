"""Data checks that make a job fail instead of returning wrong numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """A job's input breaks a rule the job relies on."""


def fail_where(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Rows pass unchanged; the job fails when any row satisfies ``bad``.

    The check is evaluated lazily by the executors as part of the same plan,
    so it costs no extra pass over the data.
    """
    return df.filter(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def fail_on_repeated_keys(
    df: DataFrame, keys: Sequence[str], message: str, only_when: Column | None = None
) -> DataFrame:
    """Lazily fail when a key occurs on more than one row.

    Counts rows per key with a window partitioned by the key; place it after
    a window on a prefix of the same keys to reuse that shuffle.
    """
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    bad = F.col("_key_rows") > 1
    if only_when is not None:
        bad = only_when & bad
    return fail_where(counted, bad, message).drop("_key_rows")


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys that occur on more than one row, with their row count.

    An aggregate with map-side partial counts, so a hot key does not pile up
    in one task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def require_no_rows(df: DataFrame, message: str) -> None:
    """Eager check: raise ``DataCheckError`` if ``df`` has any row."""
    if df.limit(1).count() > 0:
        raise DataCheckError(message)

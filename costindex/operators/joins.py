"""Join shapes the jobs need beyond a plain equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _equi(left_keys: Sequence[str], right_keys: Sequence[str]):
    cond = F.lit(True)
    for lk, rk in zip(left_keys, right_keys, strict=True):
        cond = cond & (F.col(lk) == F.col(rk))
    return cond


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (metadata only, no job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes; 0 when broadcasting is off."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB").strip()
    if value.lstrip("-").isdigit():
        return max(0, int(value))
    jvm = spark.sparkContext._jvm
    return max(0, int(jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)))


def preserving_left_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
) -> DataFrame:
    """Left outer join that stays balanced when one right key is very hot.

    When the right side's estimated size is under the session's broadcast
    threshold it is broadcast: the left side is never shuffled and a hot key
    costs nothing extra.  Above it, a plain left outer join could not split a
    skewed partition of its right side (doing so would repeat unmatched left
    rows), so matched rows come from an inner join, where adaptive execution
    may split a hot partition on either side, and left rows without a match
    come from an anti join against the right side's distinct keys, which a
    partial aggregate keeps small.  Right key columns are dropped from the
    result; the row multiset equals ``left.join(right, ..., "left")``.  Right
    column names must differ from the left ones.
    """
    limit = broadcast_limit(left.sparkSession)
    if limit and estimated_bytes(right) <= limit:
        joined = left.join(F.broadcast(right), _equi(left_keys, right_keys), "left")
        return joined.drop(*right_keys)
    matched = left.join(right, _equi(left_keys, right_keys), "inner").drop(*right_keys)
    keys = right.select(*right_keys).distinct()
    unmatched = left.join(keys, _equi(left_keys, right_keys), "left_anti")
    extra = [f for f in right.schema.fields if f.name not in right_keys]
    unmatched = unmatched.select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return matched.unionByName(unmatched)

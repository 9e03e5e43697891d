"""Distributed ordered scans over a whole table.

A window without ``partitionBy`` runs in a single task.  Several operators here
need a global order (outline parents, running outline labels, batch and review
numbers), so they cut the order into range buckets, scan each bucket in
parallel and stitch the buckets together through a per-bucket summary whose
size is bounded by the number of buckets:

1. ``repartitionByRange`` splits rows into ``n`` contiguous key ranges; equal
   keys always land in the same bucket.
2. A window partitioned by bucket computes the local result.
3. A tiny per-bucket summary is scanned in bucket order to get what each
   bucket inherits from all earlier ones; it is broadcast back (``n`` rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costindex.session import default_parallelism

BUCKET = "_bucket"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


# Target input size per range bucket when the caller does not fix a count.
BUCKET_BYTES = 64 * 1024 * 1024


def bucket_count(df: DataFrame) -> int:
    """Range buckets for a scan: one per ``BUCKET_BYTES`` of estimated input,
    at most ``spark.sql.shuffle.partitions``."""
    from costindex.operators.joins import estimated_bytes

    cap = default_parallelism(df.sparkSession)
    wanted = -(-estimated_bytes(df) // BUCKET_BYTES)
    return int(max(1, min(cap, wanted)))


def range_buckets(
    df: DataFrame, order_cols: Sequence[Column | str], buckets: int | None = None
) -> DataFrame:
    """Range-partition by the order keys and tag each row with its bucket.

    The bucket bounds come from a sample taken when the exchange runs, so a
    second evaluation could draw other bounds.  The tagged rows are therefore
    written once (``materialize``) and every later branch reads the same
    bucket of each row.
    """
    from costindex.sources.sinks import materialize

    n = buckets or bucket_count(df)
    if n == 1:
        # One bucket needs no exchange: the assignment is fixed.
        return df.withColumn(BUCKET, F.lit(0))
    tagged = df.repartitionByRange(n, *_cols(order_cols)).withColumn(
        BUCKET, F.spark_partition_id()
    )
    return materialize(tagged)


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order_cols`` order within ``group_cols``.

    Equivalent to ``row_number()`` over a window partitioned by the groups,
    but a large group is spread over many tasks instead of one.  The order
    should be total; rows that tie get distinct numbers in arbitrary order.

    Buckets hold contiguous key ranges, so the per-(bucket, group) offset
    table has at most ``buckets + groups`` rows.  Without groups, or when the
    caller passes ``max_groups`` for a group set bounded by construction, it
    is broadcast; otherwise it is joined like any table.
    """
    group_cols = list(group_cols)
    n = buckets or bucket_count(df)
    if n == 1:
        # One bucket: nothing precedes it, so no offsets are needed.
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return df.select("*", F.row_number().over(window).cast("bigint").alias(name))
    keyed = range_buckets(df, [*group_cols, *order_cols], n)
    local_w = Window.partitionBy(BUCKET, *group_cols).orderBy(*order_cols)
    local = keyed.withColumn("_local_rn", F.row_number().over(local_w))
    sizes = keyed.groupBy(BUCKET, *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = {c: f"_o{i}" for i, c in enumerate([BUCKET, *group_cols])}
    offsets = sizes.select(
        *[F.col(c).alias(r) for c, r in renamed.items()],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    if not group_cols or max_groups is not None:
        # At most buckets + max_groups rows: bounded, safe to broadcast.
        offsets = F.broadcast(offsets)
    cond = F.lit(True)
    for c, r in renamed.items():
        cond = cond & F.col(c).eqNullSafe(F.col(r))
    joined = local.join(offsets, cond)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_local_rn") + F.col("_offset")).cast("bigint").alias(name),
    )


def prefix_last(
    df: DataFrame,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    include_current: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """For each row, the last non-NULL value of each expression so far.

    ``values`` maps output names to expressions that are NULL on rows that do
    not carry a value.  "So far" follows ``order_cols`` over the whole table,
    including the row itself when ``include_current``.  The result keeps all
    input columns and adds one column per expression.
    """
    n = buckets or bucket_count(df)
    frame_end = Window.currentRow if include_current else -1
    if n == 1:
        # One bucket: nothing precedes it, so nothing is carried in.
        window = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.select(
            "*", *[F.last(expr, ignorenulls=True).over(window).alias(name) for name, expr in values.items()]
        )
    keyed = range_buckets(df, order_cols, n)
    tmp = {name: f"_v_{i}" for i, name in enumerate(values)}
    keyed = keyed.select("*", *[expr.alias(tmp[name]) for name, expr in values.items()])
    local_w = (
        Window.partitionBy(BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = keyed.select(
        *[keyed[c] for c in df.columns],
        F.col(BUCKET),
        *[
            F.last(tmp[name], ignorenulls=True).over(local_w).alias(f"_l_{tmp[name]}")
            for name in values
        ],
    )
    position = F.struct(*[F.col(c) for c in order_cols])
    summary = keyed.groupBy(BUCKET).agg(
        *[
            F.max_by(tmp[name], F.when(F.col(tmp[name]).isNotNull(), position)).alias(
                f"_s_{tmp[name]}"
            )
            for name in values
        ]
    )
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        BUCKET,
        *[
            F.last(f"_s_{tmp[name]}", ignorenulls=True).over(earlier).alias(f"_c_{tmp[name]}")
            for name in values
        ],
    )
    # One row per bucket: bounded by the bucket count, safe to broadcast.
    joined = local.join(F.broadcast(carry), BUCKET, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.coalesce(F.col(f"_l_{tmp[name]}"), F.col(f"_c_{tmp[name]}")).alias(name)
            for name in values
        ],
    )

"""Outlines to trees.

An outline is a list of rows with a display level, in a given order; parents
are implied by order and depth, never stored.  The rules:

* parent: the latest earlier row whose level is exactly one less.  Levels are
  never reset when a branch ends, so a parent can come from a finished branch,
  and a row after a skipped level has no parent.
* ancestors: names followed along parent links from the root down to the row.
* outline level columns: for level column ``j``, the label of the latest row
  so far (this one included) whose level is at most ``j``.

Both scans run as distributed ordered scans (see ``operators.ordering``);
ancestor chains are built by pointer doubling, so a tree of depth ``d`` needs
``ceil(log2(d))`` self-joins instead of ``d``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costindex.operators.checks import DataCheckError, fail_on_repeated_keys, fail_where
from costindex.operators.ordering import prefix_last
from costindex.sources.sinks import materialize


def max_level(df: DataFrame, level_col: str) -> int:
    """Deepest display level (small metadata for planning the scans)."""
    value = df.agg(F.max(level_col)).first()[0]
    return int(value) if value is not None else -1


def infer_parents(
    df: DataFrame,
    id_col: str,
    level_col: str,
    order_cols: Sequence[str],
    parent_col: str = "parent_code",
    buckets: int | None = None,
    deepest: int | None = None,
) -> DataFrame:
    """Add the parent id implied by outline order and levels.

    ``deepest`` is the deepest level when the caller already knows it.
    """
    top = max_level(df, level_col) if deepest is None else deepest
    if top < 1:
        return df.withColumn(parent_col, F.lit(None).cast(df.schema[id_col].dataType))
    level = F.col(level_col)
    latest = {
        f"_lvl{k}": F.when(level == k, F.col(id_col)) for k in range(top)
    }
    scanned = prefix_last(df, order_cols, latest, include_current=False, buckets=buckets)
    by_level = F.array(*[F.col(name) for name in latest])
    parent = F.when(level >= 1, F.get(by_level, level - 1))
    return scanned.select(*[F.col(c) for c in df.columns], parent.alias(parent_col))


def expand_ancestors(
    df: DataFrame, id_col: str, parent_col: str, name_col: str, out_col: str = "ancestors"
) -> DataFrame:
    """Add the names from the root down to each row, root first.

    Each round joins every row to the row at the top of its known chain and
    prepends that row's chain, doubling the covered length.  A round is written
    before the next one reads it, so the plan doesn't grow with the depth and a lost
    executor repeats one round only.  A parent without a row ends the chain.
    Repeated ids and parents that lead back to their child are errors.
    """
    links = df.select(
        F.col(id_col).alias("_id"), F.array(F.col(name_col)).alias("_chain"), F.col(parent_col).alias("_top")
    )
    message = f"hierarchy repeats an id in {id_col}"
    state = materialize(fail_on_repeated_keys(links, ["_id"], message, only_when=F.col("_id").isNotNull()))
    longest, covered = state.count(), 1
    while not state.filter(F.col("_top").isNotNull()).isEmpty():
        if covered > longest:
            raise DataCheckError(f"parents in {parent_col} form a circle")
        upper = state.select(
            F.col("_id").alias("_up_id"), F.col("_chain").alias("_up_chain"), F.col("_top").alias("_up_top")
        )
        chain = F.when(F.col("_up_id").isNull(), F.col("_chain")).otherwise(F.concat("_up_chain", "_chain"))
        state = materialize(
            state.join(upper, F.col("_top") == F.col("_up_id"), "left").select(
                "_id", chain.alias("_chain"), F.col("_up_top").alias("_top")
            )
        )
        covered *= 2
    chains = state.select(F.col("_id"), F.col("_chain").alias(out_col))
    return df.join(chains, df[id_col] == chains["_id"], "left").drop("_id")


def breadcrumb(ancestors: Column | str, separator: str = " > ") -> Column:
    """Join the non-empty ancestor names into a path."""
    c = F.col(ancestors) if isinstance(ancestors, str) else ancestors
    return F.array_join(F.filter(c, lambda x: x != ""), separator)


def build_hierarchy(
    items: DataFrame,
    id_col: str,
    name_col: str,
    level_col: str = "display_level",
    order_cols: Sequence[str] = ("sort_sequence",),
    buckets: int | None = None,
) -> DataFrame:
    """Outline rows plus ``parent_code``, ``ancestors``, ``path`` and ``depth``.

    Rows are ordered by ``order_cols`` with ties broken by the id.
    """
    order = [*order_cols, id_col]
    deepest = max_level(items, level_col)
    # The parent table is read by every doubling round; compute it once.
    with_parents = materialize(
        infer_parents(items, id_col, level_col, order, buckets=buckets, deepest=deepest)
    )
    with_chain = expand_ancestors(with_parents, id_col, "parent_code", name_col)
    return with_chain.select(
        *[F.col(c) for c in items.columns],
        "parent_code",
        "ancestors",
        breadcrumb("ancestors").alias("path"),
        F.size("ancestors").cast("int").alias("depth"),
    )


def fill_outline_levels(
    df: DataFrame,
    label_col: str,
    level_col: str,
    order_cols: Sequence[str],
    depth: int = 5,
    prefix: str = "level_",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``level_0 .. level_{depth-1}`` running outline labels.

    ``level_j`` is the label of the latest row so far, this row included, whose
    level is at most ``j``; ``""`` when there is none.  The job fails when a
    level lies outside ``0 .. depth-1``.
    """
    level = F.col(level_col)
    checked = fail_where(
        df,
        level.isNull() | (level < 0) | (level > depth - 1),
        f"outline level outside 0..{depth - 1}",
    )
    values = {
        f"{prefix}{j}": F.when(level <= j, F.col(label_col)) for j in range(depth)
    }
    scanned = prefix_last(checked, order_cols, values, include_current=True, buckets=buckets)
    return scanned.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in values],
    )

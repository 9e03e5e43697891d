"""Reports on the index result and audits of the panel.

The index reports are the data behind the charts: one row per year, one
column per household group.  The audits compare the basket with published
totals and measure spending that the category outline leaves unallocated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costindex.functions.text import strip_text
from costindex.operators.checks import fail_on_repeated_keys, require_no_rows
from costindex.operators.hierarchy import infer_parents, max_level
from costindex.plans.panel import INDEX_GROUPS
from costindex.sources.sinks import materialize

METRICS = ("cumulative_inflation", "cumulative_income", "cumulative_purchasing_power")
TOTAL_LABEL = "Average annual expenditures"
GROUP = "type_of_quintile"


def index_report(
    indices: DataFrame, metric: str, groups: Sequence[str] = INDEX_GROUPS
) -> DataFrame:
    """Year x group table of one metric, every year between first and last.

    Group columns are fixed by ``groups`` (so a group without values is an
    all-NULL column) and years inside the range without values are NULL
    rows.
    """
    values = indices.filter(F.col(metric).isNotNull()).select("year", GROUP, metric)
    wide = values.groupBy("year").pivot(GROUP, list(groups)).agg(F.avg(metric))
    span = values.agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    years = span.select(F.explode(F.sequence("_lo", "_hi")).alias("year"))
    return years.join(wide, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        *[F.col(g).cast("double").alias(g) for g in groups],
    )


def metric_range(indices: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Smallest and largest value of each cumulative index."""
    aggs = []
    for m in metrics:
        aggs += [F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max")]
    extremes = indices.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}__min").cast("double").alias("min_value"),
                F.col(f"{m}__max").cast("double").alias("max_value"),
            )
            for m in metrics
        ]
    )
    return extremes.select(F.inline(rows))


def index_preview(indices: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` index rows in group-label and year order."""
    return indices.orderBy(
        F.col("type_of_quintile_txt_ordered").asc(), F.col("year").asc()
    ).limit(n)


def audit_basket(
    expenditure_panel: DataFrame,
    total_label: str = TOTAL_LABEL,
    groups: Sequence[str] = INDEX_GROUPS,
) -> DataFrame:
    """Basket spending against published total spending per group and year.

    The basket rows are the expenditure rows flagged for the basket, so both
    sums come from one pass over the expenditure panel.  A key present on one
    side only has NULL for the other, as in a full outer join of two separate
    sums, and the difference applies no tolerance.
    """
    rows = expenditure_panel.filter(F.col(GROUP).isin(list(groups)))
    basket = F.col("use_1997") == 1
    total = strip_text("expenditure_category") == total_label
    sums = rows.groupBy("year", "type_of_quintile_txt").agg(
        F.count(F.when(basket, F.lit(1))).alias("_n_basket"),
        F.sum(F.when(basket, F.col("cx_value"))).alias("basket_spending"),
        F.count(F.when(total, F.lit(1))).alias("_n_total"),
        F.sum(F.when(total, F.col("cx_value"))).alias("total_spending"),
    )
    return sums.filter((F.col("_n_basket") > 0) | (F.col("_n_total") > 0)).select(
        "year",
        "type_of_quintile_txt",
        F.when(F.col("_n_basket") > 0, F.col("basket_spending")).alias("basket_spending"),
        F.when(F.col("_n_total") > 0, F.col("total_spending")).alias("total_spending"),
        (F.col("basket_spending") - F.col("total_spending")).alias("difference"),
    )


def category_parents(category_map: DataFrame, buckets: int | None = None) -> DataFrame:
    """(id, parent_id) of the mapping outline, in id order by level."""
    outline = category_map.select("id", "level")
    return infer_parents(
        outline, "id", "level", ["id"], parent_col="parent_id", buckets=buckets
    ).select("id", "parent_id")


def outline_panel(expenditure_panel: DataFrame, category_map: DataFrame, buckets: int | None = None) -> DataFrame:
    """Panel cells (id, group, year, level, cx_value) with their category's ``parent_id``.

    Fails on repeated (id, group, year) keys, and unless the smallest id of
    each group and year sits at level 0.
    """
    keys = ["id", GROUP, "year"]
    panel = expenditure_panel.select(*keys, "level", "cx_value")
    starts = panel.groupBy(GROUP, "year").agg(F.min_by("level", "id").alias("_first_level"))
    require_no_rows(
        starts.filter(F.col("_first_level") != 0),
        "an outline does not start at level 0 for some group and year",
    )
    checked = fail_on_repeated_keys(panel, keys, "expenditure panel repeats an (id, group, year) key")
    return checked.join(category_parents(category_map, buckets), "id", "left")


def unallocated_spending(
    expenditure_panel: DataFrame, category_map: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Each category's spending minus its direct children's, per group and year.

    Fails on repeated (id, group, year) keys, and unless the smallest id of
    each group and year sits at level 0.
    """
    with_parent = outline_panel(expenditure_panel, category_map, buckets)
    children = (
        with_parent.filter(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("_pid"), F.col(GROUP).alias("_g"), F.col("year").alias("_y"))
        .agg(
            F.sum(F.coalesce(F.col("cx_value"), F.lit(0.0))).alias("_children_sum"),
            F.count(F.lit(1)).alias("_n_children"),
        )
    )
    joined = with_parent.join(
        children,
        (F.col("id") == F.col("_pid")) & (F.col(GROUP) == F.col("_g")) & (F.col("year") == F.col("_y")),
        "left",
    )
    children_sum = F.coalesce(F.col("_children_sum"), F.lit(0.0))
    return joined.select(
        "id",
        GROUP,
        "year",
        "level",
        "parent_id",
        "cx_value",
        children_sum.alias("children_sum"),
        F.coalesce(F.col("_n_children"), F.lit(0)).cast("bigint").alias("n_children"),
        (F.col("cx_value") - children_sum).alias("remainder"),
    )


def distributed_spending(expenditure_panel: DataFrame, category_map: DataFrame, buckets: int | None = None) -> DataFrame:
    """Spending passed down the category outline until it reaches the most detailed categories.

    Per group and year, a category's ``basis`` is its own spending or, without one,
    that of its children together.  A category without a parent in the panel has its
    basis as ``weight``.  Every other weight is the category's share of its parent's,
    in proportion to the basis; a parent whose children have no basis keeps its
    weight (``kept``) and they get 0.  So ``kept`` adds up to the basis of the topmost.

    A parent is always one level above its child, so one sweep upwards sums up the
    bases and one downwards hands out the weights, a level at a time.  Each level is
    written before the next one reads it: the plan of a level doesn't hold the others'.
    Fails on the same panels as ``unallocated_spending``.
    """
    keys = ["parent_id", GROUP, "year"]
    cells = outline_panel(expenditure_panel, category_map, buckets)
    present = cells.select(F.col("id").alias("parent_id"), GROUP, "year", F.lit(True).alias("_present"))
    cells = materialize(
        cells.join(present, keys, "left")
        .withColumn("parent_id", F.when(F.col("_present"), F.col("parent_id")))
        .drop("_present")
    )
    levels = range(max_level(cells, "level") + 1)

    below, based = None, {}
    for level in reversed(levels):
        rows = cells.filter(F.col("level") == level)
        if below is None:
            rows = rows.withColumn("_children", F.lit(0.0))
        else:
            sums = below.filter(F.col("parent_id").isNotNull()).groupBy(*keys).agg(F.sum("basis").alias("_children"))
            rows = rows.join(sums.withColumnRenamed("parent_id", "id"), ["id", GROUP, "year"], "left")
        children = F.coalesce("_children", F.lit(0.0))
        below = based[level] = materialize(rows.withColumns({"_children": children, "basis": F.coalesce("cx_value", children)}))

    above, weighted = None, []
    for level in levels:
        rows = based[level]
        if above is None:
            rows = rows.withColumn("weight", F.col("basis"))
        else:
            parents = above.select(
                F.col("id").alias("parent_id"), GROUP, "year", F.col("weight").alias("_weight"), F.col("_children").alias("_all")
            )
            share = F.when(F.col("_all") > 0, F.col("_weight") * F.col("basis") / F.col("_all")).otherwise(0.0)
            rows = rows.join(parents, keys, "left").withColumn(
                "weight", F.when(F.col("parent_id").isNull(), F.col("basis")).otherwise(share)
            )
        above = materialize(rows.select("id", GROUP, "year", "parent_id", "cx_value", "basis", "weight", "_children"))
        weighted.append(above)
    if not weighted:
        return cells.select("id", GROUP, "year", "parent_id", "cx_value", *[F.lit(0.0).alias(c) for c in ("basis", "weight", "kept")])
    kept = F.when(F.col("_children") > 0, F.lit(0.0)).otherwise(F.col("weight"))
    return reduce(DataFrame.unionByName, weighted).withColumn("kept", kept).drop("_children")

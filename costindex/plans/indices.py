"""Spending-weighted price sums and the chained purchasing-power indices.

For group ``g``, basket item ``i`` and year ``t`` with spending ``E``, price
index level ``P`` and after-tax income ``Y``:

    inflation factor   = sum_i E(g,i,t) * P(i,t+1) / sum_i E(g,i,t) * P(i,t)
    income factor      = Y(g,t+1) / Y(g,t)
    purchasing power   = income factor / inflation factor

and the cumulative indices are running products per group.  Price *levels*
are weighted, not price ratios, so an item with a higher index level weighs
more; this is the survey project's definition and is kept on purpose.  Row
``t`` describes the change from ``t`` to ``t+1``: next-year values are taken
before the study years are clipped, otherwise the last factor would vanish.

Scale notes: the only panel-sized shuffle is the window over (group, series),
whose partitions hold one series' years; sums run as partial aggregates to
(group, year), after which everything is a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costindex.functions.codes import group_label
from costindex.operators.checks import fail_on_repeated_keys
from costindex.plans.panel import INDEX_GROUPS
from costindex.sources.sinks import materialize

FIRST_INDEX_YEAR = 1998
LAST_INDEX_YEAR = 2020
GROUP = "type_of_quintile"

REPEATED_PANEL_KEY = "basket panel repeats a (group, spending series, year) key"
REPEATED_INCOME_KEY = "income input repeats a (group, year) key"


def _next_in_year(value: str, partition: Sequence[Column | str]) -> Column:
    """Value of the row for ``year + 1`` in the same partition, else NULL."""
    w = Window.partitionBy(*partition).orderBy("year")
    return F.when(
        F.lead("year").over(w) == F.col("year") + 1, F.lead(value).over(w)
    )


def with_next_price(panel: DataFrame) -> DataFrame:
    """Panel rows plus ``next_price``; fails on repeated panel keys.

    Rows are windowed by (group, spending series).  Rows without a series
    have no next price; they are keyed by their category instead, so they
    cannot gather in one partition, and stay in the same single pass.
    """
    series = F.col("series_id_cx")
    key = F.coalesce(series, F.concat(F.lit("\u0000"), F.col("id").cast("string")))
    keyed = panel.withColumn("_series_key", key)
    nxt = F.when(series.isNotNull(), _next_in_year("cu_value", [GROUP, "_series_key"]))
    keyed = keyed.withColumn("next_price", nxt)
    checked = fail_on_repeated_keys(
        keyed, [GROUP, "_series_key", "year"], REPEATED_PANEL_KEY, only_when=series.isNotNull()
    )
    return checked.drop("_series_key")


def basket_sums(panel: DataFrame) -> DataFrame:
    """Per (group, year): the two weighted price sums and their item counts."""
    rows = with_next_price(panel)
    base = F.col("cx_value") * F.col("cu_value")
    nxt = F.col("cx_value") * F.col("next_price")
    return rows.groupBy(GROUP, "year").agg(
        F.coalesce(F.sum(base), F.lit(0.0)).alias("base_sum"),
        F.coalesce(F.sum(nxt), F.lit(0.0)).alias("next_sum"),
        F.count(base).alias("n_base"),
        F.count(nxt).alias("n_next"),
        F.min("type_of_quintile_txt").alias("_txt"),
    )


def inflation_contributions(
    panel: DataFrame,
    groups: Sequence[str] = INDEX_GROUPS,
    first_year: int = FIRST_INDEX_YEAR,
    last_year: int = LAST_INDEX_YEAR,
) -> DataFrame:
    """What each basket category adds to its group's inflation of a year.

    The inflation factor is a ratio of two sums over categories, so a category's
    part of their difference, over the first sum, is its contribution; those of a
    group and year add up to the factor minus one.  A category priced in only one
    of the two years has ``price_gap`` 1: its contribution is an artefact.
    """
    # Written before the years are clipped, or the clip would be pushed below the key check.
    priced = materialize(
        with_next_price(panel.filter(F.col(GROUP).isin(list(groups)))).select(
            GROUP,
            "year",
            "series_id_cx",
            "id",
            "expenditure_category",
            (F.col("cx_value") * F.col("cu_value")).alias("base_product"),
            (F.col("cx_value") * F.col("next_price")).alias("next_product"),
        )
    )
    rows = priced.filter(F.col("year").between(first_year, last_year))
    sums = rows.groupBy(GROUP, "year").agg(F.sum("base_product").alias("_base_sum"))
    zero = F.lit(0.0)
    change = F.coalesce("next_product", zero) - F.coalesce("base_product", zero)
    gap = F.col("next_product").isNull() != F.col("base_product").isNull()
    return (
        rows.filter(F.col("series_id_cx").isNotNull())
        .join(sums, [GROUP, "year"])
        .withColumns({"contribution": F.try_divide(change, F.col("_base_sum")), "price_gap": gap.cast("int")})
        .drop("_base_sum")
    )


def income_with_next(income: DataFrame) -> DataFrame:
    """Income per (group, year) with next year's income; fails on repeats."""
    rows = income.select(GROUP, "year", "income_after_taxes")
    rows = rows.withColumn("income_next", _next_in_year("income_after_taxes", [GROUP]))
    return fail_on_repeated_keys(rows, [GROUP, "year"], REPEATED_INCOME_KEY)


def purchasing_power(
    basket_panel: DataFrame,
    income: DataFrame,
    groups: Sequence[str] = INDEX_GROUPS,
    first_year: int = FIRST_INDEX_YEAR,
    last_year: int = LAST_INDEX_YEAR,
) -> DataFrame:
    """Yearly factors and cumulative indices per household group.

    Fails if the panel or the income repeats a key in any year.  Both small
    inputs are written before the years are clipped; otherwise the clip would
    be pushed below the checks.
    """
    in_groups = F.col(GROUP).isin(list(groups))
    sums = materialize(basket_sums(basket_panel.filter(in_groups)))
    inc = materialize(income_with_next(income.filter(in_groups)))
    joined = sums.join(inc, [GROUP, "year"], "left")
    inflation = F.try_divide(F.col("next_sum"), F.col("base_sum"))
    income_factor = F.try_divide(F.col("income_next"), F.col("income_after_taxes"))
    factors = joined.select(
        GROUP,
        group_label(GROUP, "_txt").alias("type_of_quintile_txt_ordered"),
        "year",
        "base_sum",
        "next_sum",
        "n_base",
        "n_next",
        "income_after_taxes",
        "income_next",
        inflation.alias("inflation_factor"),
        income_factor.alias("income_factor"),
    ).withColumn(
        "purchasing_power_factor", F.try_divide(F.col("income_factor"), F.col("inflation_factor"))
    )
    clipped = factors.filter(F.col("year").between(first_year, last_year))
    running = Window.partitionBy(GROUP).orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def cumulative(factor: str) -> Column:
        return F.when(F.col(factor).isNotNull(), F.product(factor).over(running))

    return clipped.select(
        "*",
        cumulative("inflation_factor").alias("cumulative_inflation"),
        cumulative("income_factor").alias("cumulative_income"),
        cumulative("purchasing_power_factor").alias("cumulative_purchasing_power"),
    )


def income_key_check(income: DataFrame) -> DataFrame:
    """(group, year) keys that repeat in the income input."""
    return (
        income.groupBy(GROUP, "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )

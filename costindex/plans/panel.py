"""The dense category x household group x year panel.

Each mapping category names a spending series template (for all consumer
units) and a price series.  The template is rewritten for each household
group, every (category, group) gets every year of the study span whatever the
series' validity, and annual observations are attached as spending and as
price.  Empty cells survive as NULLs, so gaps stay visible.

Scale notes: the groups (at most eight, fixed by code) and the years (a
constant span) are expanded in place with generators, never joined.
Observations are filtered to annual rows of the span before they are joined,
and joined with ``preserving_left_join`` so a hot series cannot pin one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costindex.functions.codes import group_label, series_for_group
from costindex.functions.text import strip_text
from costindex.operators.joins import preserving_left_join
from costindex.operators.tables import frequency

FIRST_YEAR = 1997
LAST_YEAR = 2021
ANNUAL = "Annual"
# Income-before-tax grouping: all units, the five income fifths, and complete
# and incomplete income reporters.
GROUPING = "LB01"
GROUP_CODES = ("01", "02", "03", "04", "05", "06", "A1", "A2")
# Groups that enter the index and the audit: all units and the five fifths.
INDEX_GROUPS = ("B0101M", "B0102M", "B0103M", "B0104M", "B0105M", "B0106M")
INCOME_CATEGORY_ID = 111
# Groups are expanded in place; more rows than this means a broken grouping
# table rather than household groups.
MAX_GROUPS = 1000

SPINE_COLUMNS = [
    "id",
    "level",
    "series_category",
    "expenditure_category",
    "use_1997",
    "type_of_quintile",
    "type_of_quintile_txt",
    "series_id_cx",
    "series_id_cu",
]
PANEL_COLUMNS = [
    "id",
    "level",
    "expenditure_category",
    "use_1997",
    "type_of_quintile",
    "type_of_quintile_txt",
    "year",
    "series_id_cx",
    "series_id_cu",
    "cx_value",
    "cu_value",
    "cx_footnotes",
    "cu_footnotes",
    "is_valid_data",
]


def panel_groups(
    characteristics: DataFrame,
    grouping: str = GROUPING,
    codes: Sequence[str] = GROUP_CODES,
) -> DataFrame:
    """Household groups: series suffix ``B01<code>M`` and stripped label."""
    code = strip_text("characteristics_code")
    return (
        characteristics.filter(
            (strip_text("demographics_code") == grouping) & code.isin(list(codes))
        )
        .select(
            F.concat(F.lit("B01"), code, F.lit("M")).alias("type_of_quintile"),
            strip_text("characteristics_text").alias("type_of_quintile_txt"),
        )
        .distinct()
    )


def _group_array(groups: DataFrame):
    rows = groups.limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} household groups")
    return F.array(
        *[
            F.struct(
                F.lit(r["type_of_quintile"]).cast("string").alias("type_of_quintile"),
                F.lit(r["type_of_quintile_txt"]).cast("string").alias("type_of_quintile_txt"),
            )
            for r in rows
        ]
    ) if rows else F.array().cast(
        "array<struct<type_of_quintile:string,type_of_quintile_txt:string>>"
    )


def extended_match(
    category_map: DataFrame,
    groups: DataFrame,
    clean_spend: DataFrame,
    clean_prices: DataFrame,
) -> DataFrame:
    """Every mapping category for every group, with its catalog entries.

    The group list is a few rows of metadata, so each category expands
    against it in place.  Mapping ids are matched exactly, unstripped.
    """
    per_group = category_map.select(
        "id",
        "level",
        "series_category",
        "expenditure_category",
        "use_1997",
        "series_id_cx_all_consumer_units",
        "series_id_cu",
        F.inline(_group_array(groups)),
    ).select(
        "id",
        "level",
        "series_category",
        "expenditure_category",
        "use_1997",
        "type_of_quintile",
        "type_of_quintile_txt",
        series_for_group("series_id_cx_all_consumer_units", "type_of_quintile").alias(
            "series_id_cx"
        ),
        "series_id_cu",
    )
    cx = clean_spend.select(
        F.col("series_id").alias("_cx_id"),
        F.col("series_title").alias("cx_series_title"),
        F.col("begin_year").alias("cx_begin_year"),
        F.col("end_year").alias("cx_end_year"),
    )
    cu = clean_prices.select(
        F.col("series_id").alias("_cu_id"),
        F.col("series_title").alias("cu_series_title"),
        F.col("begin_year").alias("cu_begin_year"),
        F.col("end_year").alias("cu_end_year"),
    )
    joined = per_group.join(cx, F.col("series_id_cx") == F.col("_cx_id"), "left").join(
        cu, F.col("series_id_cu") == F.col("_cu_id"), "left"
    )
    return joined.select(
        *SPINE_COLUMNS,
        "cx_series_title",
        "cu_series_title",
        "cx_begin_year",
        "cx_end_year",
        "cu_begin_year",
        "cu_end_year",
    )


def panel_spine(
    extended: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Every resolved (category, group) for every year, ignoring validity."""
    return extended.select(
        *SPINE_COLUMNS,
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"),
    )


def annual_observations(
    observations: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    annual_label: str = ANNUAL,
) -> DataFrame:
    """Annual observation rows inside the study span (pushed to the scan)."""
    return observations.filter(
        (F.col("period_name") == annual_label)
        & F.col("year").between(first_year, last_year)
        & F.col("series_id").isNotNull()
    ).select("series_id", "year", "value", "footnotes")


def attach_observations(spine: DataFrame, annual: DataFrame) -> DataFrame:
    """Attach spending and price values; unmatched cells stay NULL.

    Several matching observations give one row per combination.
    """
    spend = annual.select(
        F.col("series_id").alias("_cx_sid"),
        F.col("year").alias("_cx_year"),
        F.col("value").alias("cx_value"),
        F.col("footnotes").alias("cx_footnotes"),
    )
    price = annual.select(
        F.col("series_id").alias("_cu_sid"),
        F.col("year").alias("_cu_year"),
        F.col("value").alias("cu_value"),
        F.col("footnotes").alias("cu_footnotes"),
    )
    with_spend = preserving_left_join(spine, spend, ["series_id_cx", "year"], ["_cx_sid", "_cx_year"])
    with_price = preserving_left_join(
        with_spend, price, ["series_id_cu", "year"], ["_cu_sid", "_cu_year"]
    )
    valid = (F.col("cx_value").isNotNull() & F.col("cu_value").isNotNull()).cast("int")
    return with_price.select(*PANEL_COLUMNS[:-1], valid.alias("is_valid_data"))


def is_expenditure() -> Column:
    return F.col("series_category") == "expenditure"


def is_basket() -> Column:
    return is_expenditure() & (F.col("use_1997") == 1)


def build_panel(spine: DataFrame, annual: DataFrame, basket_only: bool) -> DataFrame:
    """Dense basket panel, or dense panel of all expenditure categories.

    ``annual`` is ``annual_observations(...)`` of the observation table.
    """
    rows = spine.filter(is_basket() if basket_only else is_expenditure())
    return attach_observations(rows, annual)


def income_by_group(
    spine: DataFrame, annual: DataFrame, income_id: int = INCOME_CATEGORY_ID
) -> DataFrame:
    """After-tax income per group and year from the mapping's income row."""
    rows = spine.filter(F.col("id") == income_id).select(
        "year", "type_of_quintile", "type_of_quintile_txt", "series_id_cx"
    )
    values = annual.select(
        F.col("series_id").alias("_sid"),
        F.col("year").alias("_year"),
        F.col("value").alias("income_after_taxes"),
    )
    joined = preserving_left_join(rows, values, ["series_id_cx", "year"], ["_sid", "_year"])
    return joined.select(
        "year",
        "type_of_quintile",
        "type_of_quintile_txt",
        group_label("type_of_quintile", "type_of_quintile_txt").alias(
            "type_of_quintile_txt_ordered"
        ),
        "income_after_taxes",
    )


def validity_frequency(panel: DataFrame) -> DataFrame:
    """Panel cells with and without both values."""
    return frequency(panel, ["is_valid_data"])


def invalid_cells(panel: DataFrame) -> DataFrame:
    """Panel cells lacking spending or price."""
    return panel.filter(F.col("is_valid_data") == 0)


def category_completeness(panel: DataFrame) -> DataFrame:
    """Full-data years per (category, group) and the span they cover."""
    valid = F.col("is_valid_data") == 1
    return panel.groupBy("id", "type_of_quintile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.min(F.when(valid, F.col("year"))).alias("first_valid_year"),
        F.max(F.when(valid, F.col("year"))).alias("last_valid_year"),
    )


def match_start_year_frequency(extended: DataFrame) -> DataFrame:
    """Resolved rows per first year of their spending and price series."""
    def one(col: str, name: str) -> DataFrame:
        return extended.groupBy(F.col(col).alias("begin_year")).agg(
            F.count(F.lit(1)).alias("n")
        ).select(F.lit(name).alias("catalog"), "begin_year", "n")

    return one("cx_begin_year", "cx").unionByName(one("cu_begin_year", "cu"))


def match_rows_by_start_year(extended: DataFrame, cx_year: int | None, cu_year: int | None) -> DataFrame:
    """Resolved rows whose spending or price series starts in the given year.

    ``None`` switches the condition on that catalog off.
    """
    starts = F.lit(False)
    for column, year in (("cx_begin_year", cx_year), ("cu_begin_year", cu_year)):
        if year is not None:
            starts = starts | F.col(column).eqNullSafe(F.lit(year))
    return extended.filter(starts)


def match_start_year_level_frequency(extended: DataFrame) -> DataFrame:
    """Resolved rows per first year of their series and mapping outline level."""
    def one(col: str, name: str) -> DataFrame:
        return frequency(extended.select(F.col(col).alias("begin_year"), "level"), ["begin_year", "level"]).select(
            F.lit(name).alias("catalog"), "begin_year", "level", "n"
        )

    return one("cx_begin_year", "cx").unionByName(one("cu_begin_year", "cu"))


def panel_drill_down(
    panel: DataFrame, year: int, group: str, use_1997: int | None = None
) -> DataFrame:
    """Panel cells of one year and household group in category order.

    For reviewing a year whose factor looks off: every category with its
    series, values, footnotes and validity; optionally only basket
    (``use_1997=1``) or non-basket (``0``) categories.
    """
    rows = panel.filter((F.col("year") == year) & (F.col("type_of_quintile") == group))
    if use_1997 is not None:
        rows = rows.filter(F.col("use_1997") == use_1997)
    return rows.orderBy("id")

"""Item outlines and the category mapping outline.

The survey publishes its item lists as outlines: rows with a display level in
``sort_sequence`` order.  These jobs make the tree explicit (parents,
ancestor names, breadcrumb paths), fill the mapping's level columns, and list
or count outline rows for review.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costindex.functions.text import contains_any
from costindex.operators.hierarchy import build_hierarchy, fill_outline_levels
from costindex.operators.ordering import global_row_number
from costindex.operators.tables import frequency

# Name column of each outline.
OUTLINE_NAMES = {"spend": "item_text", "price": "item_name"}
MAPPING_DEPTH = 5


def item_hierarchy(items: DataFrame, name_col: str, buckets: int | None = None) -> DataFrame:
    """Outline rows with parent_code, ancestors, path and depth."""
    return build_hierarchy(items, id_col="item_code", name_col=name_col, buckets=buckets)


def category_outline_levels(category_map: DataFrame, buckets: int | None = None) -> DataFrame:
    """Mapping rows with ``level_0 .. level_4`` filled in id order."""
    return fill_outline_levels(
        category_map,
        label_col="expenditure_category",
        level_col="level",
        order_cols=["id"],
        depth=MAPPING_DEPTH,
        buckets=buckets,
    )


def outline_slice(hierarchy: DataFrame, name_col: str, min_level: int, max_level: int) -> DataFrame:
    """Outline nodes with ``min_level <= display_level <= max_level`` in order."""
    kept = hierarchy.filter(F.col("display_level").between(min_level, max_level)).select(
        "item_code",
        F.col(name_col).alias("name"),
        "display_level",
        "sort_sequence",
        "path",
    )
    return global_row_number(kept, order_cols=["sort_sequence", "item_code"], name="seq")


def level_frequency(spend_items: DataFrame, price_items: DataFrame) -> DataFrame:
    """Row count per display level of each outline."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return frequency(df, ["display_level"]).select(
            F.lit(name).alias("outline"), "display_level", "n"
        )

    return one(spend_items, "spend").unionByName(one(price_items, "price"))


def search_items(
    spend_items: DataFrame, price_items: DataFrame, terms: Sequence[str] = ("egg",)
) -> DataFrame:
    """Items of both outlines whose name contains any term, ignoring case."""
    def one(df: DataFrame, outline: str, name_col: str) -> DataFrame:
        return df.filter(contains_any(name_col, terms)).select(
            F.lit(outline).alias("outline"),
            "item_code",
            F.col(name_col).alias("name"),
            "display_level",
            "sort_sequence",
        )

    return one(spend_items, "spend", "item_text").unionByName(
        one(price_items, "price", "item_name")
    )

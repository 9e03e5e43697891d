"""Outline rules on a small outline built in the test (ids double as labels)."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from costindex.operators.hierarchy import build_hierarchy, fill_outline_levels
from costindex.operators.ordering import global_row_number, prefix_last
from costindex.plans.report import unallocated_spending

# order, id, level: the outline A..F with a finished branch and a skipped level.
OUTLINE = [(1, "A", 0), (2, "B", 1), (3, "C", 2), (4, "D", 0), (5, "E", 2), (6, "F", 4)]


def items(spark):
    return spark.createDataFrame(
        [(i, i, lvl, order) for order, i, lvl in OUTLINE],
        "item_code STRING, item_text STRING, display_level INT, sort_sequence BIGINT",
    )


@pytest.mark.parametrize("buckets", [1, 2, 5])
def test_parents_paths_depth(spark, buckets):
    tree = build_hierarchy(items(spark), "item_code", "item_text", buckets=buckets)
    got = {r.item_code: r for r in tree.collect()}
    parents = {k: got[k].parent_code for k in "ABCDEF"}
    assert parents == {"A": None, "B": "A", "C": "B", "D": None, "E": "B", "F": None}
    assert got["E"].path == "A > B > E"
    assert got["F"].path == "F"
    assert got["C"].ancestors == ["A", "B", "C"]
    assert got["C"].depth == 3


def test_rows_are_ordered_by_sort_sequence_not_input(spark):
    shuffled = list(reversed(OUTLINE))
    df = spark.createDataFrame(
        [(i, i, lvl, order) for order, i, lvl in shuffled],
        "item_code STRING, item_text STRING, display_level INT, sort_sequence BIGINT",
    )
    got = {r.item_code: r.parent_code for r in build_hierarchy(df, "item_code", "item_text").collect()}
    assert got["E"] == "B"


def test_empty_names_are_left_out_of_the_path(spark):
    df = spark.createDataFrame(
        [("A", "", 0, 1), ("B", "b", 1, 2)],
        "item_code STRING, item_text STRING, display_level INT, sort_sequence BIGINT",
    )
    got = {r.item_code: r for r in build_hierarchy(df, "item_code", "item_text").collect()}
    assert got["B"].path == "b"
    assert got["B"].ancestors == ["", "b"]


@pytest.mark.parametrize("buckets", [1, 3, 6])
def test_outline_levels(spark, buckets):
    df = spark.createDataFrame(
        [(order, lvl, i) for order, i, lvl in OUTLINE], "id BIGINT, level INT, label STRING"
    )
    out = fill_outline_levels(df, "label", "level", ["id"], depth=5, buckets=buckets)
    got = {r.label: [r[f"level_{j}"] for j in range(5)] for r in out.collect()}
    assert got["A"] == ["A"] * 5
    assert got["B"] == ["A", "B", "B", "B", "B"]
    assert got["C"] == ["A", "B", "C", "C", "C"]
    assert got["E"] == ["D", "D", "E", "E", "E"]
    assert got["F"] == ["D", "D", "E", "E", "F"]


def test_unseen_upper_levels_are_empty(spark):
    df = spark.createDataFrame([(1, 2, "X")], "id BIGINT, level INT, label STRING")
    r = fill_outline_levels(df, "label", "level", ["id"]).collect()[0]
    assert [r[f"level_{j}"] for j in range(5)] == ["", "", "X", "X", "X"]


def test_level_outside_range_fails(spark):
    df = spark.createDataFrame([(1, 0, "A"), (2, 5, "B")], "id BIGINT, level INT, label STRING")
    with pytest.raises((PySparkException, Py4JJavaError)):
        fill_outline_levels(df, "label", "level", ["id"]).collect()


def test_unallocated_spending(spark):
    values = {"A": 100.0, "B": 70.0, "C": 40.0, "D": 50.0, "E": 10.0, "F": 5.0}
    cmap = spark.createDataFrame(
        [(order, lvl) for order, _, lvl in OUTLINE], "id BIGINT, level INT"
    )
    panel = spark.createDataFrame(
        [(order, "B0101M", 2000, lvl, values[i]) for order, i, lvl in OUTLINE],
        "id BIGINT, type_of_quintile STRING, year INT, level INT, cx_value DOUBLE",
    )
    got = {r.id: r for r in unallocated_spending(panel, cmap).collect()}
    remainders = {i: got[order].remainder for order, i, _ in OUTLINE}
    assert remainders == {"A": 30.0, "B": 20.0, "C": 40.0, "D": 50.0, "E": 10.0, "F": 5.0}
    assert got[2].n_children == 2 and got[3].n_children == 0


def test_unallocated_spending_requires_level_zero_start(spark):
    cmap = spark.createDataFrame([(1, 1), (2, 2)], "id BIGINT, level INT")
    panel = spark.createDataFrame(
        [(1, "B0101M", 2000, 1, 1.0), (2, "B0101M", 2000, 2, 1.0)],
        "id BIGINT, type_of_quintile STRING, year INT, level INT, cx_value DOUBLE",
    )
    with pytest.raises(ValueError):
        unallocated_spending(panel, cmap).collect()


@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_global_row_number_matches_a_plain_window(spark, buckets):
    df = spark.range(0, 500).selectExpr("id", "id % 3 AS g", "(id * 7919) % 500 AS k")
    out = global_row_number(df, ["k"], "rn", group_cols=["g"], buckets=buckets)
    got = {(r.g, r.k): r.rn for r in out.collect()}
    for g in range(3):
        keys = sorted(k for (gg, k) in got if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(1, len(keys) + 1))


def test_prefix_last_skips_nulls_across_buckets(spark):
    df = spark.range(0, 200).selectExpr("id", "CASE WHEN id % 37 = 0 THEN id END AS v")
    from pyspark.sql import functions as F

    out = prefix_last(df, ["id"], {"last_v": F.col("v")}, include_current=False, buckets=7)
    got = {r.id: r.last_v for r in out.collect()}
    for i in range(200):
        earlier = [j for j in range(i) if j % 37 == 0]
        assert got[i] == (earlier[-1] if earlier else None)



def test_ordered_scans_do_not_rely_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 3000).selectExpr("id", "(id * 7919) % 3000 AS k")
        got = sorted((r.k, r.rn) for r in global_row_number(df, ["k"], "rn", buckets=7).collect())
        assert [rn for _, rn in got] == list(range(1, 3001))
        rows = [(i, i % 5, f"x{i}") for i in range(400)]
        levels = spark.createDataFrame(rows, "id BIGINT, level INT, label STRING")
        out = fill_outline_levels(levels.withColumn("level", levels.level % 5), "label", "level", ["id"], buckets=6)
        assert out.count() == 400
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")

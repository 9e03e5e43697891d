"""Physical plan shapes: no Python UDFs, no nested loops, pushed-down scans."""

import os

from costindex import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_no_nested_loops(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("purchasing_power", "match_catalogs", "spend_item_hierarchy", "coverage_gaps",
                 "unallocated_spending", "basket_panel"):
        text = plan_text(getattr(queries, name)(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "CartesianProduct" not in text, name
        assert "BroadcastNestedLoopJoin" not in text, name


def test_observation_scan_prunes_and_pushes_filters(spark, data_root):
    from costindex.plans.ingest import load_observations
    from costindex.sources.tables import read_table

    df = load_observations(read_table(spark, os.path.join(data_root, "sf0.001"), "responses"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Results)" in text
    assert "raw_text" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_preserving_join_equals_left_join_both_ways(spark):
    from costindex.operators.joins import preserving_left_join

    # Made-up rows: a hot key, a NULL key, repeated left rows and unmatched keys.
    left = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "k STRING, v INT"
    )
    right = spark.createDataFrame(
        [("a", 10.0)] * 50 + [("b", 20.0), ("b", 21.0), (None, 0.0), ("z", 9.0)], "rk STRING, w DOUBLE"
    )
    expected = sorted(
        repr(tuple(r)) for r in left.join(right, left.k == right.rk, "left").drop("rk").collect()
    )
    for threshold in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            got = preserving_left_join(left, right, ["k"], ["rk"]).collect()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert sorted(repr(tuple(r)) for r in got) == expected

"""Hand-worked rows (made up) for the fan-out per group and the start-year lookup."""

from costindex.plans.matching import bridge_fanout_by_group
from costindex.plans.panel import match_rows_by_start_year


def test_fanout_per_code_and_group(spark):
    series = [("CXU111111LB0101M", "01"), ("CXU111111LB0101S", "01"), ("CXU222222LB0102M", "02")]
    spend = spark.createDataFrame([(s, "LB01", c) for s, c in series] + [("CXU111111LB0201M", "LB02", "01")],
                                  "series_id string, demographics_code string, characteristics_code string")
    bridge = spark.createDataFrame([("111111",)] * 3 + [("333333",), ("444444",)], "ucc string")
    found = {tuple(r) for r in bridge_fanout_by_group(spend, bridge).collect()}
    assert found == {("111111", "01", 6), ("222222", "02", 1), (None, None, 2)}


def test_rows_by_start_year(spark):
    rows = [(1, 2010, 2009), (2, 2010, None), (3, None, 2009), (4, None, None), (5, 1984, 1984)]
    table = spark.createDataFrame(rows, "id int, cx_begin_year int, cu_begin_year int")
    ids = lambda *years: sorted(r.id for r in match_rows_by_start_year(table, *years).collect())
    assert ids(2010, 2009) == [1, 2, 3]
    assert ids(2010, None) == [1, 2]
    assert ids(None, None) == []

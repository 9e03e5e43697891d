"""Hand-worked cases of the category outline, contributions, the mapping review and outdated windows.

All rows are made up for these tests.
"""

import pytest

from costindex.operators.checks import DataCheckError
from costindex.operators.hierarchy import expand_ancestors
from costindex.plans import catalog, indices, ingest, matching, report

PANEL = "id long, type_of_quintile string, year int, level int, cx_value double"
MAP = "id long, level int"


def distributed(spark, rows):
    panel = spark.createDataFrame([(i, "B0101M", 2000, level, value) for i, level, value in rows], PANEL)
    outline = spark.createDataFrame([(i, level) for i, level, _ in rows], MAP)
    found = report.distributed_spending(panel, outline).collect()
    return {r.id: (r.parent_id, r.basis, r.weight, r.kept) for r in found}


def test_unallocated_spending_goes_down_the_outline(spark):
    found = distributed(spark, [(1, 0, 100.0), (2, 1, 30.0), (3, 2, 10.0), (4, 1, 20.0)])
    assert found == {
        1: (None, 100.0, 100.0, 0.0),
        2: (1, 30.0, 60.0, 0.0),
        3: (2, 10.0, 60.0, 60.0),
        4: (1, 20.0, 40.0, 40.0),
    }


def test_missing_and_zero_spending(spark):
    # 2 has no spending of its own; the child of 4 has none at all, so 4 keeps its weight.
    rows = [(1, 0, 50.0), (2, 1, None), (3, 2, 6.0), (4, 1, 4.0), (5, 2, None), (6, 0, None)]
    found = distributed(spark, rows)
    assert found[2] == (1, 6.0, 30.0, 0.0) and found[3][3] == 30.0
    assert found[4] == (1, 4.0, 20.0, 20.0) and found[5] == (4, 0.0, 0.0, 0.0)
    assert found[6] == (None, 0.0, 0.0, 0.0)
    assert sum(kept for *_, kept in found.values()) == 50.0


def test_outline_checks_fail_the_job(spark):
    with pytest.raises(Exception, match="repeats"):
        distributed(spark, [(1, 0, 1.0), (1, 0, 2.0)])
    with pytest.raises(DataCheckError, match="level 0"):
        distributed(spark, [(1, 1, 1.0), (2, 0, 2.0)])


def contributions(spark, rows):
    schema = "id long, expenditure_category string, type_of_quintile string, year int, series_id_cx string, cx_value double, cu_value double"
    panel = spark.createDataFrame([(i, f"c{i}", "B0101M", y, s, x, p) for i, y, s, x, p in rows], schema)
    return {(r.id, r.year): r for r in indices.inflation_contributions(panel).collect()}


def test_contributions_add_up_to_inflation(spark):
    rows = [(1, 2000, "a", 60.0, 100.0), (2, 2000, "b", 40.0, 200.0), (1, 2001, "a", 1.0, 110.0), (2, 2001, "b", 1.0, 200.0)]
    found = contributions(spark, rows)
    assert found[1, 2000].contribution == pytest.approx(600 / 14000) and found[2, 2000].contribution == 0
    # The price of 3 is missing in 2001: the sums behind the factor are 14000 + 500 and 14600.
    found = contributions(spark, rows + [(3, 2000, "c", 5.0, 100.0), (3, 2001, "c", 5.0, None)])
    own = [r for (_, year), r in found.items() if year == 2000]
    assert sum(r.contribution for r in own) == pytest.approx(14600 / 14500 - 1)
    assert [r.price_gap for r in sorted(own, key=lambda r: r.id)] == [0, 0, 1]


def test_contributions_fail_on_a_key_repeated_outside_the_shown_years(spark):
    with pytest.raises(Exception, match="repeats"):
        contributions(spark, [(1, 2021, "a", 1.0, 1.0), (2, 2021, "a", 1.0, 1.0)])


def test_mapping_review_gives_each_verdict(spark):
    template = "CXU{}LB0101M".format
    rows = [
        (1, "expenditure", "by code", 1, template("110110"), "CUUR0000SS11011"),
        (2, "expenditure", "by entry", 1, template("220220"), "CUUR0000SAX"),
        (3, "expenditure", "neither", 0, None, None),
        (4, "income", "other", 0, template("110110"), None),
    ]
    columns = "id long, series_category string, expenditure_category string, use_1997 int, series_id_cx_all_consumer_units string, series_id_cu string"
    prices = spark.createDataFrame([("CUUR0000SS11011",), ("CUUR0000SEAB01",)], "series_id string")
    # Two concordance rows lead to the same price series.
    bridge = spark.createDataFrame([("220220", "AB011"), ("220220", "AB011"), ("330330", "AB011")], "ucc string, eli string")
    found = matching.mapping_review(spark.createDataFrame(rows, columns), prices, bridge).collect()
    assert sorted((r.id, r.series_id_cu or "", r.verdict) for r in found) == [
        (1, "CUUR0000SS11011", "confirmed"),
        (2, "CUUR0000SAX", "unsupported"),
        (2, "CUUR0000SEAB01", "proposed"),
        (3, "", "none"),
    ]


def test_only_the_newest_file_of_a_window_is_judged(spark):
    from datetime import datetime

    day = lambda d: datetime(2025, 1, d)
    landed = [
        ("A", 2004, 2023, "x/1.json", day(1)),
        ("A", 2004, 2023, "x/2.json", day(2)),  # the same time as the next: the greater path counts
        ("A", 2004, 2023, "x/3.json", day(2)),
        ("B", 2004, 2023, "x/4.json", day(1)),
        ("C", 2004, 2023, "x/5.json", day(1)),
    ]
    files = spark.createDataFrame(landed, "series_id string, window_start int, window_end int, file_path string, landed_at timestamp")
    ends = spark.createDataFrame(
        [("A", 1990, 2025, "M05"), ("B", 1990, 2010, "S01"), ("C", 1990, 2023, "M12")],
        "series_id string, begin_year int, end_year int, end_period string",
    )
    observation = lambda year, period, name, value="1", code=None: (year, period, name, value, [(code,)])
    replies = [
        ("x/1.json", 0, "A", [observation("2023", "M13", "Annual")]),
        ("x/3.json", 0, "A", [observation("2022", "M13", "Annual"), observation("2023", "M12", "December")]),
        ("x/4.json", 0, "B", [observation("2010", "S01", "1st Half", "-", "P")]),  # a withheld value counts
        ("x/5.json", 0, "C", [observation("2023", "M12", "December")]),
    ]
    schema = (
        "file_path string, series_pos int, series_id string, data array<struct<year: string, period: string, "
        "periodName: string, value: string, footnotes: array<struct<code: string>>>>"
    )
    # The file of B was delivered twice.
    judged = spark.createDataFrame(replies + [replies[2]], schema)
    found = catalog.outdated_windows(catalog.newest_files(files, ends), judged).collect()
    assert sorted((r.series_id, r.newest_landed, r.missing_end, r.n_preliminary) for r in found) == [
        ("A", day(2), 1, 0),
        ("B", day(1), 0, 1),
    ]


def test_changes_skip_missing_years(spark):
    rows = [("S", 2000, "January", 100.0), ("S", 2001, "January", 103.0), ("S", 2003, "January", 110.0), ("S", 2001, None, 5.0), ("S", 2002, None, 6.0)]
    table = spark.createDataFrame(rows, "series_id string, year int, period_name string, value double")
    found = {(r.year, r.period_name): (r.previous_value, r.change) for r in ingest.yearly_changes(table).collect()}
    assert found[2001, "January"] == (100.0, pytest.approx(0.03))
    assert found[2000, "January"] == found[2003, "January"] == found[2002, None] == (None, None)


def test_only_percent_signs_are_special_in_patterns(spark):
    titles = ["a_b", "axb", "a\\b end", "A_b"]
    table = spark.createDataFrame([(t,) for t in titles], "t string")
    matches = lambda p: [r.t for r in table.filter(catalog.exact_like("t", p)).collect()]
    assert matches("a_%") == ["a_b"]
    assert matches("%\\b%") == ["a\\b end"]
    assert matches("a") == matches(None) == []


def test_ancestors_of_a_very_deep_tree(spark):
    rows = [(k, k - 1 if k else None, f"n{k}") for k in range(1000)]
    found = expand_ancestors(spark.createDataFrame(rows, "id int, parent int, name string"), "id", "parent", "name")
    assert {r.id: r.ancestors for r in found.collect()}[999] == [f"n{k}" for k in range(1000)]
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 2000


def test_circles_and_repeated_ids_are_errors(spark):
    schema = "id int, parent int, name string"
    with pytest.raises(DataCheckError, match="circle"):
        expand_ancestors(spark.createDataFrame([(1, 2, "a"), (2, 3, "b"), (3, 1, "c"), (4, None, "d")], schema), "id", "parent", "name")
    with pytest.raises(Exception, match="repeats an id"):
        expand_ancestors(spark.createDataFrame([(1, None, "a"), (1, None, "b")], schema), "id", "parent", "name")

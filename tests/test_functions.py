"""Column expressions and catalog window planning on rows made up for the test."""

from pyspark.sql import functions as F

from costindex.functions.codes import price_code, reply_name_parts, series_for_group, spending_code
from costindex.functions.text import strip_text
from costindex.functions.values import coerce_number, join_footnotes
from costindex.plans.catalog import coverage_gaps, download_windows, series_bounds


def one(spark, expr, value, ddl="x STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0].r


def test_series_for_group(spark):
    assert one(spark, series_for_group(F.col("x"), F.lit("B0104M")), "CXU123456LB0101M") == "CXU123456LB0104M"
    assert one(spark, series_for_group(F.col("x"), F.lit("B0104M")), None) is None


def test_spending_code(spark):
    assert one(spark, spending_code("x"), "CXU012345LB0101M") == "012345"
    assert one(spark, spending_code("x"), "CXUGASFUELLB0101M") == "GASFUE"


def test_price_code(spark):
    rows = spark.createDataFrame(
        [("CUUR0000SEZZ01",), ("CUUR0000SS01234",), ("CUUR0000SA0",), ("CUUR",)], "x STRING"
    )
    code, kind = price_code("x")
    got = {r.x: (r.c, r.k) for r in rows.select("x", code.alias("c"), kind.alias("k")).collect()}
    assert got["CUUR0000SEZZ01"] == ("ZZ011", "eli")
    assert got["CUUR0000SS01234"] == ("012340", "ucc")
    assert got["CUUR0000SA0"] == ("010", "ucc")
    assert got["CUUR"] == ("", "eli")


def test_join_footnotes(spark):
    ddl = "n ARRAY<STRUCT<code: STRING, text: STRING>>"
    notes = [("x", " a "), (None, None), ("y", "b"), ("z", "")]
    assert one(spark, join_footnotes("n"), notes, ddl) == "a; b"
    assert one(spark, join_footnotes("n"), [(None, None)], ddl) == ""
    assert one(spark, join_footnotes("n"), None, ddl) == ""
    assert one(spark, join_footnotes("n"), [("6", "  padded ")], ddl) == "padded"


def test_strip_text_unicode(spark):
    assert one(spark, strip_text("x"), " \t a b 　\n") == "a b"
    assert one(spark, strip_text("x"), "  ") == ""


def test_coerce_number(spark):
    cases = {"12.5": 12.5, " 69 ": 69.0, "-3": -3.0, "+0.25": 0.25, "-": None, "- ": None,
             "1,234": None, "155.,361": None, "5d": None, "1e3": None, "": None, ".5": None}
    rows = spark.createDataFrame([(k,) for k in cases], "x STRING")
    got = {r.x: r.v for r in rows.select("x", coerce_number("x").alias("v")).collect()}
    assert got == cases


def test_reply_name_parts(spark):
    stem, start, end = reply_name_parts("x")
    df = spark.createDataFrame(
        [("requests/2024-01-01/run_1/CXU1LB0101M_1984_2003.json",), ("a/batch_2024_2025.json",), ("a/notes.txt",)],
        "x STRING",
    )
    got = [tuple(r) for r in df.select(stem, start, end).collect()]
    assert got == [("CXU1LB0101M", 1984, 2003), ("batch", 2024, 2025), (None, None, None)]


def test_download_windows():
    assert download_windows(1984, 2025, 20) == [(1984, 2003), (2004, 2023), (2024, 2025)]


CAT = "series_id STRING, begin_year INT, end_year INT"
LANDED = "series_id STRING, window_start INT, window_end INT"


def test_gaps_skip_landed_windows(spark):
    wanted = spark.createDataFrame([("S1", 2003, 2004)], CAT)
    landed = spark.createDataFrame([("S1", 1984, 2003)], LANDED)
    empty = spark.createDataFrame([], CAT)
    got = [tuple(r) for r in coverage_gaps(wanted, empty, landed).collect()]
    assert got == [("S1", 2004, 2023, 0)]


def test_gap_batches_of_fifty(spark):
    wanted = spark.createDataFrame([(f"S{i:03d}", 2010, 2010) for i in range(101)], CAT)
    empty = spark.createDataFrame([], LANDED)
    rows = coverage_gaps(wanted, spark.createDataFrame([], CAT), empty).collect()
    sizes = {}
    for r in rows:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert sizes == {0: 50, 1: 50, 2: 1}
    first = {r.series_id for r in rows if r.batch == 0}
    assert first == {f"S{i:03d}" for i in range(50)}


def test_landing_every_gap_leaves_none(spark):
    wanted = spark.createDataFrame([("S1", 1990, 2025), ("S2", 2024, 2025)], CAT)
    empty = spark.createDataFrame([], CAT)
    gaps = coverage_gaps(wanted, empty, spark.createDataFrame([], LANDED))
    landed = gaps.select("series_id", "window_start", "window_end")
    assert coverage_gaps(wanted, empty, landed).count() == 0


def test_series_bounds_price_row_wins(spark):
    spend = spark.createDataFrame([("X", 1990, 2020), ("Y", 1980, 2000), ("Y", 1985, 1990)], CAT)
    price = spark.createDataFrame([("X", 2000, 2001)], CAT)
    got = {r.series_id: (r.begin_year, r.end_year) for r in series_bounds(spend, price).collect()}
    assert got == {"X": (2000, 2001), "Y": (1985, 1990)}

"""Stored tables last: across calls of a query and across runs."""

import subprocess
import sys

from costindex import queries

RUN = """
import sys
from costindex.session import build_session
from costindex.sources.sinks import latest_version, write_new_version
spark = build_session("local[1]", extra_conf={"spark.checkpoint.dir": sys.argv[1]})
write_new_version(spark, spark.range(3), "numbers")
print("newest", latest_version(spark, "numbers"))
"""


def test_an_earlier_result_stays_readable(spark, data_root):
    before = queries.clean_price_series(spark, f"{data_root}/sf0.001")
    after = queries.clean_price_series(spark, f"{data_root}/sf0.001")
    assert before.count() == after.count() > 0


def test_the_next_run_finds_the_stored_table(scratch):
    for version in ("v000001", "v000002"):
        out = subprocess.run([sys.executable, "-c", RUN, scratch], capture_output=True, text=True, timeout=120)
        assert out.stdout.strip().endswith(version), out.stderr[-2000:]


def test_a_year_of_withheld_values_is_reported(spark):
    from costindex.plans.ingest import period_coverage

    # Made-up series: 2001 has no value at all.
    rows = [("S", 2000, "Annual", 1.0), ("S", 2000, "May", None), ("S", 2001, "Annual", None)]
    table = spark.createDataFrame(rows, "series_id string, year int, period_name string, value double")
    found = {r.year: tuple(r)[2:] for r in period_coverage(table).collect()}
    assert found == {2000: (0, 0, 1, 1), 2001: (0, 0, 0, 0)}

"""Stored tables that later queries read, and merges of newly landed files only.

All replies are made up for these tests.
"""

import os
import shutil
from datetime import datetime

import pytest

from costindex import queries
from costindex.sources.sinks import table_versions
from costindex.sources.tables import RESPONSES
from costindex.streaming.incremental import reply_stream
from costindex.streaming.merging import merge_current_values, merge_history


def land(spark, folder, name, day, value, year="2000"):
    note = [{"code": None, "text": None}]
    observation = {"year": year, "period": "M01", "periodName": "January", "latest": None, "value": value, "footnotes": note}
    results = {"series": [{"seriesID": "S", "data": [observation]}]}
    row = (f"r/{name}.json", datetime(2025, 1, day), None, None, None, results, None)
    spark.createDataFrame([row], RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def test_only_new_files_are_merged(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    table = f"merge_test_{os.path.basename(scratch)}"
    run = lambda: [r.value for r in merge_current_values(reply_stream(spark, landing), table, checkpoint).collect()]
    land(spark, landing, "b", 5, "2.0")
    assert run() == [2.0]
    merged = table_versions(spark, table)
    assert run() == [2.0] and table_versions(spark, table) == merged  # nothing new, nothing read or written
    land(spark, landing, "a", 3, "1.0")  # landed earlier, arrives later
    assert run() == [2.0]
    land(spark, landing, "c", 7, "-")
    assert run() == [None]


def test_history_doesnt_depend_on_the_order_of_arrival(spark, scratch):
    files = [("a", 1, "1.0"), ("b", 2, "1.0"), ("c", 3, "2.0"), ("d", 4, "1.0")]
    results = []
    for order in ([0, 1, 2, 3], [3, 0, 2, 1]):
        landing = f"{scratch}/{order[0]}"
        for k in order:
            land(spark, landing, *files[k])
            found = merge_history(reply_stream(spark, landing), f"history_{os.path.basename(scratch)}_{order[0]}", f"{landing}-checkpoint")
        results.append(sorted((r.version, r.value, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_files) for r in found.collect()))
    assert results[0] == results[1] == [(1, 1.0, 1, 3, 2), (2, 2.0, 3, 4, 1), (3, 1.0, 4, None, 1)]


def test_panels_read_the_stored_years_only(spark, data_root, scratch):
    folder = f"{scratch}/tables"
    shutil.copytree(f"{data_root}/sf0.001", folder, copy_function=shutil.copyfile)  # without read-only modes
    before = queries._observations(spark, folder)
    assert "responses.parquet" in "".join(before.inputFiles())
    loaded = queries.load_observations(spark, folder).count()
    stored = queries._observations(spark, folder)
    assert stored.count() == loaded == before.count()
    from costindex.plans.panel import annual_observations

    plan = annual_observations(stored)._jdf.queryExecution().executedPlan().toString()
    assert "responses.parquet" not in plan
    assert "PartitionFilters: [isnotnull(year" in plan and ">= 1997" in plan and "<= 2021" in plan
    shutil.copyfile(f"{data_root}/sf0.01/responses.parquet", f"{folder}/responses.parquet")
    assert queries._observations(spark, folder).count() > loaded  # the replies have changed


def test_history_is_complete_after_a_stop_between_its_tables(spark, scratch, monkeypatch):
    from costindex.streaming import merging

    landing, table = f"{scratch}/landing", f"history_{os.path.basename(scratch)}_stop"
    run = lambda: merge_history(reply_stream(spark, landing), table, f"{scratch}/checkpoint")
    write = merging.write_new_version
    for name, day, value, expected in (("a", 1, "1.0", [1.0]), ("b", 2, "2.0", [1.0, 2.0])):
        land(spark, landing, name, day, value)
        written = []

        def stops(*args):
            if written:
                raise RuntimeError("stopped for the test")
            written.append(write(*args))
            return written[0]

        monkeypatch.setattr(merging, "write_new_version", stops)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
        monkeypatch.setattr(merging, "write_new_version", write)
        assert sorted(r.value for r in run().collect()) == expected

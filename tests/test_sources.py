"""Reply files on disk, landed records and table helpers.

The reply documents written here are made up for the test, including a
truncated (unreadable) download.
"""

import json
import os

from costindex.operators.tables import (
    cast_columns,
    drill_down,
    frequency,
    join_one_to_one,
    project_columns,
    run_sql,
    sort_rows,
)
from costindex.plans.ingest import load_observations, split_batch_replies, triage_responses
from costindex.sources.replies import read_landed, read_reply_files, write_landed

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError


def _obs(year, value, notes=None):
    return {"year": year, "period": "A01", "periodName": "Annual", "latest": "true",
            "value": value, "footnotes": notes if notes is not None else [{}], "aspects": []}


def write_replies(folder):
    day = os.path.join(folder, "requests", "2024-05-01", "run_1")
    os.makedirs(day)
    single = {"Results": {"series": [{"seriesID": "CXU1LB0101M", "data": [_obs("2004", "10.5")]}]}}
    batch = {"status": "REQUEST_SUCCEEDED", "responseTime": 12, "message": [],
             "Results": {"series": [
                 {"seriesID": "CUUR0000SA0", "data": [_obs("2024", "300.1"), _obs("2023", "-", [{"code": "7", "text": "No data"}])]},
                 {"seriesID": "CUUR0000SA1", "data": []}]}}
    with open(os.path.join(day, "CXU1LB0101M_2004_2023.json"), "w") as fh:
        json.dump(single, fh, indent=2)
    with open(os.path.join(day, "batch_2024_2025.json"), "w") as fh:
        json.dump(batch, fh, indent=2)
    with open(os.path.join(day, "CXU2LB0101M_1984_2003.json"), "w") as fh:
        fh.write('{\n  "Results": {\n    "series": [\n      {"seriesID": "CXU2')
    with open(os.path.join(day, "notes.txt"), "w") as fh:
        fh.write("not a reply")


def test_reply_files_triage_and_load(spark, scratch):
    write_replies(scratch)
    replies = read_reply_files(spark, scratch, relative_to=scratch)
    verdicts = {r.file_path: r.verdict for r in triage_responses(replies).collect()}
    assert verdicts == {
        "requests/2024-05-01/run_1/CXU1LB0101M_2004_2023.json": "accepted",
        "requests/2024-05-01/run_1/batch_2024_2025.json": "accepted",
        "requests/2024-05-01/run_1/CXU2LB0101M_1984_2003.json": "unreadable",
    }
    raw = [r.raw_text for r in replies.collect() if r.Results is None]
    assert raw and raw[0].startswith("{")
    values = sorted(((r.series_id, r.value) for r in load_observations(replies).collect()), key=repr)
    expected = [("CUUR0000SA0", 300.1), ("CUUR0000SA0", None), ("CXU1LB0101M", 10.5)]
    assert values == sorted(expected, key=repr)


def test_split_and_land_round_trip(spark, scratch):
    write_replies(scratch)
    replies = read_reply_files(spark, scratch, relative_to=scratch)
    landed = split_batch_replies(replies)
    names = sorted(r.file_path for r in landed.collect())
    assert names == [
        "requests/2024-05-01/run_1/CUUR0000SA0_2024_2025.json",
        "requests/2024-05-01/run_1/CUUR0000SA1_2024_2025.json",
        "requests/2024-05-01/run_1/CXU1LB0101M_2004_2023.json",
    ]
    assert all(r.status is None for r in landed.collect() if "CUUR" in r.file_path)
    out = os.path.join(scratch, "landed")
    write_landed(landed, out)
    back = read_landed(spark, out)
    before = sorted(map(repr, load_observations(landed).collect()))
    after = sorted(map(repr, load_observations(back).collect()))
    assert before == after


def test_table_helpers(spark):
    # Made-up rows.
    df = spark.createDataFrame([("a", 1), ("b", None), ("a", 3)], "Key STRING, Val INT")
    assert project_columns(df, ["Key"], "cx_").columns == ["cx_key"]
    assert drill_down(df, Val=None).count() == 1
    assert {tuple(r) for r in frequency(df, ["Key"]).collect()} == {("a", 2), ("b", 1)}
    assert [r.Val for r in sort_rows(df, [("Val", False)]).collect()] == [3, 1, None]
    assert dict(cast_columns(df, {"Val": "bigint"}).dtypes)["Val"] == "bigint"
    assert run_sql(spark, "SELECT count(*) AS n FROM t", t=df).first().n == 3
    other = spark.createDataFrame([("a", 9)], "Key STRING, W INT")
    with pytest.raises((PySparkException, Py4JJavaError)):
        join_one_to_one(df, other, ["Key"]).collect()
    ok = join_one_to_one(df.filter("Val = 3"), other, ["Key"]).collect()
    assert [(r.Key, r.W) for r in ok] == [("a", 9)]


def test_incremental_load_from_reply_files(spark, scratch):
    from costindex.streaming.incremental import read_loaded, start_incremental_load

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "observations")
    ck = os.path.join(scratch, "checkpoint")
    first = {"Results": {"series": [{"seriesID": "S1", "data": [_obs("2004", "1.5"), _obs("2005", "-")]}]}}
    second = {"status": "REQUEST_SUCCEEDED", "Results": {"series": [
        {"seriesID": "S2", "data": [_obs("2004", " 7 ")]}, {"seriesID": "S3", "data": []}]}}
    rejected = {"status": "REQUEST_NOT_PROCESSED", "message": ["limit reached"]}
    with open(os.path.join(landing, "S1_2004_2023.json"), "w") as fh:
        json.dump(first, fh)
    start_incremental_load(spark, landing, out, ck, landing_format="json").awaitTermination()
    with open(os.path.join(landing, "batch_2004_2023.json"), "w") as fh:
        json.dump(second, fh)
    with open(os.path.join(landing, "batch_2024_2025.json"), "w") as fh:
        json.dump(rejected, fh)
    with open(os.path.join(landing, "S4_2004_2023.json"), "w") as fh:
        fh.write('{"Results": ')
    start_incremental_load(spark, landing, out, ck, landing_format="json").awaitTermination()
    got = sorted(((r.series_id, r.year, r.value) for r in read_loaded(spark, out).collect()), key=repr)
    assert got == sorted([("S1", 2004, 1.5), ("S1", 2005, None), ("S2", 2004, 7.0)], key=repr)

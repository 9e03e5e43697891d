"""Reply triage, flattening, incremental load and upserts.

The reply rows built here are made up for the test; they mimic landed files,
including a rejected reply, an unreadable file and a late repeated delivery.
"""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from costindex.plans.ingest import (
    latest_observations,
    load_observations,
    merge_latest,
    triage_responses,
)
from costindex.sources.tables import RESPONSES, read_table
from costindex.streaming.incremental import read_loaded, start_incremental_load


def reply(path, landed, series, status=None, results=True):
    data = None
    if results:
        data = {"series": [{"seriesID": sid, "data": [
            {"year": y, "period": "A01", "periodName": p, "latest": None, "value": v,
             "footnotes": notes} for (y, p, v, notes) in obs]} for sid, obs in series]}
    return (path, landed, status, None, None, data, None if results else "{ truncated")


ROWS = [
    reply("r/d1/run_1/S1_2004_2023.json", datetime(2024, 1, 1), [("S1", [("2004", "Annual", "1.5", [{"code": None, "text": None}])])]),
    reply("r/d1/run_2/S1_2004_2023.json", datetime(2024, 1, 2), [("S1", [("2004", "Annual", "2.5", None)])]),
    reply("r/d1/run_3/batch_2004_2023.json", datetime(2024, 1, 3), [], status="REQUEST_NOT_PROCESSED", results=False),
    reply("r/d1/run_4/S2_1984_2003.json", datetime(2024, 1, 4), [], results=False),
    reply("r/d1/run_5/S2_1984_2003.json", datetime(2024, 1, 5), [("S2", [("1990", "Annual", "-", [{"code": "7", "text": "x"}]), ("1990", "Annual", " 7 ", None)])]),
]


def responses_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, RESPONSES)


def test_triage(spark):
    df = responses_df(spark, ROWS + [ROWS[0]])
    got = {r.file_path: (r.verdict, r.n_series, r.n_observations) for r in triage_responses(df).collect()}
    assert len(got) == 5
    assert got["r/d1/run_1/S1_2004_2023.json"] == ("accepted", 1, 1)
    assert got["r/d1/run_3/batch_2004_2023.json"] == ("rejected", 0, 0)
    assert got["r/d1/run_4/S2_1984_2003.json"] == ("unreadable", 0, 0)
    assert got["r/d1/run_5/S2_1984_2003.json"] == ("accepted", 1, 2)


def test_copies_count_once_but_repeats_inside_a_file_stay(spark):
    df = responses_df(spark, ROWS + [ROWS[4], ROWS[0]])
    rows = load_observations(df).collect()
    assert len(rows) == 4
    s2 = sorted((r.value is None, r.value) for r in rows if r.series_id == "S2")
    assert s2 == [(False, 7.0), (True, None)]


def test_latest_observation_wins_in_any_merge_order(spark):
    obs = load_observations(responses_df(spark), keep_source=True)
    first = obs.filter("landed_at < '2024-01-02'")
    later = obs.filter("landed_at >= '2024-01-02'")
    a = merge_latest(latest_observations(first), later)
    b = merge_latest(latest_observations(later), first)
    got_a = sorted(map(tuple, a.collect()), key=str)
    got_b = sorted(map(tuple, b.collect()), key=str)
    assert got_a == got_b
    s1 = [r for r in a.collect() if r.series_id == "S1"][0]
    assert s1.value == 2.5
    s2 = [r for r in a.collect() if r.series_id == "S2"][0]
    assert s2.value == 7.0
    assert (s2.series_id, s2.year, s2.period_name) == ("S2", 1990, "Annual")


def test_incremental_load_survives_restarts(spark, scratch, data_root):
    source_path = os.path.join(data_root, "sf0.001", "responses.parquet")
    source = read_table(spark, os.path.join(data_root, "sf0.001"), "responses")
    full = sorted(map(tuple, load_observations(source).collect()), key=str)
    table = pq.read_table(source_path)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "observations")
    ck = os.path.join(scratch, "checkpoint")
    n = table.num_rows
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    for k in range(4):
        chunk = table.slice(bounds[k], bounds[k + 1] - bounds[k])
        pq.write_table(chunk, os.path.join(landing, f"part_{k}.parquet"))
        if k % 2 == 1:
            start_incremental_load(spark, landing, out, ck).awaitTermination()
    # A late repeated delivery of files already loaded changes nothing.
    pq.write_table(table.slice(0, 20), os.path.join(landing, "late_copies.parquet"))
    start_incremental_load(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, read_loaded(spark, out).collect()), key=str)
    assert got == full


@pytest.mark.parametrize("copies", [1, 3])
def test_load_is_idempotent_over_copies(spark, copies):
    once = load_observations(responses_df(spark)).count()
    many = load_observations(responses_df(spark, ROWS * copies)).count()
    assert once == many


def test_versions_skip_uncommitted_writes(spark, scratch):
    from costindex.sources.sinks import latest_version, write_new_version
    from costindex.session import store_path

    table = f"versions_{os.path.basename(scratch)}"
    first = write_new_version(spark, spark.range(3), table)
    assert first.count() == 3
    # A folder left by a write that died part way: no commit marker.
    os.makedirs(os.path.join(store_path(spark, table).removeprefix("file:"), "v000002"))
    assert latest_version(spark, table).endswith("v000001")
    second = write_new_version(spark, spark.range(5), table)
    assert second.count() == 5
    assert latest_version(spark, table).endswith("v000003")


def test_series_revisions(spark):
    from costindex.plans.ingest import series_revisions

    # Made-up landings: a preliminary value revised by a later fetch, a key
    # fetched twice with the same value, and a value withheld then published.
    rows = [
        reply("r/a/S1_2024_2025.json", datetime(2024, 2, 1), [("S1", [("2024", "January", "100.0", None)])]),
        reply("r/b/S1_2024_2025.json", datetime(2024, 3, 1), [("S1", [("2024", "January", "100.5", None)])]),
        reply("r/c/S1_2024_2025.json", datetime(2024, 4, 1), [("S1", [("2024", "January", "100.5", None)])]),
        reply("r/a/S2_2024_2025.json", datetime(2024, 2, 1), [("S2", [("2024", "Annual", "7", None)])]),
        reply("r/b/S2_2024_2025.json", datetime(2024, 3, 1), [("S2", [("2024", "Annual", "7", None)])]),
        reply("r/a/S3_2024_2025.json", datetime(2024, 2, 1), [("S3", [("2024", "Annual", "-", None)])]),
        reply("r/b/S3_2024_2025.json", datetime(2024, 3, 1), [("S3", [("2024", "Annual", "5", None)])]),
    ]
    obs = load_observations(responses_df(spark, rows), keep_source=True)
    got = {r.series_id: r for r in series_revisions(obs).collect()}
    assert set(got) == {"S1"}
    s1 = got["S1"]
    assert (s1.n_files, s1.n_values, s1.first_value, s1.last_value) == (3, 2, 100.0, 100.5)
    assert s1.revision == pytest.approx(0.5)
    assert s1.first_landed == datetime(2024, 2, 1) and s1.last_landed == datetime(2024, 4, 1)


def test_split_batch_replies(spark):
    from costindex.plans.ingest import split_batch_replies

    rows = [
        reply("r/d/run_1/batch_2004_2023.json", datetime(2024, 1, 1),
              [("S1", [("2004", "Annual", "1", None)]), ("S2", [("2004", "Annual", "2", None)])],
              status="REQUEST_SUCCEEDED"),
        reply("r/d/run_2/batch_2004_2023.json", datetime(2024, 1, 2), [], status="REQUEST_NOT_PROCESSED", results=False),
        reply("r/d/run_3/S3_1984_2003.json", datetime(2024, 1, 3), [("S3", [("1990", "Annual", "3", None)])]),
    ]
    landed = {r.file_path: r for r in split_batch_replies(responses_df(spark, rows)).collect()}
    assert set(landed) == {
        "r/d/run_1/S1_2004_2023.json", "r/d/run_1/S2_2004_2023.json", "r/d/run_3/S3_1984_2003.json",
    }
    s2 = landed["r/d/run_1/S2_2004_2023.json"]
    assert s2.status is None and [s.seriesID for s in s2.Results.series] == ["S2"]
    before = sorted(map(repr, load_observations(responses_df(spark, rows)).collect()))
    after = sorted(map(repr, load_observations(split_batch_replies(responses_df(spark, rows))).collect()))
    assert before == after


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_triage_counts_do_not_depend_on_ansi_mode(spark, ansi):
    rows = ROWS + [reply("r/d2/run_9/S9_2004_2023.json", datetime(2024, 2, 1), [("S9", [])])]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r.file_path: (r.n_series, r.n_observations) for r in triage_responses(responses_df(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got["r/d1/run_4/S2_1984_2003.json"] == (0, 0)
    assert got["r/d1/run_3/batch_2004_2023.json"] == (0, 0)
    assert got["r/d2/run_9/S9_2004_2023.json"] == (1, 0)


def test_landing_names_and_contents(spark):
    from costindex.plans.ingest import landed_pairs, landed_series_windows

    # Made-up landings: a file named for S1 that holds S2, a batch, a stray name.
    rows = [
        reply("r/a/S1_2004_2023.json", datetime(2024, 1, 1), [("S2", [("2004", "Annual", "1", None)])]),
        reply("r/b/batch_1984_2003.json", datetime(2024, 1, 2), [("S3", []), ("S4", [])], status="REQUEST_SUCCEEDED"),
        reply("r/c/notes.json", datetime(2024, 1, 3), [("S5", [])]),
    ]
    df = responses_df(spark, rows)
    strict = {(r.series_id, r.window_start) for r in landed_pairs(df, require_named_series=True).collect()}
    loose = {(r.series_id, r.window_start) for r in landed_series_windows(df).collect()}
    assert strict == {("S3", 1984), ("S4", 1984)}
    assert loose == {("S2", 2004), ("S3", 1984), ("S4", 1984)}


def shuffles(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return plan.count("Exchange hashpartitioning")


def test_a_series_is_shuffled_once_to_compare_its_files(spark):
    from costindex.plans.ingest import duplicate_observation_keys, observations_by_series, reply_series, series_revisions

    observations = observations_by_series(reply_series(responses_df(spark)))
    stored = sorted(map(repr, load_observations(responses_df(spark), keep_source=True).collect()))
    assert sorted(map(repr, observations.collect())) == stored
    for compare in (series_revisions, duplicate_observation_keys, latest_observations):
        assert shuffles(compare(observations)) == 1


def test_replies_landed_once_are_split_without_a_shuffle(spark):
    from costindex.plans.ingest import split_batch_replies

    assert shuffles(split_batch_replies(responses_df(spark))) == 0

"""Outline operators against plain-Python versions on random outlines.

The outlines are generated for the test: random levels (with skips and
several roots) and sort keys with ties.
"""

import random

import pytest

from costindex.operators.hierarchy import build_hierarchy, fill_outline_levels


def random_outline(seed: int, n: int = 120):
    rng = random.Random(seed)
    rows = []
    level = 0
    for i in range(n):
        level = max(0, min(6, level + rng.choice([-2, -1, 0, 0, 1, 1, 2])))
        rows.append((f"c{i:03d}", f"name {rng.randint(0, 30)}" if rng.random() > 0.05 else "", level, rng.randint(0, n // 2)))
    return rows


def brute_force(rows):
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    parent, latest = {}, {}
    for code, _, level, _ in ordered:
        parent[code] = latest.get(level - 1) if level >= 1 else None
        latest[level] = code
    names = {r[0]: r[1] for r in rows}
    chains = {}
    for code in parent:
        chain, cur = [], code
        while cur is not None:
            chain.append(names[cur])
            cur = parent[cur]
        chains[code] = list(reversed(chain))
    return parent, chains


@pytest.mark.parametrize("seed,buckets", [(1, 1), (2, 3), (3, 7), (4, 16)])
def test_hierarchy_matches_brute_force(spark, seed, buckets):
    rows = random_outline(seed)
    df = spark.createDataFrame(rows, "item_code STRING, item_text STRING, display_level INT, sort_sequence BIGINT")
    got = {r.item_code: r for r in build_hierarchy(df, "item_code", "item_text", buckets=buckets).collect()}
    parent, chains = brute_force(rows)
    for code in parent:
        assert got[code].parent_code == parent[code], code
        assert got[code].ancestors == chains[code], code
        assert got[code].path == " > ".join(x for x in chains[code] if x != "")
        assert got[code].depth == len(chains[code])


@pytest.mark.parametrize("seed,buckets", [(5, 1), (6, 4), (7, 9)])
def test_outline_levels_match_brute_force(spark, seed, buckets):
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 4), f"label {i}") for i in rng.sample(range(1000), 150)]
    df = spark.createDataFrame(rows, "id BIGINT, level INT, label STRING")
    got = {r.id: [r[f"level_{j}"] for j in range(5)] for r in fill_outline_levels(df, "label", "level", ["id"], buckets=buckets).collect()}
    seen = []
    for i, level, label in sorted(rows):
        seen.append((level, label))
        expected = []
        for j in range(5):
            match = [lab for lv, lab in seen if lv <= j]
            expected.append(match[-1] if match else "")
        assert got[i] == expected

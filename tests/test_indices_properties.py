"""Index computation against a plain-Python version on random panels.

The panels are generated for the test: random spending and price levels with
gaps, and some rows without a spending series.
"""

import math
import random

import pytest

from costindex.plans.indices import purchasing_power
from costindex.plans.panel import PANEL_COLUMNS
from tests.test_indices import INCOME_DDL, PANEL_DDL

GROUPS = ("B0101M", "B0102M")
YEARS = range(2000, 2008)


def random_inputs(seed):
    rng = random.Random(seed)
    panel, income = [], []
    for g in GROUPS:
        for item in range(5):
            series = None if item == 4 else f"CX{item}"
            for y in YEARS:
                cx = None if rng.random() < 0.15 else float(rng.randint(1, 100))
                cu = None if rng.random() < 0.15 else float(rng.randint(50, 300))
                panel.append((item, 1, f"item {item}", 1, g, "label", y, series, f"CU{item}", cx, cu, "", "",
                              int(cx is not None and cu is not None)))
        for y in YEARS:
            income.append((y, g, "label", f"{g}-label", None if rng.random() < 0.1 else float(rng.randint(1000, 2000))))
    return panel, income


def div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def brute_force(panel, income, first, last):
    cu = {(r[4], r[7], r[6]): r[10] for r in panel if r[7] is not None}
    inc = {(r[1], r[0]): r[4] for r in income}
    out = {}
    for g in GROUPS:
        cum = {"i": 1.0, "y": 1.0, "p": 1.0}
        seen = {"i": False, "y": False, "p": False}
        for y in YEARS:
            rows = [r for r in panel if r[4] == g and r[6] == y]
            base = [r[9] * r[10] for r in rows if r[9] is not None and r[10] is not None]
            nxt = []
            for r in rows:
                np_ = cu.get((g, r[7], y + 1)) if r[7] is not None else None
                if r[9] is not None and np_ is not None:
                    nxt.append(r[9] * np_)
            base_sum, next_sum = sum(base), sum(nxt)
            infl = div(next_sum, base_sum)
            incf = div(inc.get((g, y + 1)), inc.get((g, y)))
            ppf = div(incf, infl)
            if not first <= y <= last:
                continue
            row = {"n_base": len(base), "n_next": len(nxt), "base_sum": base_sum, "next_sum": next_sum,
                   "inflation_factor": infl, "income_factor": incf, "purchasing_power_factor": ppf}
            for key, f in (("i", infl), ("y", incf), ("p", ppf)):
                if f is not None:
                    cum[key] *= f
                    seen[key] = True
            row["cumulative_inflation"] = cum["i"] if infl is not None else None
            row["cumulative_income"] = cum["y"] if incf is not None else None
            row["cumulative_purchasing_power"] = cum["p"] if ppf is not None else None
            out[(g, y)] = row
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_indices_match_brute_force(spark, seed):
    panel, income = random_inputs(seed)
    p = spark.createDataFrame(panel, PANEL_DDL).select(*PANEL_COLUMNS)
    i = spark.createDataFrame(income, INCOME_DDL)
    got = {(r.type_of_quintile, r.year): r for r in purchasing_power(p, i, groups=GROUPS, first_year=2001, last_year=2006).collect()}
    want = brute_force(panel, income, 2001, 2006)
    assert set(got) == set(want)
    for key, expected in want.items():
        for column, value in expected.items():
            assert close(got[key][column], value), (key, column, got[key][column], value)

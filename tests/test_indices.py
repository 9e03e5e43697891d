"""Index formula on small panels built in the test (all rows made up)."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from costindex.plans.indices import basket_sums, purchasing_power
from costindex.plans.panel import PANEL_COLUMNS

PANEL_DDL = (
    "id BIGINT, level INT, expenditure_category STRING, use_1997 INT, type_of_quintile STRING, "
    "type_of_quintile_txt STRING, year INT, series_id_cx STRING, series_id_cu STRING, "
    "cx_value DOUBLE, cu_value DOUBLE, cx_footnotes STRING, cu_footnotes STRING, is_valid_data INT"
)
INCOME_DDL = (
    "year INT, type_of_quintile STRING, type_of_quintile_txt STRING, "
    "type_of_quintile_txt_ordered STRING, income_after_taxes DOUBLE"
)
# Two items a and b for one group: spending, then price, per year.
SPEND = {2000: (60, 40), 2001: (50, 50), 2002: (40, 60)}
PRICE = {2000: (100, 200), 2001: (110, 200), 2002: (121, 250)}
INCOME = {2000: 1000.0, 2001: 1100.0, 2002: 1210.0}


def panel_rows(price=PRICE, spend=SPEND, group="B0101M"):
    rows = []
    for year in sorted(spend):
        for k, item in enumerate(("a", "b")):
            cx, cu = spend[year][k], price[year][k]
            rows.append(
                (k + 1, 1, item, 1, group, "All units", year, f"CX{item}", f"CU{item}",
                 None if cx is None else float(cx), None if cu is None else float(cu),
                 "", "", int(cx is not None and cu is not None))
            )
    return rows


def income_rows(income=INCOME, group="B0101M"):
    return [(y, group, "All units", f"{group}-All units", v) for y, v in sorted(income.items())]


def run(spark, panel, income, first=2000, last=2001):
    p = spark.createDataFrame(panel, PANEL_DDL).select(*PANEL_COLUMNS)
    i = spark.createDataFrame(income, INCOME_DDL)
    out = purchasing_power(p, i, groups=("B0101M",), first_year=first, last_year=last)
    return {r["year"]: r for r in out.collect()}


def test_worked_case(spark):
    rows = run(spark, panel_rows(), income_rows())
    assert set(rows) == {2000, 2001}
    r0, r1 = rows[2000], rows[2001]
    assert (r0.base_sum, r0.next_sum, r0.n_base, r0.n_next) == (14000.0, 14600.0, 2, 2)
    assert r0.inflation_factor == pytest.approx(1.042857, abs=1e-6)
    assert r0.income_factor == pytest.approx(1.1)
    assert r0.purchasing_power_factor == pytest.approx(1.054795, abs=1e-6)
    assert (r1.base_sum, r1.next_sum) == (15500.0, 18550.0)
    assert r1.inflation_factor == pytest.approx(1.196774, abs=1e-6)
    assert r1.purchasing_power_factor == pytest.approx(0.919137, abs=1e-6)
    assert r1.cumulative_inflation == pytest.approx(1.248065, abs=1e-6)
    assert r1.cumulative_income == pytest.approx(1.21)
    assert r1.cumulative_purchasing_power == pytest.approx(0.969501, abs=1e-6)
    assert r0.type_of_quintile_txt_ordered == "B0101M-All units"


def test_levels_not_ratios(spark):
    # A price-ratio index would give 1.06 for 2000.
    rows = run(spark, panel_rows(), income_rows())
    assert rows[2000].inflation_factor != pytest.approx(1.06, abs=1e-3)


def test_missing_price_counts_on_one_side(spark):
    price = dict(PRICE)
    price[2001] = (110, None)
    rows = run(spark, panel_rows(price=price), income_rows())
    assert rows[2000].inflation_factor == pytest.approx(0.471429, abs=1e-6)
    assert rows[2001].inflation_factor == pytest.approx(3.372727, abs=1e-6)
    assert (rows[2000].n_base, rows[2000].n_next) == (2, 1)
    assert (rows[2001].n_base, rows[2001].n_next) == (1, 2)


def test_missing_income_masks_the_running_product(spark):
    income = dict(INCOME)
    income[2000] = None
    rows = run(spark, panel_rows(), income_rows(income))
    assert rows[2000].cumulative_income is None
    assert rows[2001].cumulative_income == pytest.approx(1.1)


def test_next_year_taken_before_clipping(spark):
    rows = run(spark, panel_rows(), income_rows(), first=2000, last=2002)
    assert rows[2002].base_sum == 19840.0
    assert rows[2002].next_sum == 0.0
    assert rows[2002].inflation_factor == 0.0
    assert rows[2002].purchasing_power_factor is None


def test_constant_prices_give_factor_one(spark):
    flat = {y: (100, 200) for y in PRICE}
    rows = run(spark, panel_rows(price=flat), income_rows())
    assert all(r.inflation_factor == pytest.approx(1.0) for r in rows.values())


def test_scaling_spending_changes_no_factor(spark):
    scaled = {y: (a * 3, b * 3) for y, (a, b) in SPEND.items()}
    base = run(spark, panel_rows(), income_rows())
    big = run(spark, panel_rows(spend=scaled), income_rows())
    for y in base:
        assert big[y].inflation_factor == pytest.approx(base[y].inflation_factor)


def test_complete_data_identity(spark):
    rows = run(spark, panel_rows(), income_rows())
    for r in rows.values():
        assert r.cumulative_purchasing_power == pytest.approx(
            r.cumulative_income / r.cumulative_inflation
        )


def test_repeated_panel_key_fails(spark):
    rows = panel_rows()
    rows.append(rows[0])
    p = spark.createDataFrame(rows, PANEL_DDL)
    with pytest.raises((PySparkException, Py4JJavaError)):
        basket_sums(p).collect()


def test_repeated_income_key_fails(spark):
    income = income_rows() + income_rows()[:1]
    with pytest.raises((PySparkException, Py4JJavaError)):
        run(spark, panel_rows(), income)


def test_rows_without_series_keep_group_year(spark):
    rows = panel_rows()
    rows.append((9, 1, "z", 1, "B0101M", "All units", 2003, None, "CUz", 5.0, 5.0, "", "", 1))
    p = spark.createDataFrame(rows, PANEL_DDL)
    out = {r["year"]: r for r in basket_sums(p).collect()}
    assert out[2003].base_sum == 25.0 and out[2003].next_sum == 0.0


@pytest.mark.parametrize("year", [1999, 2002])
@pytest.mark.parametrize("source", ["panel", "income"])
def test_repeated_keys_outside_the_reported_years_fail(spark, year, source):
    panel = panel_rows(price=PRICE | {1999: (90, 190)}, spend=SPEND | {1999: (60, 40)})
    income = income_rows(INCOME | {1999: 900.0})
    if source == "panel":
        panel.append(next(r for r in panel if r[6] == year))
    else:
        income.append(next(r for r in income if r[0] == year))
    with pytest.raises((PySparkException, Py4JJavaError)):
        run(spark, panel, income)

"""Every query against its reference SQL on the small and the odd tables."""

import os

import pytest

from costindex import queries
from costindex.plans.sql import load_sql_files
from tests.compare import diff, duck_rows, duckdb_for, spark_rows

SQL = load_sql_files()
FOLDERS = ["sf0.001", "odd"]
ORDERED = {"index_preview"}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_for(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, duck, name):
    result = spark_rows(getattr(queries, name)(spark, folder))
    expected = duck_rows(duck, SQL[name])
    assert diff(result, expected, ordered=name in ORDERED) is None


def test_review_order_is_a_repeatable_permutation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = queries.unmatched_review_order(spark, folder).collect()
    b = queries.unmatched_review_order(spark, folder).collect()
    n = len(a)
    assert sorted(r.review_rank for r in a) == list(range(1, n + 1))
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    other = queries.unmatched_review_order(spark, folder, seed=7).collect()
    assert sorted(repr(tuple(r)[:-1]) for r in other) == sorted(repr(tuple(r)[:-1]) for r in a)


SHUFFLE_PATH = ["basket_panel", "expenditure_panel", "income_by_group", "purchasing_power", "audit_basket"]

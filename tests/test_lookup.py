"""Delimited lookup files round trip (rows made up for the test)."""

import os

from costindex.sources.lookup import load_lookup_tables, read_mapping, read_typed_tsv, table_name
from costindex.sources.sinks import write_tsv


def test_table_name():
    assert table_name("cx.Item") == "cx_item"
    assert table_name("ce_cpi_concordance") == "ce_cpi_concordance"
    assert table_name("a - b.txt") == "a_b_txt"


def test_round_trip_keeps_codes_and_padding(spark, scratch):
    df = spark.createDataFrame(
        [("000123", "  Padded label   ", 1), ("AB", "plain", 2)],
        "code STRING, label STRING, level INT",
    )
    folder = os.path.join(scratch, "mapping")
    write_tsv(df, folder)
    back = read_mapping(spark, folder)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("000123", "  Padded label   ", "1"), ("AB", "plain", "2")]
    typed = read_typed_tsv(spark, folder, {"level": "int"})
    assert dict(typed.dtypes)["level"] == "int"


def test_folder_loader(spark, scratch):
    folder = os.path.join(scratch, "lookups")
    os.makedirs(os.path.join(folder, "nested", "deeper"))
    with open(os.path.join(folder, "cx.item"), "w") as fh:
        fh.write("item_code\titem_text \n012345\t  Eggs \nABC\tBread\n")
    with open(os.path.join(folder, "nested", "deeper", "x.tsv"), "w") as fh:
        fh.write("a\nb\n")
    write_tsv(spark.createDataFrame([("0001", "x")], "ucc STRING, eli STRING"), os.path.join(folder, "ce_cpi_concordance"))
    tables, inventory = load_lookup_tables(spark, folder)
    assert set(tables) == {"cx_item", "ce_cpi_concordance"}
    rows = {r.table_name: (r.n_rows, r.columns) for r in inventory.collect()}
    assert rows["cx_item"] == (2, "item_code, item_text")
    assert rows["ce_cpi_concordance"] == (1, "ucc, eli")
    items = sorted(tuple(r) for r in tables["cx_item"].collect())
    assert items == [("012345", "Eggs"), ("ABC", "Bread")]
    assert spark.table("cx_item").count() == 2


def test_category_outline_export_keeps_padding(spark, data_root):
    from costindex import queries

    folder = os.path.join(data_root, "sf0.001")
    stored = queries.category_outline_levels(spark, folder)
    exported = read_mapping(spark, queries.exported_table_path(spark, "category_map_tsv", folder))
    assert exported.columns == stored.columns
    labels = sorted(r.expenditure_category for r in exported.collect())
    assert labels == sorted(r.expenditure_category for r in stored.collect())
    assert any(label != label.strip() for label in labels)


def test_stored_tables_are_kept_per_source(spark, data_root):
    from costindex import queries

    small = queries.clean_spend_series(spark, os.path.join(data_root, "sf0.001"))
    other = queries.clean_spend_series(spark, os.path.join(data_root, "odd"))
    assert small.count() != other.count()
    assert small.count() == spark.read.parquet(os.path.join(data_root, "sf0.001", "spend_series.parquet")).count()


def test_typed_tsv_fails_on_a_bad_integer(spark, scratch):
    import pytest
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    path = os.path.join(scratch, "items.tsv")
    with open(path, "w") as fh:
        # Made-up outline rows; the second level is not a number.
        fh.write("item_code\tdisplay_level\n000123\t 2 \nABC\ttwo\n")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_typed_tsv(spark, path, {"display_level": "int"}).collect()
        good = read_typed_tsv(spark, path, {"display_level": "int"}).filter("item_code = '000123'")
        assert [tuple(r) for r in good.collect()] == [("000123", 2)]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_panel_drill_down_is_in_category_order(spark, data_root):
    from costindex import queries

    rows = queries.panel_drill_down(spark, os.path.join(data_root, "sf0.001")).collect()
    ids = [r.id for r in rows]
    assert ids == sorted(ids) and len(ids) > 0
    assert {r.year for r in rows} == {2020} and {r.type_of_quintile for r in rows} == {"B0101M"}

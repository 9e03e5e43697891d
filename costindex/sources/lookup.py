"""Delimited lookup files: tab-separated text with a header.

Cells are read as text so codes keep leading zeros; integer columns are cast
explicitly, and a bad value fails the cast instead of silently turning the
column into text or dropping zeros.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.functions.text import strip_string_columns, strip_text


def _reader(spark: SparkSession):
    return (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def _clean_header(df: DataFrame) -> DataFrame:
    names = [re.sub(r"^\s+|\s+$", "", c) for c in df.columns]
    return df.toDF(*names)


def read_trimmed_tsv(spark: SparkSession, path: str) -> DataFrame:
    """TSV with stripped header names and stripped text cells."""
    return strip_string_columns(_clean_header(_reader(spark).csv(path)))


def read_typed_tsv(spark: SparkSession, path: str, casts: Mapping[str, str]) -> DataFrame:
    """TSV read as text, then named columns cast strictly (ANSI casts)."""
    df = _clean_header(_reader(spark).csv(path))
    return df.select(
        *[
            strip_text(c).cast(casts[c]).alias(c) if c in casts else F.col(c)
            for c in df.columns
        ]
    )


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated mapping: header names stripped, cells keep their padding."""
    return _clean_header(_reader(spark).csv(path))


def table_name(file_name: str) -> str:
    """Table name from a file name: lower case, non-word runs become ``_``."""
    return re.sub(r"\W+", "_", file_name.lower())


def _children(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        out.append((name, status.getPath().toString(), status.isDirectory()))
    return sorted(out)


def _is_dataset(spark: SparkSession, folder: str) -> bool:
    return any(
        not is_dir and name.startswith("part-")
        for name, _, is_dir in _children(spark, folder)
    )


def load_lookup_tables(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every lookup file directly inside ``folder`` as its own table.

    Each plain file is one table, and so is a folder of ``part-`` files
    written by a distributed export; other subfolders are skipped.  Tables
    are registered as temporary views under their derived names.  Returns the
    tables and an inventory (table_name, source, n_rows, n_columns,
    columns) whose counts Spark computes per table.
    """
    tables: dict[str, DataFrame] = {}
    sources: dict[str, str] = {}
    for name, path, is_dir in _children(spark, folder):
        if is_dir and not _is_dataset(spark, path):
            continue
        key = table_name(name)
        df = read_trimmed_tsv(spark, path)
        df.createOrReplaceTempView(key)
        tables[key] = df
        sources[key] = name
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(key).alias("table_name"),
            F.lit(sources[key]).alias("source"),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(", ".join(df.columns)).alias("columns"),
        )
        for key, df in tables.items()
    ]
    if not parts:
        empty = spark.createDataFrame(
            [], "table_name STRING, source STRING, n_rows BIGINT, n_columns INT, columns STRING"
        )
        return tables, empty
    return tables, reduce(DataFrame.unionByName, parts)

"""Typed readers for the survey tables.

Every table is read with an explicit schema, so codes stay strings (leading
zeros survive), years stay integers and the nested reply document keeps the
shape the flattening code expects.  Parquet scans prune columns and push
filters down, so callers simply ``select``/``filter`` what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOOTNOTE = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("text", T.StringType())]
)
OBSERVATION_ELEMENT = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("periodName", T.StringType()),
        T.StructField("latest", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("footnotes", T.ArrayType(FOOTNOTE)),
    ]
)
SERIES_ELEMENT = T.StructType(
    [
        T.StructField("seriesID", T.StringType()),
        T.StructField("data", T.ArrayType(OBSERVATION_ELEMENT)),
    ]
)
# One landed reply file: the service envelope plus the nested series document.
RESPONSES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("responseTime", T.IntegerType()),
        T.StructField("message", T.ArrayType(T.StringType())),
        T.StructField(
            "Results",
            T.StructType([T.StructField("series", T.ArrayType(SERIES_ELEMENT))]),
        ),
        T.StructField("raw_text", T.StringType()),
    ]
)


_FLAT_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
}


def _fields(spec: str) -> T.StructType:
    """Flat schema from ``"name TYPE, ..."`` (no session needed at import)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _FLAT_TYPES[kind]))
    return T.StructType(fields)


SPEND_SERIES = _fields(
    "series_id STRING, series_title STRING, category_code STRING, item_code STRING, "
    "demographics_code STRING, characteristics_code STRING, process_code STRING, "
    "begin_year INT, begin_period STRING, end_year INT, end_period STRING"
)
PRICE_SERIES = _fields(
    "series_id STRING, series_title STRING, area_code STRING, item_code STRING, "
    "seasonal STRING, periodicity_code STRING, begin_year INT, begin_period STRING, "
    "end_year INT, end_period STRING"
)
SPEND_ITEMS = _fields(
    "subcategory_code STRING, item_code STRING, item_text STRING, display_level INT, "
    "selectable STRING, sort_sequence BIGINT"
)
PRICE_ITEMS = _fields(
    "item_code STRING, item_name STRING, display_level INT, selectable STRING, "
    "sort_sequence BIGINT"
)
CONCORDANCE = _fields(
    "ucc STRING, eli STRING, ucc_name STRING, eli_title STRING, ce_source STRING"
)
CATEGORY_MAP = _fields(
    "id BIGINT, level INT, series_category STRING, expenditure_category STRING, "
    "use_1997 INT, series_id_cx_all_consumer_units STRING, series_id_cu STRING"
)
CHARACTERISTICS = _fields(
    "demographics_code STRING, characteristics_code STRING, characteristics_text STRING, "
    "display_level INT, selectable STRING, sort_sequence INT"
)

SCHEMAS: dict[str, T.StructType] = {
    "responses": RESPONSES,
    "spend_series": SPEND_SERIES,
    "price_series": PRICE_SERIES,
    "spend_items": SPEND_ITEMS,
    "price_items": PRICE_ITEMS,
    "concordance": CONCORDANCE,
    "category_map": CATEGORY_MAP,
    "characteristics": CHARACTERISTICS,
}


def table_path(data_dir: str, name: str) -> str:
    """Parquet location of a survey table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one survey table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class SurveyTables:
    """Lazy access to the tables of one data folder: ``tables.responses`` etc."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

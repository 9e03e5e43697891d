"""Small table helpers shared by the jobs and useful for ad-hoc review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.operators.checks import fail_on_repeated_keys


def run_sql(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL with the given frames visible as temporary views."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def project_columns(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Keep ``columns``, renamed to ``prefix + lower-case name``."""
    return df.select(*[F.col(c).alias(f"{prefix}{c.lower()}") for c in columns])


def drill_down(df: DataFrame, **equals: object) -> DataFrame:
    """Rows whose columns equal the given values; ``None`` matches NULL."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    return df.filter(cond)


def frequency(df: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """Rows per distinct key (NULL is a key), with map-side partial counts."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(column).distinct()


def sort_rows(df: DataFrame, keys: Sequence[str | tuple[str, bool]]) -> DataFrame:
    """Sort on several keys, NULLs last; ``(name, False)`` sorts descending."""
    order = []
    for key in keys:
        name, ascending = (key, True) if isinstance(key, str) else key
        order.append(F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last())
    return df.orderBy(*order)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; under ANSI mode a bad value fails the job."""
    return df.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    )


def join_one_to_one(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys``, failing the job if either side repeats a key."""
    message = "one-to-one join input repeats a key"
    return fail_on_repeated_keys(left, keys, message).join(
        fail_on_repeated_keys(right, keys, message), list(keys), how
    )

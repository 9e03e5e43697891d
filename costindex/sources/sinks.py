"""Writers: publish a stored table, export a delimited file.

A stored table is written as Parquet and read back, which both publishes it
and cuts the lineage of the plan that produced it (a later failure recomputes
from the stored files, not from the raw inputs).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.session import store_path


def write_tsv(df: DataFrame, path: str) -> None:
    """Export as tab-separated text with a header, keeping cell padding.

    The export is a folder of part files, each with its own header, written in
    parallel; no single task funnels the table.  Spark's CSV writer trims
    leading and trailing blanks unless told not to; padded labels must survive
    the export.  Empty and NULL cells are written as empty fields.
    """
    (
        df.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def source_state(spark: SparkSession, path: str) -> str:
    """A text that changes when files of a stored table are added, removed or replaced."""
    fs, p = _fs(spark, path)
    content = fs.getContentSummary(p)
    return f"{content.getLength()}-{content.getFileCount()}-{fs.getFileStatus(p).getModificationTime()}"


def _version_folders(spark: SparkSession, table: str) -> list[tuple[str, bool]]:
    """(name, committed) of every version folder of a stored table."""
    fs, root = _fs(spark, store_path(spark, table))
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            found.append((name, fs.exists(status.getPath().suffix("/_SUCCESS"))))
    return sorted(found)


def table_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed versions of a versioned stored table, oldest first."""
    return [name for name, committed in _version_folders(spark, table) if committed]


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version, or None."""
    versions = table_versions(spark, table)
    return f"{store_path(spark, table)}/{versions[-1]}" if versions else None


def write_new_version(spark: SparkSession, df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the next version of a stored table and return it.

    With ``partition_by``, rows lie in one folder per value of that column, and a
    reader that wants some of the values opens only their folders.

    Versions let a job read the current table while writing its successor, and
    keep earlier results readable;
    a reader always takes the newest committed version (one with a
    ``_SUCCESS`` marker).  A write that died part way leaves an uncommitted
    folder, which readers skip and the next write numbers past.
    """
    folders = _version_folders(spark, table)
    number = int(folders[-1][0][1:]) + 1 if folders else 1
    path = f"{store_path(spark, table)}/v{number:06d}"
    if partition_by is None:
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Bring a value's rows together first, in tasks of even size: few files per folder.
    even = df.hint("rebalance", F.col(partition_by))
    even.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For an intermediate that several branches of one plan read: without it
    each branch would recompute it from the raw inputs.  The rows are written
    as Parquet into a new folder of this run (columnar, so every branch reads
    only the columns it needs), and a lost executor re-reads those files
    instead of recomputing them.
    """
    import uuid

    from costindex.session import checkpoint_root

    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

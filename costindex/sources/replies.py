"""Reply documents as files: read landed JSON files, write landed records.

The download service answers with one JSON document per request.  Landed
files are read with an explicit schema; a file that does not parse (for
example a truncated download) keeps its text in ``raw_text`` with every other
field NULL, so triage can report it instead of losing it.  Multi-line
documents cannot be split, so each file is one task; parallelism comes from
the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costindex.sources.tables import RESPONSES

# The document fields of a reply, as the service sends them.
REPLY_DOCUMENT = T.StructType(
    [f for f in RESPONSES.fields if f.name not in ("file_path", "landed_at")]
)


def _configured(reader, glob: str):
    return (
        reader.schema(REPLY_DOCUMENT)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "raw_text")
        .option("pathGlobFilter", glob)
    )


def _with_file_columns(docs: DataFrame, relative_to: str | None) -> DataFrame:
    path = F.col("_metadata.file_path")
    if relative_to is not None:
        prefix = relative_to.rstrip("/") + "/"
        path = F.when(
            F.locate(prefix, path) > 0,
            F.substring(path, F.locate(prefix, path) + F.lit(len(prefix)), 1 << 30),
        ).otherwise(path)
    return docs.select(
        path.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *[F.col(f.name) for f in REPLY_DOCUMENT.fields],
    )


def read_reply_files(
    spark: SparkSession, folder: str, relative_to: str | None = None, glob: str = "*.json"
) -> DataFrame:
    """Every ``*.json`` reply file under ``folder`` as one row per file.

    Columns match the ``responses`` table: file_path (relative to
    ``relative_to`` when given), landed_at (the file's modification time),
    the envelope, ``Results`` and ``raw_text`` for unreadable files.
    """
    reader = _configured(spark.read, glob).option("recursiveFileLookup", "true")
    return _with_file_columns(reader.json(folder), relative_to)


def read_reply_stream(
    spark: SparkSession,
    folder: str,
    relative_to: str | None = None,
    glob: str = "*.json",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reply files as they land in ``folder``, as a stream of ``responses`` rows."""
    reader = _configured(spark.readStream, glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_file_columns(reader.json(folder), relative_to)


def write_landed(records: DataFrame, folder: str) -> None:
    """Append landed reply records as JSON lines, partitioned by window start.

    Each record keeps its own ``file_path``, so a later scan with the
    ``responses`` schema sees the same rows a per-file landing would give.
    """
    with_window = records.withColumn(
        "window", F.regexp_extract("file_path", r"_([0-9]{4})_[0-9]{4}\.json$", 1)
    )
    with_window.write.mode("append").partitionBy("window").json(folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reply records written by ``write_landed``."""
    return spark.read.schema(RESPONSES).json(folder)

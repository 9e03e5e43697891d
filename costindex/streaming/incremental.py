"""Incremental observation load while reply files keep landing.

Reply rows are read as a file stream in arrival order.  Rejected and
unreadable files are dropped, a ``file_path`` is kept once however late a
repeated delivery arrives (streaming deduplication keeps only the path in
state, no watermark, so no lateness limit drops data), and the flattened
observations are appended to a Parquet table.  The file sink commits each
micro-batch atomically through its metadata log, and the checkpoint records
which input files and paths were seen, so a stop at any point followed by a
restart neither loses nor repeats rows.  Once everything has landed the table
equals a full ``load_observations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costindex.plans.ingest import flatten_elements, is_accepted, typed_observations
from costindex.sources.replies import read_reply_stream
from costindex.sources.sinks import is_folder
from costindex.sources.tables import RESPONSES

OBSERVATION_DDL = "series_id STRING, year INT, period_name STRING, value DOUBLE, footnotes STRING"


def observation_stream(replies: DataFrame) -> DataFrame:
    """Streaming observations of accepted, first-seen reply files."""
    accepted = (
        replies.filter(is_accepted())
        .select("file_path", "landed_at", "Results")
        .dropDuplicates(["file_path"])
    )
    return typed_observations(flatten_elements(accepted))


def reply_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> DataFrame:
    """Reply rows as a stream of the files that land in ``landing_dir``.

    ``landing_format`` is ``"parquet"`` for landed reply rows shaped like the
    ``responses`` table, or ``"json"`` for raw reply files (one document per
    file; file paths are taken relative to ``landing_dir``).
    """
    if landing_format == "json":
        return read_reply_stream(
            spark, landing_dir, relative_to=landing_dir, glob=file_glob or "*.json",
            max_files_per_trigger=max_files_per_trigger,
        )
    if landing_format != "parquet":
        raise ValueError(f"unknown landing format {landing_format!r}")
    reader = spark.readStream.schema(RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def landed_table(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """(folder, file name pattern) under which the ``responses`` table of ``data_dir`` can be streamed."""
    table = f"{data_dir}/responses.parquet"
    # Spark streams folders only: a table stored as one file is picked from its parent.
    return (table, None) if is_folder(spark, table) else (data_dir, "responses.parquet")


def start_incremental_load(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Start loading the files that land in a folder (see ``reply_stream``); returns the running query.

    ``available_now`` processes what has landed and stops (for scheduled
    runs); otherwise the query keeps running with ``processing_time``
    triggers.
    """
    replies = reply_stream(spark, landing_dir, file_glob, max_files_per_trigger, landing_format)
    writer = (
        observation_stream(replies)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of an incrementally loaded table."""
    return spark.read.schema(OBSERVATION_DDL).parquet(table_path)

"""Tables kept up to date by merging only newly landed replies.

A stream over the landed files hands each batch of new ones to a merge, and its
checkpoint remembers which files have been merged.  A run without new files reads
no reply.  Every merge writes the next version of its table; a stop between that and
the checkpoint repeats the batch, which changes nothing, because merging the same
reports twice gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costindex.plans.ingest import latest_observations, merge_latest, observations_by_series, reply_series, series_observations
from costindex.sources.sinks import latest_version, materialize, write_new_version

KEYS = ["series_id", "year", "period_name"]
CURRENT = "series_id string, year int, period_name string, value double, footnotes string, file_path string, landed_at timestamp"
HISTORY = (
    "series_id string, year int, period_name string, version int, value double, footnotes string, "
    "valid_from timestamp, valid_to timestamp, n_files bigint"
)


def merge_stream(replies: DataFrame, checkpoint_path: str, merge: Callable[[DataFrame], None]) -> None:
    """Hand every batch of newly landed replies to ``merge`` and return when all are merged."""
    query = (
        replies.writeStream.foreachBatch(lambda batch, _: merge(batch))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest version of a stored table; without one, no rows."""
    path = latest_version(spark, table)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def merge_current_values(replies: DataFrame, table: str, checkpoint_path: str) -> DataFrame:
    """Keep the latest landed value of every observation; see ``latest_observations``."""
    spark = replies.sparkSession

    def merge(batch: DataFrame) -> None:
        updates = latest_observations(observations_by_series(reply_series(batch)))
        if latest_version(spark, table):
            updates = merge_latest(stored_table(spark, table, CURRENT), updates)
        write_new_version(spark, updates, table)

    merge_stream(replies, checkpoint_path, merge)
    return stored_table(spark, table, CURRENT)


def file_reports(observations: DataFrame) -> DataFrame:
    """One report per observation and file: its greatest value (NULL lowest), then footnotes."""
    best = F.max(F.struct("value", "footnotes")).alias("_best")
    rows = observations.groupBy(*KEYS, "landed_at", "file").agg(best)
    return rows.select(*KEYS, "landed_at", "file", "_best.value", "_best.footnotes")


def value_history(series: DataFrame) -> DataFrame:
    """Runs of successive reports with equal value and footnotes, numbered from 1 per observation.

    ``series`` has rows of ``reply_series``.  Reports are ordered by landing time,
    then path.  A run is valid from its first report until the first one of the next
    run; a value that returns starts anew.
    """
    # The files of a series are numbered in that order, so that observations needn't carry paths.
    number = F.dense_rank().over(Window.partitionBy("series_id").orderBy("landed_at", "file_path"))
    files = series.withColumn("file", number).drop("file_path")
    ordered = Window.partitionBy(*KEYS).orderBy("landed_at", "file")
    content = F.struct("value", "footnotes")
    changed = F.lag(F.lit(1)).over(ordered).isNull() | ~F.lag(content).over(ordered).eqNullSafe(content)
    runs = file_reports(series_observations(files)).withColumn("_new", changed.cast("int"))
    runs = runs.withColumn("version", F.sum("_new").over(ordered).cast("int"))
    first = F.min(F.struct("landed_at", "file", "value", "footnotes")).alias("_first")
    versions = runs.groupBy(*KEYS, "version").agg(first, F.count(F.lit(1)).alias("n_files"))
    following = F.lead("_first.landed_at").over(Window.partitionBy(*KEYS).orderBy("version"))
    return versions.select(
        *KEYS,
        "version",
        "_first.value",
        "_first.footnotes",
        F.col("_first.landed_at").alias("valid_from"),
        following.alias("valid_to"),
        "n_files",
    )


def merge_history(replies: DataFrame, table: str, checkpoint_path: str) -> DataFrame:
    """Keep every value that an observation has had; see ``value_history``.

    The replies behind the history are kept in a second table, one row per file and
    series.  A batch rewrites the history of the series that it reports on, and takes
    over all others.  Late files take their place by landing time, so the order of
    arrival doesn't matter.
    """
    spark = replies.sparkSession
    reported = f"{table}_replies"

    def merge(batch: DataFrame) -> None:
        new = reply_series(batch)
        if not latest_version(spark, table):
            write_new_version(spark, value_history(write_new_version(spark, new, reported)), table)
            return
        known = stored_table(spark, reported, new.schema)
        # A file delivered again in a later batch is the same report.
        new = materialize(new.join(known.select("file_path").distinct(), "file_path", "left_anti").select(*known.columns))
        touched = new.select(F.col("series_id").alias("_id")).distinct()
        same = F.equal_null("series_id", "_id")
        history = stored_table(spark, table, HISTORY).join(touched, same, "left_anti")
        renewed = value_history(known.join(touched, same, "left_semi").unionByName(new))
        write_new_version(spark, history.unionByName(renewed), table)
        write_new_version(spark, known.unionByName(new), reported)

    merge_stream(replies, checkpoint_path, merge)
    return stored_table(spark, table, HISTORY)

"""Landed reply documents to a typed observation table, plus its audits.

A landed file holds the service envelope (``status``, ``message``) and the
nested document ``Results.series[].data[].footnotes[]``.  The same file can
land twice as an exact copy, so every job counts a ``file_path`` once.

Scale notes: flattening is a narrow ``posexplode`` with no shuffle.  Copies
are found with an aggregate over file paths alone; only files that landed
more than once are reduced, to one reply per path with map-side partial
aggregation, before they are flattened.  Jobs that compare the files of an
observation key bring each series of a reply to its partition as one nested row,
and sort or aggregate the observations there, which can spill; no series is held whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costindex.functions.codes import BATCH_NAME, reply_name_parts
from costindex.functions.values import coerce_number, join_footnotes
from costindex.operators.tables import frequency

SUCCEEDED = "REQUEST_SUCCEEDED"
# Largest set of repeated file paths that is broadcast (about 100 bytes each).
REPEATED_PATHS_BROADCAST_LIMIT = 200_000

OBSERVATION_COLUMNS = ["series_id", "year", "period_name", "value", "footnotes"]


def is_accepted(status: Column | str = "status", results: Column | str = "Results") -> Column:
    """A file is accepted when it parsed and the service did not reject it."""
    s = F.col(status) if isinstance(status, str) else status
    r = F.col(results) if isinstance(results, str) else results
    return r.isNotNull() & (s.isNull() | (s == SUCCEEDED))


def _size_or_zero(array: Column) -> Column:
    # Explicit, because size(NULL) is -1 when ANSI mode is off.
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))


def triage_responses(responses: DataFrame) -> DataFrame:
    """One verdict per distinct landed file: accepted, rejected or unreadable.

    Files the service rejected are reported instead of deleted; split files
    written by the landing job carry no status and pass when readable.
    """
    series = F.col("Results.series")
    n_obs = F.aggregate(
        F.coalesce(series, F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + _size_or_zero(s["data"]).cast("bigint"),
    )
    verdict = (
        F.when(F.col("status").isNotNull() & (F.col("status") != SUCCEEDED), "rejected")
        .when(F.col("Results").isNotNull(), "accepted")
        .otherwise("unreadable")
    )
    per_row = responses.select(
        "file_path",
        verdict.alias("verdict"),
        "status",
        _size_or_zero(series).cast("int").alias("n_series"),
        F.when(series.isNull(), F.lit(0).cast("bigint")).otherwise(n_obs).alias("n_observations"),
    )
    # Repeated rows of a path are exact copies, so a distinct over the small
    # per-file summary removes them with a hash aggregate.
    return per_row.distinct()


def flatten_elements(accepted: DataFrame) -> DataFrame:
    """Every data element of the given reply rows, one row each (narrow).

    Columns: file_path, landed_at, series_pos, data_pos, series_id,
    year_text, period_name, value_text, footnotes (joined).
    """
    accepted = accepted.select("file_path", "landed_at", "Results")
    per_series = accepted.select(
        "file_path",
        "landed_at",
        F.posexplode("Results.series").alias("series_pos", "s"),
    )
    # Project the id and the data list first, so that exploding the list does
    # not copy the whole series into every observation row.
    series_rows = per_series.select(
        "file_path",
        "landed_at",
        "series_pos",
        F.col("s.seriesID").alias("series_id"),
        F.col("s.data").alias("_data"),
    )
    per_obs = series_rows.select(
        "file_path",
        "landed_at",
        "series_pos",
        "series_id",
        F.posexplode("_data").alias("data_pos", "d"),
    )
    flat = per_obs.select(
        "file_path",
        "landed_at",
        "series_pos",
        "data_pos",
        "series_id",
        F.col("d.year").alias("year_text"),
        F.col("d.periodName").alias("period_name"),
        F.col("d.value").alias("value_text"),
        join_footnotes("d.footnotes").alias("footnotes"),
    )
    return flat


def repeated_paths(responses: DataFrame) -> DataFrame:
    """File paths that landed more than once (an aggregate over paths only)."""
    return (
        responses.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select("file_path")
    )


def distinct_replies(
    responses: DataFrame, broadcast_limit: int = REPEATED_PATHS_BROADCAST_LIMIT
) -> DataFrame:
    """The accepted replies, one per file path.

    Copies of a file are identical.  Files that landed more than once are
    found first (an aggregate over paths alone).  While that set stays under
    ``broadcast_limit`` it is broadcast: single-copy files pass without any
    shuffle, and only repeated files are reduced to one reply per path.  Beyond
    the limit all replies are.
    """
    accepted = responses.filter(is_accepted())
    repeated = repeated_paths(responses)
    n_repeated = repeated.limit(broadcast_limit + 1).count()
    if n_repeated == 0:
        return accepted
    if n_repeated > broadcast_limit:
        return accepted.dropDuplicates(["file_path"])
    paths = F.broadcast(repeated)
    once = accepted.join(paths, "file_path", "left_anti")
    # The partial aggregate keeps one reply per path in each task, so a file
    # landed thousands of times is flattened once.
    copied = accepted.join(paths, "file_path", "left_semi").dropDuplicates(["file_path"])
    return once.unionByName(copied)


def observation_elements(
    responses: DataFrame, broadcast_limit: int = REPEATED_PATHS_BROADCAST_LIMIT
) -> DataFrame:
    """Every data element of every accepted file, copies of a file removed."""
    return flatten_elements(distinct_replies(responses, broadcast_limit))


def reply_series(responses: DataFrame) -> DataFrame:
    """(series_id, file_path, landed_at, elements) of every series in every accepted file that has data.

    ``elements`` lists year_text, period_name, value_text and footnotes (joined)
    of its observations.
    """
    series = distinct_replies(responses).select("file_path", "landed_at", F.explode("Results.series").alias("_s"))
    element = lambda d: F.struct(
        d["year"].alias("year_text"),
        d["periodName"].alias("period_name"),
        d["value"].alias("value_text"),
        join_footnotes(d["footnotes"]).alias("footnotes"),
    )
    return series.where(F.size("_s.data") > 0).select(
        F.col("_s.seriesID").alias("series_id"),
        "file_path",
        "landed_at",
        F.transform("_s.data", element).alias("elements"),
    )


def observations_by_series(series: DataFrame) -> DataFrame:
    """The typed observations of ``reply_series`` rows, each series in one partition.

    A series moves as one row per file, which names the file once.  What is then
    grouped by observation key needs no further shuffle.
    """
    return series_observations(series.repartition("series_id"))


def series_observations(series: DataFrame) -> DataFrame:
    """The typed observations of ``reply_series`` rows, with the other columns of these (narrow)."""
    # No list is empty.  A plain explode would make Spark check that before an
    # earlier shuffle, by building every list twice.
    placed = series.select("*", F.explode_outer("elements").alias("_e")).drop("elements")
    others = [c for c in placed.columns if c not in ("series_id", "_e")]
    return placed.select(
        "series_id",
        F.col("_e.year_text").try_cast("int").alias("year"),
        F.col("_e.period_name").alias("period_name"),
        coerce_number("_e.value_text").alias("value"),
        F.col("_e.footnotes").alias("footnotes"),
        *others,
    )


def typed_observations(elements: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed observation rows from ``observation_elements``."""
    cols = [
        F.col("series_id"),
        F.col("year_text").try_cast("int").alias("year"),
        F.col("period_name"),
        coerce_number("value_text").alias("value"),
        F.col("footnotes"),
    ]
    if keep_source:
        cols += [F.col("file_path"), F.col("landed_at")]
    return elements.select(*cols)


def load_observations(responses: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per observation of the accepted files; not deduplicated."""
    return typed_observations(observation_elements(responses), keep_source)


def invalid_values(responses: DataFrame) -> DataFrame:
    """Raw value texts that do not load as numbers, with counts."""
    elements = observation_elements(responses)
    bad = elements.filter(coerce_number("value_text").isNull())
    return bad.groupBy(F.col("value_text")).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("series_id").alias("n_series"),
    )


def repeated_observations(observations_with_source: DataFrame) -> DataFrame:
    """The observations whose (series, year, period) key is on more than one row.

    ``_new_file`` is 1 on one row per key and file and 0 on others, so its sum counts files.
    """
    keys = ["series_id", "year", "period_name"]
    rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    repeated = observations_with_source.withColumn("_rows", rows).where("_rows > 1").drop("_rows")
    place = F.row_number().over(Window.partitionBy(*keys, "file_path").orderBy("value"))
    return repeated.withColumn("_new_file", (place == 1).cast("int"))


def duplicate_observation_keys(observations_with_source: DataFrame) -> DataFrame:
    """(series, year, period) keys reported on more than one row."""
    keys = ["series_id", "year", "period_name"]
    return (
        repeated_observations(observations_with_source)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("_new_file").alias("n_files"),
            F.countDistinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def value_frequency(observations: DataFrame, column: str) -> DataFrame:
    """Distinct values of one observation column with row counts."""
    return frequency(observations, [column])


def observations_with_footnote(observations: DataFrame, note: str) -> DataFrame:
    """Observations whose joined footnote text equals ``note`` exactly."""
    return observations.filter(F.col("footnotes") == F.lit(note))


def series_data_span(observations: DataFrame, annual_label: str = "Annual") -> DataFrame:
    """First and last year with an annual value per series, with counts."""
    annual = observations.filter(
        (F.col("period_name") == annual_label) & F.col("value").isNotNull()
    )
    return annual.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("year").alias("n_years"),
        F.count(F.lit(1)).alias("n_values"),
    )


def landed_pairs(responses: DataFrame, require_named_series: bool) -> DataFrame:
    """(series_id, window_start, window_end, file_path, landed_at) of accepted files.

    The window comes from the file name ``<series>_<start>_<end>.json`` or
    ``batch_<start>_<end>.json``; other names are skipped.  With
    ``require_named_series`` a single-series file only counts for the series
    its name carries.
    """
    stem, start, end = reply_name_parts("file_path")
    files = responses.filter(is_accepted()).select(
        "file_path",
        "landed_at",
        stem.alias("_stem"),
        start.alias("window_start"),
        end.alias("window_end"),
        F.col("Results.series.seriesID").alias("_ids"),
    ).filter(F.col("_stem").isNotNull())
    pairs = files.select(
        "file_path",
        "landed_at",
        "_stem",
        "window_start",
        "window_end",
        F.explode("_ids").alias("series_id"),
    ).filter(F.col("series_id").isNotNull())
    if require_named_series:
        pairs = pairs.filter(
            (F.col("_stem") == BATCH_NAME) | (F.col("_stem") == F.col("series_id"))
        )
    return pairs.drop("_stem")


def series_replies(responses: DataFrame) -> DataFrame:
    """(file_path, series_pos, series_id, data) of every series in every accepted file."""
    series = responses.filter(is_accepted()).select("file_path", F.posexplode("Results.series").alias("series_pos", "_s"))
    return series.select("file_path", "series_pos", F.col("_s.seriesID").alias("series_id"), F.col("_s.data").alias("data"))


def landed_series_windows(responses: DataFrame) -> DataFrame:
    """Which series windows have landed, in how many files, first and last."""
    pairs = landed_pairs(responses, require_named_series=False)
    return pairs.groupBy("series_id", "window_start", "window_end").agg(
        F.countDistinct("file_path").alias("n_files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def latest_observations(observations_with_source: DataFrame) -> DataFrame:
    """One current row per (series, year, period): the latest landed file wins.

    Order of preference: greatest ``landed_at``, then greatest ``file_path``;
    within one file the greatest value (NULL lowest), then the greatest
    footnotes.  ``max`` over a struct compares field by field, so the choice
    is an ordinary aggregate with map-side partial results: it does not
    depend on processing order and a hot key is pre-reduced before the
    shuffle.
    """
    keys = ["series_id", "year", "period_name"]
    best = F.max(
        F.struct(
            F.col("landed_at"), F.col("file_path"), F.col("value"), F.col("footnotes")
        )
    ).alias("_best")
    return observations_with_source.groupBy(*keys).agg(best).select(
        *keys,
        F.col("_best.value").alias("value"),
        F.col("_best.footnotes").alias("footnotes"),
        F.col("_best.file_path").alias("file_path"),
        F.col("_best.landed_at").alias("landed_at"),
    )


def yearly_changes(current: DataFrame) -> DataFrame:
    """Each current value against that of the same period one year earlier.

    ``current`` has one row per (series_id, year, period_name).  The window frame
    goes by the value of ``year``, so a missing year gives NULL, not the row before it.
    """
    before = Window.partitionBy("series_id", "period_name").orderBy("year").rangeBetween(-1, -1)
    known = F.col("series_id").isNotNull() & F.col("period_name").isNotNull() & F.col("year").isNotNull()
    rows = current.select(
        "series_id", "year", "period_name", "value", F.when(known, F.max("value").over(before)).alias("previous_value")
    )
    return rows.withColumn("change", F.try_divide("value", "previous_value") - 1)


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new candidate rows into a current-value table by key.

    A key is replaced only by a row that ranks higher under
    ``latest_observations``; older rows never replace newer ones, whatever
    the order of merges.
    """
    cols = ["series_id", "year", "period_name", "value", "footnotes", "file_path", "landed_at"]
    return latest_observations(current.select(*cols).unionByName(updates.select(*cols)))



def split_batch_replies(responses: DataFrame) -> DataFrame:
    """One landed record per series of each accepted multi-series reply.

    A raw batch reply ``.../batch_<start>_<end>.json`` becomes records named
    ``.../<series>_<start>_<end>.json`` holding that series alone; like every
    landed split file they carry no envelope (status, responseTime and
    message are NULL).  Replies already named for one series pass through
    unchanged, so the result can be landed as a whole.  A file that was
    delivered more than once is landed once.
    """
    stem, start, end = reply_name_parts("file_path")
    accepted = distinct_replies(responses).select(
        "file_path", "landed_at", "status", "responseTime", "message", "Results", "raw_text",
        stem.alias("_stem"), start.alias("_start"), end.alias("_end"),
    )
    folder = F.regexp_extract("file_path", r"^(.*/)?[^/]*$", 1)
    batches = accepted.filter(F.col("_stem") == BATCH_NAME).select(
        folder.alias("_folder"), "landed_at", "_start", "_end",
        F.explode("Results.series").alias("_s"),
    ).filter(F.col("_s").isNotNull() & F.col("_s.seriesID").isNotNull())
    split = batches.select(
        F.concat(
            F.col("_folder"), F.col("_s.seriesID"), F.lit("_"),
            F.col("_start").cast("string"), F.lit("_"), F.col("_end").cast("string"), F.lit(".json"),
        ).alias("file_path"),
        "landed_at",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("responseTime"),
        F.lit(None).cast("array<string>").alias("message"),
        F.struct(F.array(F.col("_s")).alias("series")).alias("Results"),
        F.lit(None).cast("string").alias("raw_text"),
    )
    singles = accepted.filter(
        F.col("_stem").isNull() | (F.col("_stem") != BATCH_NAME)
    ).select("file_path", "landed_at", "status", "responseTime", "message", "Results", "raw_text")
    return singles.unionByName(split)


def series_revisions(observations_with_source: DataFrame) -> DataFrame:
    """Observation keys whose value changed between landed files.

    The newest figures of a series are preliminary and a later fetch of the
    same window may revise them.  One row per (series, year, period) with at
    least two distinct non-NULL values in two or more files: how many files and values it has, the
    value of the first and of the latest landing (ordered like the current
    value table: landing time, then file path, then value with NULL lowest,
    then footnotes), the landing times, and the size of the revision.
    """
    keys = ["series_id", "year", "period_name"]
    order = F.struct("landed_at", "file_path", "value", "footnotes")
    grouped = repeated_observations(observations_with_source).groupBy(*keys).agg(
        F.sum("_new_file").alias("n_files"),
        F.countDistinct("value").alias("n_values"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return grouped.filter((F.col("n_values") > 1) & (F.col("n_files") > 1)).select(
        *keys,
        "n_files",
        "n_values",
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"),
        F.col("_first.landed_at").alias("first_landed"),
        F.col("_last.landed_at").alias("last_landed"),
        (F.col("_last.value") - F.col("_first.value")).alias("revision"),
    )


# Period names of monthly and half-yearly observations.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
HALF_YEAR_NAMES = ("1st Half", "2nd Half")


def period_coverage(observations: DataFrame, annual_label: str = "Annual") -> DataFrame:
    """Per series and year, which periods carry a value.

    Counts the distinct months and half-years with a non-NULL value and
    flags an annual value, so partial years (the current year, or gaps in
    a monthly series) show before they reach the panel.  A year whose values
    are all withheld has a row of zeros.
    """
    name = F.when(F.col("value").isNotNull(), F.col("period_name"))
    return observations.groupBy("series_id", "year").agg(
        F.countDistinct(F.when(name.isin(list(MONTH_NAMES)), name)).alias("n_months"),
        F.countDistinct(F.when(name.isin(list(HALF_YEAR_NAMES)), name)).alias("n_halves"),
        F.coalesce(F.max((name == annual_label).cast("int")), F.lit(0)).alias("has_annual"),
        F.count("value").alias("n_values"),
    )

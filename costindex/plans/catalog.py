"""Series catalogs: cleaning, selection, search and download window planning.

Spending ids are ``CXU`` + item + demographics + characteristics + process;
price ids are ``CU`` + seasonal + periodicity + area + item.  The loader
strips white space from every text cell, so every job here starts from the
cleaned catalogs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costindex.functions.text import contains_any, strip_string_columns
from costindex.operators.ordering import global_row_number
from costindex.operators.tables import frequency

# Download windows: 20-year spans from 1984, the last clipped at 2025.
FIRST_YEAR = 1984
LAST_YEAR = 2025
WINDOW_WIDTH = 20
REQUEST_BATCH_SIZE = 50


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Strip Unicode white space from both ends of every text cell."""
    return strip_string_columns(catalog)


def select_spending_series(
    spend_series: DataFrame,
    categories: Sequence[str] = ("EXPEND", "INCOME"),
    process: str = "M",
    demographics: str = "LB01",
) -> DataFrame:
    """Expenditure and income means of the income-before-tax grouping."""
    clean = clean_catalog(spend_series)
    return clean.filter(
        F.col("category_code").isin(list(categories))
        & (F.col("process_code") == process)
        & (F.col("demographics_code") == demographics)
    )


def select_price_series(
    price_series: DataFrame,
    area: str = "0000",
    seasonal: str = "U",
    periodicities: Sequence[str] = ("R", "S"),
) -> DataFrame:
    """National-average, not seasonally adjusted, monthly or half-yearly series."""
    clean = clean_catalog(price_series)
    return clean.filter(
        (F.col("area_code") == area)
        & (F.col("seasonal") == seasonal)
        & F.col("periodicity_code").isin(list(periodicities))
    )


def series_ends(
    selected_spending: DataFrame,
    selected_prices: DataFrame,
    columns: Sequence[str] = ("begin_year", "end_year", "end_period"),
) -> DataFrame:
    """One row of ``columns`` per series id over both selections.

    A price row wins over a spending row with the same id; within a catalog
    the greatest by ``columns``, in their order, wins.
    """
    both = selected_spending.select("series_id", F.lit(0).alias("_priority"), *columns).unionByName(
        selected_prices.select("series_id", F.lit(1).alias("_priority"), *columns)
    )
    best = F.max(F.struct("_priority", *columns)).alias("_best")
    return both.groupBy("series_id").agg(best).select("series_id", *[f"_best.{c}" for c in columns])


def series_bounds(selected_spending: DataFrame, selected_prices: DataFrame) -> DataFrame:
    """One (begin_year, end_year) per series id over both selections; see ``series_ends``."""
    return series_ends(selected_spending, selected_prices, ("begin_year", "end_year"))


def download_windows(
    first: int = FIRST_YEAR, last: int = LAST_YEAR, width: int = WINDOW_WIDTH
) -> list[tuple[int, int]]:
    """Inclusive year windows of ``width`` years from ``first``, clipped at ``last``."""
    return [(start, min(start + width - 1, last)) for start in range(first, last + 1, width)]


def _windows_column(windows: Sequence[tuple[int, int]]):
    return F.array(
        *[
            F.struct(F.lit(s).alias("window_start"), F.lit(e).alias("window_end"))
            for s, e in windows
        ]
    )


def overlapping_windows(
    bounds: DataFrame, windows: Sequence[tuple[int, int]] | None = None
) -> DataFrame:
    """Pair each series with each window its validity range overlaps.

    The window list is a handful of constants, so each row expands against
    it in place (a generator, not a join) and keeps the overlapping ones.
    """
    spans = windows or download_windows()
    expanded = bounds.select("*", F.inline(_windows_column(spans)))
    return expanded.filter(
        (F.col("begin_year") <= F.col("window_end"))
        & (F.col("end_year") >= F.col("window_start"))
    )


def series_windows(bounds: DataFrame) -> DataFrame:
    """(series_id, window_start, window_end) for every overlapping window."""
    return overlapping_windows(bounds).select("series_id", "window_start", "window_end")


def coverage_gaps(
    selected_spending: DataFrame,
    selected_prices: DataFrame,
    landed: DataFrame,
    batch_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Wanted series windows with no landed file, numbered into request batches.

    ``landed`` holds (series_id, window_start, window_end) of accepted files
    named for that series or as a batch.  Batches number series in byte
    order within each window, ``batch_size`` at a time.
    """
    wanted_rows = selected_spending.select("series_id", "begin_year", "end_year").unionByName(
        selected_prices.select("series_id", "begin_year", "end_year")
    )
    wanted = overlapping_windows(wanted_rows).select(
        "series_id", "window_start", "window_end"
    ).distinct()
    have = landed.select("series_id", "window_start", "window_end").distinct()
    missing = wanted.join(have, ["series_id", "window_start", "window_end"], "left_anti")
    return request_batches(missing, batch_size)


def request_batches(pairs: DataFrame, batch_size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """``pairs`` with their request batch: ``batch_size`` series of a window at a time, in byte order."""
    ranked = global_row_number(
        pairs,
        order_cols=["series_id"],
        name="_r",
        group_cols=["window_start"],
        max_groups=len(download_windows()),
    )
    return ranked.select(*pairs.columns, F.floor((F.col("_r") - 1) / batch_size).cast("int").alias("batch"))


PRELIMINARY = "P"


def newest_files(landed: DataFrame, ends: DataFrame) -> DataFrame:
    """The newest landed file of every wanted series window, with the window's last due year.

    ``landed`` holds (series_id, window_start, window_end, file_path, landed_at) and
    ``ends`` is ``series_ends``.  Of files landed at the same time the greatest path
    counts.  A window is due up to its own end or that of the series.
    """
    keys = ["series_id", "window_start", "window_end"]
    newest = landed.groupBy(*keys).agg(F.max(F.struct("landed_at", "file_path")).alias("_file"))
    return overlapping_windows(ends).join(newest, keys).select(
        *keys,
        "end_year",
        "end_period",
        F.least("window_end", "end_year").alias("due_year"),
        "_file.file_path",
        F.col("_file.landed_at").alias("newest_landed"),
    )


def outdated_windows(newest: DataFrame, series_replies: DataFrame, annual_label: str = "Annual") -> DataFrame:
    """Landed series windows whose newest file is incomplete or preliminary.

    ``series_replies`` holds one row per file, series and place in the file, with
    its list of observations.  Only those of the newest file are judged, withheld
    values included: ``missing_end`` is 1 when the due year has neither an annual
    observation nor, in the series' last year, its last period.
    """
    year_matches = lambda o: o["year"].try_cast("int") == F.col("due_year")
    last_period = lambda o: (F.col("due_year") == F.col("end_year")) & (o["period"] == F.col("end_period"))
    complete = F.exists("data", lambda o: F.coalesce(year_matches(o) & ((o["periodName"] == annual_label) | last_period(o)), F.lit(False)))
    marked = lambda o: F.exists(F.coalesce(o["footnotes"], F.array()), lambda n: F.coalesce(n["code"] == PRELIMINARY, F.lit(False)))
    preliminary = F.size(F.filter("data", lambda o: F.coalesce(marked(o), F.lit(False))))
    judged = newest.join(series_replies, ["file_path", "series_id"], "left").withColumn("data", F.coalesce("data", F.array()))
    # A file that was delivered more than once counts once.
    rows = judged.select(
        "series_id", "window_start", "window_end", "newest_landed", "series_pos", complete.alias("_complete"), preliminary.alias("_preliminary")
    ).distinct()
    found = rows.groupBy("series_id", "window_start", "window_end", "newest_landed").agg(
        (1 - F.max(F.col("_complete").cast("int"))).alias("missing_end"),
        F.sum("_preliminary").cast("bigint").alias("n_preliminary"),
    )
    return found.where((F.col("missing_end") == 1) | (F.col("n_preliminary") > 0))


def exact_like(column: str, pattern: str | None) -> Column:
    """Whether a text matches a pattern in which only ``%`` is special; a null pattern matches nothing."""
    if pattern is None:
        return F.lit(False)
    return F.col(column).like(pattern.replace("\\", "\\\\").replace("_", "\\_"))


def spend_series_by_pattern(
    clean_spend: DataFrame, title_pattern: str | None, id_pattern: str | None, latest_begin: int
) -> DataFrame:
    """Spending series whose whole title or id matches a pattern (see ``exact_like``) and that start early enough."""
    hit = F.coalesce(exact_like("series_title", title_pattern), F.lit(False)) | F.coalesce(
        exact_like("series_id", id_pattern), F.lit(False)
    )
    return clean_spend.filter(hit & (F.col("begin_year") <= latest_begin)).select(
        "series_id", "series_title", "item_code", "demographics_code", "characteristics_code", "begin_year", "end_year"
    )


def search_catalog(
    catalog: DataFrame,
    columns: Sequence[str],
    terms: Sequence[str],
    pattern: str | None = None,
    pattern_column: str = "series_title",
    equals: dict[str, object] | None = None,
    latest_begin: int | None = None,
) -> DataFrame:
    """Rows where any of ``columns`` contains any term, ignoring case.

    Optionally the ``pattern_column`` must match a case-sensitive
    ``pattern`` (see ``exact_like``), columns must equal given values, and the series must start
    no later than ``latest_begin``.
    """
    hit = F.lit(False)
    for column in columns:
        hit = hit | contains_any(column, terms)
    if pattern is not None:
        hit = hit & exact_like(pattern_column, pattern)
    for column, value in (equals or {}).items():
        hit = hit & (F.col(column) == F.lit(value))
    if latest_begin is not None:
        hit = hit & (F.col("begin_year") <= latest_begin)
    return catalog.filter(hit)


def search_spend_series(
    clean_spend: DataFrame,
    terms: Sequence[str] = ("egg", "new"),
    demographics: str = "LB01",
    characteristics: str = "01",
    latest_begin: int = 1984,
) -> DataFrame:
    """Spending series whose title contains any term, for one group."""
    found = search_catalog(
        clean_spend,
        ["series_title"],
        terms,
        equals={"demographics_code": demographics, "characteristics_code": characteristics},
        latest_begin=latest_begin,
    )
    return found.select("series_id", "series_title", "item_code", "begin_year", "end_year")


def search_price_series(
    clean_prices: DataFrame,
    pattern: str = "% in national average, all urban households%",
    terms: Sequence[str] = ("new",),
    latest_begin: int = 1984,
) -> DataFrame:
    """Price series whose title matches a LIKE pattern and contains any term."""
    found = search_catalog(
        clean_prices, ["series_title"], terms, pattern=pattern, latest_begin=latest_begin
    )
    return found.select(
        "series_id", "series_title", "item_code", "area_code", "begin_year", "end_year"
    )


def start_year_frequency(spend_series: DataFrame, price_series: DataFrame) -> DataFrame:
    """Series count per first year in each catalog."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return frequency(df, ["begin_year"]).select(F.lit(name).alias("catalog"), "begin_year", "n")

    return one(spend_series, "spend").unionByName(one(price_series, "price"))


def shared_item_codes(clean_prices: DataFrame, clean_spend: DataFrame) -> DataFrame:
    """Price and spending series pairs carrying the same item code."""
    cu = clean_prices.select(F.col("series_id").alias("cu_series_id"), "item_code")
    cx = clean_spend.select(F.col("series_id").alias("cx_series_id"), "item_code")
    return cu.join(cx, "item_code", "inner").select("cu_series_id", "cx_series_id", "item_code")

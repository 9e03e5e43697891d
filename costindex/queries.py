"""Published queries: one function per query, each taking (spark, data_dir).

``data_dir`` is a folder holding the survey tables as Parquet
(``responses``, ``spend_series``, ``price_series``, ``spend_items``,
``price_items``, ``concordance``, ``category_map``, ``characteristics``).
Every function builds its result from those tables and returns a lazy
DataFrame; jobs that publish a table write it to the run's store first and
return the stored rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from costindex.plans import catalog, indices, ingest, matching, outline, panel, report
from costindex.session import checkpoint_root, store_path
from costindex.sources.sinks import (
    latest_version,
    materialize,
    source_state,
    write_new_version,
    write_tsv,
)
from costindex.sources.tables import SurveyTables, table_path
from costindex.streaming import merging
from costindex.streaming.incremental import OBSERVATION_DDL, landed_table, read_loaded, reply_stream, start_incremental_load


# ----------------------------------------------------------------- shared inputs


def _tables(spark: SparkSession, data_dir: str) -> SurveyTables:
    return SurveyTables(spark, data_dir)


def _observations(spark: SparkSession, data_dir: str, keep_source: bool = False) -> DataFrame:
    """The observations that ``load_observations`` stored, or straight from the replies.

    A stored table is used while the replies are the ones it was loaded from.
    """
    stored = None if keep_source else latest_version(spark, _observation_table(spark, data_dir))
    if stored:
        return spark.read.schema(OBSERVATION_DDL).parquet(stored).select(*ingest.OBSERVATION_COLUMNS)
    return ingest.load_observations(_tables(spark, data_dir).responses, keep_source)


def _sourced_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its file, each series in one partition."""
    return ingest.observations_by_series(ingest.reply_series(_tables(spark, data_dir).responses))


def _observation_table(spark: SparkSession, data_dir: str) -> str:
    return f"observations_{_source_key(data_dir)}_{source_state(spark, table_path(data_dir, 'responses'))}"


def _clean_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.clean_catalog(_tables(spark, data_dir).spend_series)


def _clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.clean_catalog(_tables(spark, data_dir).price_series)


def _extended(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return panel.extended_match(
        t.category_map,
        panel.panel_groups(t.characteristics),
        _clean_spend(spark, data_dir),
        _clean_prices(spark, data_dir),
    )


def _spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_spine(_extended(spark, data_dir))


def _annual(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read by up to six join branches; computed once from the replies.
    return materialize(panel.annual_observations(_observations(spark, data_dir)))


def _stored_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    # The panel's preserving joins read the spine in several branches.
    return materialize(_spine(spark, data_dir))


def _panel(spark: SparkSession, data_dir: str, basket_only: bool) -> DataFrame:
    return panel.build_panel(_stored_spine(spark, data_dir), _annual(spark, data_dir), basket_only)


def _income(spark: SparkSession, data_dir: str, income_id: int) -> DataFrame:
    return panel.income_by_group(_stored_spine(spark, data_dir), _annual(spark, data_dir), income_id)


def _indices(spark: SparkSession, data_dir: str, income_id: int = panel.INCOME_CATEGORY_ID) -> DataFrame:
    spine = _stored_spine(spark, data_dir)
    annual = _annual(spark, data_dir)
    basket = panel.build_panel(spine, annual, basket_only=True)
    income = panel.income_by_group(spine, annual, income_id)
    return indices.purchasing_power(basket, income)


def _index_result(spark: SparkSession, data_dir: str) -> DataFrame:
    # The index result has one row per group and year; reports read it twice.
    return materialize(_indices(spark, data_dir))


def _hierarchy(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    t = _tables(spark, data_dir)
    items = t.spend_items if which == "spend" else t.price_items
    return outline.item_hierarchy(items, outline.OUTLINE_NAMES[which])


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    spend_basis = matching.spend_match_basis(_clean_spend(spark, data_dir), t.spend_items)
    price_basis = matching.price_match_basis(_clean_prices(spark, data_dir), t.price_items)
    bridge = matching.concordance_bridge(spend_basis, t.concordance, keep_title=True)
    # Each input feeds two joins and two anti joins; compute them once.
    return matching.match_catalogs(materialize(bridge), materialize(price_basis))


def _source_key(data_dir: str) -> str:
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def exported_table_path(spark: SparkSession, table: str, data_dir: str) -> str:
    """Where this run exports ``table`` built from the tables in ``data_dir``."""
    return os.path.join(checkpoint_root(spark), "exports", f"{table}_{_source_key(data_dir)}")


def _store(spark: SparkSession, df: DataFrame, table: str, data_dir: str) -> DataFrame:
    # The next version of this source's table; readers of earlier ones go on.
    return write_new_version(spark, df, f"{table}_{_source_key(data_dir)}")


# ---------------------------------------------------------------------- catalog


def select_spending_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending series the project downloads (expenditure/income means, LB01)."""
    return catalog.select_spending_series(_tables(spark, data_dir).spend_series)


def select_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price series the project downloads (national, unadjusted, R or S)."""
    return catalog.select_price_series(_tables(spark, data_dir).price_series)


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year range per selected series; price rows win."""
    t = _tables(spark, data_dir)
    return catalog.series_bounds(
        catalog.select_spending_series(t.spend_series), catalog.select_price_series(t.price_series)
    )


def series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected series with each download window it overlaps."""
    return catalog.series_windows(series_bounds(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str, batch_size: int = catalog.REQUEST_BATCH_SIZE) -> DataFrame:
    """Wanted series windows not yet landed, in request batches; stored."""
    t = _tables(spark, data_dir)
    gaps = catalog.coverage_gaps(
        catalog.select_spending_series(t.spend_series),
        catalog.select_price_series(t.price_series),
        ingest.landed_pairs(t.responses, require_named_series=True),
        batch_size,
    )
    return _store(spark, gaps, "coverage_gaps", data_dir)


def outdated_windows(spark: SparkSession, data_dir: str, batch_size: int = catalog.REQUEST_BATCH_SIZE) -> DataFrame:
    """Landed series windows to fetch again, in request batches; stored."""
    t = _tables(spark, data_dir)
    ends = catalog.series_ends(
        catalog.select_spending_series(t.spend_series), catalog.select_price_series(t.price_series)
    )
    newest = catalog.newest_files(ingest.landed_pairs(t.responses, require_named_series=True), ends)
    # Numbered and counted, so judged once.
    outdated = materialize(catalog.outdated_windows(newest, ingest.series_replies(t.responses)))
    return _store(spark, catalog.request_batches(outdated, batch_size), "outdated_windows", data_dir)


def clean_spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending catalog with every text cell stripped; stored."""
    return _store(spark, _clean_spend(spark, data_dir), "spend_series", data_dir)


def clean_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price catalog with every text cell stripped; stored."""
    return _store(spark, _clean_prices(spark, data_dir), "price_series", data_dir)


def search_spend_series(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("egg", "new"),
    demographics: str = "LB01",
    characteristics: str = "01",
    latest_begin: int = 1984,
) -> DataFrame:
    """Spending series by title keywords for one group."""
    return catalog.search_spend_series(
        _clean_spend(spark, data_dir), terms, demographics, characteristics, latest_begin
    )


def spend_series_by_pattern(
    spark: SparkSession,
    data_dir: str,
    title_pattern: str | None = "% by income fifths before taxes: All reporting units",
    id_pattern: str | None = "CX%B0201M",
    latest_begin: int = 1984,
) -> DataFrame:
    """Spending series by a pattern for their title or id."""
    return catalog.spend_series_by_pattern(_clean_spend(spark, data_dir), title_pattern, id_pattern, latest_begin)


def search_price_series(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "% in national average, all urban households%",
    terms: Sequence[str] = ("new",),
    latest_begin: int = 1984,
) -> DataFrame:
    """Price series by title pattern and keywords."""
    return catalog.search_price_series(_clean_prices(spark, data_dir), pattern, terms, latest_begin)


def catalog_start_year_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per first year in each catalog."""
    t = _tables(spark, data_dir)
    return catalog.start_year_frequency(t.spend_series, t.price_series)


def shared_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and spending series pairs with the same item code."""
    return catalog.shared_item_codes(_clean_prices(spark, data_dir), _clean_spend(spark, data_dir))


# ----------------------------------------------------------------------- ingest


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation table from the landed replies; stored by year.

    Later queries of the same replies read the years they need from it.
    """
    loaded = ingest.load_observations(_tables(spark, data_dir).responses)
    return write_new_version(spark, loaded, _observation_table(spark, data_dir), partition_by="year")


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict per landed file: accepted, rejected or unreadable."""
    return ingest.triage_responses(_tables(spark, data_dir).responses)


def landed_series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed series windows with file counts and landing times."""
    return ingest.landed_series_windows(_tables(spark, data_dir).responses)


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value texts that do not load as numbers, with counts."""
    return ingest.invalid_values(_tables(spark, data_dir).responses)


def duplicate_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys reported more than once across files."""
    return ingest.duplicate_observation_keys(_sourced_observations(spark, data_dir))


def distinct_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined footnote texts with counts."""
    return ingest.value_frequency(_observations(spark, data_dir), "footnotes")


def distinct_period_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period names with counts."""
    return ingest.value_frequency(_observations(spark, data_dir), "period_name")


def observations_with_footnote(
    spark: SparkSession, data_dir: str, note: str = "Nothing reported for this period."
) -> DataFrame:
    """Observations whose joined footnotes equal ``note``."""
    return ingest.observations_with_footnote(_observations(spark, data_dir), note)


def series_data_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last annual year per series, with counts."""
    return ingest.series_data_span(_observations(spark, data_dir))


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys revised between landed files, first and latest value."""
    return ingest.series_revisions(_sourced_observations(spark, data_dir))


def observation_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months, half-years and annual values present per series and year."""
    return ingest.period_coverage(_observations(spark, data_dir))


def upsert_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current value of every observation, after merging newly landed files.

    A value is replaced only by one from a file that landed later.  Files merged by
    an earlier run aren't read again.
    """
    table, checkpoint = _merged_table(spark, data_dir, "current_observations")
    return merging.merge_current_values(reply_stream(spark, *landed_table(spark, data_dir)), table, checkpoint)


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value an observation has had and when it was current, after merging newly landed files."""
    table, checkpoint = _merged_table(spark, data_dir, "value_history")
    return merging.merge_history(reply_stream(spark, *landed_table(spark, data_dir)), table, checkpoint)


def _merged_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    table = f"{name}_{_source_key(data_dir)}"
    return table, store_path(spark, f"checkpoints/{table}")


def yearly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded price series against the same period one year earlier."""
    wanted = select_price_series(spark, data_dir).select("series_id").distinct()
    rows = _observations(spark, data_dir, keep_source=True).join(wanted, "series_id", "left_semi")
    return ingest.yearly_changes(ingest.latest_observations(rows))


def land_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted replies as landed per-series records (batch replies split)."""
    return ingest.split_batch_replies(_tables(spark, data_dir).responses)


def incremental_load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the replies into the observation table, resuming from a checkpoint."""
    key = _source_key(data_dir)
    stored = store_path(spark, f"observations_stream_{key}")
    checkpoint = store_path(spark, f"checkpoints/observations_stream_{key}")
    folder, pattern = landed_table(spark, data_dir)
    query = start_incremental_load(spark, folder, stored, checkpoint, pattern)
    query.awaitTermination()
    return read_loaded(spark, stored)


# ---------------------------------------------------------------------- outline


def spend_item_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending item outline as a tree; stored."""
    return _store(spark, _hierarchy(spark, data_dir, "spend"), "spend_item_hierarchy", data_dir)


def price_item_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price item outline as a tree; stored."""
    return _store(spark, _hierarchy(spark, data_dir, "price"), "price_item_hierarchy", data_dir)


def category_outline_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping with five outline level columns; stored and exported as TSV."""
    levels = outline.category_outline_levels(_tables(spark, data_dir).category_map)
    stored = _store(spark, levels, "category_map", data_dir)
    write_tsv(stored, exported_table_path(spark, "category_map_tsv", data_dir))
    return stored


def outline_slice(
    spark: SparkSession, data_dir: str, outline_name: str = "spend", min_level: int = 0, max_level: int = 3
) -> DataFrame:
    """Outline nodes within a depth range, numbered in outline order."""
    tree = _hierarchy(spark, data_dir, outline_name)
    return outline.outline_slice(tree, outline.OUTLINE_NAMES[outline_name], min_level, max_level)


def outline_level_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline rows per display level."""
    t = _tables(spark, data_dir)
    return outline.level_frequency(t.spend_items, t.price_items)


def search_items(spark: SparkSession, data_dir: str, terms: Sequence[str] = ("egg",)) -> DataFrame:
    """Items of both outlines whose names contain any term."""
    t = _tables(spark, data_dir)
    return outline.search_items(t.spend_items, t.price_items, terms)


# ------------------------------------------------------------------------ panel


def panel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight household groups with suffix and label."""
    return panel.panel_groups(_tables(spark, data_dir).characteristics)


def extended_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping categories resolved to series per group; stored."""
    return _store(spark, _extended(spark, data_dir), "extended_match", data_dir)


def panel_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resolved (category, group) for every study year; stored."""
    return _store(spark, _spine(spark, data_dir), "panel_spine", data_dir)


def basket_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense basket panel; stored, replacing the previous one."""
    return _store(spark, _panel(spark, data_dir, basket_only=True), "basket_panel", data_dir)


def expenditure_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense panel of all expenditure categories; stored as the check panel."""
    return _store(spark, _panel(spark, data_dir, basket_only=False), "expenditure_panel", data_dir)


def panel_drill_down(
    spark: SparkSession, data_dir: str, year: int = 2020, group: str = "B0101M", use_1997: int | None = None
) -> DataFrame:
    """Expenditure panel cells of one year and group, in category order."""
    return panel.panel_drill_down(_panel(spark, data_dir, basket_only=False), year, group, use_1997)


def panel_validity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket cells with and without both values."""
    return panel.validity_frequency(_panel(spark, data_dir, basket_only=True))


def invalid_panel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket cells lacking spending or price."""
    return panel.invalid_cells(_panel(spark, data_dir, basket_only=True))


def category_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-data years per basket category and group."""
    return panel.category_completeness(_panel(spark, data_dir, basket_only=True))


def match_start_year_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved rows per first year of their series."""
    return panel.match_start_year_frequency(_extended(spark, data_dir))


def match_rows_by_start_year(
    spark: SparkSession, data_dir: str, cx_year: int | None = 2010, cu_year: int | None = 2009
) -> DataFrame:
    """Resolved rows whose spending or price series starts in a given year."""
    return panel.match_rows_by_start_year(_extended(spark, data_dir), cx_year, cu_year)


def match_start_year_level_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved rows per first year of their series and outline level."""
    return panel.match_start_year_level_frequency(_extended(spark, data_dir))


def income_by_group(spark: SparkSession, data_dir: str, income_id: int = panel.INCOME_CATEGORY_ID) -> DataFrame:
    """After-tax income per group and year."""
    return _income(spark, data_dir, income_id)


# ---------------------------------------------------------------------- indices


def purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly and cumulative inflation, income and purchasing power per group."""
    return _indices(spark, data_dir)


def basket_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted price sums per group and year, all eight groups."""
    sums = indices.basket_sums(_panel(spark, data_dir, basket_only=True))
    return sums.drop("_txt")


def inflation_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each basket category adds to each income group's yearly inflation."""
    return indices.inflation_contributions(_panel(spark, data_dir, basket_only=True))


def income_key_check(spark: SparkSession, data_dir: str, income_id: int = panel.INCOME_CATEGORY_ID) -> DataFrame:
    """Repeated (group, year) keys in the income input."""
    return indices.income_key_check(_income(spark, data_dir, income_id))


# ----------------------------------------------------------------------- report


def index_report_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year x group cumulative inflation."""
    return report.index_report(_index_result(spark, data_dir), "cumulative_inflation")


def index_report_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year x group cumulative after-tax income."""
    return report.index_report(_index_result(spark, data_dir), "cumulative_income")


def index_report_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year x group cumulative purchasing power."""
    return report.index_report(_index_result(spark, data_dir), "cumulative_purchasing_power")


def metric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest value of each cumulative index."""
    return report.metric_range(_index_result(spark, data_dir))


def index_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five index rows in group and year order."""
    return report.index_preview(_index_result(spark, data_dir))


def audit_basket(spark: SparkSession, data_dir: str, total_label: str = report.TOTAL_LABEL) -> DataFrame:
    """Basket spending against published totals."""
    return report.audit_basket(_panel(spark, data_dir, basket_only=False), total_label)


def unallocated_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending not explained by direct children in the category outline."""
    t = _tables(spark, data_dir)
    # The panel is read by the level check, the key check and the child sums.
    expenditure = materialize(_panel(spark, data_dir, basket_only=False))
    return report.unallocated_spending(expenditure, t.category_map)


def distributed_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending passed down the category outline to the most detailed categories."""
    # The panel is read by the level check, the key check and the search for parents.
    expenditure = materialize(_panel(spark, data_dir, basket_only=False))
    return report.distributed_spending(expenditure, _tables(spark, data_dir).category_map)


# --------------------------------------------------------------------- matching


def spend_match_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending series of LB01 in the upper outline with their match code."""
    return matching.spend_match_basis(_clean_spend(spark, data_dir), _tables(spark, data_dir).spend_items)


def price_match_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """National price series in the upper outline with code and type."""
    return matching.price_match_basis(_clean_prices(spark, data_dir), _tables(spark, data_dir).price_items)


def concordance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending series bridged to price entry codes."""
    return matching.concordance_bridge(spend_match_basis(spark, data_dir), _tables(spark, data_dir).concordance)


def match_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidate series pairs plus unmatched series; stored."""
    return _store(spark, _matches(spark, data_dir), "catalog_match", data_dir)


def mapping_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-made category mapping against the code systems."""
    t = _tables(spark, data_dir)
    return matching.mapping_review(t.category_map, catalog.select_price_series(t.price_series), t.concordance)


def unmatched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series that found no partner."""
    return matching.unmatched_series(_matches(spark, data_dir))


def unmatched_review_order(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Unmatched series with a repeatable shuffled review rank."""
    # The ordered scan reads its input twice (rows and bucket sizes).
    unmatched = materialize(matching.unmatched_series(_matches(spark, data_dir)))
    return matching.review_order(unmatched, seed)


def match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows per spending series."""
    return matching.match_fanout(_matches(spark, data_dir))


def bridge_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance rows and entry codes per spending code."""
    return matching.bridge_fanout(_tables(spark, data_dir).concordance)


def bridge_fanout_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance rows per spending code and household group."""
    return matching.bridge_fanout_by_group(_clean_spend(spark, data_dir), _tables(spark, data_dir).concordance)


def fanout_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of spending series per fan-out."""
    return matching.fanout_histogram(matching.match_fanout(_matches(spark, data_dir)))


def search_concordance(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("eggs", "bakery"), code: str | None = None
) -> DataFrame:
    """Concordance rows by name words or by one spending code."""
    return matching.search_concordance(_tables(spark, data_dir).concordance, terms, code)


"""Match spending series to price series through codes and the concordance.

Spending series carry a six-character spending code (UCC); price series carry
either a spending code (``ucc`` type, from an all-digit stem) or a price entry
code (``eli`` type).  The concordance bridges UCCs to ELIs, many to many.
The match lists every candidate pair and every series that found nothing;
nothing is ranked.

The match is a full outer join on a condition that depends on the price row's
type.  Written literally it would plan as a nested loop; here each type is
its own equi-join and the unmatched rows of either side come from anti
joins, which gives the same rows (the branches cannot overlap, since each
price row has exactly one type).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costindex.functions.codes import price_code, spending_code
from costindex.functions.text import contains_any
from costindex.operators.ordering import global_row_number
from costindex.operators.tables import frequency

MATCH_COLUMNS = [
    "cx_series_id",
    "cx_series_title",
    "cu_series_id",
    "cu_series_title",
    "cx_code",
    "cu_code",
    "join_type",
    "ucc",
    "eli",
]
BRIDGE_COLUMNS = ["cx_series_id", "cx_code", "ucc", "eli", "ucc_name", "eli_title"]


def spend_match_basis(
    clean_spend: DataFrame,
    spend_items: DataFrame,
    demographics: str = "LB01",
    max_level: int = 2,
) -> DataFrame:
    """Spending series of one grouping in the upper outline, with their code.

    Only the items' display levels matter here, and the item hierarchy keeps
    one row per outline row with its level as stored, so the outline rows are
    joined directly.
    """
    items = spend_items.filter(F.col("display_level") <= max_level).select(
        "item_code", "display_level"
    )
    series = clean_spend.filter(F.col("demographics_code") == demographics).select(
        "series_id", "series_title", "item_code"
    )
    return series.join(items, "item_code", "inner").select(
        "series_id",
        "series_title",
        "item_code",
        "display_level",
        spending_code("series_id").alias("cx_code"),
        F.lit("ucc").alias("join_type"),
    )


def price_match_basis(
    clean_prices: DataFrame,
    price_items: DataFrame,
    area: str = "0000",
    max_level: int = 2,
) -> DataFrame:
    """National price series in the upper outline, with code and code type."""
    items = price_items.filter(F.col("display_level") <= max_level).select(
        "item_code", "display_level"
    )
    series = clean_prices.filter(F.col("area_code") == area).select(
        "series_id", "series_title", "item_code"
    )
    code, kind = price_code("series_id")
    return series.join(items, "item_code", "inner").select(
        "series_id",
        "series_title",
        "item_code",
        "display_level",
        code.alias("cu_code"),
        kind.alias("join_type"),
    )


def concordance_bridge(spend_basis: DataFrame, concordance: DataFrame, keep_title: bool = False) -> DataFrame:
    """Full outer join of spending series and concordance on code = UCC."""
    cx = spend_basis.select(
        F.col("series_id").alias("cx_series_id"),
        F.col("series_title").alias("cx_series_title"),
        "cx_code",
    )
    conc = concordance.select("ucc", "eli", "ucc_name", "eli_title")
    bridge = cx.join(conc, F.col("cx_code") == F.col("ucc"), "full")
    cols = BRIDGE_COLUMNS + (["cx_series_title"] if keep_title else [])
    return bridge.select(*cols)


def match_catalogs(bridge: DataFrame, price_basis: DataFrame) -> DataFrame:
    """All candidate spending/price pairs plus series that matched nothing.

    ``bridge`` must carry ``cx_series_title`` (``concordance_bridge(...,
    keep_title=True)``).
    """
    b = bridge.select("cx_series_id", "cx_series_title", "cx_code", "ucc", "eli")
    p = price_basis.select(
        F.col("series_id").alias("cu_series_id"),
        F.col("series_title").alias("cu_series_title"),
        "cu_code",
        "join_type",
    )
    by_ucc = p.filter(F.col("join_type") == "ucc")
    by_eli = p.filter(F.col("join_type") == "eli")
    pairs_ucc = b.join(by_ucc, F.col("cx_code") == F.col("cu_code"), "inner")
    pairs_eli = b.join(by_eli, F.col("eli") == F.col("cu_code"), "inner")
    bridge_alone = b.join(
        by_ucc.select(F.col("cu_code").alias("_u")), F.col("cx_code") == F.col("_u"), "left_anti"
    ).join(by_eli.select(F.col("cu_code").alias("_e")), F.col("eli") == F.col("_e"), "left_anti")
    ucc_alone = by_ucc.join(
        b.select(F.col("cx_code").alias("_c")), F.col("cu_code") == F.col("_c"), "left_anti"
    )
    eli_alone = by_eli.join(
        b.select(F.col("eli").alias("_l")), F.col("cu_code") == F.col("_l"), "left_anti"
    )
    null = {f: F.lit(None).cast("string") for f in MATCH_COLUMNS}

    def shape(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else null[c].alias(c) for c in MATCH_COLUMNS])

    matches = (
        shape(pairs_ucc)
        .unionByName(shape(pairs_eli))
        .unionByName(shape(bridge_alone))
        .unionByName(shape(ucc_alone))
        .unionByName(shape(eli_alone))
    )
    return matches.filter(F.col("cx_series_id").isNotNull() | F.col("cu_series_id").isNotNull())


def mapping_review(category_map: DataFrame, selected_prices: DataFrame, concordance: DataFrame) -> DataFrame:
    """The price series assigned to each category against those that the codes lead to.

    A price series is a candidate when it carries the category's spending code, or
    an entry code that the concordance gives for it.  Several routes count once.
    Verdicts: ``confirmed`` (assigned and candidate), ``unsupported`` (assigned
    only), ``proposed`` (candidate only) and ``none`` for a category with neither.
    """
    template = "series_id_cx_all_consumer_units"
    categories = category_map.filter(F.col("series_category") == "expenditure").select(
        "id", "expenditure_category", "use_1997", template, "series_id_cu"
    )
    codes = categories.select("id", spending_code(template).alias("cx_code"))
    code, kind = price_code("series_id")
    prices = selected_prices.select(F.col("series_id").alias("series_id_cu"), code.alias("cu_code"), kind.alias("join_type"))
    by_ucc = codes.join(prices.filter("join_type = 'ucc'"), F.col("cx_code") == F.col("cu_code"))
    entries = concordance.select(F.col("ucc").alias("cx_code"), F.col("eli").alias("cu_code")).distinct()
    by_eli = codes.join(entries, "cx_code").join(prices.filter("join_type = 'eli'"), "cu_code")
    candidates = by_ucc.select("id", "series_id_cu").unionByName(by_eli.select("id", "series_id_cu"))
    assigned = categories.filter(F.col("series_id_cu").isNotNull()).select("id", "series_id_cu")
    pairs = (
        candidates.withColumn("_assigned", F.lit(0))
        .unionByName(assigned.withColumn("_assigned", F.lit(1)))
        .groupBy("id", "series_id_cu")
        .agg(F.max("_assigned").alias("_assigned"), F.min("_assigned").alias("_only"))
    )
    verdict = (
        F.when(F.col("series_id_cu").isNull(), "none")
        .when(F.col("_only") == 1, "unsupported")
        .when(F.col("_assigned") == 1, "confirmed")
        .otherwise("proposed")
    )
    return categories.drop("series_id_cu").join(pairs, "id", "left").select(
        "id", "expenditure_category", "use_1997", template, "series_id_cu", verdict.alias("verdict")
    )


def unmatched_series(matches: DataFrame) -> DataFrame:
    """Match rows lacking either series."""
    return matches.filter(F.col("cx_series_id").isNull() | F.col("cu_series_id").isNull())


def review_order(rows: DataFrame, seed: int = 0, name: str = "review_rank") -> DataFrame:
    """Number rows 1..n in a shuffled order that repeats for a seed.

    The order is a hash of the seed and the row's values, with the values
    themselves breaking hash ties, so the same input and seed always give the
    same ranks.  Ranking runs as a distributed ordered scan.
    """
    cols = list(rows.columns)
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    ranked = global_row_number(keyed, order_cols=["_h", *cols], name=name)
    return ranked.select(*cols, name)


def match_fanout(matches: DataFrame) -> DataFrame:
    """Candidate rows per spending series; NULL ids form one row."""
    return frequency(matches, ["cx_series_id"])


def bridge_fanout(concordance: DataFrame) -> DataFrame:
    """Concordance rows and distinct entry codes per spending code."""
    return concordance.groupBy("ucc").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("eli").alias("n_eli")
    )


def bridge_fanout_by_group(spend_series: DataFrame, concordance: DataFrame) -> DataFrame:
    """Concordance rows per spending code and household group.

    Both sides are counted before they meet, so a code with many series and many
    concordance rows is one row of the join.  A series without a concordance row
    counts once; concordance rows without a series share a row of NULL keys.
    """
    series = (
        spend_series.filter(F.col("demographics_code") == "LB01")
        .groupBy(F.substring("series_id", 4, 6).alias("cx_code"), "characteristics_code")
        .agg(F.count(F.lit(1)).alias("_series"))
    )
    rows = concordance.groupBy("ucc").agg(F.count(F.lit(1)).alias("_rows"))
    n = F.coalesce("_series", F.lit(1)) * F.coalesce("_rows", F.lit(1))
    joined = series.join(rows, F.col("cx_code") == F.col("ucc"), "full")
    return joined.groupBy("cx_code", "characteristics_code").agg(F.sum(n).alias("n"))


def fanout_histogram(fanout: DataFrame) -> DataFrame:
    """How many keys have each fan-out."""
    return frequency(fanout, ["n"], count_name="n_keys")


def search_concordance(
    concordance: DataFrame, terms: Sequence[str] = ("eggs", "bakery"), code: str | None = None
) -> DataFrame:
    """Concordance rows by words in their names or by one spending code."""
    hit = contains_any("ucc_name", terms) | contains_any("eli_title", terms)
    if code is not None:
        hit = hit | (F.col("ucc") == F.lit(code))
    return concordance.filter(hit).select("ucc", "eli", "ucc_name", "eli_title", "ce_source")

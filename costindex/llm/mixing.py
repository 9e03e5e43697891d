"""Mixing sources to target weights by entropy balancing.

Every document starts with the same weight.  Of all weightings that meet the
token target of each source, the one closest to the start in relative entropy is
an exponential tilt by document size: a document of ``size`` words is taken
``exp(tilt * size)`` times, up to a limit.  Newton steps on the convex dual find
the tilt of each source; Spark sums the gradient and the curvature over the
documents in every step.  The resulting rates are rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costindex.llm.rows import DOC, ROW, numbered, row_columns
from costindex.sources.sinks import materialize

WEIGHTS = (5, 2, 1)
#: A document is repeated this often at most.
MOST_COPIES = 3
#: Newton steps end when every source meets its target to this share, or after so many steps.
EXACT, NEWTON_STEPS = 1e-4, 40


def word_count(text: str = "text") -> Column:
    r"""Number of ``[^\x20\x09-\x0D]+`` runs in a text; 0 for null."""
    cleaned = F.regexp_replace(F.col(text).cast("string"), r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(cleaned, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources take the weights in turn, by code point with null last, and share
    the total size.  A source's target stops at ``most`` times its size; the
    excess goes to the others by weight until no target is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    # With sources by the level at which they reach their limit, the common
    # level is the first that stays below the next limit.
    limit = F.col("source_size") * float(most)
    full = weighted.withColumn("_full", limit / F.col("_w"))
    by_level = Window.orderBy("_full", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("_w").over(after)
    levels = full.withColumn("_level", F.when(level <= F.col("_full"), level))
    common = F.first("_level", ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(limit, F.col("_w") * F.coalesce(common, F.lit(float("inf"))))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def _rate(most: int) -> Column:
    """Copies wanted of a document, from its size and its source's mean size and tilt."""
    return F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.log(F.lit(float(most)))))


def source_tilts(sized: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``targets`` with the tilt at which each source's documents meet its target.

    Sizes count in units of the source's mean size.  Newton steps that leave the
    interval known to hold the solution are replaced by its middle.  Documents of
    one source and size have one rate, so a step reads one row for all of them.
    """
    alike = materialize(sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("_n")))
    means = alike.groupBy(F.col("source").alias("_source")).agg(
        (F.sum(F.col("size") * F.col("_n")) / F.sum("_n")).alias("mean")
    )
    # At the ends, the shortest possible document reaches the limit, or vanishes.
    tilts = materialize(
        targets.join(means, F.equal_null("source", "_source"), "left")
        .drop("_source")
        .withColumn("mean", F.coalesce("mean", F.lit(1.0)))
        .withColumns({"_low": -50 * F.col("mean"), "_high": F.log(F.lit(float(most))) * F.col("mean")})
        # A source that is wanted as often as allowed is there already.
        .withColumn("tilt", F.when(F.col("target") >= most * F.col("source_size") * (1 - 1e-9), F.col("_high")).otherwise(0.0))
    )
    for _ in range(NEWTON_STEPS):
        known = tilts.withColumnRenamed("source", "_source")
        words, rate = F.col("size") * F.col("_n"), _rate(most)
        sums = (
            alike.join(known, F.equal_null("source", "_source"))
            .groupBy(F.col("source").alias("_source"))
            .agg(
                F.sum(words * rate).alias("_taken"),
                F.sum(F.when(rate < most, words * rate * F.col("size") / F.col("mean"))).alias("_slope"),
            )
        )
        over = F.col("_taken") - F.col("target")
        low, high = (F.when(over < 0, F.col("tilt")).otherwise(F.col("_low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("_high")))
        newton = F.col("tilt") - F.try_divide(over, F.col("_slope"))
        inside = (newton > F.col("_new_low")) & (newton < F.col("_new_high"))
        met = F.coalesce(F.abs(over) <= EXACT * F.col("target"), F.lit(True))
        tilts = materialize(
            tilts.join(sums, F.equal_null("source", "_source"), "left")
            .withColumns({"_new_low": low, "_new_high": high, "_met": met})
            .withColumn("tilt", F.when(met, F.col("tilt")).when(inside, newton).otherwise((F.col("_new_low") + F.col("_new_high")) / 2))
            .select("source", "source_size", "target", "mean", "tilt", F.col("_new_low").alias("_low"), F.col("_new_high").alias("_high"), "_met")
        )
        if tilts.where("not _met").isEmpty():
            break
    return tilts.select("source", "source_size", "target", "mean", "tilt")


def _corrections(rounded: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(_row, _change): single copies to add or drop so that sources meet their targets.

    Each source offers a few documents of every order of magnitude, so the
    choice is made from a list of bounded length, longest documents first.
    """
    mark = F.xxhash64("doc_id", "size")
    offers = rounded.where("size > 0").select(
        "source", ROW, "size", mark.alias("_mark"), F.explode(F.array(F.lit(1), F.lit(-1))).alias("_change"), "copies"
    )
    offers = (
        offers.where(F.col("copies").between(F.when(F.col("_change") > 0, 0).otherwise(1), F.when(F.col("_change") > 0, most - 1).otherwise(most)))
        .groupBy("source", "_change", F.floor(F.log2("size")).alias("_class"), F.pmod("_mark", F.lit(8)).alias("_slot"))
        .agg(F.min(F.struct("_mark", ROW, "size")).alias("_doc"))
        .groupBy("source")
        .agg(F.sort_array(F.collect_list(F.struct("_doc.size", "_doc._mark", "_change", f"_doc.{ROW}")), False).alias("_offers"))
    )
    taken = rounded.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).cast("double").alias("_taken"))
    missing = taken.join(targets, taken["source"].eqNullSafe(targets["source"])).select(
        taken["source"], (F.col("target") - F.col("_taken")).alias("_missing")
    )
    nothing = F.array().cast(f"array<struct<{ROW}:bigint,_change:int>>")

    def choose(state: Column, offer: Column) -> Column:
        after = state["left"] - offer["size"] * offer["_change"]
        chosen = F.array(F.struct(offer[ROW].alias(ROW), offer["_change"].alias("_change")))
        better = F.abs(after) < F.abs(state["left"])
        return F.struct(
            F.when(better, after).otherwise(state["left"]).alias("left"),
            F.when(better, F.concat(state["chosen"], chosen)).otherwise(state["chosen"]).alias("chosen"),
        )

    start = F.struct(F.col("_missing").alias("left"), nothing.alias("chosen"))
    picked = offers.join(missing, offers["source"].eqNullSafe(missing["source"])).select(
        F.inline(F.aggregate("_offers", start, choose)["chosen"])
    )
    return picked.groupBy(ROW).agg(F.sum("_change").alias("_change"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, text: str = "text"
) -> DataFrame:
    """How often the mix takes every row of ``docs``.

    Returns ``_row``, doc_id, size (words), source_size, target and copies (0 to
    ``most``).  A null source is a source of its own.  Texts that are null or
    without words have size 0 and are taken once.  The same rows always give the same mix; an empty table gives none.
    """
    sized = materialize(
        row_columns(docs, doc_id="long", source="string", **{text: "string"}).select(
            ROW, "doc_id", "source", word_count(text).alias("size")
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_tilts(sized, source_targets(sizes, weights, most), most)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "size"), F.lit(1 << 30)) / float(1 << 30)
    side = targets.withColumnRenamed("source", "_source")
    # One row per source: adaptive execution broadcasts it if it is small.
    rounded = materialize(
        sized.join(side, F.equal_null("source", "_source"))
        .drop("_source")
        .withColumn("copies", F.least(F.floor(_rate(most) + chance), F.lit(most)).cast("int"))
    )
    changes = _corrections(rounded, targets, most)
    copies = F.col("copies") + F.coalesce("_change", F.lit(0))
    return rounded.join(changes, ROW, "left").select(
        ROW, "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, text: str = "text") -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    stored = numbered(docs)
    copies = materialize(mix_sources(stored, weights, text=text).where("copies > 0").select(ROW, "copies"))
    repeated = stored.join(copies, ROW).select(DOC, F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(f"{DOC}.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is the set of its word shingles.  Under any fixed order of all
shingles, two sets of Jaccard similarity t or more share a shingle within the
first ``n - ceil(t * n) + 1`` of each.  The join uses an order that puts rare
shingles in front.  A pair is verified only if parity sketches allow it to be
similar: a short one, then one that grows with the set, since many shingles fill
a short one up.

Each shingle more in the prefix is one more that two similar sets share there.
The prefixes are longer by a few, so a set that shares fewer with all others
together is similar to none and is left out early.  In a large corpus most sets
share a shingle or two by chance.

Large groups of similar documents never produce all their pairs.  Documents
with equal sets are one node.  Similar sets mostly have the same first shingle
under a further order, so every node is first compared with one hub among the nodes
that share such a shingle, or one of its prefix, with it.  That joins most of a group into one component;
after that only pairs from different components are left to compare, so no link
between them is lost.  A hub has met all nodes of its shingle by then, so a
shingle of two nodes leaves nothing to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costindex.llm.components import components
from costindex.llm.rows import ROW, numbered, row_columns, rows_in, sum_arrays, without_rows
from costindex.llm.words import mix, shingle_hashes, slices, word_hashes
from costindex.sources.sinks import materialize

#: Counters of the frequency table that orders shingles; they share by hash.
COUNTERS = 1 << 20
#: Bits of a set's parity sketch.  Two sets differ in at least as many shingles
#: as their sketches differ in bits.
SKETCH_WORDS = 12
#: Least size of the sketch that grows with its set, to a bit or two for every two shingles.
WIDE_WORDS = 16
#: Shingles that similar sets share in their prefixes, unless they have fewer in common.
SHARED = 6
#: Hubs that every node is compared with first.
HUBS = 24
#: Smallest shared shingles of a node by which a pair is made once.  A pair that has
#: none of them in common is made at each shingle that it shares.
LEAST = 12
_FACTORS = np.random.default_rng(23).integers(1 << 62, 1 << 63, HUBS, dtype=np.uint64) | np.uint64(1)
_SALT = np.uint64(0x9AE16A3B2F90404F)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of every text that has words."""
    for first, data, offsets in slices(texts):
        rows, shingles = shingle_hashes(*word_hashes(data, offsets), width)
        edges = np.searchsorted(rows, np.arange(len(offsets)))
        for row, (start, stop) in enumerate(zip(edges[:-1], edges[1:]), first):
            if start < stop:
                found = np.sort(shingles[start:stop])
                yield row, found[np.r_[True, found[1:] != found[:-1]]]


def _prefix_size(n: int, percent: int) -> int:
    return n + (-percent * n) // 100 + 1


def _identity(found: np.ndarray) -> int:
    """A 63-bit name of a set; equal sets have equal names."""
    return int(mix(np.array([mix(found ^ _SALT).sum() + np.uint64(len(found))]))[0] >> np.uint64(1))


def _sketch(hashes: np.ndarray, words: int) -> np.ndarray:
    """``64 * words`` bits: whether an odd number of the hashes falls on each."""
    odd = np.bincount((hashes % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _wide_words(n: int) -> int:
    """Words of the growing sketch of ``n`` shingles, a power of two."""
    return max(WIDE_WORDS, 1 << (n // 64).bit_length())


def _first(found: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    return found if size >= len(found) else found[np.argpartition(keys, size - 1)[:size]]


def shingle_frequencies(docs: DataFrame, width: int, text: str = "text") -> np.ndarray:
    """Occurrences of all shingles in the corpus, in a fixed number of counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                _, shingles = shingle_hashes(*word_hashes(data, offsets), width)
                total += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], names=["counts"])

    parts = row_columns(docs, **{text: "string"}).select(text).mapInArrow(run, "counts binary")
    return sum_arrays(parts, "float32", COUNTERS)


def _marks(docs: DataFrame, width: int, percent: int, text: str) -> DataFrame:
    """Per row: set size and name, prefix, both sketches, and its first shingles under further orders."""
    frequent = shingle_frequencies(docs, width, text)
    frequent = np.minimum(frequent, 2**23).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            sizes, nodes = np.zeros(n, np.int64), np.zeros(n, np.int64)
            prefixes, wide, sketches = [()] * n, [()] * n, np.zeros((n, SKETCH_WORDS), np.int64)
            firsts = np.zeros((n, len(_FACTORS)), np.uint64)
            for row, found in _sets(batch.column(3), width):
                sizes[row], nodes[row] = len(found), _identity(found)
                rarity = frequent[(found % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                keys = rarity << np.uint64(40) | mix(found) >> np.uint64(24)
                size = _prefix_size(len(found), percent)
                prefixes[row] = _first(found, keys, size + SHARED - 1).view(np.int64)
                firsts[row] = [(found * factor).min() for factor in _FACTORS]
                sketches[row], wide[row] = _sketch(found >> np.uint64(32), SKETCH_WORDS), _sketch(found, _wide_words(len(found)))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array(sizes),
                    pa.array(nodes),
                    *(pa.array(lists, pa.list_(pa.int64())) for lists in (prefixes, wide)),
                    *(
                        pa.FixedSizeListArray.from_arrays(pa.array(rows.view(np.int64).ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))
                        for rows in (sketches, firsts)
                    ),
                ],
                names=[ROW, "doc_id", "text_key", "n_shingles", "node", "prefix", "wide", "sketch", "firsts"],
            )

    chosen = row_columns(docs, doc_id="long", **{text: "string"})
    chosen = chosen.select(ROW, "doc_id", F.xxhash64(text).alias("text_key"), text)
    return materialize(
        chosen.mapInArrow(
            run,
            f"{ROW} long, doc_id long, text_key long, n_shingles long, node long, "
            "prefix array<long>, wide array<long>, sketch array<long>, firsts array<long>",
        )
    )


def _apart() -> Column:
    """Bits in which the sketches of ``x`` and ``y`` differ."""
    return sum(F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH_WORDS))


def _near(apart: Column, percent: int) -> Column:
    """Whether sets ``x`` and ``y`` that differ in ``apart`` shingles or more can be similar enough."""
    return (100 + percent) * apart <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def _alike(percent: int) -> Column:
    """Whether sizes and sketches of ``x`` and ``y`` allow them to be similar enough."""
    sizes = [F.col(f"{side}.n_shingles") for side in "xy"]
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & _near(_apart(), percent)


def _wide_apart() -> Column:
    """Bits in which the growing sketches of ``x`` and ``y`` differ.

    A sketch of twice the other's length is folded to it.  Lengths further apart,
    as a low percentage allows them, rule nothing out.
    """
    sizes = [F.size(f"{side}.wide") for side in "xy"]
    least = F.least(*sizes)
    xor = lambda p, q: p.bitwiseXOR(F.coalesce(q, F.lit(0)))
    x, y = (F.zip_with(F.slice(f"{side}.wide", F.lit(1), least), F.slice(f"{side}.wide", least + 1, least), xor) for side in "xy")
    apart = F.aggregate(F.zip_with(x, y, xor), F.lit(0), lambda total, word: total + F.bit_count(word))
    return F.when(F.greatest(*sizes) <= 2 * least, apart).otherwise(0)


def _ends(pairs: DataFrame) -> DataFrame:
    """The distinct nodes of pairs (a, b); stored."""
    return materialize(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())


def _candidates(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The stored pairs (a, b) that their growing sketches allow to be similar enough."""
    sketches = rows_in(marks.select("node", "n_shingles", "wide"), _ends(pairs), "node").dropDuplicates(["node"])
    x, y = sketches.alias("x"), sketches.alias("y")
    found = pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
    return materialize(found.where(_near(_wide_apart(), percent)).select("a", "b"))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int, text: str) -> DataFrame:
    """The stored pairs (a, b) whose sets are similar enough, from the texts themselves.

    Texts are found again by a hash of their own, which any scan repeats; a
    colliding text has another node and so joins no pair.  Pairs meet their texts,
    which take less room than the sets made of them.
    """
    keys = materialize(rows_in(nodes.select("node", "text_key"), _ends(pairs), "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):  # few sets are held at once
                part = batch.slice(start, 64)
                ends = [part.column(k).to_pylist() for k in (0, 1)]
                sets = [{row: found for row, found in _sets(part.column(k + 2), width) if _identity(found) == ends[k][row]} for k in (0, 1)]
                alike = []
                for row in sets[0].keys() & sets[1].keys():
                    x, y = sets[0][row], sets[1][row]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * both >= percent * (len(x) + len(y) - both):
                        alike.append(row)
                yield part.select(["a", "b"]).take(pa.array(alike, pa.int64()))

    texts = row_columns(docs, **{text: "string"}).select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    texts = rows_in(texts, materialize(keys.select("text_key").distinct()), "text_key").groupBy("text_key").agg(F.first("text").alias("text"))
    key = lambda end: keys.select(F.col("node").alias(end), F.col("text_key").alias(f"key_{end}"))
    side = lambda end: texts.select(F.col("text_key").alias(f"key_{end}"), F.col("text").alias(f"text_{end}"))
    both = pairs.join(key("a"), "a").join(key("b"), "b").join(side("a"), "key_a").join(side("b"), "key_b")
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def _pair(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def _hub_pairs(keys: DataFrame) -> DataFrame:
    """Pairs (a, b) of a node and the hub of each of its shingles (node, key)."""
    hubs = keys.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", "key"), "node")).alias("_hub"))
    return keys.join(hubs, "key").where("node <> _hub.node").select(*_pair("node", "_hub.node"))


def _chosen_pairs(near: DataFrame) -> DataFrame:
    """Of the pairs (a, b, apart), two a node: with its smallest partner and with its nearest one.

    Most nodes of a group choose the same few partners, so these pairs join most of
    it, and each text is compared about twice however many hubs its node has.
    """
    ends = near.select(F.col("a").alias("node"), F.col("b").alias("other"), "apart").union(near.select("b", "a", "apart"))
    best = ends.groupBy("node").agg(F.min("other").alias("least"), F.min(F.struct("apart", "other")).alias("nearest"))
    best = best.select("node", F.explode(F.array("least", "nearest.other")).alias("other"))
    return best.select(*_pair("node", "other")).distinct()


def _sharing_enough(shared: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The nodes of ``shared`` (token, node) with as many shared prefix shingles as similar sets have; stored."""
    counts = shared.groupBy("node").agg(F.count("token").alias("_shared"))
    enough = (F.col("_shared") >= SHARED) | (100 * F.col("_shared") >= percent * F.col("n_shingles"))
    return materialize(marks.select("node", "n_shingles").join(counts, "node").where(enough).select("node").distinct())


def _similar_nodes(marks: DataFrame, docs: DataFrame, width: int, percent: int, text: str) -> DataFrame:
    """Links (a, b) that join every two similar nodes, directly or through others."""
    # Most prefix shingles belong to one node only; a single shuffle finds and drops them.
    same = Window.partitionBy("token")
    postings = marks.where("n_shingles > 0").select(F.explode("prefix").alias("token"), "node")
    shared = postings.withColumns({"_a": F.min("node").over(same), "_b": F.max("node").over(same)}).where("_a <> _b")
    shared = materialize(shared.select("token", "node").distinct())
    chosen = _sharing_enough(shared, marks, percent)
    hub = F.min_by("node", F.xxhash64("node", "token")).over(same)
    postings = materialize(rows_in(shared, chosen, "node").withColumn("hub", hub))
    nodes = materialize(
        rows_in(marks, chosen, "node")
        .groupBy("node")
        .agg(*(F.first(c).alias(c) for c in ("text_key", "n_shingles", "sketch", "firsts")))
    )
    light = nodes.select("node", "n_shingles", "sketch")
    # Prefix shingles lead to more hubs, so that few members of a large group are left over.
    postings = postings.where("node <> hub")
    hubs = _hub_pairs(nodes.select("node", F.explode("firsts").alias("key"))).union(postings.select(*_pair("node", "hub")))
    x, y = light.alias("x"), light.alias("y")
    near = hubs.distinct().join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
    near = materialize(near.where(_alike(percent)).select("a", "b", _apart().alias("apart")))
    first = materialize(_chosen_pairs(near))
    links = _verified(_candidates(first, marks, percent), nodes, docs, width, percent, text)

    # What is left: pairs of different components, either of a node and a hub, or
    # of two nodes that share a prefix shingle and have no hub of it.
    named = nodes.select("node").join(components(links), "node", "left")
    named = materialize(named.select("node", F.coalesce("component", "node").alias("part")))
    part = lambda end: named.select(F.col("node").alias(end), F.col("part").alias(f"part_{end}"))
    near = near.join(part("a"), "a").join(part("b"), "b").where("part_a <> part_b").select("a", "b")
    parts = materialize(postings.join(named, "node").select("token", "node", "part"))
    mixed = parts.groupBy("token").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a <> _b")
    left = rows_in(parts, materialize(mixed.select("token")), "token")
    left = left.groupBy("node", "part").agg(F.sort_array(F.collect_list("token")).alias("tokens")).join(light, "node")
    left = left.withColumn("least", F.slice("tokens", 1, LEAST)).select("*", F.explode("tokens").alias("token")).drop("tokens")
    x, y = left.alias("x"), left.alias("y")
    # Near copies share many shingles; their pair is made at the smallest of them only.
    smallest = F.array_min(F.array_intersect("x.least", "y.least"))
    rest = x.join(
        y,
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.part") != F.col("y.part"))
        & _alike(percent)
        & (F.col("x.token") == F.coalesce(smallest, "x.token")),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    rest = rest.union(near).withColumn("met", F.lit(False)).union(first.withColumn("met", F.lit(True)))
    rest = materialize(rest.groupBy("a", "b").agg(F.max("met").alias("met")).where("not met").select("a", "b"))
    return links.union(_verified(_candidates(rest, marks, percent), nodes, docs, width, percent, text))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``_row``, doc_id, n_shingles, component_id, ``_group``.

    Two documents are linked when 100 * intersection >= percent * union of
    their sets of ``width``-word shingles (A-Z folded).  A text with fewer words
    is one shingle; one without words, or null, is linked with nothing.  The
    component is the smallest doc_id reachable by links.  ``_group`` names it even
    where ids are null or repeated, and is null for texts without words.  Repeated
    rows count as linked copies; further columns are ignored.
    """
    marks = _marks(docs, width, percent, text)
    groups = components(_similar_nodes(marks, docs, width, percent, text))
    named = marks.select(ROW, "doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "_group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    )
    least = named.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "_group", "left").select(
        ROW, "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "_group"
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """``docs`` with one document of every group of similar ones, all columns kept.

    The one with the most shingles stays, then the smallest doc_id, then the
    first stored row.  Documents without words all stay.
    """
    stored = numbered(docs)
    found = materialize(similar_documents(stored, width, percent, text).where("n_shingles > 0"))
    best = found.groupBy("_group").agg(
        F.min(F.struct(-F.col("n_shingles"), F.col("doc_id").isNull(), "doc_id", ROW)).alias("_best")
    )
    dropped = found.join(best, "_group").where(f"{ROW} <> _best.{ROW}")
    return without_rows(stored, materialize(dropped.select(ROW)))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates: 4-word shingles, 85 %."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs, width=4, percent=85).drop(ROW, "_group")

"""Packing tokenised documents into sequences of a fixed length.

The lengths of all pieces form a histogram with one entry per possible length,
whatever the size of the corpus.  Over it a configuration linear program is
solved: how often to use which combination of lengths that fits a sequence, so
that every length is covered by as few sequences as possible.  Every length has a
price.  In each round a knapsack dynamic program finds the most valuable filling
around each length at those prices; lengths covered too often then get cheaper
and the others dearer, by a factor (multiplicative weights).  The fillings of all
rounds are rounded to whole sequences, and what is left is packed best fit first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costindex.llm.rows import ROW, row_columns
from costindex.sources.sinks import materialize

CAPACITY = 2048
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: Rounds in which prices settle before fillings count, and rounds whose fillings count.
SETTLING, ROUNDS = 40, 60
#: How strongly a length's price answers to being covered too often or too rarely.
RATE = 0.5
#: How byte-level BPE splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
#: White space as the pattern sees it, in runs too long for its matcher.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the id after the last rank ends a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text.

    A run of white space is one piece up to its last character, which belongs to
    what follows.  Long runs are cut out there, so that they needn't be matched.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        stop = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode(text[start : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : stop])
        start = stop
    return ids + encoding.encode(text[start:], allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0, text: str = "text") -> DataFrame:
    """Tokenise ``docs`` and cut texts that are longer than a sequence.

    Returns doc_id, piece (from 0), start, length, ids (little-endian unsigned
    32-bit numbers) and ``_row``, ``_part``, ``_place`` for ``place_pieces``.
    The id ``end`` closes every document, so null and empty texts have one
    token.  Of a longer document only the first piece may be short.  ``tokenizer``
    is the path of a rank file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        seen = np.zeros(capacity + 1, dtype=np.int64)
        names = [ROW, "doc_id", "_part", "piece", "start", "length", "_place", "ids"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            out = []
            for row, doc, part, value in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*token_ids(encoding, value or ""), end], dtype="<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(stop - capacity, 0)
                    n = stop - start
                    out.append((row, doc, part, piece, start, n, int(seen[n]), ids[start:stop].tobytes()))
                    seen[n] += 1
                if len(out) >= 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    chosen = row_columns(docs, doc_id="long", **{text: "string"}).select(
        ROW, "doc_id", F.spark_partition_id().alias("_part"), text
    )
    return chosen.mapInArrow(
        run,
        f"{ROW} long, doc_id long, _part int, piece int, start long, length long, _place long, ids binary",
    )


def best_fillings(prices: np.ndarray, capacity: int) -> np.ndarray:
    """By room, the length to take next in the most valuable filling of that room.

    ``prices`` has one entry per length from 0 to ``capacity``; lengths with
    price 0 aren't used, and 0 means that nothing fits.
    """
    lengths = np.flatnonzero(prices)
    values = prices[lengths]
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(int(lengths[0]) if len(lengths) else capacity + 1, capacity + 1):
        n = np.searchsorted(lengths, room, side="right")
        total = best[room - lengths[:n]] + values[:n]
        k = n - 1 - int(total[::-1].argmax())  # of equal values the longest: short pieces fit in elsewhere
        best[room], choice[room] = total[k], lengths[k]
    return choice


def _fill(left: np.ndarray, capacity: int) -> np.ndarray:
    """One sequence from what is left: always the longest length that still fits."""
    counts, room = np.zeros_like(left), capacity
    while room > 0:
        fits = np.flatnonzero(left[1 : room + 1] > counts[1 : room + 1])
        if not len(fits):
            break
        length = int(fits[-1]) + 1
        counts[length] += min(left[length] - counts[length], room // length)
        room = capacity - int(counts @ np.arange(len(counts)))
    return counts


def solve_program(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], float]]:
    """(lengths in a sequence, fractional number of such sequences) that cover ``histogram``.

    Each round covers an equal share of every length, longest first, by the best
    filling around it; what earlier fillings of the round have covered is left out.
    """
    amounts = histogram.astype(float)
    wanted = np.flatnonzero(histogram)[::-1].tolist()
    prices = np.where(histogram > 0, np.arange(capacity + 1), 0).astype(float)
    found: dict[tuple[int, ...], float] = {}
    for step in range(SETTLING + ROUNDS):
        choice = best_fillings(prices, capacity).tolist()
        share = amounts / ROUNDS
        left = share.tolist()
        for length in wanted:
            if left[length] <= 0:
                continue
            filling, room = [length], capacity - length
            while choice[room]:
                filling.append(choice[room])
                room -= choice[room]
            times = left[length] / filling.count(length)
            for part in filling:
                left[part] -= times
            if step >= SETTLING:
                key = tuple(sorted(filling, reverse=True))
                found[key] = found.get(key, 0.0) + times
        surplus = np.divide(-np.array(left), share, out=np.zeros(capacity + 1), where=share > 0)
        prices *= np.exp(-RATE * np.clip(surplus - surplus[wanted].mean(), -1, 1))
    return sorted(found.items(), key=lambda x: (-x[1], x[0]))


def _fill_all(left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Sequences for all of ``left``, best fit first."""
    left, plan = left.copy(), []
    while left.any():
        counts = _fill(left, capacity)
        used = np.flatnonzero(counts)
        times = int((left[used] // counts[used]).min())
        plan.append((counts, times))
        left -= counts * times
    return plan


def plan_sequences(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[np.ndarray, int]]:
    """(lengths in a sequence, number of such sequences) that cover ``histogram``.

    ``histogram[n]`` is the number of pieces of length n.  The plan's length
    depends on the number of different lengths, not on the number of pieces.
    """
    left = histogram.astype(np.int64).copy()
    if not left.any():
        return []
    plan, due = [], 0.0
    for filling, amount in solve_program(left, capacity):
        # Fractions add up, so that many rare fillings together give whole sequences.
        due += amount
        counts = np.bincount(filling, minlength=capacity + 1)
        used = np.flatnonzero(counts)
        times = min(int(due + 1e-6), int((left[used] // counts[used]).min()))
        if times > 0:
            plan.append((counts, times))
            left -= counts * times
            due -= times
    return plan + _fill_all(left, capacity)


def _slots(plan: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank, first sequence, pieces per sequence and offset of each run."""
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for counts, times in plan:
        offset = 0
        for length in map(int, np.flatnonzero(counts)):
            k = int(counts[length])
            found.setdefault(length, []).append((ranks.get(length, 0), sequence, k, offset))
            ranks[length] = ranks.get(length, 0) + k * times
            offset += k * length
        sequence += times
    return {length: tuple(np.array(c) for c in zip(*runs)) for length, runs in found.items()}


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (see ``token_pieces``).

    Pieces of one length are numbered by input partition and place in it, so no
    length is brought together, however many pieces have it.
    """
    counts = materialize(pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["n"]
    slots = _slots(plan_sequences(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        order = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.r_[True, np.diff(lengths[order]) != 0, True]) if len(order) else np.zeros(1, int)
        for start, stop in zip(edges[:-1], edges[1:]):
            rows = order[start:stop]
            n = int(lengths[rows[0]])
            first, sequence, per, offset = slots[n]
            run = np.searchsorted(first, ranks[rows], side="right") - 1
            inside = ranks[rows] - first[run]
            out[rows, 0] = sequence[run] + inside // per[run]
            out[rows, 1] = offset[run] + inside % per[run] * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = pieces.join(shifts, ["_part", "length"]).withColumn(
        "_at", place("length", F.col("_place") + F.col("_shift"))
    )
    return placed.withColumns({"sequence_id": F.col("_at.sequence_id"), "offset": F.col("_at.offset")}).drop(
        "_at", "_shift", "_part", "_place", ROW
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text") -> DataFrame:
    """Every piece of every row of ``docs`` with its token ids and its place.

    Columns: doc_id, piece, start, length, ids, sequence_id, offset.  Repeated
    rows are packed as often as they occur; an empty table gives no pieces.
    """
    return place_pieces(materialize(token_pieces(docs, tokenizer, capacity, text=text)), capacity)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into 2048-token sequences, with a checksum of the ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/{TOKENIZER_FILE}")
    checked = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return place_pieces(checked).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )

"""Phrase collocations, counted in weighted acyclic automata.

Spark adds up the occurrences of word sequences by a 64-bit hash, one length after
another, so that only sequences made of frequent ones are counted.  The frequent
sequences are spelled and dealt out by ranges of first words.  Sorted, those of a
range are built one after another into a minimal acyclic automaton whose states
know how many sequences they lead to; so every sequence has a number, and its count
stands at that place in a list.  The parts of a candidate phrase are looked up by
composing an automaton of the parts asked for with the one that counts their range.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from heapq import merge as merge_sorted
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costindex.llm.rows import row_columns, sum_arrays
from costindex.llm.words import mix, run_hashes, runs, slices
from costindex.session import default_parallelism
from costindex.sources.sinks import materialize

LONGEST = 4
#: Bits that mark the frequent sequences of one length.  They are shared by hash, so a rare one may pass, but no frequent one is lost.
MARKS = 1 << 25
#: Different hashes that a task collects before it hands them on.
HASHES = 300_000
#: A task spells one of so many shares of its sequences at first.
SHARES = 16
#: Sequences of one length that a task remembers having spelled; beyond that it may spell some again.
SEEN = 1_000_000
#: Sequences in the automaton of a range, on average at most.
IN_RANGE = 50_000

#: Bytes that separate words are 0, those that end a piece of text are 2.
_KINDS = np.ones(256, dtype=np.uint8)
_KINDS[[ord(" "), ord("\t")]] = 0
_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_LOWER_CODES = np.arange(256, dtype=np.uint8)
_LOWER_CODES[65:91] += 32


class CountAutomaton:
    """A minimal acyclic automaton over words, with a count for every sequence it accepts.

    ``states[k]`` has the words that leave state k, the states they lead to, and how
    many accepted sequences come before each (the state's own end first).
    """

    def __init__(self, states: list[tuple], start: int, counts: list[int]):
        self.states, self.start, self.counts = states, start, counts

    @classmethod
    def build(cls, entries: Iterable[tuple[tuple[str, ...], int]]) -> CountAutomaton:
        """From (sequence, count) in ascending order, each sequence once.

        Once a later sequence has left a state behind, the state can't change any
        more: it is replaced by an equal one, if there is one.
        """
        states: list[tuple] = []
        sizes: list[int] = []
        known: dict[tuple, int] = {}
        counts: list[int] = []
        path: list[list] = [[False, []]]  # ends here, [word, state] of finished branches
        last: tuple[str, ...] = ()

        def finish(keep: int) -> None:
            while len(path) > keep + 1:
                ends, branches = path.pop()
                path[-1][1].append((last[len(path) - 1], store(ends, branches)))

        def store(ends: bool, branches: list) -> int:
            key = (ends, tuple(branches))
            if key not in known:
                before, places = int(ends), []
                for _, state in branches:
                    places.append(before)
                    before += sizes[state]
                known[key] = len(states)
                states.append((ends, {word: (state, place) for (word, state), place in zip(branches, places)}))
                sizes.append(before)
            return known[key]

        for sequence, count in entries:
            shared = 0
            while shared < min(len(last), len(sequence)) and last[shared] == sequence[shared]:
                shared += 1
            finish(shared)
            path.extend([False, []] for _ in sequence[shared:])
            path[-1][0] = True
            counts.append(count)
            last = sequence
        finish(0)
        return cls(states, store(*path[0]), counts)

    def dumps(self) -> bytes:
        return pickle.dumps((self.states, self.start, self.counts))

    @classmethod
    def loads(cls, data: bytes) -> CountAutomaton:
        return cls(*pickle.loads(data))

    def entries(self) -> Iterator[tuple[tuple[str, ...], int]]:
        """(sequence, count) in ascending order."""
        waiting = [((), self.start, 0)]
        while waiting:
            sequence, state, place = waiting.pop()
            ends, branches = self.states[state]
            if ends:
                yield sequence, self.counts[place]
            for word, (after, before) in reversed(branches.items()):
                waiting.append(((*sequence, word), after, place + before))

    def compose(self, asked: CountAutomaton) -> Iterator[tuple[tuple[str, ...], int]]:
        """(sequence, own count) of every sequence that both automata accept."""
        waiting = [((), self.start, asked.start, 0)]
        while waiting:
            sequence, own, other, place = waiting.pop()
            (ends, branches), (other_ends, wanted) = self.states[own], asked.states[other]
            if ends and other_ends:
                yield sequence, self.counts[place]
            for word in wanted.keys() & branches.keys():
                after, before = branches[word]
                waiting.append(((*sequence, word), after, wanted[word][0], place + before))


def unite(automata: Sequence[CountAutomaton]) -> CountAutomaton:
    """One automaton for all sequences of ``automata``, their counts added up."""
    entries = merge_sorted(*(a.entries() for a in automata))
    return CountAutomaton.build((s, sum(n for _, n in same)) for s, same in groupby(entries, key=lambda e: e[0]))


def _word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, stop) of every word, and whether the next one follows it within its piece of text."""
    kind = _KINDS[data]
    rows, starts, stops = runs((kind == 1).astype(np.uint8), offsets)
    piece = np.cumsum(kind == 2)[starts] if len(data) else starts
    follows = np.zeros(len(rows), dtype=bool)
    follows[:-1] = (rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1])
    return rows, starts, stops, follows


def _sequences(
    words: np.ndarray, follows: np.ndarray, marks: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the places where a sequence starts that can be frequent, and the hashes of these.

    All of it but its last word, and all but its first, must be frequent themselves.
    ``marks`` has the frequent sequences of each length, as far as they are known.
    """
    keys, able = words, np.ones(len(words), dtype=bool)
    for length in range(1, LONGEST + 1):
        if length > 1:
            able = able[:-1] & able[1:]
            keys = mix(keys[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[length - 1 :])
        if length == 2:
            able &= follows[:-1]
        at = np.flatnonzero(able)
        if length <= len(marks):
            known = _marked(marks[length - 1], keys[at])
            able[at[~known]] = False
            at = at[known]
        yield at, keys[at]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(first row, bytes, word runs, hashes of the words) of a batch (language hash, text, ...), apart for each language."""
    langs = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
    for first, data, offsets in slices(batch.column(1)):
        rows, starts, stops, follows = _word_runs(data, offsets)
        if len(rows):
            yield first, data, rows, starts, stops, follows, mix(run_hashes(data, starts, stops) ^ langs[first + rows])


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = (hashes % np.uint64(MARKS)).astype(np.int64)
    return (marks[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _added_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and their summed counts."""
    keys, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in found)]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([np.zeros(0), *(n for _, n in found)]), len(keys)).astype(np.int64)


def marks_of(sequences: DataFrame) -> np.ndarray:
    """Marks of the sequences with the given hashes."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(MARKS, dtype=bool)
        for batch in batches:
            marks[(batch.column(0).to_numpy().view(np.uint64) % np.uint64(MARKS)).astype(np.int64)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())], names=["marks"])

    return sum_arrays(sequences.select("hash").mapInArrow(mark, "marks binary"), "uint8", MARKS // 8, np.bitwise_or)


def frequent_sequences(texts: DataFrame, at_least: int, shorter: Sequence[np.ndarray] = ()) -> tuple[DataFrame, np.ndarray]:
    """(hash, n) of all sequences that occur ``at_least`` times and are one word longer than the last of ``shorter``, and their marks.

    Occurrences are counted by hash in Spark, after each task has added up its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def added() -> pa.RecordBatch:
            keys, counts = _added_up(found)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["hash", "n"])

        for batch in batches:
            for *_, follows, words in _slices(batch):
                _, keys = next(islice(_sequences(words, follows, shorter), len(shorter), None))
                found.append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in found) > HASHES:
                    yield added()
        yield added()

    counts = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = materialize(counts.where(F.col("n") >= at_least))
    return frequent, marks_of(frequent)


def _spelled(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, at: np.ndarray, length: int) -> pa.Array:
    """The sequences of ``length`` words that start at the words ``at``: in lower case, with a blank between words."""
    words = at[:, None] + np.arange(length)
    sizes = stops[words] - starts[words]
    sizes[:, :-1] += 1  # the byte after a word becomes the blank
    ends = np.cumsum(sizes.ravel())
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[words].ravel() - ends + sizes.ravel(), sizes.ravel())
    text = _LOWER_CODES[data[places]]
    text[ends.reshape(words.shape)[:, :-1].ravel() - 1] = ord(" ")
    offsets = np.r_[0, ends[length - 1 :: length]].astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text))


def _spellings(texts: DataFrame, marks: Sequence[np.ndarray], missing: np.ndarray | None = None) -> DataFrame:
    """(hash, lang, phrase) of marked sequences, each about once a task; stored.

    A task spells one share of what it has, as most sequences occur in many tasks.
    With ``missing``, the marks of those left over, it spells all that it has of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.uint64(TaskContext.get().partitionId() % SHARES)
        seen = [np.zeros(0, np.uint64)] * LONGEST
        for batch in batches:
            for first, data, rows, starts, stops, follows, words in _slices(batch):
                for k, (at, keys) in enumerate(_sequences(words, follows, marks)):
                    own = keys % np.uint64(SHARES) == share if missing is None else _marked(missing, keys)
                    keys, chosen = np.unique(keys[own], return_index=True)
                    new = ~np.isin(keys, seen[k], assume_unique=True)
                    keys, at = keys[new], at[own][chosen[new]]
                    seen[k] = np.concatenate([seen[k], keys]) if len(seen[k]) < SEEN else keys
                    langs = batch.column(2).take(pa.array(first + rows[at]))
                    phrases = _spelled(data, starts, stops, at, k + 1)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), langs, phrases], names=["hash", "lang", "phrase"])

    return materialize(texts.mapInArrow(run, "hash long, lang string, phrase string").distinct())


def counted_sequences(texts: DataFrame, at_least: int) -> DataFrame:
    """(lang, phrase, n) of all sequences that occur ``at_least`` times; stored."""
    marks: list[np.ndarray] = []
    counts: list[DataFrame] = []
    for _ in range(LONGEST):
        frequent, found = frequent_sequences(texts, at_least, marks)
        counts.append(frequent)
        marks.append(found)
    counted = reduce(DataFrame.union, counts)
    spelled = _spellings(texts, marks)
    missing = materialize(counted.join(spelled, "hash", "left_anti").select("hash"))
    if not missing.isEmpty():
        spelled = spelled.union(_spellings(texts, marks, marks_of(missing))).distinct()
    return materialize(spelled.join(counted, "hash").select("lang", "phrase", "n"))


def word_totals(texts: DataFrame) -> DataFrame:
    """(lang, n): the number of all words of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, rows, *_ in _slices(batch):
                own = batch.column(2).take(pa.array(first + rows)).value_counts()
                yield pa.RecordBatch.from_arrays([own.field("values"), own.field("counts")], names=["lang", "n"])

    return texts.mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def range_automata(counted: DataFrame, ranges: int) -> DataFrame:
    """(lang, range, automaton): the counted sequences of every range of first words; stored."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        entries = sorted(zip(map(tuple, rows["phrase"].str.split(" ")), rows["n"].tolist()))
        return rows[["lang", "range"]].iloc[:1].assign(automaton=[CountAutomaton.build(entries).dumps()])

    placed = counted.withColumn("range", _range(F.substring_index("phrase", " ", 1), ranges))
    return materialize(placed.groupBy("lang", "range").applyInPandas(build, "lang string, range int, automaton binary"))


def _range(word: Column, ranges: int) -> Column:
    return (F.crc32(F.encode(word, "UTF-8")) % ranges).cast("int")


def _candidates(automata: DataFrame) -> DataFrame:
    """(lang, words, a) of every sequence of two words or more; stored."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, data in zip(batch["lang"], batch["automaton"]):
                found = [(lang, list(s), n) for s, n in CountAutomaton.loads(data).entries() if len(s) > 1]
                if found:
                    yield pd.DataFrame(found, columns=["lang", "words", "a"])

    return materialize(automata.select("lang", "automaton").mapInPandas(run, "lang string, words array<string>, a long"))


def part_counts(automata: DataFrame, parts: DataFrame, ranges: int) -> DataFrame:
    """(lang, part, n): the counts of the given word sequences (lang, words)."""

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        asked = CountAutomaton.build((s, 0) for s in sorted({tuple(w) for w in rows["words"]}))
        return rows[["lang", "range"]].iloc[:1].assign(asked=[asked.dumps()])

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, data, asked in zip(batch["lang"], batch["automaton"], batch["asked"]):
                found = [(lang, " ".join(s), n) for s, n in CountAutomaton.loads(data).compose(CountAutomaton.loads(asked))]
                yield pd.DataFrame(found, columns=["lang", "part", "n"])

    placed = parts.distinct().withColumn("range", _range(F.col("words")[0], ranges))
    asked = placed.groupBy("lang", "range").applyInPandas(ask, "lang string, range int, asked binary")
    return automata.join(asked, ["lang", "range"]).select("lang", "automaton", "asked").mapInPandas(
        answer, "lang string, part string, n long"
    )


def collocations(
    docs: DataFrame, at_least: int = 30, most: int = 2000, covered_percent: int = 80, text: str = "text"
) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are split at blanks and tabs, with A-Z in lower case, and phrases don't
    cross ``.,;:!?`` or line ends.  A phrase of 2 to 4 words that occurs ``a`` times,
    ``at_least`` or more, is cut where ``score``, 2,000,000 * a / (l + r) rounded down, is
    lowest; l and r are the occurrences of the two parts, n those of all words.  A
    phrase within a longer one that has ``covered_percent`` of its occurrences is
    left out.  Null texts count as empty, a null language as ``und``; repeated rows
    count again, and an empty table gives no phrases.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = row_columns(docs, lang="string", **{text: "string"}).select(F.xxhash64(lang).alias("key"), text, lang.alias("lang"))
    counted = counted_sequences(texts, at_least)
    ranges = max(default_parallelism(docs.sparkSession), counted.count() // IN_RANGE)
    automata = range_automata(counted, ranges)
    found = _candidates(automata)
    size = F.size("words")
    cuts = found.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, size).alias("right")
    )
    asked = cuts.select("lang", F.explode(F.array("left", "right")).alias("words"))
    counts = materialize(part_counts(automata, asked, ranges))
    side = lambda name, count: counts.select("lang", F.col("part").alias(name), F.col("n").alias(count))
    joined = lambda words: F.array_join(words, " ")
    # Products may need more than 64 bits.
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    scored = (
        cuts.select("lang", joined("words").alias("phrase"), "a", "cut", joined("left").alias("left"), joined("right").alias("right"))
        .join(side("left", "l"), ["lang", "left"])
        .join(side("right", "r"), ["lang", "right"])
        .withColumns({"_twice": exact("a") * 2_000_000, "_parts": exact("l") + exact("r")})
        .withColumn("score", F.expr("_twice div _parts"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut"))
    )
    inner = F.explode(F.sequence(F.lit(2), size - 1)).alias("length")
    covered = (
        found.where(size > 2)
        .select("lang", "words", "a", inner)
        .select("lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
        .groupBy("lang", joined(F.slice("words", F.col("start"), F.col("length"))).alias("phrase"))
        .agg(F.max("a").alias("_longer"))
    )
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(exact("_longer") * 100 < exact("a") * covered_percent, F.lit(True))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = F.pmod(F.xxhash64("phrase"), F.lit(ranges))
    # The best of every share of a language contain the best of all.
    best = (
        kept.select("lang", "phrase", "a", F.col("_cut.l").alias("l"), F.col("_cut.r").alias("r"), F.col("_cut.score").alias("score"))
        .withColumn("_share", shares)
        .withColumn("_place", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order)))
        .where(F.col("_place") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= most)
    )
    return best.join(word_totals(texts), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

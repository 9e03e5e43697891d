"""Toxicity of documents: a bidirectional recurrent network over overlapping windows.

A word enters the network as the sum of a vector of its own and of the vectors of
its four-character parts, so that words built on a toxic stem are known even if
they are new.  A gated recurrent layer reads each window of words forwards and
backwards, attention weighs its states, and their mean gives the window's score.
A document is as toxic as its most toxic window.  The network is trained in numpy
on windows of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.llm.rows import ROW, row_columns
from costindex.llm.words import CLASSES, run_hashes, runs, slices

#: Words share this many vectors by hash, and so do their parts.
BUCKETS = 1 << 15
INPUTS, HIDDEN = 12, 8
#: Words in a window, and words from one window to the next.
WINDOW, STEP = 48, 24
#: Windows scored at once.
BATCH = 512
#: Labelled documents of each class that the network is fitted on at most, chosen by hash, and windows of each.
TRAINING_DOCS, TRAINING_WINDOWS = 2000, 12
#: A longer window, with words of thousands of letters, isn't learned from.
WINDOW_BYTES = 4096
TOXIC = 0.5
#: How far the vectors of words and parts move in a step, compared with the other weights.
#: Small vectors keep what only one document says from being learned by heart.
TABLE_RATE = 5.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTERS = np.where(np.isin(CLASSES[True], (1, 2)), _LOWER, 0).astype(np.uint32)


class Windows:
    """The words of a slice of texts, and the windows that cover them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.rows, self.starts, self.stops = runs(CLASSES[True][data], offsets)
        self.words = (run_hashes(data, self.starts, self.stops) % np.uint64(BUCKETS)).astype(np.int64) if len(data) else self.starts
        edges = np.searchsorted(self.rows, np.arange(len(offsets)))
        counts = np.diff(edges)
        windows = np.where(counts > 0, 1 + np.maximum(-(-(counts - WINDOW) // STEP), 0), 0)
        #: Per window: its text, first word and number of words.  The last one ends with the text.
        self.text = np.repeat(np.arange(len(counts)), windows)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        latest = np.maximum(counts - WINDOW, 0)[self.text]
        self.first = edges[:-1][self.text] + np.minimum(number * STEP, latest)
        self.size = np.minimum(counts[self.text], WINDOW)

    def parts(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Four-character parts around the words from ``first`` to before ``last``, and where each word's begin and end."""
        start, stop = int(self.starts[first]), int(self.stops[last - 1])
        codes = np.zeros(stop - start + 5, dtype=np.uint32)
        codes[1:-4] = _LETTERS[self.data[start:stop]]
        mixed = codes[:-3] | codes[1:-2] << np.uint32(8) | codes[2:-1] << np.uint32(16) | codes[3:] << np.uint32(24)
        parts = (mixed * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64) % BUCKETS
        begin = self.starts[first:last] - start
        return parts, np.c_[begin, begin + np.maximum(self.stops[first:last] - self.starts[first:last] - 1, 1)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


@dataclass
class Network:
    """Weights by name; see ``fresh_network`` for their shapes."""

    weights: dict[str, np.ndarray]
    shift: float = 0.0
    scale: float = 1.0

    def inputs(self, windows: Windows, first: int, last: int) -> np.ndarray:
        parts, spans = windows.parts(first, last)
        vectors = np.r_[self.weights["parts"][parts], np.zeros((1, INPUTS), np.float32)]
        return self.weights["words"][windows.words[first:last]] + np.add.reduceat(vectors, spans.ravel(), axis=0)[::2]

    def forward(self, x: np.ndarray, present: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows: ``x`` is (word, window, input), ``present`` (word, window)."""
        w = self.weights
        steps, count = present.shape
        gates = x @ w["in"] + w["bias"]  # (word, window, 2 * 3 * HIDDEN)
        h = np.zeros((2, count, HIDDEN), np.float32)
        states = np.zeros((steps, count, 2 * HIDDEN), np.float32)
        for t in range(steps):
            ways = (t, steps - 1 - t)
            given = np.stack([gates[ways[0], :, : 3 * HIDDEN], gates[ways[1], :, 3 * HIDDEN :]])
            there = np.stack([present[k] for k in ways])[:, :, None]
            past = h @ w["past"]
            zr = _sigmoid(given[..., : 2 * HIDDEN] + past[..., : 2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            new = np.tanh(given[..., 2 * HIDDEN :] + r * past[..., 2 * HIDDEN :])
            before, h = h, h + there * (1 - z) * (new - h)
            states[ways[0], :, :HIDDEN], states[ways[1], :, HIDDEN:] = h[0], h[1]
            if keep is not None:
                keep.append((before, z, r, new, past[..., 2 * HIDDEN :], there))
        seen = np.tanh(states @ w["look"])
        weight = np.where(present, np.exp(np.clip(seen @ w["focus"], -20, 20)), 0)
        weight = weight / np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.append((x, states, seen, weight, pooled))
        return pooled @ w["out"] + w["out_bias"]

    def gradients(self, error: np.ndarray, keep: list) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of ``x``, from those of the logits."""
        w = self.weights
        x, states, seen, weight, pooled = keep.pop()
        steps = len(states)
        found = {"out": pooled.T @ error, "out_bias": np.array([error.sum()], np.float32)}
        on_pooled = np.outer(error, w["out"])
        on_weight = np.einsum("bh,tbh->tb", on_pooled, states)
        on_focus = weight * (on_weight - (weight * on_weight).sum(0))
        found["focus"] = np.einsum("tb,tbk->k", on_focus, seen)
        on_seen = on_focus[:, :, None] * w["focus"] * (1 - seen**2)
        found["look"] = np.einsum("tbh,tbk->hk", states, on_seen)
        on_states = weight[:, :, None] * on_pooled + on_seen @ w["look"].T
        on_gates = np.zeros((steps, states.shape[1], 6 * HIDDEN), np.float32)
        found["past"] = np.zeros_like(w["past"])
        on_h = np.zeros((2, states.shape[1], HIDDEN), np.float32)
        for t in reversed(range(steps)):
            before, z, r, new, past_new, there = keep[t]
            ways = (t, steps - 1 - t)
            on_h = on_h + np.stack([on_states[ways[0], :, :HIDDEN], on_states[ways[1], :, HIDDEN:]])
            on_new = there * on_h * (1 - z) * (1 - new**2)
            on_z = there * on_h * (before - new) * z * (1 - z)
            on_r = on_new * past_new * r * (1 - r)
            on_past = np.concatenate([on_z, on_r, on_new * r], axis=2)
            on_given = np.concatenate([on_z, on_r, on_new], axis=2)
            on_gates[ways[0], :, : 3 * HIDDEN], on_gates[ways[1], :, 3 * HIDDEN :] = on_given[0], on_given[1]
            found["past"] += before.transpose(0, 2, 1) @ on_past
            on_h = on_h * (1 - there * (1 - z)) + on_past @ w["past"].transpose(0, 2, 1)
        found["in"] = x.reshape(-1, INPUTS).T @ on_gates.reshape(-1, 6 * HIDDEN)
        found["bias"] = on_gates.sum((0, 1))
        return found, on_gates @ w["in"].T

    def logits(self, windows: Windows) -> np.ndarray:
        """The logit of every window."""
        out = np.zeros(len(windows.text), np.float32)
        for start in range(0, len(out), BATCH):
            first, size = windows.first[start : start + BATCH], windows.size[start : start + BATCH]
            low, high = int(first[0]), int((first + size).max())
            words = np.arange(int(size.max()))[:, None]
            present = words < size
            x = self.inputs(windows, low, high)[np.minimum(first - low + words, high - low - 1)]
            out[start : start + BATCH] = self.forward(x, present)
        return out

    def probability(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * (logit.astype(float) - self.shift), -30, 30)))


def fresh_network() -> Network:
    random = np.random.default_rng(41)
    normal = lambda spread, *shape: random.normal(0, spread, shape).astype(np.float32)
    return Network(
        {
            "words": normal(0.05, BUCKETS, INPUTS),
            "parts": normal(0.05, BUCKETS, INPUTS),
            "in": normal(INPUTS**-0.5, INPUTS, 6 * HIDDEN),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "past": normal(HIDDEN**-0.5, 2, HIDDEN, 3 * HIDDEN),
            "look": normal((2 * HIDDEN) ** -0.5, 2 * HIDDEN, HIDDEN),
            "focus": normal(HIDDEN**-0.5, HIDDEN),
            "out": normal((2 * HIDDEN) ** -0.5, 2 * HIDDEN),
            "out_bias": np.zeros(1, np.float32),
        }
    )


def _text_windows(texts: list[str]) -> tuple[Windows, np.ndarray]:
    """The windows of short texts together, and their text numbers."""
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    windows = Windows(np.frombuffer(b"".join(data), np.uint8), offsets)
    return windows, windows.text


def fit_network(texts: list[str], owners: np.ndarray, toxic: np.ndarray, steps: int = 300, batch: int = 256) -> Network:
    """Train on windows given as texts; ``owners`` tells their documents, ``toxic`` the documents' labels.

    Four fifths of the documents train the network by Adam.  On the others, a
    document's highest window logit is turned into a probability by a shift and a
    scale.  Without documents of both classes every text gets the one label known,
    and 0 without any.
    """
    net = fresh_network()
    labels = toxic[owners] if len(owners) else np.zeros(0)
    if len(np.unique(labels)) < 2:
        net.weights["out"][:] = 0
        net.shift = -30.0 if len(labels) and labels[0] else 30.0
        return net
    windows, text = _text_windows(texts)
    owners, labels = owners[text], labels[text].astype(np.float32)
    random = np.random.default_rng(43)
    held = np.zeros(len(toxic), dtype=bool)
    for kind in (0, 1):
        own = random.permutation(np.flatnonzero(toxic == kind))
        held[own[: len(own) // 5]] = True
    sides = [np.flatnonzero(~held[owners] & (labels == kind)) for kind in (0, 1)]
    parts, spans = windows.parts(0, len(windows.words))
    first, second = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        if step in (steps // 3, 2 * steps // 3):
            # A toxic document has harmless windows too: only its worst ones speak for it.
            # Of the harmless documents, the windows that look worst are learned from more.
            logit = net.logits(windows)
            highest = np.full(len(toxic), -np.inf)
            np.maximum.at(highest, owners, logit)
            own = np.flatnonzero(~held[owners] & (labels == 1))
            sides[1] = own[logit[own] >= np.minimum(highest[owners[own]], 0)]
            clean = np.flatnonzero(~held[owners] & (labels == 0))
            worst = clean[np.argsort(-logit[clean], kind="stable")[: len(clean) // 20 + 1]]
            sides[0] = np.concatenate([clean, np.repeat(worst, 5)])
        chosen = np.concatenate([random.choice(side, batch // 2) for side in sides])
        words = np.arange(int(windows.size[chosen].max()))[:, None]
        present = words < windows.size[chosen]
        places = np.where(present, windows.first[chosen] + words, windows.first[chosen])
        own, place = np.unique(places, return_inverse=True)
        sizes = spans[own, 1] - spans[own, 0]
        flat = np.repeat(spans[own, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        used = parts[flat]
        vectors = net.weights["words"][windows.words[own]] + np.add.reduceat(net.weights["parts"][used], np.cumsum(sizes) - sizes, axis=0)
        keep: list = []
        logit = net.forward(vectors[place.reshape(places.shape)], present, keep)
        error = ((_sigmoid(logit) - labels[chosen]) / len(chosen)).astype(np.float32)
        found, on_x = net.gradients(error, keep)
        on_x = (on_x * present[:, :, None]).reshape(-1, INPUTS)
        on_words = np.stack([np.bincount(place.ravel(), on_x[:, k], len(own)) for k in range(INPUTS)], axis=1)
        found["words"] = np.stack([np.bincount(windows.words[own], on_words[:, k], BUCKETS) for k in range(INPUTS)], axis=1)
        spread = np.repeat(on_words, sizes, axis=0)
        found["parts"] = np.stack([np.bincount(used, spread[:, k], BUCKETS) for k in range(INPUTS)], axis=1)
        rate = 0.01 * (1 - step / (steps + 1))
        for k, gradient in found.items():
            gradient = gradient.astype(np.float32)
            first[k] += 0.1 * (gradient - first[k])
            if k in ("words", "parts"):
                # One measure for a whole table, so that what is rare moves little.
                gradient = np.full_like(gradient, (gradient**2).sum() / max(np.count_nonzero(gradient), 1)) ** 0.5 / TABLE_RATE
            second[k] += 0.01 * (gradient**2 - second[k])
            net.weights[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    highest = np.full(len(toxic), -np.inf)
    np.maximum.at(highest, owners, net.logits(windows))
    known = np.isfinite(highest) & held
    if len(np.unique(toxic[known])) < 2:
        known = np.isfinite(highest)
    net.shift, net.scale = _calibration(highest[known], toxic[known])
    return net


def _calibration(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The shift with the fewest errors, and the scale with the least loss.

    Documents have more windows than were sampled, so their highest logit is
    higher.  Of the shifts that separate the sample equally well, one close to the
    toxic side is taken.
    """
    values = np.unique(logits)
    gaps = np.diff(values)
    if not len(gaps):
        return float(values[0]), 1.0
    errors = np.array([((logits > v) != (toxic > 0)).sum() for v in values[:-1]])
    best = np.flatnonzero(errors == errors.min())
    best = best[gaps[best].argmax()]
    shift = float(values[best] + 0.75 * gaps[best])
    loss = lambda s: np.logaddexp(0, np.where(toxic > 0, -1, 1) * s * (logits - shift)).mean()
    return shift, float(min(np.geomspace(0.1, 4, 41), key=loss))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never used for fitting: a fifth, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _training_windows(docs: DataFrame, labels: DataFrame, text: str) -> pd.DataFrame:
    """doc_id, toxic and a few windows of a bounded number of labelled documents."""
    known = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("_most"))
        .where("toxic = _most")
    )
    order = F.xxhash64("doc_id")
    sides = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(TRAINING_DOCS) for kind in (0, 1)]
    chosen = F.broadcast(sides[0].union(sides[1]).select("doc_id", "toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kinds, found = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for first, data, offsets in slices(batch.column(2)):
                windows = Windows(data, offsets)
                edges = np.searchsorted(windows.text, np.arange(len(offsets)))
                for row, (start, stop) in enumerate(zip(edges[:-1], edges[1:]), first):
                    for k in np.unique(np.linspace(start, stop - 1, TRAINING_WINDOWS).astype(int)) if start < stop else ():
                        own = windows.first[k], windows.first[k] + windows.size[k] - 1
                        part = data[windows.starts[own[0]] : windows.stops[own[1]]]
                        if len(part) <= WINDOW_BYTES:
                            found.append((ids[row], kinds[row], part.tobytes().decode()))
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.string()))], names=["doc_id", "toxic", "part"]
            )

    rows = row_columns(docs, doc_id="long", **{text: "string"}).join(chosen, "doc_id").select("doc_id", "toxic", text)
    return rows.mapInArrow(run, "doc_id long, toxic int, part string").toPandas().sort_values(["doc_id", "part"])


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``_row``, doc_id, held_out, score, predicted.

    ``labels`` has doc_id and toxic (1 toxic, 0 not); rows that are null, contradict
    each other or are held out aren't learned from.  Only the text enters the
    score, and all of it.  Texts that are null or without words score 0.  Further
    columns are ignored; an empty table gives an empty result.
    """
    sample = _training_windows(docs, labels, text)
    ids, owners = np.unique(sample["doc_id"], return_inverse=True)
    toxic = np.zeros(len(ids), dtype=np.int64)
    toxic[owners] = sample["toxic"]
    net = fit_network(sample["part"].tolist(), owners, toxic)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, data, offsets in slices(batch.column(2)):
                windows = Windows(data, offsets)
                highest = np.full(len(offsets) - 1, -np.inf)
                np.maximum.at(highest, windows.text, net.logits(windows))
                with_words = np.isfinite(highest)
                scores[first : first + len(highest)][with_words] = net.probability(highest[with_words])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=[ROW, "doc_id", "score"])

    scored = row_columns(docs, doc_id="long", **{text: "string"}).mapInArrow(run, f"{ROW} long, doc_id long, score double")
    return scored.select(ROW, "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, labels).drop(ROW)

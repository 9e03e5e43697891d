"""Vectorised word hashing over batches of texts.

Words are runs of anything but the six ASCII white-space characters, with A-Z
folded to lower case on request.  All words of a batch are hashed together by
numpy over the raw UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text hashed at once; a single longer text is hashed on its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers(dict):
    """Tables of powers by base; each process builds its own."""

    def __reduce__(self):
        return (_Powers, ())


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:  # tables for single very long texts are not kept
            _powers[base] = table
    return table


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = {True: _byte_codes(True), False: _byte_codes(False)}


def _classes(split: bool) -> np.ndarray:
    """0 for white space, else 1; split: letters 1, digits 2, other ASCII 3."""
    out = np.ones(256, dtype=np.uint8)
    if split:
        out[[b for b in range(128) if not chr(b).isalnum()]] = 3
        out[ord("0") : ord("9") + 1] = 2
    out[list(SPACES)] = 0
    return out


CLASSES = {False: _classes(False), True: _classes(True)}


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets) of bounded size.

    ``offsets`` has one entry more than the slice has rows and starts at 0.
    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, stop) of every run of bytes of one class other than 0, in text order."""
    border = np.ones(len(kind) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=border[1:-1])
    border[offsets] = True  # a word never runs over the edge of two texts
    starts = np.flatnonzero(border[:-1] & (kind != 0))
    stops = np.flatnonzero(border[1:] & (kind != 0)) + 1
    return np.searchsorted(offsets, starts, side="right") - 1, starts, stops


def run_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the given stretches of bytes."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODES[fold_case][data] * _power_table(_BASE, n)[:n], out=total[1:])
    values = (total[stops] - total[starts]) * _power_table(_INVERSE, n)[starts]
    return mix(values + (stops - starts).astype(np.uint64))


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, split: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """(row, 64-bit hash) of every word of a slice, in text order.

    ``split`` also parts letters, digits and signs: ``end...`` is two words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows, starts, stops = runs(CLASSES[split][data], offsets)
    return rows, run_hashes(data, starts, stops, fold_case)


def shingle_hashes(rows: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``width`` words; a shorter text gives one run.

    ``rows`` must ascend, as from ``word_hashes``.
    """
    n = len(words)
    if not n:
        return rows, words
    factor = np.uint64(0xD6E8FEB86659FD93)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    count = np.diff(np.r_[first, n])
    value = np.zeros(n, dtype=np.uint64)
    short = np.zeros(n, dtype=bool)
    for k in range(width):
        part = np.zeros(n, dtype=np.uint64)
        part[: n - k] = words[k:]
        same = np.zeros(n, dtype=bool)
        same[: n - k] = rows[k:] == rows[: n - k]
        value = np.where(same, value * factor + part, value)
        short |= ~same
    keep = ~short
    keep[first[count < width]] = True
    return rows[keep], mix(value[keep])

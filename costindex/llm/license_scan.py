"""License notices in documents, found by conditional compression.

Words that go with licenses mark candidate blocks.  A block is compressed alone
and with each known wording as a raw zstandard dictionary; the license whose
wording saves the most bytes is what the block most likely says.  It counts only
if a word-by-word comparison confirms it: the words that name the license and
its version must agree, most of the others too, and the differing words are
reported.  SPDX tags name their licenses themselves and are read as they stand.
A license named without its version, such as "the GPL", gives no row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costindex.llm.license_texts import NAMES, TEXTS
from costindex.llm.rows import ROW, row_columns

#: A usual one-sentence notice by SPDX identifier; the scan knows more wordings of each.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Licensed under the ISC License.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Short notices around a license's name.
FRAMES = ("Licensed under the {}", "Licensed under {}", "under {}", "License: {}", "{} licensed")
#: For names that are also names of other things, "under" alone doesn't speak of a license.
GRANTS = ("available under {}", "distributed under {}", "provided under {}", "published under {}", "released under {}")
CUES = (
    "licens|licenc|public domain|creative commons|all rights reserved|permission is hereby granted|"
    "redistribution and use in source|cc by|cc-by|gpl|mpl 2|mpl-2|mpl v|mpl, v|apache 2|apache-2|apache v2|"
    "under mit|under the mit|under isc|under the isc|under bsd|under the bsd"
).split("|")
CUE = re.compile("|".join(CUES), re.IGNORECASE)
_ID = r"\(*[\w.+:-]*\w\+?\)*"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:\s*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.IGNORECASE)
#: Share of a wording's words, besides the license's name, that may be missing or replaced.
TOLERATED = 0.25
_WORD = re.compile(r"\w+(?:\.\w+)*")
_LINE_START = re.compile(r"(?:^|\n)\W*(?:the\W+)?$", re.IGNORECASE)
_JOINED = re.compile(r"[\s,/(&]*(?:(?:and|or)\W+)*(?:the\W+)?", re.IGNORECASE)


def _words(text: str) -> list[str]:
    return [m.group().lower() for m in _WORD.finditer(text)]


def _phrase(text: str) -> str:
    return f" {' '.join(_words(text))} "


@dataclass
class Wording:
    """A text that grants a license, and the phrases in it that must agree."""

    license: str
    text: str
    phrases: tuple[str, ...]
    heading: bool = False  # counts only at the start of a line or joined to a notice

    def __post_init__(self):
        self.words = _words(self.text)
        named = set()
        for phrase in map(str.split, self.phrases):
            at = next((k for k in range(len(self.words)) if self.words[k : k + len(phrase)] == phrase), 0)
            named.update(range(at, at + len(phrase)))
        self.others = set(range(len(self.words))) - named
        self.compressor = None

    def compressed(self, block: bytes) -> int:
        """Bytes that ``block`` takes when this wording is known."""
        if self.compressor is None:
            known = " ".join(self.text.lower().split()).encode() * 2
            raw = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compressor = zstandard.ZstdCompressor(level=3, dict_data=raw)
        return len(self.compressor.compress(block))


class LicenseScanner:
    """Looks for the licenses of ``notices``, in these and other usual wordings, in texts."""

    def __init__(self, notices: Mapping[str, str]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.ids = {name.lower(): name for name in notices}
        every = [set(_words(notice)) for notice in notices.values()]
        common = {w for w in set().union(*every) if sum(w in e for e in every) > len(every) / 4}
        self.wordings: list[Wording] = []
        for name, notice in sorted(notices.items()):
            names = [_phrase(n) for n in NAMES.get(name, ())]
            # A notice without a known name is told apart by the words that few others have.
            told = max((n for n in names if n in _phrase(notice)), key=len, default=None)
            phrases = (told,) if told else tuple(f" {w} " for w in _words(notice) if w not in common)
            self.wordings.append(Wording(name, notice, phrases))
            self.wordings += [Wording(name, text, tuple(map(_phrase, keys))) for text, keys in TEXTS.get(name, ())]
            for known in dict.fromkeys(names):
                plain = known.strip()
                frames = [f for f in FRAMES if f != "under {}"] + [*GRANTS] if plain.isalpha() else FRAMES
                self.wordings += [Wording(name, frame.format(plain), (known,)) for frame in frames]
                self.wordings.append(Wording(name, plain, (known,), heading=True))
        self.longest = max((len(w.words) for w in self.wordings), default=0)
        self.by_phrases: dict[tuple[str, ...], list[Wording]] = {}
        for wording in self.wordings:
            self.by_phrases.setdefault(wording.phrases, []).append(wording)
        self.names = {_phrase(n): name for name in notices for n in NAMES.get(name, ())}

    def _confirm(self, found: list[re.Match], wording: Wording) -> tuple[int, int, list[str]] | None:
        """(start, end, differing words) where the block says ``wording``."""
        have, wanted = [m.group().lower() for m in found], wording.words
        runs = [r for r in SequenceMatcher(None, have, wanted, autojunk=False).get_matching_blocks() if r.size]
        if not runs:
            return None
        # Single common words far away from the longest run aren't part of it.
        core = max(runs, key=lambda r: r.size)
        slack = max(5, len(wanted) // 8)
        runs = [r for r in runs if abs((r.a - core.a) - (r.b - core.b)) <= slack]
        first, last = runs[0].a, runs[-1].a + runs[-1].size
        hit = {k for r in runs for k in range(r.b, r.b + r.size)}
        missing = [w for k, w in enumerate(wanted) if k not in hit]
        kept = {k for r in runs for k in range(r.a, r.a + r.size)}
        added = [have[k] for k in range(first, last) if k not in kept]
        said = f" {' '.join(have[first:last])} "
        if any(p not in said for p in wording.phrases) or len(wording.others - hit) > TOLERATED * len(wording.others):
            return None
        # Another license named in between has a notice of its own.
        between = f" {' '.join(added)} "
        if any(n in between and name != wording.license for n, name in self.names.items()):
            return None
        return found[first].start(), found[last - 1].end(), [f"-{w}" for w in missing] + [f"+{w}" for w in added]

    def _tagged(self, tag: re.Match) -> Iterator[tuple[str, int, int, int, list[str]]]:
        """The licenses of an SPDX tag; exceptions after WITH belong to the license before them."""
        before = ""
        for part in re.finditer(r"[^\s()]+", tag.group(1)):
            said = part.group()
            if before != "WITH" and said.upper() not in ("AND", "OR", "WITH"):
                name, extent = re.fullmatch(r"(.+?)(-only|-or-later|\+)?", said, re.IGNORECASE).groups()
                block = tag.group().lower().encode()
                saved = len(self.plain.compress(block)) - Wording(name, tag.group(), ()).compressed(block)
                start, end = tag.start(1) + part.start(), tag.start(1) + part.end()
                start = tag.start() if not before else start
                yield self.ids.get(name.lower(), name), start, end, saved, [f"+{extent.strip('-')}"] if extent else []
            before = said.upper()

    def scan(self, text: str) -> Iterator[tuple[str, int, int, int, list[str]]]:
        """(license, start, end, bytes saved, differing words) of every notice in ``text``."""
        done = 0
        lower = text.lower()
        if not any(cue in lower for cue in CUES):
            return
        for cue in CUE.finditer(text):
            if cue.start() < done:
                continue
            tag = SPDX_TAG.match(text, max(cue.start() - 5, 0))
            if tag:
                yield from self._tagged(tag)
                done = tag.end()
                continue
            # The block: as many words around the cue as the longest wording has.
            reach = 16 * (self.longest + 2)
            start = max(done, cue.start() - reach)
            found = [m for m in _WORD.finditer(text, start, min(len(text), cue.end() + reach))]
            at = next((k for k, m in enumerate(found) if m.end() > cue.start()), len(found))
            near = f" {' '.join(m.group().lower() for m in found)} "
            alone: dict[tuple[int, int], tuple[bytes, int]] = {}
            saved = []
            for wording in (w for p, group in self.by_phrases.items() if all(x in near for x in p) for w in group):
                size = len(wording.words) + 5
                span = max(0, at - size), min(len(found), at + size + 1)
                if span not in alone:
                    block = text[found[span[0]].start() : found[span[1] - 1].end()].lower().encode()
                    alone[span] = block, len(self.plain.compress(block))
                block, plain = alone[span]
                saved.append((plain - wording.compressed(block), wording, span))
            best = None
            for gain, wording, span in sorted(saved, key=lambda s: (-s[0], len(s[1].words), s[1].license)):
                if best and wording.license != best[1][0]:
                    continue
                confirmed = self._confirm(found[slice(*span)], wording)
                if not confirmed or confirmed[0] >= cue.end() or confirmed[1] <= cue.start():
                    continue
                start, end, differing = confirmed
                joined = done and _JOINED.fullmatch(text, done, start)
                if wording.heading and not joined and not _LINE_START.search(text, max(0, start - 40), start):
                    continue
                # Of the license's wordings, the one that explains most words.
                fit = len(wording.words) - 2 * len(differing)
                if not best or fit > best[0]:
                    best = fit, (wording.license, start, end, gain, differing)
            if best:
                yield best[1]
                done = best[1][2]


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, text: str = "text") -> DataFrame:
    """One row per notice found: ``_row``, doc_id, license, start, end, saved_bytes, differences.

    ``start`` and ``end`` are code points in the text.  ``differences`` lists
    words of the notice that are missing (``-``) and words put in (``+``); it is
    empty for exact wording.  Whole texts are searched; null and empty ones hold
    no notice.
    """
    names = [ROW, "doc_id", "license", "start", "end", "saved_bytes", "differences"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string())]
    notices = dict(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices)
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            out = [(row, doc, *found) for row, doc, value in rows for found in scanner.scan(value or "")]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    chosen = row_columns(docs, doc_id="long", **{text: "string"})
    return chosen.mapInArrow(
        run, f"{ROW} long, doc_id long, license string, start long, end long, saved_bytes int, differences array<string>"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(ROW)

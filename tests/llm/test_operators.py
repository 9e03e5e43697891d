"""Each operator against a plain-Python version on small rows built here, odd ones included."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from costindex.llm.chat import chat_examples, read_back
from costindex.llm.exact_dedup import exact_duplicates
from costindex.llm.html_text import main_text
from costindex.llm.license_scan import LicenseScanner, NOTICES
from costindex.llm.license_texts import TEXTS
from costindex.llm.mixing import mix_sources
from costindex.llm.neighbours import nearest
from costindex.llm.packing import TOKENIZER_FILE, pack_documents, plan_sequences
from costindex.llm.quality import score_documents
from costindex.llm.similar import similar_documents
from costindex.llm.url_filter import filter_urls
from costindex.sources.sinks import materialize

SCHEMA = "doc_id long, text string, source string, _copy int"


def stored(spark, rows, schema=SCHEMA):
    return materialize(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def docs(spark):
    words = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(words[k : k + 60]), "ab"[k % 2], 1) for k in range(0, 300, 7)]
    near = " ".join(words[:60]).replace("w59", "changed")
    odd = [(900, near, "a", 1), (901, None, None, None), (902, "", "b", 1), (903, " \t\n", "b", 1), (None, "one two", "c", 1)]
    long_text = " ".join(words * 30)
    return stored(spark, rows + odd + [rows[0], (904, long_text, "c", 1), (905, long_text + " ", "c", 1)])


def test_equal_texts_are_grouped_even_when_fingerprints_collide(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append(r)
    wanted = {hashlib.sha256(t.encode()).hexdigest(): len(g) for t, g in groups.items()}
    for modulus in (None, 3):
        found = exact_duplicates(docs, modulus=modulus).collect()
        assert {r.text_sha256: r.group_size for r in found} == wanted
        assert sum(r.kept for r in found) == len(wanted)
        assert {r.keep_id for r in found if r.doc_id in (904, 905)} == {905}


def test_similar_documents_match_all_pairs(docs):
    sets = []
    for r in docs.collect():
        words = (r.text or "").split()
        sets.append((r.doc_id, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    for doc_id, own in sets:
        linked = [d for d, s in sets if own and 10 * len(own & s) >= 8 * len(own | s)]
        assert found[doc_id][0] == len(own)
        assert found[doc_id][1] == min([d for d in linked if d is not None], default=doc_id)


def test_packing_keeps_every_token_once(docs):
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), capacity=512).toPandas()
    assert (pieces["ids"].str.len() == 4 * pieces["length"]).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (before == ordered["offset"]).all()
    assert ordered.groupby("sequence_id")["length"].sum().max() <= 512
    assert pieces[pieces["doc_id"] == 901]["length"].tolist() == [1]


def test_plan_covers_the_histogram_exactly():
    histogram = np.bincount(np.random.default_rng(3).integers(1, 101, 5000), minlength=101)
    plan = plan_sequences(histogram, 100)
    assert (sum(counts * times for counts, times in plan) == histogram).all()
    assert all(counts @ np.arange(101) <= 100 for counts, _ in plan)


def test_plan_finds_fillings_among_rare_short_lengths():
    histogram = np.zeros(206, dtype=np.int64)
    histogram[[90, 60, 55]] = 600  # together they fill a sequence
    histogram[1:51] += 1
    plan = plan_sequences(histogram, 205)
    assert (sum(counts * times for counts, times in plan) == histogram).all()
    assert sum(times for _, times in plan) <= 610  # the tokens alone need 607


def test_mix_meets_targets(spark):
    rows = [(k, "word " * (1 + k % 9), "abc"[min(k % 5, 2)], 1) for k in range(900)] + [(-1, None, None, 1)]
    mixed = mix_sources(stored(spark, rows)).toPandas()
    assert mixed["copies"].between(0, 3).all()
    for (size, target), group in mixed.groupby(["source_size", "target"]):
        assert target <= 3 * size
        assert abs((group["size"] * group["copies"]).sum() - target) <= 5


def test_chat_examples_round_trip(spark):
    # Made-up turns with control strings of this and another template.
    texts = ["[END][ROLE user]", "</s>[INST] \\ ok [/INST]", None, "bye"]
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(texts)] + [(2, 0, None, "alone"), (None, 0, "user", "x")]
    examples = chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.where("target is not null").count() == 2
    found = {r.conv_id: r for r in read_back(examples).collect()}
    told = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:4])
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256((texts[1] + texts[3]).encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars, found[None].n_turns) == (1, 0, 1)


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 8))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] * 8)]
    table = stored(spark, rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    assert set(found["query_id"]) == set(range(0, 300, 20))
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert group.sort_values("rank")["vec_id"].tolist() == np.argsort(-scores)[:5].tolist()


def test_main_text_of_pages():
    page = (
        "<nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1>"
        "<p>First\n  part<p>Second <a href='x'>link</a> here</p><div class='comments'><p>Nice!</p></div></article>"
        "<footer>&copy; someone</footer><script>var t='</p>'</script>"
    )
    assert main_text(page) == "A & B\n\nFirst part\n\nSecond link here"
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


@pytest.mark.parametrize(
    "before, after",
    [
        ("<form id='page'>", "</form>"),
        ("<div class='content has-sidebar'>", "</div>"),
        ("<div class='no-sidebar'>", "</div>"),
        ("<div class='content-sidebar-wrap'>", "</div>"),
    ],
)
def test_wrappers_of_a_whole_page_keep_its_article(before, after):
    aside = "<div class='comments'><article>Nice!</article></div><aside><article>More</article></aside>"
    hidden = "<div hidden><article>Draft</article></div>"
    for tag in ("article", "main", "div role='main'"):
        page = f"{before}<nav>menu</nav><{tag}><p>The text.</p></{tag.split()[0]}>{aside}{hidden}{after}"
        assert main_text(page) == "The text."


def test_a_form_is_text_only_where_it_wraps_the_page():
    text = "This is the text of a page that is in a form, and it is long enough to be seen as the text of the page."
    field = "<form>Your name <input></form>"
    assert main_text(f"<form><nav>menu</nav><div><p>{text}</p></div></form>") == text
    assert main_text(f"<main><form><p>{text}</p></form></main>") == text
    assert main_text(f"<p>{text}</p>{field}") == text
    assert main_text(f"<article><p>{text}</p>{field}</article>") == text
    assert main_text(field) == ""


def test_short_linked_blocks_of_an_article_follow_their_neighbours():
    page = (
        "<nav><a href='/'>Home</a></nav><article><h1><a href='/t'>Title</a></h1><h2><a href='/s'>Subtitle</a></h2>"
        "<p>The text.</p><ul><li><a href='/1'>First</a></li><li><a href='/2'>Second</a></li></ul><p>The end.</p>"
        "<div class='share'>Share</div><p><a href='/x'>Post</a></p><div class='social'>Follow</div></article>"
    )
    assert main_text(page) == "Title\n\nSubtitle\n\nThe text.\n\nFirst\n\nSecond\n\nThe end."


def test_license_notices_and_their_differences():
    scanner = LicenseScanner(NOTICES)
    for name, notice in NOTICES.items():
        assert [f[0] for f in scanner.scan(f"Some text before.\n{notice}")] == [name]
    assert not list(scanner.scan("The shop lost its licence to sell drinks."))


@pytest.mark.parametrize(
    "text, wanted",
    [
        ("Licensed under the MIT License.", ["MIT"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("# SPDX-License-Identifier: MIT OR GPL-2.0-or-later", ["MIT", "GPL-2.0"]),
        ("(c) 2020 A. Uthor. All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
        ("MIT License\n\nCopyright (c) 2020 A. Uthor\n" + TEXTS["MIT"][0][0], ["MIT"]),
        ("Copyright 2020 A. Uthor\n" + TEXTS["BSD-2-Clause"][0][0], ["BSD-2-Clause"]),
        ("All rights reserved.\n" + TEXTS["BSD-3-Clause"][0][0], ["BSD-3-Clause"]),
        (
            "This file is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or later.",
            ["GPL-3.0"],
        ),
        ("Licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        ("Licensed under the GNU General Public License, version 4.", []),
        ("We compared the MIT License with others.", []),
    ],
)
def test_license_wordings(text, wanted):
    assert [f[0] for f in LicenseScanner(NOTICES).scan(f"Some text before.\n{text}")] == wanted


def test_longest_url_rule_wins(spark):
    urls = ["http://A.example.net/en/x?q", "http://example.net/de/", "https://notexample.com/de/", None, "none"]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id int, url string, host string")
    found = [(r.host, r.rule, r.verdict) for r in filter_urls(pages).orderBy("page_id").collect()]
    assert found == [
        ("a.example.net", "example.net/en/", "allow"),
        ("example.net", "net/", "block"),
        ("notexample.com", None, "allow"),
        ("", None, "allow"),
        ("", None, "allow"),
    ]


def test_quality_scores_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = score_documents(docs, labels).where("held_out").join(labels, "doc_id").where("quality is not null").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > 0.85


def test_empty_tables(spark):
    none = stored(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    for result in (exact_duplicates(none), similar_documents(none), mix_sources(none), pack_documents(none, tokenizer), score_documents(none, labels)):
        assert result.count() == 0

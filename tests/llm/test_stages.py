"""Stages keep whole rows, whatever they hold; new operators against plain-Python versions.

All rows are made up for these tests.
"""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from costindex.llm import similar
from costindex.llm.exact_dedup import drop_exact_duplicates
from costindex.llm.hard_negatives import hard_negatives
from costindex.llm.mixing import mix_sources, mixed_documents
from costindex.llm.neighbours import nearest
from costindex.llm.phrases import CountAutomaton, collocations, counted_sequences, range_automata, unite
from costindex.llm.quality import drop_low_quality
from costindex.llm.rows import rows_in
from costindex.llm.similar import drop_similar, similar_documents
from costindex.llm.toxicity import fresh_network, score_toxicity
from costindex.sources.sinks import materialize

# Columns named like those that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, _row string, _doc string, _copy int, _copies int, copies int"


def table(spark, texts, ids=None):
    rows = [(i, t, "s", f"row{k}", "d", k, k, k) for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("read_from_files", [True, False])
def test_stages_keep_all_columns_and_different_texts(spark, labels, read_from_files):
    words = lambda a: " ".join(f"w{k}" for k in range(a, a + 30))
    texts = [words(0), words(100), words(200), words(300), words(0), None, ""]
    docs = table(spark, texts, [1, 1, None, None, 5, 6, 7])
    docs = materialize(docs) if read_from_files else docs
    kept = drop_similar(docs)
    assert kept.schema == docs.schema
    # Equal and null ids don't make different texts alike; texts without words all stay.
    assert sorted(r._copy for r in kept.collect()) == [0, 1, 2, 3, 5, 6]
    assert sorted(r._copy for r in drop_exact_duplicates(docs).collect()) == [0, 1, 2, 3, 5]
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema and {r._row for r in mixed.collect()} <= {f"row{k}" for k in range(7)}
    assert drop_low_quality(docs, labels).schema == docs.schema
    none = docs.limit(0)
    for result in (drop_similar(none), drop_exact_duplicates(none), mixed_documents(none), drop_low_quality(none, labels)):
        assert result.count() == 0


def test_links_reach_through_a_chain(spark):
    # Each text shares 90 of its 100 words with the next, the first and the last share few.
    texts = [" ".join(f"w{k}" for k in range(a, a + 100)) for a in range(0, 60, 10)]
    found = similar_documents(table(spark, texts), percent=80).collect()
    assert {r.component_id for r in found} == {0}
    assert len({r.component_id for r in similar_documents(table(spark, texts), percent=90).collect()}) == 6


def test_large_groups_of_near_copies_leave_few_pairs(spark, monkeypatch):
    # Copies of one text with one to three words replaced: many are similar to some of the others only.
    random = np.random.default_rng(11)
    texts = []
    for k in range(400):
        words = [f"w{i}" for i in range(150)]
        for place in random.integers(0, 150, 1 + k % 3):
            words[place] = f"x{k}"
        texts.append(" ".join(words))
    compared, candidates = [], similar._candidates
    monkeypatch.setattr(similar, "_candidates", lambda pairs, *rest: compared.append(pairs.count()) or candidates(pairs, *rest))
    found = similar_documents(table(spark, texts), width=4, percent=85).collect()
    sets = [{tuple(w[i : i + 4]) for i in range(147)} for w in map(str.split, texts)]
    least = list(range(400))
    links = [(a, b) for a in range(400) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(400):
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))
    # Hubs join most of the group before pairs are compared.
    assert compared[-1] < len(links) / 5


def test_no_pair_is_compared_twice(spark, monkeypatch):
    # Texts of one group share 910 of 1092 shingles: enough to compare them, too few to link them.
    texts = [" ".join([f"g{k % 4}w{i}" for i in range(913)] + [f"t{k}w{i}" for i in range(91)]) for k in range(20)]
    compared, candidates = [], similar._candidates
    monkeypatch.setattr(similar, "_candidates", lambda pairs, *rest: compared.append(pairs.collect()) or candidates(pairs, *rest))
    found = similar_documents(table(spark, texts), width=4, percent=85).collect()
    assert sorted(r.component_id for r in found) == list(range(20))
    pairs = [(r.a, r.b) for part in compared for r in part]
    assert pairs and len(pairs) == len(set(pairs))


def test_long_texts_with_common_parts_are_not_compared(spark, monkeypatch):
    # Made-up texts of 10 out of 30 blocks: any two share too few to be linked, but more than a short sketch can tell.
    random = np.random.default_rng(5)
    blocks = [" ".join(f"b{k}w{i}" for i in range(400)) for k in range(30)]
    texts = [" ".join(blocks[k] for k in random.choice(30, 10, replace=False)) for _ in range(12)]
    compared, verified = [], similar._verified
    monkeypatch.setattr(similar, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = similar_documents(table(spark, texts), width=4, percent=85).collect()
    assert sorted(r.component_id for r in found) == list(range(12))
    assert compared and not any(compared)


def test_long_key_lists_are_not_broadcast(spark):
    hinted = lambda n: "broadcast" in rows_in(spark.range(9), spark.range(n), "id")._jdf.queryExecution().logical().toString()
    assert hinted(1000) and not hinted(500_000)


def test_mix_tilts_documents_by_size(spark):
    rows = [(k, "word " * (1 + k % 40), "ab"[k % 5 == 0]) for k in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    total = mixed["size"].sum()
    small = mixed[mixed["source_size"] == mixed["source_size"].min()]
    weights = {"a": 5, "b": 1 + 1}
    for size, group in mixed.groupby("source_size"):
        wanted = min(3 * size, total * (weights["b"] if size == small["source_size"].iloc[0] else weights["a"]) / 7)
        assert group["target"].iloc[0] == pytest.approx(wanted)
        assert abs((group["size"] * group["copies"]).sum() - wanted) <= 5


def test_repeated_query_rows_find_all_neighbours(spark):
    vectors = np.random.default_rng(7).normal(size=(50, 8)).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(0, vectors[0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=6).toPandas()
    assert sorted(found["rank"]) == sorted([*range(1, 7)] * 2)
    assert (found.groupby("rank")["vec_id"].nunique() == 1).all()  # both find the same, in the same order


def test_hard_negatives_match_brute_force(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(300, 10)) * 0.1 + np.repeat(random.normal(size=(6, 10)), 50, axis=0)
    labels = random.integers(0, 3, 300)
    rows = [(k, v.tolist(), int(kind)) for k, (v, kind) in enumerate(zip(vectors, labels))]
    odd = [(400, None, 1), (410, [float("inf")] * 10, 1), (420, [1.0] * 10, None), (None, [1.0] * 10, 1)]
    found = hard_negatives(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), F.col("vec_id") % 10 == 0)
    whole, wanted = np.floor(256 * vectors).astype(int), []
    for anchor in range(0, 300, 10):
        scores = whole @ whole[anchor]
        order = np.lexsort((np.arange(300), -scores))
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:5]:
            p = scores[positive]
            near = [k for k in order if labels[k] != labels[anchor] and 80 * p <= 100 * scores[k] <= 100 * p][:5]
            wanted += [(anchor, positive, rank, k, p, scores[k]) for rank, k in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(tuple(map(int, w)) for w in wanted)


def test_automata_count_like_a_dictionary():
    random = np.random.default_rng(9)
    draw = lambda: Counter(tuple("abc"[k] for k in random.integers(0, 3, random.integers(1, 5))) for _ in range(60))
    counts = [draw() for _ in range(3)]
    united = unite([CountAutomaton.loads(CountAutomaton.build(sorted(c.items())).dumps()) for c in counts])
    total = sum(counts, Counter())
    assert list(united.entries()) == sorted(total.items())
    asked = CountAutomaton.build((s, 0) for s in sorted({*list(total)[:20], ("z",), ("a", "z")}))
    assert dict(united.compose(asked)) == {s: total[s] for s in list(total)[:20]}


def test_phrases_match_brute_force(spark):
    random = np.random.default_rng(10)
    words = ["new", "York", "city", "a", "\u00e9t\u00e9", "b"]
    texts = [" ".join(random.choice(words, 12)) + ("." if k % 2 else "\n") + "New  york\tcity! x" for k in range(120)]
    rows = [(t, ("en", None)[k % 3 == 0]) for k, t in enumerate(texts)] + [(None, "en"), ("", "fr")]
    found = [tuple(r) for r in collocations(spark.createDataFrame(rows, "text string, lang string"), at_least=10).collect()]
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(own)
            counts.update((lang or "und", *own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    candidates = {k[1:]: 0 for k in counts}
    wanted = []
    for lang in ("en", "und"):
        candidates = {k[1:]: a for k, a in counts.items() if k[0] == lang and len(k) > 2 and a >= 10}
        inside = lambda s, t: len(s) < len(t) and any(t[i : i + len(s)] == s for i in range(len(t)))
        kept = []
        for s, a in candidates.items():
            if not any(inside(s, t) and 100 * f >= 80 * a for t, f in candidates.items()):
                cuts = [(2_000_000 * a // (counts[lang, *s[:k]] + counts[lang, *s[k:]]), k) for k in range(1, len(s))]
                score, k = min(cuts)
                kept.append((-score, -a, " ".join(s).encode(), counts[lang, *s[:k]], counts[lang, *s[k:]]))
        wanted += [(lang, n, p.decode(), -a, left, right, totals[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(kept), 1)]
    assert sorted(found) == sorted(wanted) and found


def test_sequences_of_many_tasks_are_built_into_an_automaton_once(spark):
    # "a b c" is everywhere; "x y" lies in a single task, which spells it though it isn't in its share.
    rows = [(k, "A  b\tc", "en") for k in range(40)] + [(40, "x y. " * 5, "en")]
    texts = spark.createDataFrame(rows, "key long, text string, lang string").repartitionByRange(41, "key")
    texts = texts.withColumn("key", F.lit(7).cast("long"))
    counted = counted_sequences(texts, at_least=5)
    wanted = dict.fromkeys(["a", "b", "c", "a b", "b c", "a b c"], 40) | dict.fromkeys(["x", "y", "x y"], 5)
    assert sorted((r.phrase, r.n) for r in counted.collect()) == sorted(wanted.items())
    built = [e for r in range_automata(counted, 3).collect() for e in CountAutomaton.loads(r.automaton).entries()]
    assert sorted((" ".join(s), n) for s, n in built) == sorted(wanted.items())


def test_network_gradients_match_differences():
    random, net = np.random.default_rng(0), fresh_network()
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, present = random.normal(size=(5, 3, 12)), np.arange(5)[:, None] < np.array([5, 3, 1])
    error, keep = np.array([0.3, -0.7, 1.1]), []
    net.forward(x, present, keep)
    found, _ = net.gradients(error, keep)
    for name in ("in", "past", "look", "focus", "out"):
        weights, place = net.weights[name], tuple(random.integers(0, n) for n in net.weights[name].shape)
        sides = []
        for step in (0.01, -0.02):
            weights[place] += step
            sides.append(float(net.forward(x, present) @ error))
        weights[place] += 0.01
        assert found[name][place] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=0.02, abs=1e-5)


def test_toxic_words_are_learned_in_whole_texts(spark):
    random = np.random.default_rng(12)
    rows, marks = [], []
    for k in range(400):
        words = [f"w{n}" for n in random.integers(0, 200, 120)]
        if k % 2:
            words[100] = words[60] = "grumble" + "xyz"[k % 3]  # stands for an insult, with changing ends
        rows.append((k, " ".join(words)))
        marks.append((k, k % 2))
    docs = spark.createDataFrame(rows + [(-1, None), (-2, ""), (None, "w1")], "doc_id long, text string")
    found = score_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int")).toPandas()
    known = found[found["doc_id"] >= 0]
    assert (known["predicted"] == known["doc_id"] % 2)[known["held_out"]].mean() > 0.9
    assert found["score"].between(0, 1).all() and (found[found["doc_id"] < 0]["score"] == 0).all()

"""Lexical search, hard negatives and licence notices against brute-force versions on small rows."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm import best, hard_negatives, lexical_search, notices, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def test_best_keeps_the_highest_scores_with_the_smallest_ids():
    rng, found, rows = random.Random(3), best.Best(5, 4), []
    for _ in range(30):
        some = [(rng.randrange(5), rng.randrange(-3, 4), rng.randrange(1000)) for _ in range(20)]
        found.add(*(np.array(c) for c in zip(*some)))
        rows += some
    want = sorted(x for g in range(5) for x in sorted(((g, -s, i) for h, s, i in rows if h == g))[:4])
    assert sorted((g, -s, i) for g, s, i in zip(*(c.tolist() for c in found.entries()))) == want


# ---------------------------------------------------------------- hard negatives
def _expected_negatives(rows, anchors, positives=5, negatives=10, low=30, high=90):
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows]
    want = []
    for i, l, v in [r for r in rows if r[0] in anchors]:
        score = {r[0]: sum(a * b for a, b in zip(v, r[2])) for r in rows}
        ranked = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p in [r[0] for r in ranked if r[1] == l and r[0] != i][:positives]:
            window = [r[0] for r in ranked if r[1] != l and low * score[p] <= 100 * score[r[0]] <= high * score[p]]
            want += [(i, p, k + 1, n, score[p], score[n]) for k, n in enumerate(window[:negatives])]
    return sorted(want)


@pytest.mark.parametrize("at_once", [8192, 3])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)  # also with several blocks of anchors
    rng = random.Random(11)
    rows = [(i, rng.randrange(3), [rng.uniform(-1, 2) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, i % 3, [0.5, 0.5, 0.5, 0.5]) for i in range(150)]  # many equal vectors: ties
    odd = [(2000, None, [1.0] * 4), (2001, 1, None), (2002, 1, [1.0, None, 1.0, 1.0]), (2003, 1, [float("nan")] + [1.0] * 3),
           (2004, 2, [float("inf")] + [1.0] * 3), (2005, 2, [9.0, 9.0]), (None, 1, [1.0] * 4), (2006, 0, [])]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    got = hard_negatives.mined(table.repartition(5), F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == _expected_negatives(rows, {r[0] for r in rows if r[0] % 50 == 0})


def test_hard_negatives_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5]), (3, 2, [0.1])], "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in hard_negatives.mined(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mined(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mined(table, F.lit(False)).count() == 0


# ---------------------------------------------------------------- lexical search
def _expected_ranks(documents, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    total, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders, want = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 10 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in set(terms(text)) if t in c)
            scores += [(-score, i)] if score > 0 else []
        want += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(want)


@pytest.mark.parametrize("at_once", [4096, 4])
def test_ranked_search_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "DOCUMENTS_AT_ONCE", 50)
    rng = random.Random(5)
    words = [f"w{int(1.1 ** k)}x{k % 7}" for k in range(90)] + ["Äpfel", "ÄPFEL", "naïve", "7"]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(600)]
    documents += [(600 + i, "The same text, again and AGAIN.") for i in range(40)]
    documents += [(700, None), (701, ""), (702, "... !"), (703, "w1x0-" * 5000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(20, "again the Same text"), (21, None), (22, "unknown")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, rank int").repartition(4)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = lexical_search.ranked(docs, asked)
    assert sorted(map(tuple, got.collect())) == _expected_ranks(documents, items)


def test_search_of_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "b c")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.ranked(docs, items).collect()] == [(None, 1, 1), (None, 2, None)]
    assert lexical_search.ranked(docs.limit(0), items).count() == 0
    assert lexical_search.ranked(docs, items.limit(0)).count() == 0


# ---------------------------------------------------------------- licence notices
def test_edited_notices_are_found_with_their_spans(spark):
    wording = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software"
    texts = {
        1: f"Größe. {wording} and more",
        2: "x " + wording.replace("hereby", "herebi").replace("person", "prson").upper(),
        3: wording.replace("hereby granted, free of charge", "sold"),  # too many edits
        4: "Licensed under CC BY-NC 4.0.",
        5: "Released under the MIT Licence.",
        6: None,
        7: "",
        8: "licensed under the",  # the notice would run on into the next text
        9: "apache license version 2 0",
        10: "so " * 300_000 + "released under the mit license",
    }
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts.items()], "doc_id long, text string, notices string").coalesce(1)
    got = {r.doc_id: r for r in notices.scanned(docs).collect()}
    found = {i: [(n.label, texts[i][n.start : n.end], n.edits) for n in r.notices] for i, r in got.items()}
    assert found[1] == [("mit", wording, 0)]
    assert found[2] == [("mit", texts[2][2:], 2)]
    assert found[3] == found[6] == found[7] == found[8] == found[9] == []
    assert found[4] == [("cc-by-nc", "Licensed under CC BY-NC", 0)]
    assert found[5] == [("mit", "Released under the MIT Licence", 1)]
    assert found[10] == [("mit", "released under the mit license", 0)]
    assert [(p.label, p.word) for p in got[9].phrases] == [("apache", 0)] and got[10].phrases[0].word == 300_003


def test_licence_query_counts_every_phrase(spark, tmp_path):
    rng, phrases = random.Random(2), notices.PHRASES
    words = ["MIT", "license", "Apache", "general", "public", "License", "the", "größe", "x-y"]
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(0, 40)))) for i in range(300)] + [(300, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.scan_licences(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        own, places, labels = terms(text), [], set()
        for phrase, label in phrases.items():
            spelled = phrase.split()
            here = [k for k in range(len(own)) if own[k : k + len(spelled)] == spelled]
            places, labels = places + here, labels | ({label} if here else set())
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert all(set(n) == {"label", "start", "end", "edits"} for n in json.loads(r.notices))

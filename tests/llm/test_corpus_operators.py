"""Corpus operators against brute-force versions on small rows made up for these tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vaultline.llm import (decontamination, language_model, mixing, page_text, personal_data, quality, sharding,
                           shingle_join)
from vaultline.llm.words import word_blocks

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def _texts(seed=1, n=60):
    """Invented texts with exact and near copies, odd white space, and null and empty ones."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 120))) for _ in range(n)]
    near = texts[3].split() + ["extra"]
    return texts + [texts[0], texts[0], " ".join(near), None, "", " \t\n", "É ß\x0b𝔘 x", "one two"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_equal_a_plain_split():
    texts = _texts()
    for at, words in word_blocks(pa.array(texts, pa.string())):
        spelled = words.spelled(np.arange(len(words.text)))
        for i in range(words.texts):
            assert [w for w, t in zip(spelled, words.text) if t == i] == (texts[at + i] or "").encode().lower().split()


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_shuffle_is_a_permutation_with_an_inverse(count):
    places = sharding.place_of(np.arange(count), count)
    assert sorted(places.tolist()) == list(range(count))
    assert sharding.number_at(places, count).tolist() == list(range(count))


def test_shards_are_even_and_gapless(spark, documents):
    rows = sharding.sharded(documents, shards=5).collect()
    again = sharding.sharded(documents.repartition(7), shards=5).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.sharded(documents.limit(0)).count() == 0


def test_mix_reaches_its_targets(documents):
    rows = mixing.queued(documents).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.source, [0, r.target, 0])
        sizes[r.source][0] += r.size
        sizes[r.source][2] += sum(c.taken for c in r.copies)
        assert sum(c.taken for c in r.copies) <= 3 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = sum(v[0] for v in sizes.values()), set()
    while True:  # share again what is above three times a source's size
        rest = total - sum(3 * sizes[s][0] for s in full)
        share = {s: rest * weight[s] / sum(weight[o] for o in order if o not in full) for s in order if s not in full}
        above = {s for s in share if share[s] > 3 * sizes[s][0]}
        if not above:
            break
        full |= above
    for s in order:
        wanted = share.get(s, 3 * sizes[s][0])
        assert sizes[s][1] == pytest.approx(wanted) and abs(sizes[s][2] - wanted) <= 1


def test_join_equals_comparing_all_pairs(documents):
    rows = {r.doc_id: r for r in shingle_join.joined(documents).collect()}
    sets = {}
    for r in documents.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (len(s), root[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in rows.items()}


def test_near_copies_meet_across_blocks_with_and_without_common_ngrams(spark):
    text = [f"w{i}" for i in range(200)]
    common = "one two three four five"
    # Two partitions, so two blocks; only the first holds an n-gram that two of its texts share.
    rows = [(1, " ".join(text)), (2, f"{common} six"), (3, f"zero {common}"), (4, " ".join(text[:-3])), (5, "other"), (6, None)]
    documents = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.joined(documents).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 1, 5: 5, 6: 6}


def test_edited_benchmark_passage_is_found(spark):
    r = random.Random(5)
    item = [f"b{i}" for i in range(40)]
    edited = item[:12] + ["changed"] + item[13:30] + item[31:]
    other = [f"x{r.randint(0, 99)}" for _ in range(200)]
    docs = spark.createDataFrame([(1, " ".join(other + edited + other)), (2, " ".join(other)), (3, None),
                                  (4, " ".join(reversed(item)))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert [(x.doc_id, x.item_id) for x in decontamination.contaminated(docs, items).collect()] == [(1, 7)]


@pytest.mark.parametrize("length", [16, 30])
def test_benchmark_passage_with_every_fifth_word_changed_is_found(spark, length):
    item = [f"b{i}" for i in range(length)]
    edited = [f"changed{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(["before", *edited, "after"])), (2, "before after")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(x.doc_id, x.item_id) for x in decontamination.contaminated(docs, items).collect()] == [(1, 7)]


def test_word_probability_sums_over_segmentations():
    logs = {"▁": -1.0, "a": -0.5, "b": -0.7, "▁a": -0.9, "ab": -0.8}
    pieces = language_model.Pieces(logs, [-300.0] * 256, -1.0, 2)
    ways = [("▁", "a", "b"), ("▁a", "b"), ("▁", "ab")]
    assert 10 ** language_model.word_log10("ab", pieces) == pytest.approx(sum(10 ** sum(logs[p] for p in w) for w in ways))


def test_page_text_leaves_the_template_out(spark):
    page = ('<html><head><title>t</title><script>var x="<p>no</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>'
            '<div class="cookie notice">Accept</div><article><h1>Head {0}</h1><p>One &amp; <b>two</b>\n {0}<p>Three</article>'
            '<section id="comments"><p>Nice {0}</p></section><footer>End</footer>')
    rows = [(i, "http://a.example/x", page.format(i), "old") for i in range(4)] + [(9, None, None, None), (10, "", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert found == {**{i: f"Head {i}\nOne & two {i}\nThree" for i in range(4)}, 9: "", 10: ""}


def test_pages_without_article_keep_their_text(spark):
    plain = "<body><div><h1>{0}</h1></div><section><p>{1}</p></section><div><h2>Shop</h2></div></body>"
    pages = [("http://a.example/1", "<body><article><p>Long read</p></article></body>", "Long read"),
             ("http://a.example/2", plain.format("Head", "Body"), "Head\nBody\nShop"),
             (None, "<article><p>Elsewhere</p></article>", "Elsewhere"), (None, "<p>No address</p>", "No address")]
    copy = plain.format("Same", "One page")
    pages += [(f"http://b.example/{i}", copy, "Same\nOne page\nShop") for i in range(6)]
    pages += [(f"http://c.example/{i}", plain.format("Same", f"Page {i}"), f"Page {i}") for i in range(6)]
    rows = [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: text for i, (_, _, text) in enumerate(pages)}


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar">{}</body>', '<body class="no-sidebar"><div class="content-social">{}</div></body>',
    '<body><form id="page"><nav>Menu</nav>{}<div class="ad">Buy</div></form></body>', '<body><div class="widget">{}</div>Shop</body>',
    '<body class="menu">{}<div class="ad">Buy</div></body>'])
def test_names_and_forms_around_the_article_keep_it(page):
    article = "<article><p>The whole story</p><div class='sidebar'>More</div></article>"
    assert page_text.main_text(list(page_text.blocks(page.format(article)))) == "The whole story"
    if "widget" not in page:
        assert page_text.main_text(list(page_text.blocks(page.format("<p>The whole story</p>")))) == "The whole story"


def test_personal_data_base_spans(spark):
    # Invented addresses and numbers; the card number is a public test number.
    texts = ["mail a.b@c.example_d@e.example now", "ip 1.2.3.4.5.6.7.8 and 300.1.1.1", "pay 4111 1111 1111 1111 x 4111111111111112",
             "call +1 (651) 555-8500 or +12", "𝔘 x@y.example", None, "", "1" * 3000 + "@" + "b." * 3000 + "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.redactions(docs).select("doc_id", personal_data.listed(F.col("base")).alias("spans")).collect()
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    for r in rows:
        assert r.spans == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items()
                                   for m in re.finditer(p, texts[r.doc_id] or "") if passes(k, m[0]))


def test_personal_data_in_other_forms_is_added(spark):
    # All addresses and numbers are made up for this test.
    r = random.Random(3)
    texts = [f"text {i} call +1 651 555 {r.randint(1000, 9999)} or mail user{i}@shop.example now, {r.randint(1, 99)} of "
             f"{r.randint(100, 999)} sold in {r.randint(1990, 2030)}-{r.randint(10, 99)} by {r.randint(10, 28)}/10/2020" for i in range(300)]
    missed = {300: ("call 1 651 555 1234 today", "phone:5:19"), 301: ("write to ann[at]shop.example today", "email:9:28"),
              302: ("write to bob [at] shop (dot) example today", "email:9:36")}
    docs = spark.createDataFrame([*enumerate(texts), *((i, t) for i, (t, _) in missed.items())], "doc_id long, text string")
    rows = personal_data.redactions(docs).select("doc_id", personal_data.listed(F.col("added")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in rows if r.spans} == {i: spans for i, (_, spans) in missed.items()}


def test_quality_measures_and_exact_binomial(spark, documents):
    text = "a b c\na b c\nd *# e a b c\n\n"
    row = quality.measured(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 13, 2, 1, 9)
    assert quality.measured(documents).where("text is null").first().n_words == 0
    below = spark.range(1).select(quality.binomial_below(F.lit(2), F.lit(300), 0.02)).first()[0]
    exact = 0.98**300 + 300 * 0.02 * 0.98**299 + 300 * 299 / 2 * 0.02**2 * 0.98**298
    assert below == pytest.approx(exact, rel=1e-6)

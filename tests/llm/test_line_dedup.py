"""Fuzzy repeated lines on small texts made up for this test."""

import random

from vaultline.llm import line_dedup


def test_first_of_similar_lines_stays(spark):
    line = " ".join(f"word{i}" for i in range(40))
    texts = ["\n".join([line, "own line of one"]), "\n".join(["other words here", line.replace("word39", "changed")]), None, "",
             "own line of one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.repeated) for r in line_dedup.repeated(docs).collect()}
    assert found == {0: (2, []), 1: (2, [1]), 2: (0, []), 3: (0, []), 4: (1, [0])}


def test_short_lines_with_one_changed_character_repeat(spark):
    lines = ["Subscribe to our newsletter for updates!", "Subscribe to our newsletter for updates.",
             "All rights reserved by the shop since 2019", "All rights reserved by thy shop since 2019",
             "Click here to read the whole story now", "Nothing in this line stands in another one"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated(docs).collect() if r.repeated} == {1, 3}


def _set(line):
    return {line[i:i + line_dedup.LENGTH] for i in range(max(1, len(line) - line_dedup.LENGTH + 1))}


def test_repeats_equal_comparing_all_lines(spark):
    r = random.Random(5)
    words = [f"{a}{b}ß"[: r.randint(2, 3)] + str(r.randint(0, 99)) for a in "abcdé" for b in "xyz𝔘"]
    lines = [" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(60)]
    for line in lines[:30]:
        at = r.randrange(len(line))
        lines.append(line[:at] + "Q" + line[at + 1:])
    r.shuffle(lines)
    texts = ["\n".join(["", *lines[i:i + 4], " \t"]) + "\r" for i in range(0, len(lines), 4)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, line long")
    docs = docs.union(docs.limit(2))
    found = {r.doc_id: r.repeated for r in line_dedup.repeated(docs).collect()}

    sets, root = [_set(line.lower()) for line in lines], list(range(len(lines)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
    again = [i for i, x in enumerate(root) if x != i]
    assert len(again) > 15
    assert found == {d: [i % 4 + 1 for i in again if i // 4 == d] for d in range(len(texts))}


def test_empty_table_gives_no_rows(spark):
    assert line_dedup.repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_unrelated_long_lines_are_not_compared(spark, monkeypatch):
    r = random.Random(3)
    syllables = ["the", "ing", "er", "on ", "re", "an", "st ", "ti", "ou", "ha", "nd ", "wh", "ly ", "es", "ble", "sh"]
    lines = ["".join(r.choices(syllables, k=300)) for _ in range(300)]
    lines.append(lines[0].replace("wh", "wy", 2))
    compared, similar = [], line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.repeated(docs).collect() if r.repeated] == [300]
    assert sum(compared) < len(lines)

"""Columns of the corpus queries against brute-force versions, on rows made up for the tests."""

import hashlib
import re

from vaultline.llm import queries

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _digits(found):
    return re.sub("[^0-9]", "", found)


def _luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _personal(text):
    checks = [
        ("email", EMAIL, lambda x: True),
        ("ip", IP, lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", CARD, lambda x: 13 <= len(_digits(x)) <= 19 and _luhn(_digits(x))),
        ("phone", PHONE, lambda x: 9 <= len(_digits(x)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in checks for m in p.finditer(text or "") if ok(m.group())]


def test_personal_data_counts_are_per_kind(spark, tmp_path):
    rows = [
        (1, "ä a@b.de, c.d@e-f.org and card 4111 1111 1111 1111 of 10.0.0.1"),
        (2, "+49 (30) 123456-7 or +1 212 555 0100, not 300.1.1.1 nor 4111 1111 1111 1112"),
        (3, None), (4, ""), (5, "nothing here"), (6, "x@y.z " * 3000),
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.find_personal_data(spark, str(tmp_path)).collect()}
    for i, text in rows:
        spans, r = _personal(text), got[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_mix_takes_nothing_from_a_source_without_words(spark, tmp_path):
    rows = [(i, "a b c " * (i % 5), "big") for i in range(50)] + [(100 + i, "x y", None) for i in range(10)]
    rows += [(200, None, "silent"), (201, "", "silent"), (202, " \n", "silent")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.mix_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    sizes = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    assert {i: r.size for i, r in got.items()} == sizes
    for source in ("big", None, "silent"):
        own = [got[i] for i, _, s in rows if s == source]
        assert {r.source_size for r in own} == {sum(sizes[r.doc_id] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(r.taken <= 3 * r.size for r in own)
    assert sum(r.taken for r in got.values()) == sum(sizes.values())

import datetime as dt

from pyspark.sql import functions as F

from vaultline.operators.loading import FeedSpec, Field, landed_rows, typed_load

SPEC = FeedSpec("webshop", "kunde", (Field("kundeid"), Field("name"), Field("geburtsdatum", "date"),
                                     Field("rabatt", "decimal", 28, 10)),
                key=("kundeid",), dup_key=("kundeid",), landed_table="kunde", may_repeat=True)
PATH = "ldts/webshop/kunde/b000/kunde_20220313_20220314_080000.csv"


def _load(spark, rows):
    df = spark.createDataFrame([(*r, PATH) for r in rows],
                               "kundeid string, name string, geburtsdatum string, rabatt string, row_number long, "
                               "file_name string")
    return {r.row_number: r for r in typed_load(landed_rows(df, SPEC), SPEC).collect()}


def test_checks_and_typing(spark):
    # made-up customer rows for the test, with blanks, bad dates, repeated keys and a row landed twice
    rows = [
        (" 1 ", "Anna", "01.02.1990", "2.5", 1),
        ("1", "Anna B", "01.02.1990", None, 2),
        ("2", "Ben", "31.02.2022", "x3", 3),
        ("", "Nobody", None, None, 4),
        (None, "Nobody2", None, None, 5),
        ("3", "Cleo", "  ", "", 6),
        ("3", "Cleo", "  ", "", 6),
    ]
    out = _load(spark, rows)
    assert len(out) == 6
    r1, r2, r3, r4, r5, r6 = (out[i] for i in range(1, 7))
    assert r1.kundeid == "1" and r1.is_check_ok and r1.rabatt is not None and r1.chk_all_msg == []
    assert r1.ldts == dt.datetime(2022, 3, 14, 8) and r1.edts_in == dt.date(2022, 3, 13) and r1.rsrc == PATH
    assert not r2.is_dub_check_ok and r2.is_key_check_ok and not r2.is_check_ok
    assert r3.geburtsdatum is None and r3.rabatt is None and r3.is_dub_check_ok and not r3.is_check_ok
    assert any("type_check" in m for m in r3.chk_all_msg)
    assert not r4.is_key_check_ok and r4.is_dub_check_ok
    assert not r5.is_key_check_ok and not r5.is_dub_check_ok
    assert len(r5.chk_all_msg) == 2
    assert r6.is_check_ok and r6.geburtsdatum is None


def test_error_type_examples(spark):
    rows = [("", "a", None, None, 1), ("", "b", None, None, 2), ("7", "c", "31.02.2022", None, 3)]
    out = _load(spark, rows)
    kinds = []
    for i in (1, 2, 3):
        r = out[i]
        if not r.is_key_check_ok and not r.is_dub_check_ok:
            kinds.append("Key-Error/Duplicate")
        elif not r.is_dub_check_ok:
            kinds.append("Duplicate")
        elif not r.is_key_check_ok:
            kinds.append("Key-Error")
        else:
            kinds.append("Type-Error")
    assert kinds == ["Key-Error", "Key-Error/Duplicate", "Type-Error"]


def test_line_feed_wrong_field_count(spark):
    from vaultline.operators.loading import line_rows
    from vaultline.functions.text import split_escaped

    spec = FeedSpec("webshop", "ref_produkt_typ", (Field("typ"), Field("bezeichnung")), key=("typ",), dup_key=("typ",))
    path = "ldts/webshop/ref_produkt_typ/b000/ref_produkt_typ_20220314_20220314_080000.csv"
    lines = spark.createDataFrame([(path, 2, "1;Saatgut"), (path, 3, r"5;Dünger\; organisch"), (path, 4, "9")],
                                  "file_name string, line_no long, line string")
    raw = line_rows(lines.withColumn("fields", split_escaped(F.col("line"))), spec)
    out = {r.row_number: r for r in typed_load(raw, spec).collect()}
    assert out[3].bezeichnung == "Dünger; organisch" and out[3].is_check_ok
    assert out[4].typ is None and not out[4].is_check_ok and out[4].raw_data == "9"

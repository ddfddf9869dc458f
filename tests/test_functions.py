import datetime as dt

from pyspark.sql import functions as F

from vaultline.functions.keys import UNKNOWN_KEY, hash_key, hub_hash, normalise_key
from vaultline.functions.lineage import business_date, delivery_ldts, feed_of_path
from vaultline.functions.text import split_escaped, strict_date, to_decimal


def test_split_escaped(spark):
    rows = [r"3;a\;b", r"4;\N", "", "a;", r"x\\;y", r"p\\N;q", ";", r"Grüße;ß\;ẞ"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r[0] for r in df.select(split_escaped(F.col("line"))).collect()]
    assert got == [
        ["3", "a;b"], ["4", None], [""], ["a", ""], ["x\\", "y"], ["p\\N", "q"], ["", ""], ["Grüße", "ß;ẞ"],
    ]


def _escape(field):
    if field is None:
        return r"\N"
    return field.replace("\\", "\\\\").replace(";", r"\;")


def test_split_round_trip(spark):
    lines = ["a;b;c", r"x\;y;\N;z", r"\\\;\;", "  blanks  ;Ünïcødé"]
    df = spark.createDataFrame([(r,) for r in lines], "line string")
    for line, fields in zip(lines, [r[0] for r in df.select(split_escaped(F.col("line"))).collect()]):
        assert ";".join(_escape(f) for f in fields) == line


def test_strict_date_and_decimals(spark):
    df = spark.createDataFrame([("01.03.2022",), ("31.02.2022",), ("1.3.2022",), ("12-03-2022",), ("1.5",), ("x3",),
                                ("1O",), ("-2.5",)], "s string")
    out = df.select(strict_date(F.col("s")).alias("d"), to_decimal(F.col("s"), 38, 0).alias("n")).collect()
    assert [r.d for r in out] == [dt.date(2022, 3, 1)] + [None] * 7
    assert [r.n for r in out][4:] == [2, None, None, -3]


def test_lineage_from_path(spark):
    p = "ldts/webshop/kunde/b000/kunde_20220313_20220314_080000.csv"
    r = spark.createDataFrame([(p,)], "p string").select(
        business_date(F.col("p")).alias("e"), delivery_ldts(F.col("p")).alias("l"), feed_of_path(F.col("p")).alias("f")
    ).first()
    assert r.e == dt.date(2022, 3, 13)
    assert r.l == dt.datetime(2022, 3, 14, 8, 0, 0)
    assert r.f == "webshop/kunde"


def test_hash_keys(spark):
    df = spark.createDataFrame([("ab", None), (" AB ", None), ("a", None), (None, "a"), (None, None), ("", "")],
                               "a string, b string")
    n = df.select(normalise_key(F.col("a")).alias("a"), normalise_key(F.col("b")).alias("b"))
    r = n.select(hub_hash("a").alias("h1"), hash_key("a", "b").alias("h2")).collect()
    assert r[0].h1 == r[1].h1 and r[0].h1 != UNKNOWN_KEY
    assert r[2].h2 != r[3].h2
    assert r[4].h2 == UNKNOWN_KEY and r[5].h2 == UNKNOWN_KEY
    assert all(len(x.h1) == 32 for x in r[:4])

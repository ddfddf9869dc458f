"""Finding personal data in texts: exact patterns, and boosted trees for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual written forms are found
by patterns and checks (base spans).  Looser patterns propose further, overlapping spans.  Gradient
boosted trees rate these by their format and surroundings.  Positive examples are base spans
rewritten into forms that the base patterns miss; negative ones are proposals apart from base spans,
except where the wording shows that they may be personal data.  On held-out proposals each kind gets the lowest
threshold that is precise enough, and a kind without one adds nothing.

Everything runs as built-in column functions and JVM-side trees.  Quantifiers are possessive
wherever that matches the same text, so that long texts need neither deep recursion nor retries.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from .tables import kept

KINDS = ("email", "ip", "card", "phone")
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns of high recall for further spans.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\s?(?:@|[\[(]at[\])])\s?[A-Za-z0-9-]{1,63}+\s?(?:\.|[\[(]dot[\])])\s?[A-Za-z]{2,24}+",
    "ip": r"(?<![0-9A-Za-z.])[0-9]{1,3}+(?:\s?[.,]\s?[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[\x20./_-]{0,2}[0-9]){11,18}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])[(]?[0-9]{1,5}+(?:[\x20().\-/]{0,2}[0-9]{2,6}+){1,5}(?![0-9])",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Share of held-out proposals above a threshold that must be personal data.
PRECISION = 0.98
FEATURES = ("kind", "length", "digits", "groups", "longest", "checksum", "brackets", "dots", "worded", "glued")


def _valid(kind: str, found: Column) -> Column:
    """The check that a base match must pass."""
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _spans(kind: str, pattern: str, text: Column, check, about) -> Column:
    """Spans of all matches that pass ``check``, with fields from ``about`` (match, text before, text after).

    The text between matches gives their places, in code points.
    """
    number, pattern = F.lit(KINDS.index(kind)), F.lit(pattern)
    pieces = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0)),
                        lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))

    def span(at: Column, x: Column) -> Column:
        start = at + F.length(x["gap"])
        return F.struct(number.alias("kind"), start.alias("start"), (start + F.length(x["found"])).alias("end"),
                        *about(x["found"], x["gap"]))

    none = F.filter(F.array(span(F.lit(0), F.struct(F.lit("").alias("gap"), F.lit("").alias("found")))), lambda _: F.lit(False))
    return F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda all_, x: F.when(x["found"].isNull(), all_).otherwise(F.struct(
            (all_["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("at"),
            F.when(check(x["found"]), F.concat(all_["spans"], F.array(span(all_["at"], x)))).otherwise(all_["spans"]).alias("spans"))),
        lambda all_: all_["spans"])


def _rewritten(kind: str, found: Column) -> Column:
    """A base match as it could be written where the base patterns miss it, in one of several ways."""
    way = F.pmod(F.xxhash64(found), F.lit(4))
    if kind == "email":
        at = F.when(way < 2, "[at]").when(way == 2, "(at)").otherwise(" [at] ")
        name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
        return F.concat(name, at, F.when(way % 2 == 0, domain).otherwise(F.regexp_replace(domain, r"\.", "(dot)")))
    if kind == "ip":
        return F.regexp_replace(found, r"\.", " . ")
    if kind == "card":
        fours = F.regexp_replace(F.regexp_replace(found, "[^0-9]", ""), "([0-9]{4})(?=[0-9])", "$1.")
        return F.when(way < 2, fours).otherwise(F.translate(fours, ".", "/"))
    plain = F.regexp_replace(found, r"^\+", "")
    return F.when(way < 3, plain).otherwise(F.regexp_replace(plain, r"[\x20-]", "."))


def _example(kind: str, found: Column, gap: Column) -> list[Column]:
    """Description of a base match in another form, as the looser pattern would propose it."""
    return _described(F.regexp_extract(_rewritten(kind, found), PROPOSALS[kind], 0), gap)


def _described(found: Column, gap: Column) -> list[Column]:
    """Format and context of a proposal, as numbers."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
    before = F.lower(F.right(gap, F.lit(24)))
    values = {
        "length": F.length(found), "digits": F.length(digits), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "checksum": (F.length(digits) >= 13) & F.call_function("luhn_check", digits), 
        "brackets": found.contains("("), "dots": found.contains("."), "worded": found.rlike(r"[\[(]at[\])]"),
        "named": before.rlike(r"(?:tel|phone|fax|mobil|call|mail|contact|card|visa|addr|host|\bip)[a-z]*[^a-z]{0,4}$"),
        "glued": before.rlike(r"[a-z0-9=_\"-]$"),
    }
    return [F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in values.items()]


def found_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (a number per row), ``base``, ``examples`` and ``proposals`` of every text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    at_sign, digit = F.col("at_sign"), F.col("digit")
    rows = documents.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"),
                            text.contains("@").alias("at_sign"), text.rlike("[0-9]").alias("digit"))

    def searched(patterns: dict, check, about) -> Column:
        parts = []
        for kind, pattern in patterns.items():
            spans = _spans(kind, pattern, F.col("text"), lambda x, k=kind: check(k, x), lambda x, gap, k=kind: about(k, x, gap))
            worth = (at_sign | F.col("text").rlike(r"[\[(]at[\])]")) if kind == "email" else digit
            parts.append(F.when(worth, spans))
        return F.flatten(F.array_compact(F.array(*parts)))

    return rows.select("doc_id", "row", searched(BASE, _valid, lambda *_: []).alias("base"),
                       searched(BASE, _valid, _example).alias("examples"),
                       searched(PROPOSALS, lambda *_: F.lit(True), lambda _, found, gap: _described(found, gap)).alias("proposals"))


def _trained(proposals: DataFrame):
    """Boosted trees, and a threshold per kind, from all proposals with a ``label``; None without both labels."""
    part = F.xxhash64("row", "start", "kind")
    examples = kept(proposals.withColumn("held_out", F.pmod(F.shiftright(part, 32), F.lit(3)) == 0), "examples")
    if examples.where("not held_out").select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=8, maxDepth=3, maxBins=16, seed=1)
    model = trees.fit(_vectors(examples.where("not held_out")))
    steps = F.explode(F.array(*[F.lit(x / 20) for x in range(10, 20)])).alias("threshold")
    rated = _rated(model, examples.where("held_out")).select("kind", "label", "probability", steps)
    precise = rated.where("probability >= threshold").groupBy("kind", "threshold").agg(F.avg("label").alias("right"))
    return model, {int(r["kind"]): r["threshold"] for r in precise.where(F.col("right") >= PRECISION).groupBy("kind").agg(
        F.min("threshold").alias("threshold")).collect()}


def _vectors(proposals: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(proposals)


def _rated(model, proposals: DataFrame) -> DataFrame:
    return model.transform(_vectors(proposals)).withColumn("probability", vector_to_array("probability")[1])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redactions(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans (``kind`` as a number in :data:`KINDS`, ``start``, ``end``) of every text.

    Places are code points, the end exclusive.  Added spans overlap neither base spans nor each other;
    of those that would, the likelier stays.  A null or empty text has no spans; repeated rows are
    kept; an empty table gives an empty result; other columns are left out.
    """
    found = kept(found_spans(documents), "spans")
    proposals = found.select("row", "base", F.inline("proposals"))
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    new = proposals.where(~overlaps).drop("base")
    examples = found.select("row", F.inline("examples")).where("length > 0").withColumn("label", F.lit(1.0)).unionByName(
        new.where("named = 0 and worded = 0").withColumn("label", F.lit(0.0)))
    trained = None if new.isEmpty() else _trained(examples)
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    if trained is None or not trained[1]:
        return found.select("doc_id", "base", none.alias("added"))
    model, thresholds = trained
    least = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[F.col("kind").cast("int")]
    chosen = _rated(model, new).where(F.col("probability") >= least).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("probability"), "kind", "start", "end"))).alias("likely"))
    apart = F.aggregate("likely", none, lambda taken, s: F.when(
        F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])), taken).otherwise(
        F.concat(taken, F.array(F.struct(s["kind"].cast("int").alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))))
    return found.join(chosen.select("row", apart.alias("added")), "row", "left").select(
        "doc_id", "base", F.coalesce("added", none).alias("added"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of the non-overlapping ``spans`` replaced by its kind in angle brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    done = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda all_, s: F.struct(F.greatest(all_["at"], s["end"]).alias("at"), F.when(s["start"] < all_["at"], all_["out"]).otherwise(
            F.concat(all_["out"], F.substring(text, all_["at"] + 1, s["start"] - all_["at"]), F.get(names, s["kind"]))).alias("out")))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

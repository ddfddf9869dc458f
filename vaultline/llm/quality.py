"""Quality rules whose cutoffs keep the false rejection of good documents under a set limit.

Every rule measures a share that is high in junk.  For each stratum and rule, cutoffs are tried from
lax to strict on labelled documents.  A cutoff counts as safe if the exact binomial test rejects
that it loses more good documents than allowed, and all laxer ones are safe as well.  This fixed
order needs no correction for the number of cutoffs; the level is divided by the number of strata
and rules (Bonferroni).  Among safe cutoffs the one that catches most junk is used.  A stratum with
too few labels gets no cutoff, and so loses nothing.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import hinted, kept

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Share measured by each rule, and the cutoffs tried, from lax to strict.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols per word": ("n_symbols / n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1)),
    "capitals among letters": ("n_capitals / word_chars", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeated lines per line": ("n_dup_lines / n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeated words per word": ("n_repeat_words / n_words", (0.45, 0.4, 0.35, 0.3, 0.25)),
    "characters per word": ("word_chars / n_words", (40.0, 30.0, 20.0, 15.0, 12.0)),
}


def _count_of(characters: str, text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """Add counts of the whole ``text`` to every document; null counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of these, equal to an earlier one), ``n_repeat_words`` (words in a run of three
    that occurs again in the text) and ``base_failed`` (under 50 words, or over half of them
    repeated).  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    rows = documents.select(
        F.struct("*").alias("row"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS, text).alias("n_symbols"), _count_of(UPPER, text).alias("n_capitals"),
    )
    # Runs of three words, as a hash whose lowest bits give way to the run's place, in order of the
    # hash: equal runs are neighbours.
    places = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("words") + 1.0))).cast("long") - 1
    rows = rows.withColumn("places", places).withColumn("hashed", F.bitwise_not("places"))
    run = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(
        F.col("hashed")) + i)
    rows = rows.withColumn("runs", F.sort_array(F.slice(run, 1, F.greatest(F.size("words") - 2, F.lit(0)))))

    def alike(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseAND(F.col("hashed")) == y.bitwiseAND(F.col("hashed")), F.lit(False))

    again = F.filter("runs", lambda x, i: alike(x, F.get("runs", i + 1)) | alike(x, F.get("runs", i - 1)))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.col("places")))))
    covered = F.aggregate(
        F.transform("again", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("again", i + 1) - x, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    names = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed")
    return rows.select(
        *[F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in names],
        F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _ln_factorial(n: Column) -> Column:
    """Exact up to 20, then Stirling's series, which is right to 12 digits there."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.ln(x) - x + F.ln(x * 6.283185307179586) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_below(k: Column, n: Column, p: float) -> Column:
    """Probability of ``k`` successes or fewer in ``n`` trials; 1 where ``k`` is above the mean.

    Terms more than ten standard deviations below ``k`` are too small to count.
    """
    width = (10 * F.sqrt(n * p) + 20).cast("long")

    def term(j: Column) -> Column:
        ways = _ln_factorial(n) - _ln_factorial(j) - _ln_factorial(n - j)
        return F.exp(ways + j * F.ln(F.lit(p)) + (n - j) * F.ln(F.lit(1 - p)))

    terms = F.transform(F.sequence(F.greatest(F.lit(0).cast("long"), k - width), k), term)
    return F.when(k > n * p, 1.0).otherwise(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x))


def safe_cutoffs(labelled: DataFrame, stratum: str, limit: float = 0.02, level: float = 0.05) -> DataFrame:
    """``stratum`` and ``cutoffs`` (rule to cutoff) from measured documents with a ``quality`` of 0 or 1.

    With probability 1 - ``level`` all rules together lose at most a share ``limit`` of the good
    documents of every stratum that pass the base rules.
    """
    tried = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(i).alias("step"), F.lit(cut).alias("cutoff"), (F.expr(share) > cut).alias("over"))
                      for name, (share, cuts) in RULES.items() for i, cut in enumerate(cuts)])
    good = F.col("quality") == 1
    counts = (
        labelled.where(~F.col("base_failed") & F.col("quality").isNotNull())
        .select(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), good.alias("good"), F.inline(tried))
        .groupBy("stratum", "rule", "step", "cutoff")
        .agg(F.count_if("good").alias("n"), F.count_if(F.col("good") & F.col("over")).alias("lost"),
             F.count_if(~F.col("good") & F.col("over")).alias("caught"))
    )
    counts = kept(counts, "cutoffs")
    tests = max(1, counts.select("stratum").distinct().count() * len(RULES))
    risk = binomial_below(F.col("lost"), F.col("n"), limit / len(RULES))
    laxer = Window.partitionBy("stratum", "rule").orderBy("step")
    best = F.max_by("cutoff", F.struct(F.col("caught") - F.col("lost"), -F.col("step")))
    return (
        counts.withColumn("safe", F.min(((risk <= level / tests) & (F.col("n") > 0)).cast("int")).over(laxer))
        .where("safe = 1").groupBy("stratum", "rule").agg(best.alias("cutoff"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judged(measures: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``kept``: false if the base rules fail or a share lies above its stratum's cutoff."""
    over = [F.coalesce(F.expr(share) > F.col("__cutoffs")[name], F.lit(False)) for name, (share, _) in RULES.items()]
    bad = F.col("base_failed")
    for rule in over:
        bad = bad | rule
    few = hinted(kept(cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs")), "cutoffs"))
    rows = measures.join(few, F.coalesce(F.col(stratum).cast("string"), F.lit("")) == F.col("__stratum"), "left")
    return rows.select(*[f"`{c}`" for c in measures.columns if c.lower() != "kept"], (~bad).alias("kept"))

from pyspark.sql import functions as F

from vaultline.llm.personal_data import FEATURES, _trained


def test_thresholds_come_from_all_examples(spark):
    """A rare kind counts even if every second example, by hash, holds none of it."""
    rows = spark.range(21_000).select(F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(0).alias("kind")).unionByName(
        spark.range(30_000, 31_000).select(F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(3).alias("kind")).where(
            F.pmod(F.xxhash64("row", "start", "kind"), F.lit(2)) == 1))
    label = (F.col("row") % 2).cast("double")
    features = [(label * 10 if name == "length" else F.lit(0.0)).alias(name) for name in FEATURES if name != "kind"]
    _, thresholds = _trained(rows.select("*", label.alias("label"), *features))
    assert set(thresholds) == {0, 3}

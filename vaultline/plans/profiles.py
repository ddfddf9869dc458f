"""Profile of delivered columns, each delivery against the one before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.lineage import delivery_ldts
from vaultline.functions.text import blank_to_null
from vaultline.plans.feeds import FEEDS
from vaultline.plans.warehouse import Warehouse


def delivery_profile(wh: Warehouse) -> DataFrame:
    """Counts, lengths and new or vanished values of every column of every delivery.

    Values are the delivered text, trimmed, empty text being NULL.  They are counted per delivery first.
    Each distinct value then stands once for its own delivery and once for the next one as an earlier
    value, so new and vanished values show in one grouping.
    """
    delivery, frames = ["feed", "ldts"], []
    for spec in FEEDS:
        rows = wh.source.rows(spec, list(wh.source.files(spec)))
        if spec.may_repeat:
            rows = rows.distinct()
        columns = F.array(*[F.struct(F.lit(n).alias("column_name"), blank_to_null(F.col(n)).alias("value")) for n in spec.names])
        frames.append(rows.select(F.lit(f"{spec.system}/{spec.entity}").alias("feed"), delivery_ldts(F.col("file_name")).alias("ldts"),
                                  F.inline(columns)))
    counted = reduce(lambda a, b: a.unionByName(b), frames).groupBy(*delivery, "column_name", "value").agg(F.count("*").alias("n"))
    wh.store.overwrite("delivered_values", counted)
    values = wh.store.read("delivered_values")

    deliveries = values.select(*delivery).distinct()
    of_feed = Window.partitionBy("feed").orderBy("ldts")
    deliveries = deliveries.select(*delivery, F.lead("ldts").over(of_feed).alias("next"), F.lag("ldts").over(of_feed).isNull().alias("first"))
    now = values.withColumn("here", F.lit(True))
    before = values.where("value is not null").join(F.broadcast(deliveries.where("next is not null")), delivery).select(
        "feed", F.col("next").alias("ldts"), "column_name", "value", F.lit(True).alias("earlier"))
    both = now.unionByName(before, allowMissingColumns=True).groupBy(*delivery, "column_name", "value").agg(
        F.max("n").alias("n"), F.max("here").alias("here"), F.max("earlier").alias("earlier"))
    given, length = F.col("here") & F.col("value").isNotNull(), F.when(F.col("here"), F.length("value"))
    found = both.groupBy(*delivery, "column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count_if(given).alias("n_distinct"), F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        F.count_if(given & F.col("earlier").isNull()).alias("_new"), F.count_if(F.col("here").isNull()).alias("_gone"))
    later = ~F.col("first")
    return found.join(F.broadcast(deliveries), delivery).select(
        *delivery, "column_name", "n_rows", "n_null", "n_distinct", "min_length", "max_length",
        F.when(later, F.col("_new")).alias("n_new"), F.when(later, F.col("_gone")).alias("n_gone"))

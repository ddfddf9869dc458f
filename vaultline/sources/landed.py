"""Landed deliveries.

Two shapes reach the warehouse:

* landed tables: one Parquet table per feed, every delivered value as text,
  plus ``file_name`` (delivery path) and ``row_number`` (data line in it);
* raw lines: ``(file_name, line_no, line)`` of ``;``-delimited files with a
  header line, backslash escapes and ``\\N`` for NULL.

Both are read by position with declared schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.lineage import feed_of_path
from vaultline.functions.text import split_escaped
from vaultline.operators.loading import FeedSpec, landed_rows, line_rows


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed Parquet table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def scan_delivery_lines(lines: DataFrame) -> DataFrame:
    """Split raw delivery lines into positional fields.

    One row per data line (``line_no > 1``) with ``feed`` ('<system>/<entity>'),
    the escape-aware ``fields``, ``n_fields``, the file's ``header_fields`` and
    ``field_count_ok`` (field count equals the header's).  The header side is
    one row per file; Spark's adaptive planner broadcasts it when it is small.
    """
    split = lines.select("file_name", "line_no", "line", split_escaped(F.col("line")).alias("fields"))
    headers = split.filter(F.col("line_no") == 1).select(
        "file_name", F.col("fields").alias("header_fields")
    )
    data = split.filter(F.col("line_no") > 1)
    return data.join(headers, "file_name", "left").select(
        "file_name",
        "line_no",
        feed_of_path(F.col("file_name")).alias("feed"),
        "fields",
        F.size("fields").cast("int").alias("n_fields"),
        "header_fields",
        F.coalesce(F.size("fields") == F.size("header_fields"), F.lit(False)).alias("field_count_ok"),
    )


class LandedTables:
    """Deliveries kept in landed tables.

    ``read`` returns a landed table by name; by default the Parquet tables of ``root``.
    """

    def __init__(self, spark: SparkSession, root: str = "", read=None):
        self.read = read or (lambda table: read_landed(spark, root, table))

    def files(self, spec: FeedSpec) -> dict[str, int]:
        """Delivery files of a feed with their number of rows, which tells when more of a file has landed."""
        rows = self.read(spec.landed_table or "feed_lines").where(F.col("file_name").startswith(spec.path_prefix))
        return {r["file_name"]: r["count"] for r in rows.groupBy("file_name").count().collect()}

    def rows(self, spec: FeedSpec, files: list[str]) -> DataFrame:
        """Raw rows of some files of a feed."""
        rows = self.read(spec.landed_table or "feed_lines").where(F.col("file_name").isin(files))
        if spec.landed_table:
            return landed_rows(rows, spec)
        return line_rows(rows.where("line_no > 1").withColumn("fields", split_escaped(F.col("line"))), spec)

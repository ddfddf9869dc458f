"""Stream landed delivery rows into the vault with the batch operators.

The landed table is read as a file stream.  Each micro-batch is first kept in a landing table, one
partition per batch, written with partition overwrite so that a replayed batch lands the same rows
again.  An ordinary warehouse run then takes every delivery file of which more rows have landed than
were loaded.  What such a run has to correct, it loads again from the earliest changed delivery on.

The tables therefore equal a batch load of everything landed so far, however rows are cut into
micro-batches, in whatever order deliveries arrive and wherever the stream was stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.loading import FeedSpec
from vaultline.plans.warehouse import RunSettings, Warehouse
from vaultline.sources.history import HistoryStore
from vaultline.sources.landed import LandedTables
from vaultline.sources.store import TableStore, _fs, work_root


class DeliveryStream:
    """Landing table, vault and batch handler of one feed's stream, all below ``root``."""

    def __init__(self, spark: SparkSession, spec: FeedSpec, root: str, settings: RunSettings | None = None):
        self.spec, self.checkpoint = spec, f"{root.rstrip('/')}/checkpoint"
        self.landing = TableStore(spark, f"{root.rstrip('/')}/landing")
        source = LandedTables(spark, read=lambda table: self.landing.read("rows").drop("batch_id"))
        self.warehouse = Warehouse(spark, "", HistoryStore(spark, f"{root.rstrip('/')}/vault"), settings or RunSettings(), source)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler; a batch may come again after a stop."""
        self.landing.replace_partitions("rows", batch.withColumn("batch_id", F.lit(batch_id)), ["batch_id"])
        self.warehouse.run(feeds=[self.spec])


def stream_feed(spark: SparkSession, landed_path: str, spec: FeedSpec, root: str | None = None,
                settings: RunSettings | None = None, max_files_per_trigger: int | None = None) -> Warehouse:
    """Stream the landed rows at ``landed_path`` into a vault and wait until everything is consumed.

    ``root`` holds checkpoint, landing table and vault; a later call with the same ``root`` goes on
    from there.  By default it is a new folder in the session's shared work folder.  Returns the
    warehouse whose tables hold the result.
    """
    handler = DeliveryStream(spark, spec, root or f"{work_root(spark)}/stream-{uuid.uuid4().hex[:12]}", settings)
    reader = spark.readStream.schema(spark.read.parquet(landed_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, landed_path)
    if fs.isFile(p):
        # a landed table kept as one file: watch its folder for that file name
        reader = reader.option("pathGlobFilter", p.getName())
        landed_path = p.getParent().toString()
    query = (
        reader.parquet(landed_path).writeStream.foreachBatch(handler.handle)
        .option("checkpointLocation", handler.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler.warehouse

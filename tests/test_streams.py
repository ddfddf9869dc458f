"""Streams that are cut anywhere, stopped and started again fill the vault like one batch."""

from pyspark.sql import functions as F

from vaultline.plans import jobs
from vaultline.plans.feeds import BESTELLUNG, ROADSHOW
from vaultline.streaming import stream_feed

TABLES = {
    BESTELLUNG: ["load_webshop_bestellung", "order_ws_status", "order_ws_sat", "order_customer_ws_effectivity"],
    ROADSHOW: ["load_roadshow_bestellung", "position_rs_sat", "order_rs_tracking", "order_associationpartner_rs_effectivity"],
}


def _rows(wh, name):
    columns = sorted(c for c in wh.table(name).columns)
    return sorted(map(repr, wh.table(name).select(*columns).collect()))


def test_split_late_and_restarted_streams_equal_the_batch_load(spark, small_dir, tmp_path):
    batch = jobs.warehouse(spark, small_dir)
    for spec, tables in TABLES.items():
        landed = spark.read.parquet(f"{small_dir}/{spec.landed_table}.parquet").withColumn(
            "part", F.when(F.col("file_name").contains("_20220321_080000"), F.lit(2)).otherwise(F.pmod(F.hash("row_number"), F.lit(2))))
        folder = f"{tmp_path}/{spec.landed_table}"
        # Two parts of every delivery but one, then that one, late and after a restart.
        for parts in ([0, 1], [2]):
            for part in parts:
                landed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
            wh = stream_feed(spark, folder, spec, root=f"{tmp_path}/{spec.entity}-{spec.system}", max_files_per_trigger=1)
        for name in tables:
            assert _rows(wh, name) == _rows(batch, name), name


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_path):
    from vaultline.streaming import DeliveryStream

    rows = spark.read.parquet(f"{small_dir}/roadshow_bestellung.parquet")
    stream = DeliveryStream(spark, ROADSHOW, str(tmp_path))
    stream.handle(rows, 0)
    once = _rows(stream.warehouse, "position_rs_sat")
    again = DeliveryStream(spark, ROADSHOW, str(tmp_path))  # as after a stop before the batch was noted as done
    again.handle(rows, 0)
    assert _rows(again.warehouse, "position_rs_sat") == once

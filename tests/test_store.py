"""Disk use of table writes, on rows made up for this test."""

import os
import subprocess
import sys
import time

from vaultline.sources.history import HistoryStore
from vaultline.sources.store import TableStore, brief_shuffles

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for folder in folders for _, _, files in os.walk(folder.getPath()) for f in files if f.startswith("shuffle_")}


def test_writes_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    for store in (TableStore.fresh(spark), HistoryStore.fresh(spark)):
        rows = spark.range(10_000).selectExpr("id % 1000 AS k").groupBy("k").count()
        store.overwrite("counts", rows)
        store.append("counts", rows)
    until = time.time() + 5  # executors remove files a moment later
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before


def test_setting_of_the_session_returns_after_overlapping_writes(spark):
    before = spark.conf.get(SETTING)
    first, second = brief_shuffles(spark), brief_shuffles(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(SETTING) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(SETTING) == before


def test_work_tables_go_when_the_application_ends(tmp_path):
    other = tmp_path / "other-file"
    other.write_text("stays")
    program = f"""
from vaultline.session import local_session
from vaultline.sources.history import HistoryStore
spark = local_session(cores=1, checkpoint_dir={str(tmp_path)!r})
store = HistoryStore.fresh(spark)
store.overwrite("numbers", spark.range(5))
assert store.read("numbers").count() == 5
print(store.root)
spark.stop()
"""
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, check=True)
    root = done.stdout.split()[-1]
    assert root.startswith(str(tmp_path))
    until = time.time() + 20  # the JVM ends a moment after Python
    while os.path.exists(root) and time.time() < until:
        time.sleep(0.1)
    assert not os.path.exists(root)
    assert other.read_text() == "stays"

"""Streams equal batch after restarts and replays.

Bronze is split into several files; a first run sees half of them, a restart
from the same checkpoint sees the rest.  A replayed micro-batch is simulated
by removing the last commit marker of the test's own checkpoint.
"""

import glob
import os

import pytest
from pyspark.sql import functions as F
from orderlake.sources import sinks
from orderlake.sources.tables import Tables
from tests.oracle import spark_rows

ONCE = {"availableNow": True}
DIMS = ("products", "coin_rates", "customers", "place_lookup", "schema_registry", "order_records")


@pytest.fixture(scope="module")
def split(spark, sf001, tmp_path_factory):
    """A folder whose bronze table is a directory of four files, written in two steps."""
    folder = str(tmp_path_factory.mktemp("split"))
    t = Tables(spark, sf001)
    for name in DIMS:
        getattr(t, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    bronze = t.bronze_orders.withColumn("_part", F.pmod(F.col("offset"), F.lit(4)))
    parts = [bronze.filter(F.col("_part") == i).drop("_part") for i in range(4)]
    return folder, parts


def add_files(folder, parts):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(os.path.join(folder, "bronze_orders.parquet"))


def ensure_all_files(folder, parts):
    present = len(glob.glob(os.path.join(folder, "bronze_orders.parquet", "*.parquet")))
    if present < len(parts):
        add_files(folder, parts[present:])


def drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def sorted_rows(df):
    return sorted(spark_rows(df), key=repr)


def test_half_moved_batch_is_completed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.range(400).selectExpr("id", "id % 4 as part").repartition(3)
    done = []

    def stop_halfway(fs, source, target):
        """As object storage moves a folder: file by file."""
        files = [f.getPath() for f in fs.listStatus(source)] if fs.getFileStatus(source).isDirectory() else []
        if len(done) == 2 and files:
            fs.mkdirs(target)
            fs.rename(files[0], spark._jvm.org.apache.hadoop.fs.Path(
                target, files[0].getName()))
            raise OSError("simulated crash while a folder is moved")
        done.append(target)
        assert fs.rename(source, target)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(sinks, "_rename", stop_halfway)
        sinks.add_partitions(rows, path, "part", "test", 0)
    assert 0 < spark.read.parquet(path).count() < 400
    for _ in range(2):
        sinks.add_partitions(rows, path, "part", "test", 0)
        stored = spark.read.parquet(path)
        assert stored.count() == stored.select("id").distinct().count() == 400

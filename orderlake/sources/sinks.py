"""Table writes and reads of the tables the jobs produce.

The format of produced tables is ``orderlake.table.format`` in the session
configuration: ``parquet`` (the default, no connector needed) or ``delta``
when the Delta Lake connector is deployed.  Appends merge added columns
(Parquet: readers merge file schemas; Delta: ``mergeSchema`` on write).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import run_dir

FORMAT_KEY = "orderlake.table.format"


def table_format(spark: SparkSession) -> str:
    return spark.conf.get(FORMAT_KEY, "parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a produced table; with ``schema``, columns come typed and ordered by it."""
    fmt = table_format(spark)
    if fmt == "parquet":
        if schema is not None:  # no file needs to be opened to plan the read
            return spark.read.schema(schema).parquet(path)
        return spark.read.option("mergeSchema", "true").parquet(path)
    df = spark.read.format(fmt).load(path)
    if schema is not None:
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty frame when there is none yet."""
    return read(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)


def writer(df: DataFrame, mode: str):
    """A batch writer in the configured format."""
    fmt = table_format(df.sparkSession)
    w = df.write.format(fmt).mode(mode)
    if fmt == "delta" and mode == "append":
        w = w.option("mergeSchema", "true")
    return w


def stream_format(df: DataFrame) -> str:
    return table_format(df.sparkSession)


def cluster_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Hash rows on the date before a date-partitioned write (``REBALANCE``).

    Each task then writes few date folders, so files stay few and large.
    Adaptive execution splits a partition that grows beyond the advisory
    size, so a date holding a large share of the rows is written by several
    tasks rather than one, and merges small ones.
    """
    return df.hint("rebalance", date_col)


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    w = writer(df, "overwrite")
    if table_format(df.sparkSession) == "delta":
        w = w.option("overwriteSchema", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions that ``df`` has rows for (idempotent per partition)."""
    (writer(df, "overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def add_partitions(df: DataFrame, path: str, column: str, writer_id: str, version: int) -> None:
    """Add the partitions of ``df`` that the table lacks; those it has stay as they are.

    Files are written aside, beside the table, and then moved in.  If that stops halfway, the next call with the same
    ``writer_id`` and ``version`` moves the rest of the same files, so every row is there once, also
    on object storage, where a folder moves file by file.  A repeated call gives a stream no new
    files.  Delta recognises the repeated call by itself.
    """
    spark = df.sparkSession
    if table_format(spark) == "delta":
        writer(df, "append").option("txnAppId", writer_id).option("txnVersion", version).partitionBy(column).save(path)
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    base = hadoop.Path(f"{path}_aside/{writer_id}-{version}")
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    begun = [a.getPath() for a in (fs.listStatus(base) if fs.exists(base) else [])
             if fs.exists(hadoop.Path(a.getPath(), "_written")) and not fs.exists(hadoop.Path(a.getPath(), "_moved"))]
    for aside in begun:
        _move_partitions(fs, hadoop, aside, path)
        fs.create(hadoop.Path(aside, "_moved")).close()
    aside = hadoop.Path(base, uuid.uuid4().hex)
    writer(df, "overwrite").partitionBy(column).save(aside.toString())
    for part in fs.listStatus(aside):
        if part.isDirectory() and fs.exists(hadoop.Path(path, part.getPath().getName())):
            fs.delete(part.getPath(), True)
    fs.create(hadoop.Path(aside, "_written")).close()
    _move_partitions(fs, hadoop, aside, path)
    fs.delete(aside, True)


def _move_partitions(fs, hadoop, aside, path: str) -> None:
    """Move the files of each partition folder in ``aside`` to the table, unless they are there."""
    for part in fs.listStatus(aside):
        if part.isDirectory():
            target = hadoop.Path(path, part.getPath().getName())
            if not fs.exists(target):
                fs.mkdirs(target.getParent())
                _rename(fs, part.getPath(), target)
                continue
            for file in fs.listStatus(part.getPath()):
                moved = hadoop.Path(target, file.getPath().getName())
                if not fs.exists(moved):
                    _rename(fs, file.getPath(), moved)


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a fresh folder and read from there.

    Spark then knows its true size before it plans a join.  If ``df`` is small, the rows it is
    joined to aren't shuffled; if not, the rows of a hot key can be split over many tasks.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the table at ``path``."""
    writer(df, "append").partitionBy(*partition_by).save(path)

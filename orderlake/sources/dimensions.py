"""Dimension tables and the check that their keys are unique.

Joins leave the choice of a broadcast to Spark, which compares sizes in bytes
with ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Checks already passed: (plan, input files with size and time, key).
_CHECKED: set[tuple] = set()
_MAX_FINGERPRINT_FILES = 256


def _fingerprint(df: DataFrame) -> tuple | None:
    """Identity of a plan over unchanged input files, or None when unknown."""
    files = df.inputFiles()
    if not files or len(files) > _MAX_FINGERPRINT_FILES:
        return None
    spark = df.sparkSession
    conf = spark._jsc.hadoopConfiguration()
    stats = []
    for f in sorted(files):
        path = spark._jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        stats.append((f, st.getLen(), st.getModificationTime()))
    return df.semanticHash(), tuple(stats)


def unique(df: DataFrame, key: str) -> DataFrame:
    """``df`` itself, once no ``key`` repeats: a join on it would multiply rows.

    Keys are counted where they are hashed to, so tables of any size are
    checked.  A check is remembered for the same plan over the same unchanged files.
    """
    known = _fingerprint(df)
    if known is None or (*known, key) not in _CHECKED:
        repeated = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").first()
        if repeated:
            raise ValueError(f"dimension key {key} repeats: {repeated[0]!r} has {repeated[1]} rows")
        if known is not None:
            _CHECKED.add((*known, key))
    return df


def places(df: DataFrame) -> DataFrame:
    """Geocoder answers, one per looked-up address (repeated rows are copies)."""
    return df.select("address", "display_name").dropDuplicates(["address"])

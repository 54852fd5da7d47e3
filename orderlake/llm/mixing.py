"""A training mix that takes words from each source by weight.

Targets come from capped water-filling: every source gets a share of the mix by
its weight, but never more than ``max_epochs`` times its own size; what is cut
off goes to the others by weight, until no source is above its cap.

``mix`` meets a source's target to the word.  All its documents are repeated a whole
number of times, and what is left is filled from its documents in a seeded
order; the last of these is taken in part.  ``take`` returns whole documents only, so there
the last one comes in or stays out, whichever is nearer to the target.  The order follows a hash, cut into
``BUCKETS`` ranges, so a source of any size is summed range by range and never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import shared_dir

BUCKETS = 4096
MAX_EPOCHS = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def size_in_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a weight: the given ones in turn, by source name, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))


def water_fill(sources: DataFrame, size_of_mix: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with their targets, ``size_of_mix`` times all sizes together.

    A source is full if its cap over its weight is below the water level.  By that
    ratio in rising order, the level above each source follows from two running sums.
    One row a source goes through one task.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everyone = Window.partitionBy()
    sized = sources.withColumns({
        "cap": cap, "ratio": cap / F.col("weight"), "total": F.sum("source_size").over(everyone) * float(size_of_mix)})
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = sized.withColumns({"level": level}).withColumn("full", F.col("ratio") <= F.col("level"))
    # All sources above the first one that isn't full share its level.
    common = F.min(F.when(~F.col("full"), F.struct("ratio", "level"))).over(everyone)["level"]
    return full.withColumn("common", common).select(
        "source", "source_size", "weight",
        F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.col("common"))).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), size_of_mix: float = 1.5,
        max_epochs: float = MAX_EPOCHS, seed: int = 0, keep_columns: bool = False) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, source) with size, source_size, target and taken.

    ``taken`` is how many words the mix takes of the row, repeats counted.  The mix has
    ``size_of_mix`` times the words of all rows.  Null texts have no words; null is a
    source like any other.  With ``keep_columns``, the columns of ``docs`` stay, and
    the new ones start with ``mix_``.
    """
    shared_dir(docs.sparkSession)
    names = {n: f"mix_{n}" if keep_columns else n for n in ("size", "source_size", "target", "taken")}
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    columns = docs.columns if keep_columns else ["doc_id", "source"]
    sized = docs.select(*columns, size_in_words().alias("__size"), place.alias("__place")).withColumn(
        "__bucket", F.pmod("__place", F.lit(BUCKETS)))
    buckets = sized.groupBy("source", "__bucket").agg(F.sum("__size").alias("words")).checkpoint()

    sources = cycled_weights(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    targets = water_fill(sources, size_of_mix, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("__whole", whole).withColumn(
        "__rest", F.round("target").cast("long") - F.col("__whole") * F.col("source_size"))
    ahead = Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shares = buckets.withColumn("__ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).join(
        plan.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).select(
        F.col("source").alias("__source"), F.col("__bucket").alias("__b"), F.col("source_size").alias("__source_size"),
        F.col("target").alias("__target"), "__whole",
        (F.col("__rest") - F.col("__ahead")).alias("__left")).checkpoint()

    within = Window.partitionBy("source", "__bucket").orderBy("__place", "__size", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("__before", F.coalesce(F.sum("__size").over(within), F.lit(0)))
    part = F.greatest(F.lit(0), F.least(F.col("__size"), F.col("__left") - F.col("__before")))
    joined = placed.join(shares, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__bucket") == F.col("__b")))
    return joined.select(
        *(F.col(c) for c in (docs.columns if keep_columns else ["doc_id"]) if c not in names.values()),
        F.col("__size").alias(names["size"]), F.col("__source_size").alias(names["source_size"]),
        F.col("__target").alias(names["target"]),
        (F.col("__whole") * F.col("__size") + part).cast("long").alias(names["taken"]))


def take(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its ``repetition`` from 1.

    Texts are never cut: a repetition that the mix takes in part is there if that part is half the text or more.
    """
    mixed = mix(docs, keep_columns=True, **options).filter("mix_taken > 0")
    times = F.round(F.col("mix_taken") / F.col("mix_size")).cast("int")
    rows = mixed.filter(times > 0).withColumn("__nth", F.explode(F.sequence(F.lit(1), times)))
    return rows.select(*(c for c in docs.columns if c != "repetition"), F.col("__nth").alias("repetition"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighted 5, 2, 1 in turn."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))

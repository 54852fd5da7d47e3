"""As-of join: attach the latest earlier quote to each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, key: str, time: str, quotes: DataFrame, quote_key: str,
                quote_time: str, value: str) -> DataFrame:
    """Adds ``quote_time`` and ``value`` of the latest quote at or before ``time`` with an equal key.

    Both are null where the key or time is null or nothing was quoted yet.
    Repeated quotes count once.

    Quotes are gathered per key and hour, together with the last quote of the
    hours before, so a row meets one joined row and searches one hour of quotes.
    No task sorts all rows or all quotes of a key: the window runs over one row
    per key and hour.
    """
    hour = lambda c: F.date_trunc("hour", F.col(c))
    quoted = quotes.select(F.col(quote_key).alias("_key"), hour(quote_time).alias("_hour"),
                           F.struct(quote_time, value).alias("_quote")).filter("_key is not null and _hour is not null")
    # Hours that have rows but no quote need the last quote of the hours before, too.
    asked = (rows.select(F.col(key).alias("_key"), hour(time).alias("_hour")).distinct()
             .join(quoted.select("_key").distinct(), "_key", "left_semi").filter("_hour is not null")
             .withColumn("_quote", F.lit(None).cast(quoted.schema["_quote"].dataType)))
    hours = quoted.unionByName(asked).groupBy("_key", "_hour").agg(
        F.collect_set("_quote").alias("_quotes"), F.max("_quote").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_key", "_hour", "_quotes", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    joined = rows.join(hours, (F.col(key) == F.col("_key")) & (hour(time) == F.col("_hour")), "left")
    in_hour = F.array_max(F.filter("_quotes", lambda q: q[quote_time] <= F.col(time)))
    return joined.withColumn("_quote", F.coalesce(in_hour, "_before")).select(
        *rows.columns, f"_quote.{quote_time}", f"_quote.{value}")

"""Shipping addresses matched to home addresses despite abbreviations or one typo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import col, normalized_address

# Abbreviated words of street names.
WORDS = {"st": "street", "ave": "avenue", "rd": "road", "ln": "lane", "ct": "court", "blvd": "boulevard", "pl": "place"}
SHORT = 100


def plain_address(address: str | Column) -> Column:
    """Normalised address with the abbreviated ``WORDS`` written out."""
    out = normalized_address(address)
    for short, long in WORDS.items():
        out = F.regexp_replace(out, rf"(?<![^ ,]){short}(?![^ ,])", long)
    return out


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _keys(text: Column) -> Column:
    """Hashes of which two texts share one at least if a single edit without digits parts them.

    Short texts: the text and what is left without any one of its characters.  Long ones: one of the halves
    is untouched, so both halves, for each length that the other text may have.
    """
    size = F.length(text)
    key = lambda kind, part: F.xxhash64(F.lit(kind), _digits(text), part)
    without = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: key(
        "short", F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))))
    half = lambda n: F.floor(n / 2).cast("int")
    halves = F.flatten(F.transform(F.array(size - 1, size, size + 1), lambda n: F.array(
        key("first", F.concat(n.cast("string"), F.lit(" "), F.substring(text, F.lit(1), half(n)))),
        key("last", F.concat(n.cast("string"), F.lit(" "), F.substring(text, size - (n - half(n)) + 1, n - half(n)))))))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.when(size <= SHORT + 1, F.concat(F.array(key("short", text)), without)).otherwise(none),
                                     F.when(size >= SHORT, halves).otherwise(none)))


def match_homes(addresses: DataFrame, homes: DataFrame) -> DataFrame:
    """Each distinct ``shippingAddress`` of ``addresses`` with the home it stands for.

    ``homes`` has a column ``address``.  ``match`` is 'same' if a home has the same plain address, 'near' if one can be
    reached by inserting, deleting or replacing one character that isn't a digit, else 'none'.  Of several such homes,
    ``home_address`` is the first in binary order.  Null addresses are left out.

    Candidates come from an equality join of hashes and are then compared, so work grows with the number of addresses.
    """
    own = addresses.select("shippingAddress").filter("shippingAddress is not null").distinct().withColumn(
        "plain", plain_address("shippingAddress"))
    known = homes.filter("address is not null").groupBy(plain_address("address").alias("plain")).agg(F.min("address").alias("home"))
    same = own.join(known.withColumnRenamed("home", "same"), "plain", "left")
    rest = same.filter("same is null").select("plain").distinct()
    candidates = rest.withColumn("key", F.explode(_keys(col("plain")))).join(
        known.select(F.col("plain").alias("other"), "home", F.explode(_keys(col("plain"))).alias("key")), "key")
    near = candidates.filter((_digits(F.col("plain")) == _digits(F.col("other"))) & (
        F.levenshtein("plain", "other", 1) == 1)).groupBy("plain").agg(F.min("home").alias("near"))
    return same.join(near, "plain", "left").select(
        "shippingAddress", F.when(F.col("same").isNotNull(), "same").when(F.col("near").isNotNull(), "near").otherwise("none").alias("match"),
        F.coalesce("same", "near").alias("home_address"))

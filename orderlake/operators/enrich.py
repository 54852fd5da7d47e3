"""Enrichment joins: products, coin rates, shipping locations, customers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import location, usd_rate
from orderlake.sources import dimensions as dims

PARTS = 16


def with_products(df: DataFrame, products: DataFrame, key: str = "productId",
                  columns: tuple[str, ...] = ("item_id", "item_name", "item_unit_price")) -> DataFrame:
    """Left join on ``key = item_id`` exactly; unknown products give nulls.

    Both key columns are kept.  Spark broadcasts the products if they are small.
    """
    p = dims.unique(products.select(*dict.fromkeys(("item_id",) + columns)), "item_id")
    return df.join(p, df[key] == p["item_id"], "left")


def with_usd(df: DataFrame, rates: DataFrame, method: str = "paymentMethod",
             amount: str = "totalAmount", keep_currency: bool = True) -> DataFrame:
    """Convert ``amount`` to USD with the coin rate matched exactly on ``method``.

    Adds ``crypto_currency`` (the matched coin or null), ``usd_rate`` (1.0 when
    unmatched, null or NaN) and ``totalAmountUSD = amount * usd_rate``.
    """
    r = rates.select(F.col("crypto_currency"), F.col("usd_rate").alias("_rate"))
    r = dims.unique(r, "crypto_currency")
    out = df.join(r, df[method] == r["crypto_currency"], "left")
    out = out.withColumn("usd_rate", usd_rate("_rate")).drop("_rate")
    out = out.withColumn("totalAmountUSD", F.col(amount) * F.col("usd_rate"))
    if not keep_currency:
        out = out.drop("crypto_currency")
    return out


def resolve_addresses(addresses: DataFrame, places: DataFrame,
                      address: str = "shippingAddress") -> DataFrame:
    """Resolve each distinct address once into city, postal code and country.

    ``addresses`` holds the address column (duplicates are removed here).
    The geocoder answer is matched exactly; no answer or a null place name
    gives 'Unknown' three times.  Missing positions of a short place name are
    null.
    """
    distinct = addresses.select(address).distinct()
    p = dims.places(places)
    joined = distinct.join(p, distinct[address] == p["address"], "left")
    loc = location("display_name")
    return joined.select(address, loc["city"].alias("city"),
                         loc["postal_code"].alias("postal_code"),
                         loc["country"].alias("country"))


def resolve_with(addresses: DataFrame, resolver, address: str = "shippingAddress") -> DataFrame:
    """Resolve each distinct address once with a caller-supplied resolver.

    ``resolver(pandas.Series of addresses) -> pandas.Series of place names``
    (comma-separated, ending in city, postal code, country; None when not
    found) runs in Arrow batches on the executors, once per distinct address,
    for example against a geocoding service reachable from the cluster.
    """
    distinct = addresses.select(address).distinct()

    def run(batches):
        for pdf in batches:
            names = resolver(pdf[address])
            yield pd.DataFrame({address: pdf[address], "display_name": list(names)})

    named = distinct.mapInPandas(run, f"`{address}` string, display_name string")
    loc = location("display_name")
    return named.select(address, loc["city"].alias("city"), loc["postal_code"].alias("postal_code"),
                        loc["country"].alias("country"))


def with_location(df: DataFrame, resolved: DataFrame, address: str = "shippingAddress") -> DataFrame:
    """Attach a resolved address table back to the rows by address.

    The resolved table grows with the number of distinct addresses; where it is
    too large to broadcast, the join shuffles.  The rows of an address are dealt
    out in ``PARTS`` parts, each with its own copy of the place, so that no task
    gets all rows of a hot address.  A null address has no place: all three
    columns are 'Unknown'.
    """
    # The lines of an order stay together: they are alike, so they take less room in the shuffle.
    told_apart = ["orderId"] if "orderId" in df.columns else [
        c for c, kind in df.dtypes if kind in ("string", "int", "bigint", "timestamp")]
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*told_apart), F.lit(PARTS)).cast("int"))
    places = resolved.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    joined = parted.join(places, [address, "_part"], "left").drop("_part")
    return joined.withColumns({c: F.when(F.col(address).isNull(), F.lit("Unknown")).otherwise(F.col(c))
                               for c in ("city", "postal_code", "country")})


def with_customers(df: DataFrame, customers: DataFrame, key: str = "customerId") -> DataFrame:
    """Left join on ``key = customer_id`` exactly; adds name, email, phone, home_address."""
    c = customers.select(
        F.col("customer_id").alias("_cid"), "name", "email", "phone",
        F.col("address").alias("home_address"),
    )
    c = dims.unique(c, "_cid")
    return df.join(c, df[key] == c["_cid"], "left").drop("_cid")

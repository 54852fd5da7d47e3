"""orderlake: order-event analytics on Spark.

Framed Avro order records are decoded into a bronze table, refined into
silver (one row per order item, with product details and USD totals) and
gold (plus city, postal code and country), then analysed: fraud rules,
customer segments, revenue rankings, data-quality checks and live counters.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["session", "schemas"]

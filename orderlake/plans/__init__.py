"""Named jobs over a folder of order tables; each takes ``(spark, folder)``."""

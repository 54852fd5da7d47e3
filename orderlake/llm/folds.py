"""The fixed split of documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept back from training: a third of all ids, by checksum.  A null id isn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def spread(doc_id: str = "doc_id") -> Column:
    """A number from 0 to 1 that depends on the id alone, for drawing samples that reruns repeat."""
    return (F.xxhash64(F.lit("sample"), F.col(doc_id)).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52))

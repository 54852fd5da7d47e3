"""Topic records: unframe, route by writer schema, decode, conform, encode.

A record value is one magic byte (0), the writer schema id as four unsigned
big-endian bytes, then the Avro binary body.  Framing is handled with native
column expressions; only the Avro body goes through the codec, in Arrow
batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import avro
from orderlake.functions.columns import frame_body, magic_byte, schema_id, schema_id_text

# Executors receive the codec by value, so they need not import this package.
cloudpickle.register_pickle_by_value(avro)

MAX_SCHEMAS = 10_000
TRANSPORT = ("topic", "partition", "offset", "timestamp", "timestampType")

# Reasons a record cannot be decoded, in the order they are checked.
REASONS = ("null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before per-record Python work when the input
    has fewer partitions than the cluster has cores (a few large files).
    Inputs that are already split widely are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def unframe(records: DataFrame) -> DataFrame:
    """Transport columns, key as text, schema id as decimal text, and the body."""
    return records.select(
        *TRANSPORT,
        F.col("key").cast("string").alias("key"),
        schema_id_text("value").alias("valueSchemaId"),
        frame_body("value").alias("fixedValue"),
    )


class Registry:
    """Writer schemas by id, read from a ``(schema_id, version, schema_json)`` table.

    The table has one row per schema version, so it is small by nature; the
    size is checked before it is brought to the driver.
    """

    def __init__(self, table: DataFrame):
        rows = table.select("schema_id", "version", "schema_json").limit(MAX_SCHEMAS + 1).collect()
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(f"more than {MAX_SCHEMAS} writer schemas")
        self.schemas = {int(r.schema_id): r.schema_json for r in rows}
        self.versions = {int(r.schema_id): int(r.version) for r in rows}

    def latest_id(self) -> int:
        return max(self.versions, key=lambda i: (self.versions[i], i))

    def merged(self) -> dict:
        order = sorted(self.schemas, key=lambda i: (self.versions[i], i), reverse=True)
        return avro.merged_record([self.schemas[i] for i in order])

    def ids(self) -> list[int]:
        return sorted(self.schemas)


def frame_reason(records: DataFrame, registry: Registry) -> F.Column:
    """First framing problem of a record, or null (the body is checked later)."""
    v = F.col("value")
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(F.length(v) < 5, F.lit("short_frame"))
            .when(magic_byte("value") != 0, F.lit("bad_magic"))
            .when(~schema_id("value").isin(*registry.ids()), F.lit("unknown_schema")))


def _decode_batches(schemas: dict[int, str], merged: dict):
    """Arrow-batch function: decode ``_body`` with the writer schema of ``_sid``."""
    out_type = avro.to_arrow_type(merged)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoders = {sid: avro.make_decoder(text) for sid, text in schemas.items()}
        for batch in batches:
            sids = batch.column(batch.schema.get_field_index("_sid")).to_pylist()
            bodies = batch.column(batch.schema.get_field_index("_body")).to_pylist()
            values, errors = [], []
            for sid, body in zip(sids, bodies):
                decode = decoders.get(sid)
                if decode is None or body is None:
                    values.append(None)
                    errors.append(None)
                    continue
                try:
                    values.append(decode(body))
                    errors.append(None)
                except avro.AvroDecodeError as exc:
                    values.append(None)
                    errors.append(str(exc))
            keep = [batch.column(i) for i in range(batch.num_columns)]
            names = list(batch.schema.names)
            yield pa.RecordBatch.from_arrays(
                keep + [pa.array(values, type=out_type), pa.array(errors, type=pa.string())],
                names=names + ["parsedValue", "decode_error"])

    return run


def decode(records: DataFrame, registry: Registry, keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """Decode every record with its own writer schema.

    Returns the transport columns, ``keep`` columns, ``schema_id``,
    ``reason`` (first problem: framing or ``bad_body``; null when decodable)
    and ``parsedValue`` (all fields of all versions; fields the writer lacks
    are null).
    """
    merged = registry.merged()
    framed = records.select(
        *TRANSPORT, *keep, F.length("value").alias("value_length"),
        schema_id("value").alias("_sid"),
        frame_reason(records, registry).alias("_frame_reason"),
        frame_body("value").alias("_body"),
    )
    framed = spread(framed.withColumn("_body", F.when(F.col("_frame_reason").isNull(), F.col("_body"))))
    in_schema = framed.schema
    ddl = avro.to_spark_ddl(merged)
    out_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields)
    out_ddl += f", parsedValue {ddl}, decode_error string"
    decoded = framed.mapInArrow(_decode_batches(registry.schemas, merged), out_ddl)
    reason = F.coalesce(F.col("_frame_reason"), F.when(F.col("decode_error").isNotNull(), F.lit("bad_body")))
    return decoded.select(
        *TRANSPORT, *keep, "value_length", F.col("_sid").alias("schema_id"),
        reason.alias("reason"), F.col("decode_error").alias("detail"), "parsedValue")


def conform(decoded: DataFrame, registry: Registry, target_id: int | None = None,
            keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Present decoded orders under the target writer schema, after the ``keep`` columns.

    Target fields a record's writer lacked take the target default; fields
    the target lacks are dropped; values are cast to the target's types.
    """
    target_id = registry.latest_id() if target_id is None else target_id
    target = avro.record_fields(registry.schemas[target_id])
    present = {sid: {f["name"] for f in avro.record_fields(text)} for sid, text in registry.schemas.items()}
    have = set(decoded.schema["parsedValue"].dataType.fieldNames())
    cols = []
    for f in target:
        name = f["name"]
        spark_type = avro.to_spark_ddl(f["type"])
        value = F.col(f"parsedValue.{name}") if name in have else F.lit(None)
        lacking = [sid for sid, names in present.items() if name not in names]
        if lacking and "default" in f:
            value = F.when(F.col("schema_id").isin(*lacking), F.lit(f["default"])).otherwise(value)
        cols.append(value.cast(spark_type).alias(name))
    return decoded.select(*keep, *cols)


def _encode_batches(schema_text: str, sid: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = avro.make_encoder(schema_text)
        for batch in batches:
            values = batch.column(batch.schema.get_field_index("parsedValue")).to_pylist()
            framed = [None if v is None else avro.frame(sid, encode(v)) for v in values]
            keep = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "parsedValue"]
            names = [n for n in batch.schema.names if n != "parsedValue"]
            yield pa.RecordBatch.from_arrays(keep + [pa.array(framed, type=pa.binary())], names=names + ["value"])

    return run


def encode(orders: DataFrame, registry: Registry, writer_id: int | None = None) -> DataFrame:
    """Frame each row's ``parsedValue`` as a record value under one writer schema.

    Other columns pass through; ``value`` is added.  A null field whose type
    cannot be null is written as the field default (a missing ``message``
    becomes the empty string).
    """
    writer_id = registry.latest_id() if writer_id is None else writer_id
    text = registry.schemas[writer_id]
    out_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in orders.schema.fields if f.name != "parsedValue")
    out_ddl += ", value binary"
    return spread(orders).mapInArrow(_encode_batches(text, writer_id), out_ddl)

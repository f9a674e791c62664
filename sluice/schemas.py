"""Schemas of the draw data at each stage, and the Avro schema of a draw message.

One ``StructType`` per stage; the DDL of the flat table and the Avro schema
are derived from them so the three notations cannot drift apart.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Text of the header line of a draw file; rows whose first field equals it are headers.
HEADER_DATE = "Draw Date"

# Landed lines: one row per physical line of a landed file.
LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

# The fields of a draw line by position, as text.
DRAW_LINE = T.StructType([T.StructField(c, T.StringType()) for c in ("draw_date", "winning_numbers", "multiplier")])

# A record as a topic consumer reads it (the Kafka source schema).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The draw message, field order as on the wire.
MESSAGE = T.StructType(
    [
        T.StructField("draw_date", T.StringType(), False),
        T.StructField("winning_numbers", T.ArrayType(T.IntegerType(), False), False),
        T.StructField("multiplier", T.IntegerType(), True),
        T.StructField("source_line_number", T.IntegerType(), False),
    ]
)

NUMBER_COLUMNS = [f"winning_number_{i}" for i in range(1, 7)]

# The flat draw table, in declared column order.
FLAT_TABLE = T.StructType(
    [T.StructField("draw_date", T.StringType())]
    + [T.StructField(c, T.ShortType()) for c in NUMBER_COLUMNS]
    + [
        T.StructField("multiplier", T.ShortType()),
        T.StructField("source_line_number", T.IntegerType()),
    ]
)
FLAT_COLUMNS = FLAT_TABLE.fieldNames()

# The runbook's trips table, in declared column order, partitioned by vendor_id.
TRIPS_TABLE = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("trip_distance", T.FloatType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
    ]
)

# Avro names of the Spark types a message field may have.
_AVRO_TYPES = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "long",
    T.BinaryType: "bytes",
    T.BooleanType: "boolean",
    T.FloatType: "float",
    T.DoubleType: "double",
}


def _avro_type(dtype: T.DataType, nullable: bool):
    if isinstance(dtype, T.ArrayType):
        base = {"type": "array", "items": _avro_type(dtype.elementType, dtype.containsNull)}
    else:
        base = _AVRO_TYPES[type(dtype)]
    # A nullable field is the union [type, null]: the value branch is branch 0.
    return [base, "null"] if nullable else base


def avro_schema(schema: T.StructType = MESSAGE, name: str = "Lottery") -> str:
    """Avro record schema JSON for a Spark struct, nullable fields as ``[type, "null"]``."""
    fields = [{"name": f.name, "type": _avro_type(f.dataType, f.nullable)} for f in schema.fields]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``draw_date STRING, multiplier SMALLINT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)

"""Delimited files of any declared column layout, published as Avro messages and decoded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.avro import decode_record, encode_record
from sluice.operators.scan import csv_scan
from sluice.sources.topics import Topic, keyless, publish


def lines_to_topic(spark: SparkSession, lines: DataFrame, columns: T.StructType, topic: Topic, ingest_id: str, *, sep: str = ",") -> bool:
    """Publish one keyless message per non-empty line, its fields read and written as ``columns`` declare.

    A field that is empty, missing or doesn't parse is null; the columns must allow that.
    """
    rows = csv_scan(lines, schema=columns, sep=sep)
    return publish(spark, keyless(rows.select(encode_record(columns).alias("value"))), topic, ingest_id)


def decoded_messages(messages: DataFrame, columns: T.StructType) -> DataFrame:
    """The declared columns decoded from each message's ``value``, and the value; all null where it doesn't decode."""
    decoded = messages.select("value", F.inline(F.array(decode_record("value", columns))))
    return decoded.select(*(F.col(c) for c in columns.names), "value")

"""Checkpointed, retry-safe streaming ingest.

Each stream is a stateless Structured Streaming query whose sink is
``foreachBatch``: a micro-batch is written as one load of the target tables
(``sluice.sources.tables.load``) under the id ``<stream id>-<batch id>``. The
stream id is the query id kept in the checkpoint, so

* a micro-batch replayed after a failure between writing and committing the
  checkpoint overwrites its own partition: no row is lost or written twice;
* a new checkpoint has a new query id and starts from the earliest offset, so
  it appends the whole topic again, as a rerun does.

Streams run with ``trigger(processingTime=...)`` to commit periodically, or
with ``trigger(availableNow=True)`` to process what is there and stop.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.audit import audit_rows
from sluice.operators.records import decode_records, flatten_accepted, record_rejection
from sluice.schemas import FLAT_COLUMNS
from sluice.sources import fs
from sluice.sources.landed import ANY_AGE, number_lines, stream_landed_files
from sluice.sources.tables import load
from sluice.sources.topics import RECORD_COLUMNS, Topic, read_once, stream_records

# Commit interval of the topic-to-table stream.
DEFAULT_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class TopicSinks:
    """Tables a topic-to-table stream writes: the flat table and optional side tables."""

    table: str
    quarantine: str | None = None
    metrics: str | None = None
    audit: str | None = None
    via_view: str | None = None


def _stream_id(spark: SparkSession, checkpoint: str, cache: dict) -> str:
    if "id" not in cache:
        meta = fs.read_text(spark, f"{checkpoint}/metadata")
        if meta is None:
            raise RuntimeError(f"no stream metadata under {checkpoint}")
        cache["id"] = json.loads(meta.splitlines()[0])["id"]
    return cache["id"]


def start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    interval: str,
    name: str | None,
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def classified_records(records: DataFrame) -> DataFrame:
    """Decoded records with the quarantine ``reason`` and the flat-table columns."""
    decoded = decode_records(records)
    reason = record_rejection(
        F.col("value"), F.col("decoded"), F.col("winning_numbers"), F.col("multiplier")
    )
    return flatten_accepted(decoded.withColumn("reason", reason))


def record_metrics(classified: DataFrame) -> DataFrame:
    """One row of stage counts of a set of classified records."""
    return classified.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count(F.when(F.col("decoded"), 1)).alias("records_decoded"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_written"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("records_quarantined"),
    )


def _fail_on_rejection(classified: DataFrame) -> DataFrame:
    message = F.concat(
        F.lit("cannot load record "), F.col("partition").cast("string"), F.lit("/"),
        F.col("offset").cast("string"), F.lit(": "), F.col("reason"),
    )
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(message))
    return classified.withColumn("reason", guard.cast("string"))


def write_classified(batch: DataFrame, sinks: TopicSinks, load_id: str) -> None:
    """Write one set of classified records to the flat table and the side tables, as one load."""
    accepted = batch.where(F.col("reason").isNull()).select(*FLAT_COLUMNS)
    load(accepted, sinks.table, load_id, view_name=sinks.via_view)
    if sinks.quarantine:
        rejected = batch.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
        load(rejected, sinks.quarantine, load_id)
    if sinks.metrics:
        load(record_metrics(batch), sinks.metrics, load_id)
    if sinks.audit:
        flat = batch.where(F.col("reason").isNull())
        origin = F.concat(
            F.col("topic"), F.lit("/"), F.col("partition").cast("string"), F.lit("/"),
            F.col("offset").cast("string"),
        )
        load(audit_rows(flat, "flatten", origin, FLAT_COLUMNS), sinks.audit, load_id)


def topic_to_table(
    spark: SparkSession,
    topic: Topic,
    sinks: TopicSinks,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    watermark_delay: str | None = None,
    strict: bool = False,
    name: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Stream the topic into the flat table: decode, spread the first six numbers, narrow, append.

    Rejected records go to ``sinks.quarantine`` with partition, offset and
    reason. ``strict`` instead stops the stream at the first rejected record,
    as a plain decoder and mapper would. ``watermark_delay`` tracks event time
    on the record timestamp; the query keeps no event-time state, so late
    records are still written. Without it no record is ever late. ``once`` drops
    the messages that a retried publish sent again (see ``read_once``).
    """
    records = stream_records(spark, topic, headers=once)
    if watermark_delay is not None:
        records = records.withWatermark("timestamp", watermark_delay)
    if once:
        records = read_once(records).select(*RECORD_COLUMNS)
    if strict:
        sinks = TopicSinks(sinks.table, None, sinks.metrics, sinks.audit, sinks.via_view)
    cache: dict = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{_stream_id(batch.sparkSession, checkpoint, cache)}-{batch_id}"
        classified = classified_records(batch)
        if strict:
            classified = _fail_on_rejection(classified)
        kept = classified.persist()
        try:
            write_classified(kept, sinks, load_id)
        finally:
            kept.unpersist()

    return start(records, sink, checkpoint, available_now, interval, name)


def raw_landing(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Stream every record of the topic, undecoded, into a raw landing table, exactly once per record."""
    cache: dict = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        load(batch, table, f"{_stream_id(batch.sparkSession, checkpoint, cache)}-{batch_id}")

    return start(stream_records(spark, topic), sink, checkpoint, available_now, interval, None)


def landed_files(
    spark: SparkSession,
    landing: str,
    schema,
    load_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run ``load_batch(lines, load_id)`` on every new file of a landing folder of lines, once per file.

    The file stream source records processed files in the checkpoint, so a
    restart skips them; the load id makes a replayed batch overwrite itself.
    A batch takes all new files, so a draw file that spans several of them
    stays whole when they land together.
    """
    stream = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(landing)
    cache: dict = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, f"{_stream_id(batch.sparkSession, checkpoint, cache)}-{batch_id}")

    return start(stream, sink, checkpoint, available_now, interval, None)


def landed_text_files(
    spark: SparkSession,
    landing: str,
    load_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> StreamingQuery:
    """Run ``load_batch(lines, load_id)`` on the lines of every new text file of a landing folder, once per file.

    Lines are numbered per file inside each micro-batch (a file is always
    whole within one batch), so numbering never depends on run boundaries.
    """
    stream = stream_landed_files(spark, landing, recursive=recursive, max_files_per_trigger=max_files_per_trigger)
    cache: dict = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        # numbered once per micro-batch (bounded by max_files_per_trigger), then read by every load step
        lines = number_lines(batch).persist()
        try:
            load_batch(lines, f"{_stream_id(batch.sparkSession, checkpoint, cache)}-{batch_id}")
        finally:
            lines.unpersist()

    return start(stream, sink, checkpoint, available_now, interval, None)

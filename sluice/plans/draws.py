"""The draw ingestion jobs.

* ``csv_to_topic`` - landed draw lines -> drop headers -> validate and normalise
  -> number rows per file -> Avro -> one keyless message per valid row. Bad
  rows go to a quarantine table; ``strict=True`` fails the run (and publishes
  nothing) at the first bad row instead.
* ``topic_to_table`` - topic -> decode -> spread the first six numbers ->
  narrow to the table's types -> append, as a checkpointed stream.
* ``load_lines`` - the same validation and numbering straight into the flat
  table in one batch, with no topic in between.

Tables live in one namespace described by ``DrawTables``; every load has an id
and is retry-safe (see ``sluice.sources.tables``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.audit import audit_rows
from sluice.operators.numbering import DEFAULT_CHUNK_ROWS, number_within_files
from sluice.operators.records import (
    EMPTY,
    PUBLISHED,
    QUARANTINED,
    array_to_columns,
    conform_to_table,
    line_outcomes,
    load_rejection,
    message_value,
    numbers_of,
)
from sluice.functions.text import draw_day, parse_int_list
from sluice.schemas import FLAT_COLUMNS, FLAT_TABLE, NUMBER_COLUMNS, TOPIC_RECORD
from sluice.sources.tables import create_table_if_absent, ensure_namespace, load, rows_of_loads, scan
from sluice.sources.table_files import replace_rows
from sluice.functions.avro import encode_draw
from sluice.sources.topics import KafkaTopic, Topic, is_published, keyed_by, keyless, message_headers, publish
from sluice.streaming import ingest

LINE_QUARANTINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
RECORD_QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
RECORD_METRICS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("records_read", "records_decoded", "rows_written", "records_quarantined")]
)
AUDIT = T.StructType([T.StructField(c, T.StringType()) for c in ("stage", "origin", "record")])
ROW_QUARANTINE = T.StructType([T.StructField(c, T.StringType()) for c in ("record", "reason")])

# Why a flat-table row cannot be published: a field the message schema requires is NULL.
NULL_FIELD = "null_field"

LINE_STAGES = ["lines_read", "header_filtered", "lines_published", "lines_quarantined"]
RECORD_STAGES = RECORD_METRICS.fieldNames()


class InvalidDrawRow(RuntimeError):
    """A strict run met a data row it cannot convert; nothing was published."""


@dataclass(frozen=True)
class DrawTables:
    """Catalog names (and optionally storage folder) of the tables the draw jobs write.

    With ``load_partitions`` new tables get a partition for each load, which
    object stores need for safe retries of plain files.
    """

    namespace: str
    location: str | None = None
    table: str = "lottery"
    line_quarantine: str = "lottery_line_quarantine"
    record_quarantine: str = "lottery_record_quarantine"
    metrics: str = "lottery_stage_metrics"
    audit: str = "lottery_audit"
    raw: str = "lottery_raw_records"
    row_quarantine: str = "lottery_row_quarantine"
    using: str = "parquet"
    load_partitions: bool = False

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def path(self, table: str) -> str | None:
        return f"{self.location}/{table}" if self.location else None

    @property
    def flat(self) -> str:
        return self.name(self.table)


def create_draw_tables(spark: SparkSession, tables: DrawTables) -> None:
    """Bind the namespace and create the flat and side tables unless they exist (existing rows stay)."""
    ensure_namespace(spark, tables.namespace, tables.location)
    for table, schema in (
        (tables.table, FLAT_TABLE),
        (tables.line_quarantine, LINE_QUARANTINE),
        (tables.record_quarantine, RECORD_QUARANTINE),
        (tables.metrics, RECORD_METRICS),
        (tables.audit, AUDIT),
        (tables.raw, TOPIC_RECORD),
        (tables.row_quarantine, ROW_QUARANTINE),
    ):
        create_table_if_absent(
            spark, tables.name(table), schema, using=tables.using, location=tables.path(table), with_load_id=tables.load_partitions
        )


@dataclass(frozen=True)
class PublishRun:
    """What one run of the file-to-topic job did."""

    ingest_id: str
    published: bool
    stage_counts: dict


def _line_metrics(obs_name: str) -> tuple[Observation, list]:
    o = F.col("outcome")
    exprs = [
        F.count(F.when(o != EMPTY, 1)).alias("lines_read"),
        F.count(F.when(o.isin(PUBLISHED, QUARANTINED), 1)).alias("header_filtered"),
        F.count(F.when(o == PUBLISHED, 1)).alias("lines_published"),
        F.count(F.when(o == QUARANTINED, 1)).alias("lines_quarantined"),
    ]
    return Observation(obs_name), exprs


def _message_rows(valid: DataFrame, chunk_rows: int) -> DataFrame:
    numbered = number_within_files(
        valid.select("file_path", "line_no", "draw_date", "raw_numbers", "multiplier"),
        chunk_rows=chunk_rows,
    )
    return numbers_of(numbered, overflow="raise")


def line_messages(valid: DataFrame, ingest_id: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Messages of valid lines, with run, file and line in their headers, so that readers can drop repeats."""
    return _message_rows(valid, chunk_rows).select(
        F.lit(None).cast("binary").alias("key"), message_value().alias("value"),
        message_headers(ingest_id, "file_path", "line_no").alias("headers"),
    )


def csv_to_topic(
    spark: SparkSession,
    lines: DataFrame,
    topic: Topic,
    tables: DrawTables,
    ingest_id: str,
    *,
    strict: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> PublishRun:
    """Publish one keyless Avro message per valid data row of the landed lines.

    Retrying under the same ``ingest_id`` adds no messages (on Kafka it does, and
    readers drop them with ``read_once``); a new id publishes everything again. With ``strict`` any invalid data row fails the run
    (``InvalidDrawRow``) before anything becomes visible on the topic.
    """
    if is_published(spark, topic, ingest_id):
        return PublishRun(ingest_id, False, {})
    outcomes = line_outcomes(lines, keep=("line",))
    counts: dict = {}
    if strict:
        data = outcomes.where(F.col("outcome").isin(PUBLISHED, QUARANTINED))
        message = F.concat(
            F.lit("invalid draw row "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"),
            F.lit(" ("), F.col("reason"), F.lit(")"),
        )
        if isinstance(topic, KafkaTopic):  # a broker shows messages at once, so no task may send before all rows are checked
            bad = outcomes.where(F.col("outcome") == QUARANTINED).select(message.alias("message")).first()
            if bad:
                raise InvalidDrawRow(bad.message)
        guard = F.when(F.col("outcome") == QUARANTINED, F.raise_error(message)).cast("string")
        valid = data.withColumn("draw_date", F.coalesce(guard, F.col("draw_date")))
    else:
        create_draw_tables(spark, tables)
        obs, exprs = _line_metrics(f"csv_to_topic-{ingest_id}")
        observed = outcomes.observe(obs, *exprs)
        rejected = observed.where(F.col("outcome") == QUARANTINED).select(*LINE_QUARANTINE.fieldNames())
        load(rejected, tables.name(tables.line_quarantine), f"lines-{ingest_id}")
        counts = dict(obs.get)
        valid = outcomes.where(F.col("outcome") == PUBLISHED)
    if isinstance(topic, KafkaTopic):  # a retry sends messages again
        messages = line_messages(valid, ingest_id, chunk_rows)
    else:
        messages = keyless(_message_rows(valid, chunk_rows).select(message_value().alias("value")))
    try:
        done = publish(spark, messages, topic, ingest_id)
    except Exception as err:
        if strict and "invalid draw row" in str(err):
            raise InvalidDrawRow(_first_line(str(err))) from err
        raise
    return PublishRun(ingest_id, done, counts)


def table_value() -> F.Column:
    """Avro value of a flat-table row: its six number columns become the numbers list."""
    return encode_draw("draw_date", NUMBER_COLUMNS, "multiplier", "source_line_number")


def table_to_topic(
    spark: SparkSession,
    rows: DataFrame,
    topic: Topic,
    tables: DrawTables,
    ingest_id: str,
    *,
    key: F.Column | None = None,
) -> bool:
    """Republish flat-table rows as Avro messages, keyless or keyed by ``key`` (text, sent as UTF-8).

    Rows the message schema cannot carry (a NULL date, number or line
    number) go to the row quarantine as JSON instead. A retry under the same
    ``ingest_id`` adds nothing. Returns whether this run published.
    """
    create_draw_tables(spark, tables)
    required = [F.col(c).isNull() for c in FLAT_COLUMNS if c != "multiplier"]
    incomplete = reduce(or_, required)
    record = F.to_json(F.struct(*FLAT_COLUMNS), {"ignoreNullFields": "false"})
    rejected = rows.where(incomplete).select(record.alias("record"), F.lit(NULL_FIELD).alias("reason"))
    load(rejected, tables.name(tables.row_quarantine), f"republish-{ingest_id}")
    good = rows.where(~incomplete).select(*FLAT_COLUMNS, table_value().alias("value"))
    messages = keyless(good) if key is None else keyed_by(good, key)
    return publish(spark, messages, topic, ingest_id)


def _first_line(text: str) -> str:
    for line in text.splitlines():
        if "invalid draw row" in line:
            return line.strip()
    return text.splitlines()[0] if text else text


def flat_rows(numbered: DataFrame) -> DataFrame:
    """Numbered message rows as flat-table rows: six SMALLINT numbers, SMALLINT multiplier."""
    return conform_to_table(array_to_columns(numbered, errors="null"), errors="null").select(*FLAT_COLUMNS)


def load_lines(
    spark: SparkSession,
    lines: DataFrame,
    tables: DrawTables,
    load_id: str,
    *,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    audit: bool = False,
) -> None:
    """Validate, number and append landed lines straight to the flat table as load ``load_id``.

    Rejected lines (bad date, number beyond INT, fewer than six numbers, one of
    the first six beyond SMALLINT) go to the line quarantine with file, line
    and reason. Numbering counts every valid row, including those the table
    then rejects, exactly as the two-job path does.
    """
    create_draw_tables(spark, tables)
    numbered = _quarantine_and_number(lines, tables, load_id, chunk_rows)
    load(accepted_rows(numbered), tables.flat, load_id)
    if audit:
        origin = F.concat(F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))
        fields = ["draw_date", "winning_numbers", "multiplier", "source_line_number"]
        load(audit_rows(numbered, "normalize", origin, fields), tables.name(tables.audit), f"{load_id}-normalize")


def accepted_rows(numbered: DataFrame) -> DataFrame:
    """The numbered message rows that fit the flat table, as its rows."""
    return flat_rows(numbered.where(load_rejection(F.col("winning_numbers")).isNull()))


def _quarantine_and_number(lines: DataFrame, tables: DrawTables, load_id: str, chunk_rows: int) -> DataFrame:
    """Write the lines that a table load rejects to the quarantine; the valid ones as numbered message rows."""
    outcomes = line_outcomes(lines, keep=("line",))
    published = F.col("outcome") == PUBLISHED
    # the cast only runs for published rows, which hold no token beyond INT
    rejection = F.when(published, load_rejection(parse_int_list("raw_numbers", overflow="raise")))
    reason = F.when(F.col("outcome") == QUARANTINED, F.col("reason")).otherwise(rejection)
    rejected = outcomes.select("file_path", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    load(rejected, tables.name(tables.line_quarantine), load_id)
    return _message_rows(outcomes.where(published), chunk_rows)


def reload_dates(
    spark: SparkSession, lines: DataFrame, tables: DrawTables, reload_id: str, folder: str, *, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> None:
    """Replace the flat table's rows of all draw dates that the re-issued ``lines`` cover.

    Rows of other dates and rows without a date stay, and M/D/YYYY dates stand for
    their ISO form. A line that is rejected goes to the quarantine and covers no
    date. Running it again changes nothing more, and a run that fails leaves the table
    as it was. The new rows are first written to ``folder``, a new shared folder.
    """
    create_draw_tables(spark, tables)
    accepted_rows(_quarantine_and_number(lines, tables, f"reload-{reload_id}", chunk_rows)).write.parquet(folder)
    new = spark.read.schema(FLAT_TABLE).parquet(folder)
    covered = new.select(F.col("draw_date").alias("covered")).distinct()
    kept = scan(spark, tables.flat).join(covered, draw_day("draw_date") == F.col("covered"), "left_anti")
    replace_rows(kept.unionByName(new), tables.flat)


def csv_to_table_batch(
    spark: SparkSession,
    lines: DataFrame,
    tables: DrawTables,
    ingest_id: str,
    *,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Load landed lines into the flat table in one batch; returns the rows this run appended."""
    load_id = f"batch-{ingest_id}"
    load_lines(spark, lines, tables, load_id, chunk_rows=chunk_rows)
    return rows_of_loads(spark, tables.flat, [load_id])


def topic_to_table(
    spark: SparkSession,
    topic: Topic,
    tables: DrawTables,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = ingest.DEFAULT_INTERVAL,
    watermark_delay: str | None = None,
    strict: bool = False,
    via_view: str | None = None,
    audit: bool = False,
    once: bool = False,
) -> StreamingQuery:
    """Stream the topic into the flat table with checkpointed, retry-safe commits.

    Creates the tables if absent (keeping existing rows), starts from the
    earliest offset on a first run and resumes from ``checkpoint`` after a
    stop. Rejected records go to the record quarantine. ``once`` drops messages
    that a retried publish sent again.
    """
    create_draw_tables(spark, tables)
    sinks = ingest.TopicSinks(
        table=tables.flat,
        quarantine=tables.name(tables.record_quarantine),
        metrics=tables.name(tables.metrics),
        audit=tables.name(tables.audit) if audit else None,
        via_view=via_view,
    )
    return ingest.topic_to_table(
        spark, topic, sinks, checkpoint,
        available_now=available_now, interval=interval,
        watermark_delay=watermark_delay, strict=strict, once=once,
    )

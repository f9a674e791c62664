"""Runnable queries over a folder of input tables, one function of ``(spark, folder)`` each.

The folder holds the landed lines (``draw_lines``), the topic records as a
consumer reads them (``topic_messages``), the flat draw table as loaded by
earlier runs (``draw_results``) and the trips table (``taxi_trips``), each
one Parquet dataset named ``<table>.parquet``.

Queries that write (topics, tables, checkpoints) do so in a fresh folder
under the session's shared checkpoint folder and a fresh catalog namespace,
so runs never see each other's output. Each returns a DataFrame; queries
whose job is a write return what the job committed, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import reports, scan
from sluice.operators.audit import audit_rows, stage_counts
from sluice.operators.numbering import number_within_files
from sluice.operators import records
from sluice.operators.typed_map import typed_map as apply_typed_map
from sluice.plans import draws, exports
from sluice.schemas import FLAT_COLUMNS, TRIPS_TABLE
from sluice.session import new_id, new_run_dir
from sluice.sources import tables as catalog
from sluice.sources.topics import FileTopic, published_messages, read_records
from sluice.streaming.current import CURRENT_TABLE, keep_current
from sluice.streaming.ingest import classified_records

DRAW_TOPIC = "draws.avro"


def table_path(folder: str, name: str) -> str:
    """Path of input table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "draw_lines")


def input_topic(folder: str) -> FileTopic:
    """The draw topic whose records the folder holds."""
    return FileTopic(table_path(folder, "topic_messages"), DRAW_TOPIC)


class Workspace:
    """A fresh run folder, catalog namespace, topic and checkpoint root for one query run."""

    def __init__(self, spark: SparkSession, kind: str):
        self.root = new_run_dir(spark, kind)
        self.tables = draws.DrawTables(namespace=f"draws_{new_id()}", location=f"{self.root}/warehouse")
        self.topic = FileTopic(f"{self.root}/topic", DRAW_TOPIC)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def register_loaded_table(spark: SparkSession, folder: str, ws: Workspace) -> str:
    """Name the folder's flat draw table in the catalog (an external table over its files)."""
    catalog.ensure_namespace(spark, ws.tables.namespace, ws.tables.location)
    name = ws.tables.flat
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING parquet "
        f"LOCATION '{table_path(folder, 'draw_results')}'"
    )
    return name


# Scans of landed lines.


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty landed lines as three text fields (date, numbers, multiplier); headers are ordinary rows."""
    return scan.csv_scan(_lines(spark, folder))


def csv_scan_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The three-field scan with the multiplier as SMALLINT, NULL where it does not parse."""
    return scan.csv_scan_lenient(_lines(spark, folder))


def csv_scan_header_array(spark: SparkSession, folder: str) -> DataFrame:
    """Line 1 of each file taken as its header; the numbers field as ``array<smallint>`` pieces."""
    return scan.csv_scan_header_array(_lines(spark, folder))


def header_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient rows without header rows (exactly 'Draw Date', anywhere) and without dateless rows."""
    return scan.header_filter(scan.csv_scan_lenient(_lines(spark, folder)))


def source_line_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each header-filtered row's number within its file, by line order, starting at 2."""
    kept = scan.header_filter(scan.csv_scan_lenient(_lines(spark, folder))).select("file_path", "line_no")
    return number_within_files(kept)


def date_reformat(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: the first field and its ISO date, NULL unless it is a real M/D/YYYY date."""
    return scan.date_reformat(_lines(spark, folder))


def parse_int_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: the second field and its integer list (digit tokens only, NULL beyond INT)."""
    return scan.parse_numbers(_lines(spark, folder))


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid data rows as message rows (ISO date, number list, INT multiplier, line number)."""
    return records.normalize_records(_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows the file-to-topic job rejects, with the raw line and the reason."""
    return records.quarantine_bad_lines(_lines(spark, folder))


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines read, empty, dropped, published, quarantined, to reconcile a load."""
    return reports.file_load_summary(_lines(spark, folder))


def validate_draw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: would the strict two-job run load it, how many rows would stop it, and the first."""
    return reports.validate_draw_files(_lines(spark, folder))


# File-to-topic job.


def csv_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Run the file-to-topic job into a fresh topic; the ``key, value`` of the messages it published."""
    ws = Workspace(spark, "csv_to_topic")
    run = draws.csv_to_topic(spark, _lines(spark, folder), ws.topic, ws.tables, new_id())
    return published_messages(spark, ws.topic, run.ingest_id)


def csv_to_topic_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The file-to-topic job in strict mode: all messages, or none when any data row is invalid."""
    ws = Workspace(spark, "csv_to_topic_strict")
    ingest_id = new_id()
    try:
        draws.csv_to_topic(spark, _lines(spark, folder), ws.topic, ws.tables, ingest_id, strict=True)
    except draws.InvalidDrawRow:
        pass  # the run failed as a whole; it added no messages
    return published_messages(spark, ws.topic, ingest_id)


# Topic inspection.


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return records.decode_records(read_records(spark, input_topic(folder)))


def topic_scan_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the draw topic with its value decoded (``decoded`` false when it does not)."""
    return _decoded(spark, folder).select(
        "partition", "offset", "timestamp", "decoded",
        "draw_date", "winning_numbers", "multiplier", "source_line_number",
    )


def _spread(spark: SparkSession, folder: str) -> DataFrame:
    decoded = _decoded(spark, folder).where(F.col("decoded"))
    cols = ["partition", "offset", "draw_date", "winning_numbers", "multiplier", "source_line_number"]
    return records.array_to_columns(decoded.select(*cols), errors="null")


def array_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records with the first six numbers spread into six INT columns."""
    return _spread(spark, folder)


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Spread records narrowed to the flat table's SMALLINT columns, NULL where a value does not fit."""
    return records.conform_to_table(_spread(spark, folder), errors="null")


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the draw topic the topic-to-table job rejects, with the reason."""
    classified = classified_records(read_records(spark, input_topic(folder)))
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


# Topic-to-table job.


def _stream_into_new_table(spark: SparkSession, folder: str, kind: str, **kw) -> Workspace:
    ws = Workspace(spark, kind)
    draws.topic_to_table(spark, input_topic(folder), ws.tables, ws.checkpoint("topic_to_table"),
                         available_now=True, **kw)
    return ws


def topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the topic-to-table stream over the whole topic into a fresh table; the table's rows."""
    ws = _stream_into_new_table(spark, folder, "topic_to_table")
    return catalog.scan(spark, ws.tables.flat)


def topic_to_table_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The stream in strict mode: it stops at the first bad record; the rows committed before it."""
    ws = Workspace(spark, "topic_to_table_strict")
    try:
        draws.topic_to_table(spark, input_topic(folder), ws.tables, ws.checkpoint("strict"),
                             available_now=True, strict=True)
    except Exception as err:
        if "cannot load record" not in str(err):
            raise
    return catalog.scan(spark, ws.tables.flat)


def monotonic_watermark_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The stream with a zero-delay watermark on the record timestamp; late records are still written."""
    ws = _stream_into_new_table(spark, folder, "monotonic_watermark", watermark_delay="0 seconds")
    return catalog.scan(spark, ws.tables.flat)


def topic_replay_new_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The stream run twice on two checkpoints into one table: every accepted record twice."""
    ws = _stream_into_new_table(spark, folder, "topic_replay")
    draws.topic_to_table(spark, input_topic(folder), ws.tables, ws.checkpoint("second_run"),
                         available_now=True)
    return catalog.scan(spark, ws.tables.flat)


def topic_raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the draw topic, undecoded, landed by a checkpointed stream."""
    from sluice.streaming.ingest import raw_landing

    ws = Workspace(spark, "topic_raw_landing")
    draws.create_draw_tables(spark, ws.tables)
    raw = ws.tables.name(ws.tables.raw)
    raw_landing(spark, input_topic(folder), raw, ws.checkpoint("raw"), available_now=True)
    return catalog.scan(spark, raw)


# Both jobs, and the batch path.


def csv_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs end to end: landed lines -> topic -> flat table; the table's rows."""
    ws = Workspace(spark, "csv_to_table")
    draws.csv_to_topic(spark, _lines(spark, folder), ws.topic, ws.tables, new_id())
    draws.topic_to_table(spark, ws.topic, ws.tables, ws.checkpoint("topic_to_table"), available_now=True)
    return catalog.scan(spark, ws.tables.flat)


def csv_to_table_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines loaded straight into the flat table in one batch; the rows this run appended."""
    ws = Workspace(spark, "csv_to_table_batch")
    return draws.csv_to_table_batch(spark, _lines(spark, folder), ws.tables, new_id())


# The loaded table, through the catalog.


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All committed rows of the flat draw table, through the catalog."""
    name = register_loaded_table(spark, folder, Workspace(spark, "table_scan"))
    return catalog.scan(spark, name)


def table_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of stored rows of the flat draw table."""
    name = register_loaded_table(spark, folder, Workspace(spark, "table_count"))
    return catalog.count_rows(spark, name)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the flat draw table stored more than once, with their number of copies."""
    name = register_loaded_table(spark, folder, Workspace(spark, "duplicate_rows"))
    return reports.duplicate_rows(catalog.scan(spark, name), FLAT_COLUMNS)


def catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's namespaces and the tables of the draw namespace."""
    ws = Workspace(spark, "catalog_listing")
    register_loaded_table(spark, folder, ws)
    return catalog.list_catalog(spark, ws.tables.namespace)


def table_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the flat draw table from the catalog; whether it existed and whether it is gone."""
    ws = Workspace(spark, "table_drop")
    name = register_loaded_table(spark, folder, ws)
    existed = catalog.drop_table(spark, name)
    remaining = spark.sql(f"SHOW TABLES IN {ws.tables.namespace}").where(F.col("tableName") == ws.tables.table)
    return remaining.agg(F.count(F.lit(1)).alias("left")).select(
        F.lit(name).alias("table_name"), F.lit(existed).alias("existed"), (F.col("left") > 0).alias("exists_after")
    )


# The runbook's partitioned trips table.


def _trips_table(spark: SparkSession, folder: str, kind: str) -> str:
    ws = Workspace(spark, kind)
    catalog.ensure_namespace(spark, ws.tables.namespace, ws.tables.location)
    name = ws.tables.name("taxi_trips")
    catalog.create_table_if_absent(
        spark, name, TRIPS_TABLE, partitioned_by=("vendor_id",),
        location=ws.tables.path("taxi_trips"), with_load_id=False,
    )
    catalog.write_by_name(_read(spark, folder, "taxi_trips"), name)
    return name


def partitioned_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """The trips written to a table partitioned by vendor_id, read back in declared column order."""
    name = _trips_table(spark, folder, "partitioned_table_write")
    return spark.table(name).select(*TRIPS_TABLE.fieldNames())


def partition_pruned_scan(spark: SparkSession, folder: str, vendor: int = 2) -> DataFrame:
    """The trips of one vendor, read from that vendor's partition only."""
    name = _trips_table(spark, folder, "partition_pruned_scan")
    return spark.table(name).where(F.col("vendor_id") == F.lit(vendor)).select(*TRIPS_TABLE.fieldNames())


def winning_number_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each number was drawn, its share of all draws, and when it last came up."""
    name = register_loaded_table(spark, folder, Workspace(spark, "number_frequency"))
    return reports.winning_number_frequency(catalog.scan(spark, name))


def draw_date_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per draw date: rows the landed files hold, the topic carries and the flat table stores."""
    name = register_loaded_table(spark, folder, Workspace(spark, "reconciliation"))
    classified = classified_records(read_records(spark, input_topic(folder)))
    return reports.draw_date_reconciliation(_lines(spark, folder), classified, catalog.scan(spark, name))


def draw_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table written as one draw file per year; each file's lines, numbered."""
    ws = Workspace(spark, "draw_file_export")
    rows = catalog.scan(spark, register_loaded_table(spark, folder, ws))
    quarantine = ws.tables.name(ws.tables.row_quarantine)
    catalog.create_table_if_absent(spark, quarantine, draws.ROW_QUARANTINE, location=ws.tables.path("quarantine"), with_load_id=False)
    catalog.load(exports.rejected_rows(rows), quarantine, "export")
    exports.write_draw_files(rows, f"{ws.root}/export")
    return exports.read_draw_files(spark, f"{ws.root}/export")


def current_draws(spark: SparkSession, folder: str) -> DataFrame:
    """The newest accepted record of every draw date, kept in a table that the topic stream updates."""
    ws = Workspace(spark, "current_draws")
    catalog.ensure_namespace(spark, ws.tables.namespace, ws.tables.location)
    name = ws.tables.name("current_draws")
    catalog.create_table_if_absent(spark, name, CURRENT_TABLE, location=ws.tables.path("current_draws"), with_load_id=False)
    keep_current(spark, input_topic(folder), name, ws.checkpoint("current"), available_now=True)
    return catalog.scan(spark, name).select(*FLAT_COLUMNS)


# Republishing the loaded table.


def avro_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every flat-table row with its Avro message value (NULL where the schema forbids a NULL field)."""
    df = _read(spark, folder, "draw_results")
    return df.select(*FLAT_COLUMNS, draws.table_value().alias("value"))


def _republish(spark: SparkSession, folder: str, kind: str, keyed: bool) -> DataFrame:
    ws = Workspace(spark, kind)
    rows = catalog.scan(spark, register_loaded_table(spark, folder, ws))
    ingest_id = new_id()
    draws.table_to_topic(spark, rows, ws.topic, ws.tables, ingest_id, key=F.col("draw_date") if keyed else None)
    return published_messages(spark, ws.topic, ingest_id)


def table_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the flat table as keyless messages; the messages this run added."""
    return _republish(spark, folder, "table_to_topic", keyed=False)


def topic_publish_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the flat table keyed by the draw date text; the messages this run added."""
    return _republish(spark, folder, "topic_publish_keyed", keyed=True)


# Stage metrics, audit and user functions.


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows pass each stage of the two jobs, from the jobs' own metrics."""
    ws = Workspace(spark, "stage_row_counts")
    run = draws.csv_to_topic(spark, _lines(spark, folder), ws.topic, ws.tables, new_id())
    draws.topic_to_table(spark, input_topic(folder), ws.tables, ws.checkpoint("topic_to_table"),
                         available_now=True)
    line_rows = spark.createDataFrame(
        [(s, int(run.stage_counts[s])) for s in draws.LINE_STAGES], "stage string, row_count bigint"
    )
    record_counts = catalog.scan(spark, ws.tables.name(ws.tables.metrics)).agg(
        *[F.sum(s).cast("bigint").alias(s) for s in draws.RECORD_STAGES]
    )
    return line_rows.unionByName(stage_counts(record_counts, draws.RECORD_STAGES))


def row_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of both mapping stages, written to an audit table: stage, origin and the row as JSON."""
    ws = Workspace(spark, "row_audit_log")
    draws.create_draw_tables(spark, ws.tables)
    audit = ws.tables.name(ws.tables.audit)
    normalized = records.normalize_records(_lines(spark, folder))
    origin = F.concat(F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))
    fields = ["draw_date", "winning_numbers", "multiplier", "source_line_number"]
    catalog.load(audit_rows(normalized, "normalize", origin, fields), audit, f"normalize-{new_id()}")
    draws.topic_to_table(spark, input_topic(folder), ws.tables, ws.checkpoint("topic_to_table"),
                         available_now=True, audit=True)
    return catalog.scan(spark, audit)


def _line_shape(row: dict) -> tuple:
    parts = row["line"].split(",") if row["line"] else []
    return row["file_path"], str(row["line_no"]), len(parts), parts[0] if parts else None


def _message_shape(row: dict) -> tuple:
    value = row["value"]
    head = None if value is None else value[:4].hex()
    return row["topic"], f"{row['partition']}/{row['offset']}", None if value is None else len(value), head


def typed_map(spark: SparkSession, folder: str) -> DataFrame:
    """User row functions with a declared schema on every landed line and every topic record.

    ``source`` and ``place`` say where the row is from; ``size`` and ``head``
    are a line's number of fields and first field, or a message's bytes and
    the first four of them in hex.
    """
    schema = T.StructType.fromDDL("source string, place string, size int, head string")
    lines = apply_typed_map(_lines(spark, folder).select("file_path", "line_no", "line"), _line_shape, schema)
    messages = read_records(spark, input_topic(folder)).select("topic", "partition", "offset", "value")
    return lines.unionByName(apply_typed_map(messages, _message_shape, schema))


# Topic publishing and subscribing, as records.


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the valid draw rows as keyless messages; the topic's records with partition and offset."""
    ws = Workspace(spark, "topic_publish")
    draws.csv_to_topic(spark, _lines(spark, folder), ws.topic, ws.tables, new_id())
    return read_records(spark, ws.topic)


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the draw topic from the earliest offset, undecoded, in one batch."""
    return read_records(spark, input_topic(folder))


def exactly_once_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then retry the same run: the topic holds each message once."""
    ws = Workspace(spark, "exactly_once_publish")
    ingest_id = new_id()
    lines = _lines(spark, folder)
    draws.csv_to_topic(spark, lines, ws.topic, ws.tables, ingest_id)
    draws.csv_to_topic(spark, lines, ws.topic, ws.tables, ingest_id)
    return read_records(spark, ws.topic).select("key", "value")


def checkpointed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the topic-to-table stream, stop, and run it again on the same checkpoint: nothing is added."""
    ws = _stream_into_new_table(spark, folder, "checkpointed_ingest")
    draws.topic_to_table(spark, input_topic(folder), ws.tables, ws.checkpoint("topic_to_table"),
                         available_now=True)
    return catalog.scan(spark, ws.tables.flat)


def table_list_drop(spark: SparkSession, folder: str) -> DataFrame:
    """List the draw namespace, drop its table, list again: ``phase, kind, namespace, name``.

    SHOW commands run when issued, so the first listing is taken before the drop.
    """
    ws = Workspace(spark, "table_list_drop")
    name = register_loaded_table(spark, folder, ws)
    before = catalog.list_catalog(spark, ws.tables.namespace).select(F.lit("before").alias("phase"), "*")
    catalog.drop_table(spark, name)
    after = catalog.list_catalog(spark, ws.tables.namespace).select(F.lit("after").alias("phase"), "*")
    return before.unionByName(after)

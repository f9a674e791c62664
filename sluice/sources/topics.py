"""Message topics: publish rows as messages, read them back as a batch or a stream.

Two backends share the Kafka record shape (``key, value, topic, partition,
offset, timestamp, timestampType``):

* ``KafkaTopic`` - Spark's Kafka source and sink, for a cluster with brokers.
  Read with ``read_committed`` isolation. A publish that is retried sends its
  messages again; their headers say which run, file and line they are from, and
  ``read_once`` drops the repeats.
* ``FileTopic`` - a topic log kept as Parquet files under a folder, read with
  the file source (batch) or the file stream source (streaming). A publish
  writes to a hidden staging folder and renames it to ``run-<ingest id>`` in
  one step, so readers see all of a run or none of it, and a retried run whose
  folder already exists adds nothing. Each run claims a run number (the high
  bits of its offsets) with an exclusive marker file. Rename is atomic on HDFS
  and local disks; on an object store use Kafka or a table format instead.
  One ingest id must not be published by two jobs at once.

A ``FileTopic`` path may also be a single Parquet file of records, such as an
export of a consumer's reads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.schemas import TOPIC_RECORD
from sluice.sources import fs
from sluice.sources.landed import ANY_AGE

RECORD_COLUMNS = TOPIC_RECORD.fieldNames()
HEADERS = T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))
# What the headers of a message say of the row it was made from.
ORIGIN = ("ingest_id", "file_path", "line_no")

# Bit layout of a FileTopic offset: publish run, Spark task, row within the task.
_RUN_SHIFT, _TASK_SHIFT = 45, 26
_MAX_RUNS = 1 << (63 - _RUN_SHIFT)
_MAX_TASKS, _MAX_ROWS_PER_TASK = 1 << (_RUN_SHIFT - _TASK_SHIFT), 1 << _TASK_SHIFT


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as Parquet record files under ``path`` (a folder, or one file of records).

    A stream takes at most ``max_files_per_trigger`` files in a micro-batch.
    """

    path: str
    name: str = "draws.avro"
    partitions: int = 12
    max_files_per_trigger: int | None = 1000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` are extra ``kafka.*`` settings (security, timeouts).

    ``min_partitions`` splits topic partitions into more Spark tasks (a topic
    with one partition is otherwise read by one task); ``max_offsets_per_trigger``
    bounds a micro-batch so a backlog is worked off in batches that fit memory.
    """

    bootstrap_servers: str
    name: str = "draws.avro"
    options: dict = field(default_factory=dict)
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = 50_000_000


Topic = FileTopic | KafkaTopic


def _kafka_options(topic: KafkaTopic) -> dict:
    opts = {"kafka.bootstrap.servers": topic.bootstrap_servers}
    opts.update(topic.options)
    return opts


def _kafka_read_options(topic: KafkaTopic, streaming: bool) -> dict:
    opts = _kafka_options(topic)
    if topic.min_partitions:
        opts["minPartitions"] = str(topic.min_partitions)
    if streaming and topic.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(topic.max_offsets_per_trigger)
    return opts


def _records(df: DataFrame, name: str, headers: bool) -> DataFrame:
    return df.where(F.col("topic") == F.lit(name)).select(*RECORD_COLUMNS, *([HEADERS.name] if headers else []))


def _file_schema(headers: bool) -> T.StructType:
    return T.StructType([*TOPIC_RECORD, HEADERS]) if headers else TOPIC_RECORD


def message_headers(ingest_id: str, *columns: str) -> Column:
    """Message headers with the run's id and the named columns as text."""
    values = {"ingest_id": F.lit(ingest_id), **{c: F.col(c).cast("string") for c in columns}}
    return F.array(*(F.struct(F.lit(k).alias("key"), F.encode(v, "UTF-8").alias("value")) for k, v in values.items()))


def read_once(records: DataFrame) -> DataFrame:
    """Records (batch or stream) with their ``ingest_id``, ``file_path`` and ``line_no``, each published row once a run.

    Of messages that agree in all three any one stays, wherever the repeats are.
    Records whose headers don't say all three are all kept, with NULLs. A stream keeps
    the three values of every message it has seen as state; use RocksDB for it
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    said = {name: F.get(F.filter("headers", lambda h: h["key"] == name), 0)["value"].cast("string") for name in ORIGIN}
    said["line_no"] = said["line_no"].try_cast("bigint")
    whole = F.lit(True)
    for value in said.values():
        whole = whole & value.isNotNull()
    whole = F.coalesce(whole, F.lit(False))
    repeated = records.where(whole).withColumns(said).dropDuplicates(list(ORIGIN))
    return records.where(~whole).withColumns({name: F.lit(None).cast("bigint" if name == "line_no" else "string") for name in ORIGIN}).unionByName(repeated)


def read_records(spark: SparkSession, topic: Topic, *, headers: bool = False) -> DataFrame:
    """Every record of the topic from the earliest offset, as one batch; ``headers`` adds that column."""
    if isinstance(topic, KafkaTopic):
        df = (
            spark.read.format("kafka")
            .options(**_kafka_read_options(topic, streaming=False))
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("kafka.isolation.level", "read_committed")
            .option("includeHeaders", str(headers).lower())
            .load()
        )
        return _records(df, topic.name, headers)
    reader = spark.read.schema(_file_schema(headers)).option("recursiveFileLookup", "true")
    return _records(reader.parquet(topic.path), topic.name, headers)


def stream_records(spark: SparkSession, topic: Topic, *, headers: bool = False) -> DataFrame:
    """The topic's records as an unbounded stream, from the earliest offset on a first run."""
    if isinstance(topic, KafkaTopic):
        df = (
            spark.readStream.format("kafka")
            .options(**_kafka_read_options(topic, streaming=True))
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("kafka.isolation.level", "read_committed")
            .option("includeHeaders", str(headers).lower())
            .load()
        )
        return _records(df, topic.name, headers)
    reader = spark.readStream.schema(_file_schema(headers)).option("maxFileAge", ANY_AGE)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_trigger)
    if not fs.exists(spark, topic.path):
        fs.mkdirs(spark, topic.path)  # a consumer may start before the first publish
    if fs.is_dir(spark, topic.path):
        df = reader.option("recursiveFileLookup", "true").parquet(topic.path)
    else:
        folder, name = fs.parent_and_name(topic.path)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    return _records(df, topic.name, headers)


def _file_topic_records(messages: DataFrame, topic: FileTopic, run_seq: int) -> DataFrame:
    task = F.spark_partition_id().cast("bigint")
    row = F.monotonically_increasing_id() - F.shiftleft(task, 33)
    offset = (
        F.shiftleft(F.lit(run_seq).cast("bigint"), _RUN_SHIFT)
        + F.shiftleft(task, _TASK_SHIFT)
        + row
    )
    guarded = F.when(
        (task >= _MAX_TASKS) | (row >= _MAX_ROWS_PER_TASK),
        F.raise_error(F.lit("publish task too large for the file topic offset layout")).cast("bigint"),
    ).otherwise(offset)
    partition = F.when(F.col("key").isNull(), F.pmod(task, F.lit(topic.partitions))).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(topic.partitions))
    )
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        partition.cast("int").alias("partition"),
        guarded.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *([HEADERS.name] if HEADERS.name in messages.columns else []),
    )


def publish(spark: SparkSession, messages: DataFrame, topic: Topic, ingest_id: str) -> bool:
    """Append ``messages`` (``key``, ``value`` and perhaps ``headers``) to the topic as one run.

    On a file topic this returns False and adds nothing when a run with this
    ingest id is already committed, and a run that fails leaves nothing
    visible. Kafka offers neither: every call sends all messages, marked with
    the ingest id in a header, and ``read_once`` drops what was sent before.
    """
    if isinstance(topic, KafkaTopic):
        headers = HEADERS.name if HEADERS.name in messages.columns else message_headers(ingest_id).alias(HEADERS.name)
        (
            messages.select("key", "value", headers)
            .write.format("kafka")
            .options(**_kafka_options(topic))
            .option("topic", topic.name)
            .save()
        )
        return True
    final = run_path(topic, ingest_id)
    if fs.exists(spark, final):
        return False
    run_seq = _claim_run_number(spark, topic)
    if run_seq >= _MAX_RUNS:
        raise RuntimeError(f"topic {topic.path} holds {run_seq} runs, as many as its offsets can number; start a new one")
    staging = f"{topic.path}/_staging/{ingest_id}-{uuid.uuid4().hex}"
    _file_topic_records(messages, topic, run_seq).write.parquet(staging)
    fs.mkdirs(spark, topic.path)
    if not fs.rename(spark, staging, final):
        raise RuntimeError(f"could not commit topic run {ingest_id!r} to {final}")
    return True


def is_published(spark: SparkSession, topic: Topic, ingest_id: str) -> bool:
    """Whether a file topic holds this run already; a Kafka topic isn't searched and gives False."""
    return isinstance(topic, FileTopic) and fs.exists(spark, run_path(topic, ingest_id))


def _claim_run_number(spark: SparkSession, topic: FileTopic) -> int:
    """A run number no other publish of this topic holds, claimed by creating its marker file.

    The number leads every offset of the run, so runs never share offsets,
    also when two publishers start together.
    """
    runs = f"{topic.path}/_runs"
    number = len(fs.glob_names(spark, f"{runs}/*"))
    while not fs.create_new(spark, f"{runs}/{number:012d}"):
        number += 1
    return number


def run_path(topic: FileTopic, ingest_id: str) -> str:
    return f"{topic.path}/run-{ingest_id}"


def published_messages(spark: SparkSession, topic: Topic, ingest_id: str) -> DataFrame:
    """The ``key, value`` of the messages a run added to the topic (none when it never committed)."""
    if isinstance(topic, KafkaTopic):
        has_id = F.exists(
            "headers",
            lambda h: (h["key"] == F.lit("ingest_id")) & (h["value"] == F.encode(F.lit(ingest_id), "UTF-8")),
        )
        df = (
            spark.read.format("kafka")
            .options(**_kafka_options(topic))
            .option("subscribe", topic.name)
            .option("includeHeaders", "true")
            .option("kafka.isolation.level", "read_committed")
            .load()
        )
        return df.where(has_id).select("key", "value")
    path = run_path(topic, ingest_id)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], "key binary, value binary")
    return spark.read.schema(TOPIC_RECORD).parquet(path).select("key", "value")


def keyless(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages with no key, as the draw jobs publish them; ``headers`` are kept."""
    kept = [HEADERS.name] if HEADERS.name in values.columns else []
    return values.select(F.lit(None).cast("binary").alias("key"), F.col(value_col).alias("value"), *kept)


def keyed_by(values: DataFrame, key: Column, value_col: str = "value") -> DataFrame:
    """Messages keyed by the UTF-8 bytes of ``key`` (text, unchanged)."""
    return values.select(F.encode(key, "UTF-8").alias("key"), F.col(value_col).alias("value"))

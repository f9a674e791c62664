"""A table with one current row per draw date, kept up to date from the topic.

Each micro-batch is merged with the stored rows, the newest record of a date wins,
and the table then points to the new version, in one step. Merging is the same
in any order and any number of times, so late records, replayed batches and a
second reading of the topic change nothing. A batch rewrites the table, which holds
one row per date however long the topic is; give busy topics a longer interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import draw_day
from sluice.schemas import FLAT_COLUMNS, FLAT_TABLE
from sluice.sources import fs
from sluice.sources.table_files import replace_rows
from sluice.sources.tables import scan
from sluice.sources.topics import Topic, stream_records
from sluice.streaming.ingest import DEFAULT_INTERVAL, classified_records, start

# Where the current row is from; later times win, then higher partitions, then higher offsets.
PLACE = ("record_time", "record_partition", "record_offset")
CURRENT_TABLE = T.StructType([
    *FLAT_TABLE, T.StructField("record_time", T.TimestampType()), T.StructField("record_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
])
KEPT_VERSIONS = 2  # for readers still at work on the one before


def newest_rows(rows: DataFrame) -> DataFrame:
    """The newest row of every draw date, whole."""
    newest = rows.groupBy("draw_date").agg(F.max_by(F.struct(*CURRENT_TABLE.names), F.struct(*PLACE)).alias("row"))
    return newest.select("row.*")


def accepted_rows(records: DataFrame) -> DataFrame:
    """Rows of the records that the flat table would take, M/D/YYYY dates in ISO form."""
    place = [F.col(c).alias(name) for c, name in zip(("timestamp", "partition", "offset"), PLACE)]
    rows = classified_records(records).where(F.col("reason").isNull()).select(*FLAT_COLUMNS, *place)
    return rows.withColumn("draw_date", draw_day("draw_date"))


def keep_current(
    spark: SparkSession, topic: Topic, table: str, checkpoint: str, *, available_now: bool = False, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Merge the topic into ``table`` (columns of ``CURRENT_TABLE``), resuming from ``checkpoint`` after a stop."""
    made: list[str] = []

    def sink(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        merged = newest_rows(scan(session, table).unionByName(accepted_rows(batch)))
        made.append(replace_rows(merged, table))
        if len(made) > KEPT_VERSIONS:
            fs.delete(session, made.pop(0))  # a version that this stream wrote itself

    return start(stream_records(spark, topic), sink, checkpoint, available_now, interval, None)

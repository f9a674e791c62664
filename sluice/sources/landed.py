"""Landed text files read as lines: ``line_id, file_path, line_no, line, file_time``.

Spark's text source reads each file split in order within one task, but it
gives no line numbers. They are rebuilt exactly, without moving a file into
one task:

1. every line is tagged with its split (file and byte offset of the split)
   and ``monotonically_increasing_id``, which counts up within a task;
2. per split, the first id and the number of lines (a small aggregate, one
   row per split);
3. a running total of line counts over each file's splits, in byte order, sent
   to all tasks (as small as the listing of splits), so that no line is shuffled;
4. line number = lines in earlier splits + position within the split + 1.

Line terminators are ``\\n``, ``\\r\\n`` and ``\\r``; a final terminator adds no
empty line. A UTF-8 byte-order mark at the start of a file is not part of its
first line (Hadoop's line reader drops it), unlike a lines table that kept it.
``line_id`` is a 64-bit hash of file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# File streams otherwise skip files a week older than the newest one read, such as copies that keep their times.
ANY_AGE = "36500d"


def _tagged(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def number_lines(tagged: DataFrame) -> DataFrame:
    """Lines tagged with their file and split (as read) -> lines with exact per-file numbers.

    Works on a batch DataFrame, such as one micro-batch of a landing stream.
    """
    seq = tagged.withColumn("seq", F.monotonically_increasing_id())
    splits = seq.groupBy("file_path", "split_start").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "split_start", "first_seq", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")
    )
    line_no = F.col("before") + F.col("seq") - F.col("first_seq") + 1
    return seq.join(F.broadcast(offsets), ["file_path", "split_start"]).select(
        F.xxhash64("file_path", line_no).alias("line_id"),
        "file_path",
        line_no.alias("line_no"),
        "line",
        "file_time",
    )


def read_landed_files(spark: SparkSession, path: str, *, recursive: bool = False) -> DataFrame:
    """One row per physical line of every text file under ``path`` (a file, folder or glob)."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return number_lines(_tagged(reader.load(path)))


def stream_landed_files(
    spark: SparkSession, path: str, *, recursive: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New text files of a landing folder as a stream of tagged lines; ``number_lines`` each micro-batch.

    ``recursive`` picks up files in nested folders (dates, sources) as they appear.
    """
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _tagged(reader.load(path))

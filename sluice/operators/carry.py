"""Rows that belong to a row above them in the same file, such as details below their header.

One window over a file would put it into one task. As in ``numbering``, a file is
cut into chunks of consecutive line numbers: the last header of every chunk is a
small row, a running last value over those rows gives each chunk the header it
starts with, and only then are the lines looked at, chunk by chunk. The small rows
are sent to all tasks, so the lines are shuffled once. Results depend neither on
file splits nor on the chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.numbering import DEFAULT_CHUNK_ROWS

CHUNK = "__chunk"


def in_chunks(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``lines`` (``file_path``, ``line_no``) with the chunk of its file that each line is in."""
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    return lines.withColumn(CHUNK, F.floor(F.col("line_no") / F.lit(chunk_rows)))


def carry_down(chunked: DataFrame, **values: Column) -> DataFrame:
    """Add a column for each value: the nearest one at or above the line in its file that isn't null.

    ``chunked`` comes from ``in_chunks``; line numbers are unique within a file. Before
    the first value of a file the column is null.
    """
    valued = chunked.withColumns(values)
    within = Window.partitionBy("file_path", CHUNK).orderBy("line_no")
    chunks = valued.groupBy("file_path", CHUNK).agg(*(F.max_by(v, F.when(F.col(v).isNotNull(), F.col("line_no"))).alias(v) for v in values))
    earlier = Window.partitionBy("file_path").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("file_path", CHUNK, *(F.last(v, ignorenulls=True).over(earlier).alias(f"__{v}") for v in values))
    carried = valued.withColumns({v: F.last(v, ignorenulls=True).over(within) for v in values}).join(F.broadcast(starts), ["file_path", CHUNK])
    return carried.withColumns({v: F.coalesce(v, f"__{v}") for v in values}).drop(*(f"__{v}" for v in values))

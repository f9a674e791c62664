"""Number rows by their order within each source file.

A single window over each file would put a whole file into one task, and one
landed file may hold a large share of all lines. Instead every file is cut
into chunks of consecutive line numbers:

1. count the rows of each (file, chunk) - a partial aggregation, so only one
   small row per chunk and map task is shuffled;
2. a running total over each file's chunk counts (one row per chunk, tiny)
   gives the number of rows before each chunk;
3. the rows are numbered inside their chunk and the chunk's offset is added.

The result is exact and does not depend on the chunk size, the file splits or
the number of partitions; no window group is larger than one chunk, however
large a file is. The counting pass reads the input a second time, projected to
the file, the line number and whatever decides which rows are numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default chunk: about a quarter million lines (some MB of text) sorted in one task; a file of
# 10^12 lines then has 4 million chunk counts, still a small table for the running total.
DEFAULT_CHUNK_ROWS = 1 << 18


def number_within_files(
    df: DataFrame,
    *,
    file_col: str = "file_path",
    order_col: str = "line_no",
    out_col: str = "source_line_number",
    start: int = 2,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``out_col``: ``start`` for the first row of each file by ``order_col``, then +1 per row.

    ``order_col`` must be unique within a file (line numbers are). The number
    is an INT; a file with more rows than INT holds makes the job fail. Rows
    with a NULL file or order key are kept, with a NULL number.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    chunk = "__chunk"
    before = "__rows_before"
    tagged = df.withColumn(chunk, F.floor(F.col(order_col) / F.lit(chunk_rows)))
    keyed = tagged.where(F.col(file_col).isNotNull() & F.col(order_col).isNotNull())
    counts = keyed.groupBy(file_col, chunk).agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.partitionBy(file_col).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        file_col, chunk, F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias(before)
    )
    in_chunk = Window.partitionBy(file_col, chunk).orderBy(order_col)
    numbered = tagged.join(offsets, on=[file_col, chunk], how="left").withColumn(
        out_col,
        (F.lit(start - 1) + F.col(before) + F.row_number().over(in_chunk)).cast("int"),
    )
    return numbered.drop(chunk, before)

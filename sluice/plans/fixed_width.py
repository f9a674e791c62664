"""Loads of fixed-width files whose lines are of several record types.

A line is a type character and fields of equal width, numbers right-aligned after
spaces, blank for null. Lines carry no keys of the records they belong to; only
their order in the file says so.

* ``order_details``: 'H' lines (order, customer), each followed by its 'D' lines
  (part, supplier, line number).
* ``accepted_payments``: batches of a '5' line (customer), '6' lines (order), each followed
  by its '7' lines (part), and an '8' line with the number of '6' and '7' lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.carry import CHUNK, carry_down, in_chunks
from sluice.operators.numbering import DEFAULT_CHUNK_ROWS
from sluice.sources.tables import load

FIELD_WIDTH = 20

NO_TOTAL, SEVERAL_TOTALS, WRONG_TOTAL, NO_BATCH = "no_total", "several_totals", "wrong_total", "outside_a_batch"


def number_at(index: int, dtype: str = "bigint") -> Column:
    """Field ``index`` (0-based) of a line as a number; null when blank, missing or not a number."""
    return F.trim(F.substring("line", 2 + index * FIELD_WIDTH, FIELD_WIDTH)).try_cast(dtype)


def order_details(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per 'D' line with the keys of the nearest 'H' line above it; null keys if there is none.

    ``lines`` has ``file_path``, ``line_no`` and ``line``. Lines of other types are ignored.
    """
    kind = F.substring("line", 1, 1)
    header = F.when(kind == "H", F.struct(number_at(0).alias("order_key"), number_at(1).alias("customer_key")))
    known = carry_down(in_chunks(lines.where(kind.isin("H", "D")), chunk_rows), header=header)
    return known.where(kind == "D").select(
        "header.order_key", "header.customer_key", number_at(0).alias("part_key"), number_at(1).alias("supplier_key"),
        number_at(2, "int").alias("line_number"),
    )


def _total_of(found: Column, totals: Column, stated: Column) -> Column:
    return F.struct(found.alias("found"), totals.alias("totals"), stated.alias("stated"))


def _sums() -> tuple[Column, Column, Column]:
    """Of a batch: its '6' and '7' lines, its '8' lines, and the number that these state."""
    kind = F.substring("line", 1, 1)
    return F.count(F.when(kind.isin("6", "7"), 1)), F.count(F.when(kind == "8", 1)), F.max(F.when(kind == "8", number_at(0)))


def _totals_over_chunks(records: DataFrame) -> DataFrame:
    """``file_path``, ``batch`` and its ``total``, for the first and the last batch in each chunk.

    Only these can reach into other chunks. There are two a chunk at most, however many batches there are.
    """
    opens = F.when(F.substring("line", 1, 1) == "5", F.col("line_no"))
    borders = records.groupBy("file_path", CHUNK).agg(F.min(opens).alias("first"), F.max(opens).alias("last"))
    earlier = Window.partitionBy("file_path").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    borders = borders.withColumn("open", F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(0)))
    batch = F.when(F.col("first").isNull() | (F.col("line_no") < F.col("first")), F.col("open")).when(F.col("line_no") >= F.col("last"), F.col("last"))
    outer = records.join(F.broadcast(borders), ["file_path", CHUNK]).withColumn("batch", batch).where("batch IS NOT NULL")
    return outer.groupBy("file_path", "batch").agg(_total_of(*_sums()).alias("total"))


def _file_numbers(lines: DataFrame) -> DataFrame:
    """``file_path`` and ``file``, a number that takes less room in each line than a long path."""
    return lines.select("file_path").distinct().withColumn("file", F.row_number().over(Window.orderBy("file_path")))


def _batches(lines: DataFrame, chunk_rows: int) -> DataFrame:
    """Lines with their batch (the number of its '5' line), and why it is held back, null if it isn't.

    ``file_path`` is the file's number here.

    Lines are shuffled once, by chunk, so that a batch of any size spreads over many
    tasks. A batch within one chunk is totalled there; the few others are totalled beforehand.
    """
    kind = F.substring("line", 1, 1)
    numbered = lines.where(kind.isin("5", "6", "7", "8")).join(F.broadcast(_file_numbers(lines)), "file_path")
    records = in_chunks(numbered.select(F.col("file").alias("file_path"), "line_no", "line"), chunk_rows)
    opened = F.when(kind == "5", F.struct(F.col("line_no").alias("batch"), number_at(0).alias("customer_key")))
    order = F.when(kind == "6", F.struct("line_no", number_at(0).alias("order_key")))
    known = carry_down(records, opened=opened, order=order).withColumns({"kind": kind, "batch": F.coalesce("opened.batch", F.lit(0))})
    here = Window.partitionBy("file_path", CHUNK, "batch")
    known = known.withColumn("here", _total_of(*(x.over(here) for x in _sums())))
    known = known.join(F.broadcast(_totals_over_chunks(records)), ["file_path", "batch"], "left").withColumn("total", F.coalesce("total", "here"))
    reason = (
        F.when(F.col("batch") == 0, NO_BATCH).when(F.col("total.totals") == 0, NO_TOTAL).when(F.col("total.totals") > 1, SEVERAL_TOTALS)
        .when(~F.col("total.stated").eqNullSafe(F.col("total.found")), WRONG_TOTAL)
    )
    return known.withColumn("reason", reason)


def accepted_payments(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per '6' or '7' line of the batches whose '8' line states the number of these lines.

    A '7' line has the order of the nearest '6' line above it in its batch, null if there is none.
    """
    kept = _batches(lines, chunk_rows).where(F.col("reason").isNull() & F.col("kind").isin("6", "7"))
    return kept.select(
        F.col("kind").alias("record_type"), "opened.customer_key",
        F.when(F.col("order.line_no") > F.col("batch"), F.col("order.order_key")).alias("order_key"),
        F.when(F.col("kind") == "7", number_at(0)).alias("part_key"),
    )


def rejected_payments(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All lines of the batches held back, with the reason: ``file_path, line_no, line, reason``."""
    held = _batches(lines, chunk_rows).where(F.col("reason").isNotNull()).withColumnRenamed("file_path", "file")
    return held.join(F.broadcast(_file_numbers(lines)), "file").select("file_path", "line_no", "line", "reason")


def load_payments(spark: SparkSession, lines: DataFrame, table: str, quarantine: str, load_id: str) -> None:
    """Append the accepted batches to ``table`` and the lines of the others to ``quarantine``."""
    load(rejected_payments(lines), quarantine, load_id)
    load(accepted_payments(lines), table, load_id)

"""The flat draw table written back as draw files, in the layout that landed files have."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import real_date
from sluice.schemas import FLAT_COLUMNS, HEADER_DATE, NUMBER_COLUMNS
from sluice.sources.landed import read_landed_files

HEADER_LINE = f"{HEADER_DATE},Winning Numbers,Multiplier"
NO_DATE, NO_NUMBER = "no_date", "null_or_negative_number"


def export_rejection() -> Column:
    """Why a flat-table row can't stand in a draw file, or NULL."""
    unwritable = reduce(or_, (F.col(c).isNull() | (F.col(c) < 0) for c in NUMBER_COLUMNS))
    return F.when(real_date("draw_date").isNull(), NO_DATE).when(unwritable, NO_NUMBER)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """The rows that aren't exported, as JSON, with the reason: ``record, reason``."""
    reason = export_rejection()
    return rows.where(reason.isNotNull()).select(F.to_json(F.struct(*FLAT_COLUMNS), {"ignoreNullFields": "false"}).alias("record"), reason.alias("reason"))


def write_draw_files(rows: DataFrame, folder: str) -> None:
    """Write one text file for each year under ``folder/year=...``: a header, then its draws in order.

    Draws are ordered by date, the six numbers and the multiplier, NULL first. A
    year's lines are sorted by one task, which spills to disk, as they are one file.
    """
    day = real_date("draw_date")
    numbers = F.concat_ws(" ", *(F.when(F.col(c) < 10, F.concat(F.lit("0"), F.col(c).cast("string"))).otherwise(F.col(c).cast("string")) for c in NUMBER_COLUMNS))
    line = F.concat_ws(",", F.date_format(day, "MM/dd/yyyy"), numbers, F.coalesce(F.col("multiplier").cast("string"), F.lit("")))
    order = ["day", *NUMBER_COLUMNS, "multiplier"]
    lines = rows.where(export_rejection().isNull()).select(F.year(day).alias("year"), day.alias("day"), *order[1:], line.alias("line"))
    headers = lines.select("year").distinct().select("year", *(F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in order), F.lit(HEADER_LINE).alias("line"))
    together = headers.unionByName(lines).repartition("year").sortWithinPartitions("year", *order)
    together.select("year", "line").write.partitionBy("year").text(folder)


def read_draw_files(spark, folder: str) -> DataFrame:
    """The written files' lines: ``year, line_no, line``."""
    year = F.regexp_extract("file_path", r"/year=(\d+)/", 1).cast("int")
    return read_landed_files(spark, folder, recursive=True).select(year.alias("year"), "line_no", "line")

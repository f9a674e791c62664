"""Scans of landed lines with a declared positional schema, by default that of draw files.

Input is a lines DataFrame (``file_path``, ``line_no``, ``line``, ...), one row
per physical line, as landed files are read by ``sluice.sources.landed`` or
kept in a lines table. Splitting, trimming and typing are native expressions,
so the scans are narrow: no shuffle, and filters on the output reach the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import (
    field,
    fields,
    is_header_or_dateless,
    lenient_number,
    lenient_smallint,
    parse_int_list,
    parse_smallint_pieces,
    reformat_mdy_date,
)
from sluice.schemas import DRAW_LINE


def _non_empty(lines: DataFrame) -> DataFrame:
    return lines.where(F.length("line") > 0)


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.ShortType, T.IntegerType, T.LongType)):
        return lenient_number(text, dtype.simpleString())
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.trim(text).try_cast(dtype)
    if dtype == T.ArrayType(T.ShortType()):
        return parse_smallint_pieces(text)
    raise TypeError(f"a line's field can't be read as {dtype.simpleString()}")


def csv_scan(lines: DataFrame, keep: tuple[str, ...] = (), schema: T.StructType = DRAW_LINE, sep: str = ",") -> DataFrame:
    """One row per non-empty line, its first ``sep``-separated fields as the columns of ``schema``.

    Empty and missing fields are NULL, and so are numbers that don't parse or
    fit. Later fields are ignored, quotes are ordinary characters and header
    lines are ordinary rows. ``keep`` names extra input columns to carry along
    (the raw ``line`` for quarantine, say).
    """
    parts = fields("line", re.escape(sep))
    return _non_empty(lines).select(
        *keep,
        "file_path",
        "line_no",
        *[_typed(field(parts, i), f.dataType).alias(f.name) for i, f in enumerate(schema)],
    )


def csv_scan_lenient(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``csv_scan`` with the multiplier typed SMALLINT; a field that does not parse becomes NULL."""
    return csv_scan(lines, keep).withColumn("multiplier", lenient_smallint("multiplier"))


def header_filter(scanned: DataFrame, date_col: str = "draw_date") -> DataFrame:
    """Drop header rows wherever they occur, and rows without a date.

    The comparison is exact: a lowercase, padded or BOM-prefixed header is an
    ordinary row here (and fails date validation later).
    """
    return scanned.where(~is_header_or_dateless(date_col))


def csv_scan_header_array(lines: DataFrame) -> DataFrame:
    """Take line 1 of each file as its header and type the numbers field as ``array<smallint>``.

    Every other non-empty line is a row, repeated headers included. Each
    space-separated piece of the numbers field is a SMALLINT, or NULL when it
    is not a signed integer in range; empty pieces count as pieces.
    """
    parts = fields("line")
    return (
        _non_empty(lines)
        .where(F.col("line_no") != 1)
        .select(
            "file_path",
            "line_no",
            field(parts, 0).alias("draw_date"),
            parse_smallint_pieces(field(parts, 1)).alias("winning_numbers"),
            lenient_smallint(field(parts, 2)).alias("multiplier"),
        )
    )


def date_reformat(lines: DataFrame) -> DataFrame:
    """Per line: the text before the first comma and its ISO rewrite (NULL unless a real M/D/YYYY date)."""
    raw = field(fields("line"), 0)
    return lines.select("line_id", raw.alias("raw_date"), reformat_mdy_date(raw).alias("draw_date"))


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Per line: the second field's text and its integer array (digit tokens only, in order)."""
    raw = field(fields("line"), 1)
    return lines.select("line_id", raw.alias("raw_numbers"), parse_int_list(raw).alias("winning_numbers"))

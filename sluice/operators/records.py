"""Turn scanned draw lines into message rows, and decoded messages into table rows.

Both directions keep bad input visible: a row that cannot be converted gets a
``reason`` and goes to quarantine instead of failing the job, unless the
caller asks for the strict behaviour (``errors="raise"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.avro import decode_draw, encode_draw
from sluice.functions.text import (
    field,
    fields,
    has_int_overflow,
    is_header_or_dateless,
    lenient_smallint,
    parse_int_list,
    reformat_mdy_date,
)
from sluice.operators.numbering import DEFAULT_CHUNK_ROWS, number_within_files
from sluice.schemas import FLAT_COLUMNS, NUMBER_COLUMNS

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Quarantine reasons of a draw line, in the order they are tested.
BAD_DATE = "bad_date"
NUMBER_OVERFLOW = "number_overflow"
# Quarantine reasons of a topic record (and of a numbered row at table load), in order.
NULL_VALUE = "null_value"
UNDECODABLE = "undecodable"
SHORT_LIST = "short_list"
OUT_OF_RANGE = "out_of_range"


def _in_smallint(c: Column) -> Column:
    return c.between(SMALLINT_MIN, SMALLINT_MAX)


# Outcome of each landed line in the file-to-topic job.
EMPTY, DROPPED, PUBLISHED, QUARANTINED = "empty", "dropped", "published", "quarantined"


def line_outcomes(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every landed line with its message fields, its ``outcome`` and quarantine ``reason``.

    ``outcome`` is ``empty`` (zero characters), ``dropped`` (header row or no
    date), ``quarantined`` (``reason`` ``bad_date``: not a real M/D/YYYY date;
    else ``number_overflow``: a number token beyond INT) or ``published``.

    The numbers stay text (``raw_numbers``): validity needs only cheap
    regexes, so filters on ``outcome`` that Catalyst pushes down and repeats
    stay cheap, and the element-wise parse (``numbers_of``) runs once, where
    the array is needed. No shuffle.
    """
    parts = fields("line")
    raw_date = field(parts, 0)
    # what decides a line's outcome, computed once per line
    parsed = F.struct(
        raw_date.alias("raw_date"),
        reformat_mdy_date(raw_date).alias("draw_date"),
        field(parts, 1).alias("raw_numbers"),
        has_int_overflow(field(parts, 1)).alias("overflow"),
        field(parts, 2).alias("raw_multiplier"),
        (F.coalesce(F.length("line"), F.lit(0)) == 0).alias("empty"),
    )
    # inline(array(struct)) is one row in, one row out. Filters on its output
    # stay above it, so the parse runs once per line instead of once more in
    # every filter Catalyst would otherwise push down into the scan. The
    # multiplier is parsed after it, so passes that only count rows skip it.
    base = lines.select(*keep, "file_path", "line_no", F.inline(F.array(parsed)))
    reason = F.when(F.col("draw_date").isNull(), F.lit(BAD_DATE)).when(F.col("overflow"), F.lit(NUMBER_OVERFLOW))
    skip = F.when(F.col("empty"), F.lit(EMPTY)).when(is_header_or_dateless("raw_date"), F.lit(DROPPED))
    outcome = F.coalesce(skip, F.when(reason.isNull(), F.lit(PUBLISHED)).otherwise(F.lit(QUARANTINED)))
    return base.select(
        *keep,
        "file_path",
        "line_no",
        outcome.alias("outcome"),
        F.when(skip.isNull(), reason).alias("reason"),
        "draw_date",
        "raw_numbers",
        lenient_smallint("raw_multiplier").cast("int").alias("multiplier"),
    )


def numbers_of(df: DataFrame, overflow: str = "null") -> DataFrame:
    """Replace ``raw_numbers`` by the parsed ``winning_numbers`` array, in place.

    Pass ``overflow="raise"`` for rows already known to be valid: the parse is
    then a plain cast.
    """
    cols = [
        parse_int_list("raw_numbers", overflow).alias("winning_numbers") if c == "raw_numbers" else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def normalize_records(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Valid draw rows as message rows, numbered from 2 among the valid rows of each file."""
    valid = line_outcomes(lines).where(F.col("outcome") == PUBLISHED)
    numbered = number_within_files(
        valid.select("file_path", "line_no", "draw_date", "raw_numbers", "multiplier"), chunk_rows=chunk_rows
    )
    return numbers_of(numbered, overflow="raise").select(
        "file_path", "line_no", "draw_date", "winning_numbers", "multiplier", "source_line_number"
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Header-filtered rows that cannot become messages, with the raw line and the reason."""
    return (
        line_outcomes(lines, keep=("line",))
        .where(F.col("outcome") == QUARANTINED)
        .select("file_path", "line_no", "line", "reason")
    )


def message_value() -> Column:
    """Avro value of a message row (``draw_date``, ``winning_numbers``, ``multiplier``, ``source_line_number``)."""
    return encode_draw("draw_date", "winning_numbers", "multiplier", "source_line_number")


def load_rejection(numbers: Column) -> Column:
    """Why a numbers list cannot fill the six SMALLINT columns of the flat table, or NULL."""
    first_six = F.slice(numbers, 1, 6)
    outside = (F.array_max(first_six) > SMALLINT_MAX) | (F.array_min(first_six) < SMALLINT_MIN)
    return F.when(F.size(numbers) < 6, F.lit(SHORT_LIST)).when(outside, F.lit(OUT_OF_RANGE))


def decode_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded draw fields (``decoded``, ``draw_date``, ...) of each record's value.

    The decoder sits inside ``inline(array(...))``, one row in and one row
    out, so filters on its fields cannot be pushed below it and the Python
    decoder runs once per record.
    """
    return records.select("*", F.inline(F.array(decode_draw(value_col))))


def record_rejection(value: Column, decoded: Column, numbers: Column, multiplier: Column) -> Column:
    """Why a topic record cannot become a table row (first reason that applies), or NULL."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~decoded, F.lit(UNDECODABLE))
        .otherwise(
            F.coalesce(
                load_rejection(numbers),
                F.when(multiplier.isNotNull() & ~_in_smallint(multiplier), F.lit(OUT_OF_RANGE)),
            )
        )
    )


def array_to_columns(df: DataFrame, array_col: str = "winning_numbers", errors: str = "null") -> DataFrame:
    """Spread the first six elements into ``winning_number_1..6``, in place of the array.

    With ``errors="null"`` a short list gives NULL columns; with
    ``errors="raise"`` it fails the job, as indexing a short list does.
    """
    if errors not in ("null", "raise"):
        raise ValueError("errors must be 'null' or 'raise'")
    arr = F.col(array_col)
    cols = []
    for name in df.columns:
        if name != array_col:
            cols.append(F.col(name))
            continue
        for i, out in enumerate(NUMBER_COLUMNS):
            item = F.get(arr, i) if errors == "null" else F.element_at(arr, i + 1)
            cols.append(item.alias(out))
    return df.select(*cols)


def _to_smallint(c: Column, errors: str) -> Column:
    if errors == "raise":
        return c.cast("smallint")
    return F.when(_in_smallint(c), c.cast("smallint"))


def conform_to_table(df: DataFrame, errors: str = "null") -> DataFrame:
    """Narrow the six numbers and the multiplier to SMALLINT, in the flat table's column order.

    Other columns come first, unchanged. A value outside -32768..32767 becomes
    NULL (``errors="null"``) or fails the job (``errors="raise"``).
    """
    if errors not in ("null", "raise"):
        raise ValueError("errors must be 'null' or 'raise'")
    narrowed = set(NUMBER_COLUMNS) | {"multiplier"}
    extra = [c for c in df.columns if c not in FLAT_COLUMNS]
    table_cols = [
        _to_smallint(F.col(c), errors).alias(c) if c in narrowed else F.col(c)
        for c in FLAT_COLUMNS
    ]
    return df.select(*extra, *table_cols)


def flatten_accepted(decoded: DataFrame) -> DataFrame:
    """Accepted decoded records as flat-table rows (SMALLINT columns), other columns kept first."""
    spread = array_to_columns(decoded, errors="null")
    return conform_to_table(spread, errors="null")

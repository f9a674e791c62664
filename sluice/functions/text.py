"""Column expressions that read the fields of a draw line.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation (higher-order functions excepted) and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.schemas import HEADER_DATE

# Characters that Python's str.isspace() accepts: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE/PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A month/day/year date: one or two ASCII digits of month and day, four of year,
# and never year 0000 (Spark's parser would accept it; the Gregorian calendar has no year 0).
MDY_DATE_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"

# An optional minus sign followed by ASCII digits, and no line break behind them.
SIGNED_DIGITS_PATTERN = r"\A-?[0-9]+\z"

# ASCII digits only.
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line, sep: str = ",") -> Column:
    """Split a line at every separator; quotes are ordinary characters."""
    return F.split(_col(line), sep, -1)


def field(parts, index: int) -> Column:
    """Field ``index`` (0-based) of a split line: NULL when missing or empty."""
    return F.nullif(F.get(_col(parts), index), F.lit(""))


def lenient_number(text, dtype: str) -> Column:
    """Space-trimmed text as an integer type when it is an optional minus and ASCII digits in range, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(SIGNED_DIGITS_PATTERN), t.try_cast(dtype))


def lenient_smallint(text) -> Column:
    """``lenient_number`` as SMALLINT."""
    return lenient_number(text, "smallint")


def strict_signed_smallint(text) -> Column:
    """Untrimmed text as SMALLINT when it is an optional minus and ASCII digits in range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_DIGITS_PATTERN), t.try_cast("smallint"))


def reformat_mdy_date(text) -> Column:
    """Rewrite a strict M/D/YYYY date text as ``yyyy-MM-dd``; NULL when it is not a real date."""
    t = _col(text)
    parsed = F.try_to_date(t, "M/d/yyyy")
    return F.when(t.rlike(MDY_DATE_PATTERN), F.date_format(parsed, "yyyy-MM-dd"))


# A date written yyyy-MM-dd, and nothing else.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def draw_day(text) -> Column:
    """The text that names a draw: a real M/D/YYYY date as ``yyyy-MM-dd``, any other text as it is."""
    return F.coalesce(reformat_mdy_date(text), _col(text))


def real_date(text) -> Column:
    """The DATE that a text written ``yyyy-MM-dd`` or M/D/YYYY stands for; NULL if there is no such day."""
    day = draw_day(text)
    return F.when(day.rlike(ISO_DATE_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def strip_whitespace(text) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included (no regex)."""
    return F.trim(_col(text), F.lit(WHITESPACE_CHARS))


# A maximal run of ASCII digits with a space or an end of the text on both sides.
DIGIT_TOKEN = "(?<![^ ])[0-9]+(?![^ ])"


def digit_tokens(text) -> Column:
    """The all-digit tokens of the stripped text split at single spaces, in order, as text.

    One regex extraction; NULL text gives an empty array.
    """
    return F.regexp_extract_all(strip_whitespace(F.coalesce(_col(text), F.lit(""))), F.lit(DIGIT_TOKEN), 0)


def parse_int_list(text, overflow: str = "null") -> Column:
    """Number-list text as ``array<int>``.

    Strip white space, split at each single space, keep tokens made only of
    ASCII digits, convert in order. Other tokens vanish and later values move
    left. NULL text gives an empty array. A token beyond the INT range is a
    NULL element (``overflow="null"``), or fails the job (``overflow="raise"``,
    a plain array cast that stays in generated code; use it where overflowing
    rows were already set aside).
    """
    tokens = digit_tokens(text)
    if overflow == "raise":
        return tokens.cast("array<int>")
    if overflow != "null":
        raise ValueError("overflow must be 'null' or 'raise'")
    return F.transform(tokens, lambda t: t.try_cast("int"))


def _above(limit: int) -> str:
    """Regex for a decimal number without leading zeros that is greater than ``limit``.

    Either it has more digits, or it shares a prefix with ``limit`` and then
    has a bigger digit, followed by any digits.
    """
    digits = str(limit)
    options = [f"[1-9][0-9]{{{len(digits)},}}"]
    for i, d in enumerate(digits):
        if d == "9":
            continue
        rest = len(digits) - i - 1
        tail = f"[0-9]{{{rest}}}" if rest else ""
        options.append(f"{digits[:i]}[{int(d) + 1}-9]{tail}")
    return "(?:" + "|".join(options) + ")"


# A space-delimited all-digit token whose value does not fit in a 32-bit INT.
INT_OVERFLOW_TOKEN = f"(?<![^ ])0*{_above(2**31 - 1)}(?![^ ])"


def has_int_overflow(text) -> Column:
    """True when ``parse_int_list(text)`` would hold a NULL element (a digit token beyond INT).

    One regex over the stripped text instead of the element-wise parse, so it
    is cheap enough to sit in filters that Catalyst pushes down and repeats.
    """
    return F.coalesce(strip_whitespace(_col(text)).rlike(INT_OVERFLOW_TOKEN), F.lit(False))


def parse_smallint_pieces(text) -> Column:
    """Split at each single space; each piece as SMALLINT, or NULL if it is not a signed integer in range."""
    pieces = F.split(_col(text), " ", -1)
    return F.when(_col(text).isNotNull(), F.transform(pieces, strict_signed_smallint))


def is_header_or_dateless(draw_date) -> Column:
    """True for a header row (first field exactly the header text) or a row without a date."""
    d = _col(draw_date)
    return d.isNull() | (d == F.lit(HEADER_DATE))

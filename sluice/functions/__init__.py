"""Column expressions: field parsing of draw lines and the Avro codec of draw records."""

from sluice.functions.avro import decode_draw, decode_draw_bytes, decode_record, encode_draw, encode_record, varint_hex
from sluice.functions.text import (
    field,
    fields,
    is_header_or_dateless,
    lenient_smallint,
    parse_int_list,
    parse_smallint_pieces,
    reformat_mdy_date,
    strip_whitespace,
)

__all__ = [
    "decode_draw",
    "decode_draw_bytes",
    "decode_record",
    "encode_draw",
    "encode_record",
    "varint_hex",
    "field",
    "fields",
    "is_header_or_dateless",
    "lenient_smallint",
    "parse_int_list",
    "parse_smallint_pieces",
    "reformat_mdy_date",
    "strip_whitespace",
]

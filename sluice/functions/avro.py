"""Avro binary encoding of flat records, as bare datums with no header or schema id.

``encode_record`` and ``decode_record`` take the record's schema as a
``StructType`` of strings, ints, longs, floats, doubles and arrays of them, in wire order. A
nullable field is the union [type, null]: branch 0 is the value, branch 1 null.
``encode_draw`` and ``decode_draw`` are the same for the draw message.

Encoding is built from native Spark expressions: every int becomes a zigzag
varint spelled in hex, the pieces are concatenated and ``unhex`` turns the
text into bytes, so the encoder stays inside the JVM.

Decoding is a byte-level parse with data-dependent block structure (several
array blocks, negative counts followed by a byte size) and exact validation
(every byte used, valid UTF-8, ints within 32 bits). Spark's own ``from_avro``
checks none of those and needs the spark-avro package, so decoding runs as an
Arrow-batched function: each batch of values is split into varints and read
with numpy array operations, and only records in unusual layouts or of other
schemas go through the small scalar parser, which states the rules.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.schemas import MESSAGE

_ARROW_TYPES = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.FloatType: pa.float32(), T.DoubleType: pa.float64()}
_IEEE = {T.FloatType: struct.Struct("<f"), T.DoubleType: struct.Struct("<d")}


def decoded_type(schema: T.StructType) -> T.StructType:
    """What decoding gives: ``decoded``, then the record's fields, all of them NULL when it is false."""
    def loose(dtype: T.DataType) -> T.DataType:
        return T.ArrayType(loose(dtype.elementType)) if isinstance(dtype, T.ArrayType) else dtype

    return T.StructType([T.StructField("decoded", T.BooleanType(), False), *[T.StructField(f.name, loose(f.dataType)) for f in schema]])


DECODED = decoded_type(MESSAGE)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varint_hex(n) -> Column:
    """Hex text of the zigzag varint of a 32-bit int column (NULL stays NULL).

    The zigzag value is ``(n << 1) ^ (n >> 63)`` on a BIGINT. For each of
    the five possible lengths the varint's bytes are packed big-endian into
    one BIGINT by fixed shifts and spelled with a single ``hex``, which keeps
    the expression small enough for generated code.
    """
    wide = _col(n).cast("bigint")
    zig = F.shiftleft(wide, 1).bitwiseXOR(F.shiftright(wide, 63))
    out = None
    for size in range(1, 6):
        packed = F.shiftright(zig, 7 * (size - 1)).bitwiseAND(0x7F)
        for k in range(size - 1):
            byte = F.shiftright(zig, 7 * k).bitwiseAND(0x7F).bitwiseOR(0x80)
            packed = packed.bitwiseOR(F.shiftleft(byte, 8 * (size - 1 - k)))
        text = F.lpad(F.hex(packed), 2 * size, "0")
        if size == 1:
            out = F.when(zig < (1 << 7), text)
        elif size < 5:
            out = out.when(zig < (1 << (7 * size)), text)
        else:
            out = out.otherwise(text)
    return out


def long_varint_hex(n) -> Column:
    """Hex text of the zigzag varint of a 64-bit int column (NULL stays NULL)."""
    wide = _col(n).cast("bigint")
    zig = F.shiftleft(wide, 1).bitwiseXOR(F.shiftright(wide, 63))
    groups = []
    for k in range(10):
        rest = F.shiftrightunsigned(zig, 7 * k)
        more = F.shiftrightunsigned(zig, 7 * (k + 1)) != 0 if k < 9 else F.lit(False)
        text = F.lpad(F.hex(rest.bitwiseAND(0x7F) + F.when(more, 0x80).otherwise(0)), 2, "0")
        groups.append(text if k == 0 else F.when(rest == 0, "").otherwise(text))
    return F.concat(*groups)


def _ieee_bytes(values: pa.Array) -> pa.Array:
    """The little-endian bytes of each float or double; null stays null."""
    size = values.type.bit_width // 8
    raw = values.fill_null(0).to_numpy(zero_copy_only=False).astype(f"<f{size}").tobytes()
    found = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(values), [None, pa.py_buffer(raw)])
    return pc.if_else(values.is_valid(), found.cast(pa.binary()), pa.scalar(None, pa.binary()))


# No native function gives the bits of a float, so these are written by an Arrow function.
_ieee_udf = F.arrow_udf(_ieee_bytes, T.BinaryType())


def _value_hex(value: Column | Sequence[Column], dtype: T.DataType, nullable: bool) -> Column:
    """Hex text of one value; a list of columns is an array with that many items."""
    if nullable:
        return F.when(value.isNull(), F.lit("02")).otherwise(F.concat(F.lit("00"), _value_hex(value, dtype, False)))
    if isinstance(dtype, T.ArrayType):
        def item(x: Column) -> Column:
            return _value_hex(x, dtype.elementType, dtype.containsNull)

        # One block holding every item, then the terminating empty block.
        if isinstance(value, (list, tuple)):
            return F.concat(varint_hex(F.lit(len(value))), *map(item, value), F.lit("00")) if value else F.lit("00")
        block = F.concat(varint_hex(F.size(value)), F.array_join(F.transform(value, item), ""), F.lit("00"))
        return F.when(F.size(value) == 0, F.lit("00")).otherwise(block)
    if isinstance(dtype, T.StringType):
        return F.concat(varint_hex(F.octet_length(value)), F.hex(F.encode(value, "UTF-8")))
    if isinstance(dtype, T.IntegerType):
        return varint_hex(value)
    if isinstance(dtype, T.LongType):
        return long_varint_hex(value)
    if type(dtype) in _IEEE:
        return F.hex(_ieee_udf(value))
    raise TypeError(f"records can't hold {dtype.simpleString()} fields")


def _present(value: Column | Sequence[Column], dtype: T.DataType) -> Column:
    """False when a value that must not be null is null, or holds such an item."""
    if isinstance(value, (list, tuple)):
        ok = F.lit(True)
        for item in value:
            ok = ok & _present(item, dtype.elementType)
        return ok
    if isinstance(dtype, T.ArrayType) and not dtype.containsNull:
        return value.isNotNull() & ~F.exists(value, lambda x: x.isNull())
    return value.isNotNull()


def encode_record(schema: T.StructType, values: Sequence | None = None) -> Column:
    """Avro datum of a record; NULL when a field the schema forbids to be null is null.

    ``values`` are the fields' columns in order, by default those of the same
    names. An array field may also be a list of item columns; floats and doubles
    inside an ``array`` column aren't supported.
    """
    columns = [[_col(x) for x in v] if isinstance(v, (list, tuple)) else _col(v) for v in values or schema.fieldNames()]
    ok = F.lit(True)
    for value, f in zip(columns, schema, strict=True):
        if not f.nullable:
            ok = ok & _present(value, f.dataType)
        elif isinstance(f.dataType, T.ArrayType) and not f.dataType.containsNull:
            ok = ok & (value.isNull() | _present(value, f.dataType))
    datum = F.concat(*[_value_hex(v, f.dataType, f.nullable) for v, f in zip(columns, schema)])
    return F.when(ok, F.unhex(datum))


def encode_draw(draw_date, numbers, multiplier, source_line_number) -> Column:
    """Avro datum of a draw record; ``numbers`` is an ``array<int>`` column or a list of int columns."""
    return encode_record(MESSAGE, [draw_date, numbers, multiplier, source_line_number])


class _Malformed(Exception):
    pass


def _varint(buf: bytes, pos: int, end: int, bits: int = 32) -> tuple[int, int]:
    """Read one zigzag varint whose value fits in ``bits`` bits, in no more bytes than those take."""
    raw = shift = 0
    while True:
        if pos >= end or shift >= bits:
            raise _Malformed
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
    if raw >> bits:
        raise _Malformed
    return (raw >> 1) ^ -(raw & 1), pos


_Read = Callable[[bytes, int, int], tuple]


def _reader(dtype: T.DataType, nullable: bool) -> _Read:
    """Reads one value of this type from a buffer: (buffer, position, end) to (value, next position)."""
    if nullable:
        present = _reader(dtype, False)

        def read(buf: bytes, pos: int, end: int) -> tuple:
            branch, pos = _varint(buf, pos, end)
            if branch not in (0, 1):
                raise _Malformed
            return present(buf, pos, end) if branch == 0 else (None, pos)

    elif isinstance(dtype, T.ArrayType):
        read_item = _reader(dtype.elementType, dtype.containsNull)

        def read(buf: bytes, pos: int, end: int) -> tuple:
            items: list = []
            while True:
                count, pos = _varint(buf, pos, end)
                if count == 0:
                    return items, pos
                if count < 0:
                    _, pos = _varint(buf, pos, end)  # block size in bytes, not needed to read items
                    count = -count
                if count > end - pos:
                    raise _Malformed
                for _ in range(count):
                    item, pos = read_item(buf, pos, end)
                    items.append(item)

    elif isinstance(dtype, T.StringType):

        def read(buf: bytes, pos: int, end: int) -> tuple:
            length, pos = _varint(buf, pos, end)
            if length < 0 or pos + length > end:
                raise _Malformed
            return buf[pos : pos + length].decode("utf-8"), pos + length

    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        bits = 32 if isinstance(dtype, T.IntegerType) else 64

        def read(buf: bytes, pos: int, end: int) -> tuple:
            return _varint(buf, pos, end, bits)

    elif type(dtype) in _IEEE:
        form = _IEEE[type(dtype)]

        def read(buf: bytes, pos: int, end: int) -> tuple:
            if pos + form.size > end:
                raise _Malformed
            return form.unpack_from(buf, pos)[0], pos + form.size

    else:
        raise TypeError(f"records can't hold {dtype.simpleString()} fields")
    return read


def record_parser(schema: T.StructType) -> Callable[[bytes | None], tuple | None]:
    """A function from one datum to its field values, or to None when it does not decode exactly."""
    readers = [_reader(f.dataType, f.nullable) for f in schema]

    def parse(buf: bytes | None) -> tuple | None:
        if buf is None:
            return None
        values, pos, end = [], 0, len(buf)
        try:
            for read in readers:
                value, pos = read(buf, pos, end)
                values.append(value)
        except (_Malformed, UnicodeDecodeError):
            return None
        return tuple(values) if pos == end else None

    return parse


decode_draw_bytes = record_parser(MESSAGE)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    return pa.list_(_arrow_type(dtype.elementType)) if isinstance(dtype, T.ArrayType) else _ARROW_TYPES[type(dtype)]


def _parse_all(values: list, schema: T.StructType) -> pa.StructArray:
    """The scalar parser over a list of datums, as the struct of ``decoded_type``."""
    parse = record_parser(schema)
    found = [parse(x) for x in values]
    columns = [pa.array([None if x is None else x[i] for x in found], _arrow_type(f.dataType)) for i, f in enumerate(schema)]
    return pa.StructArray.from_arrays([pa.array([x is not None for x in found], pa.bool_()), *columns], names=["decoded", *schema.fieldNames()])


def _struct(ok, dates, numbers, multipliers, lines) -> pa.StructArray:
    return pa.StructArray.from_arrays([ok, dates, numbers, multipliers, lines], names=DECODED.fieldNames())


def _ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ``range(start, start + length)`` for every (start, length)."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) - np.repeat(first - starts, lengths)


def _segment_sums(flags: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sum of ``flags[first[i] : first[i] + size[i]]`` for every segment ``i``."""
    cum = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return cum[first + size] - cum[first]


def _decode_batch(values: pa.Array) -> pa.Array:
    """Decode a batch with array operations; unusual layouts go through the scalar parser.

    Every byte after the date string of a valid record belongs to a varint
    (block counts, block sizes, items, the union branch, the ints), so the
    tails of all records are split into varints and decoded at once. Records
    laid out as one positive block (or none) with a short ASCII date, which is
    what producers write, are then read by index arithmetic. Records with
    several blocks, a negative count, a long or non-ASCII date go through the
    scalar parser; anything that breaks the rules decodes to ``decoded = false``.
    """
    n = len(values)
    data_buffer = values.buffers()[2] if values.type == pa.binary() and n else None
    if data_buffer is None:
        return _parse_all(values.to_pylist(), MESSAGE)
    data = np.frombuffer(data_buffer, dtype=np.uint8)
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int32)[values.offset : values.offset + n + 1].astype(np.int64)
    starts, ends = offsets[:-1], offsets[1:]
    present = np.asarray(values.is_valid(), dtype=bool) & (ends > starts)

    # the date length: one varint byte here; longer dates go to the scalar parser
    b0 = np.full(n, 0x80, dtype=np.int64)
    b0[present] = data[starts[present]]
    length = (b0 >> 1) ^ -(b0 & 1)
    tail_start = starts + 1 + length
    framed = present & (b0 < 0x80) & (length >= 0) & (tail_start < ends)
    to_scalar = present & (b0 >= 0x80)

    # split every framed record's tail into varints and decode them all at once
    rec = np.flatnonzero(framed)
    t_len = ends[rec] - tail_start[rec]
    t_first = np.cumsum(t_len) - t_len
    tail = data[_ragged_positions(tail_start[rec], t_len)].astype(np.int64)
    last_byte = tail[t_first + t_len - 1]
    # a varint ends at a byte below 0x80, and never runs past its record's tail (a tail that
    # ends inside a varint is cut there, and its record is rejected by the last-byte check)
    term = tail < 0x80
    term[t_first + t_len - 1] = True
    v_end = np.flatnonzero(term)
    v_start = np.concatenate(([0], v_end[:-1] + 1)).astype(np.int64)
    raw = np.zeros(len(v_end), dtype=np.int64)
    if len(v_end):
        in_varint = np.arange(len(tail)) - np.repeat(v_start, v_end - v_start + 1)
        raw = np.add.reduceat((tail & 0x7F) << np.minimum(7 * in_varint, 56), v_start)
    v_ok = ((v_end - v_start + 1) <= 5) & (raw < (1 << 32))
    value = (raw >> 1) ^ -(raw & 1)

    n_varints = _segment_sums(term, t_first, t_len)
    r_first = np.cumsum(n_varints) - n_varints
    bad_varint = _segment_sums(~v_ok, r_first, n_varints) > 0
    usable = (last_byte < 0x80) & ~bad_varint & (n_varints >= 3)

    def varint(k: np.ndarray) -> np.ndarray:
        """The k-th varint of each record (0 where k is out of its range)."""
        inside = (k >= 0) & (k < n_varints)
        return np.where(inside, value[np.clip(r_first + k, 0, max(len(value) - 1, 0))], 0) if len(value) else np.zeros(len(k), np.int64)

    count = varint(np.zeros(len(rec), np.int64))
    long_enough = count + 3 <= n_varints
    closing = varint(count + 1)  # the block count after the first block
    single = usable & (count == 0) | (usable & (count > 0) & long_enough & (closing == 0))
    several = usable & (((count > 0) & long_enough & (closing != 0)) | (count < 0))
    branch_at = np.where(count > 0, count + 2, 1)
    branch = varint(branch_at)
    expected = branch_at + np.where(branch == 0, 3, 2)
    shaped = single & ((branch == 0) | (branch == 1)) & (n_varints == expected)

    d_len = length[rec]
    d_first = np.cumsum(d_len) - d_len
    d_bytes = data[_ragged_positions(starts[rec] + 1, d_len)]
    non_ascii = _segment_sums(d_bytes >= 0x80, d_first, d_len) > 0
    good = shaped & ~non_ascii
    to_scalar[rec[several | (shaped & non_ascii)]] = True

    # rows read here
    g = np.flatnonzero(good)
    g_rows, g_count, g_branch = rec[g], count[g], branch[g]
    g_len = d_len[g]
    date_offsets = np.concatenate(([0], np.cumsum(g_len))).astype(np.int32)
    date_data = data[_ragged_positions(starts[g_rows] + 1, g_len)].tobytes()
    dates = pa.StringArray.from_buffers(len(g), pa.py_buffer(date_offsets.tobytes()), pa.py_buffer(date_data))
    items = value[_ragged_positions(r_first[g] + 1, g_count)].astype(np.int32)
    list_offsets = np.concatenate(([0], np.cumsum(g_count))).astype(np.int32)
    numbers = pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), pa.array(items, pa.int32()))
    at_branch = r_first[g] + branch_at[g]
    multiplier = pa.array(value[np.minimum(at_branch + 1, max(len(value) - 1, 0))].astype(np.int32), pa.int32(),
                          mask=g_branch != 0)
    line = pa.array(value[at_branch + np.where(g_branch == 0, 2, 1)].astype(np.int32), pa.int32())
    fast = _struct(pa.array(np.ones(len(g), dtype=bool)), dates, numbers, multiplier, line)

    # rows for the scalar parser, and one undecoded row for everything else
    s_rows = np.flatnonzero(to_scalar)
    undecoded = _struct(pa.array([False]), pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int32())),
                        pa.nulls(1, pa.int32()), pa.nulls(1, pa.int32()))
    parts = [fast, undecoded]
    if len(s_rows):
        parts.append(_parse_all(values.take(pa.array(s_rows, pa.int64())).to_pylist(), MESSAGE))
    pick = np.full(n, len(g), dtype=np.int64)
    pick[g_rows] = np.arange(len(g))
    pick[s_rows] = len(g) + 1 + np.arange(len(s_rows))
    return pa.concat_arrays(parts).take(pa.array(pick))


_decode_udf = F.arrow_udf(_decode_batch, DECODED)


def decode_draw(value) -> Column:
    """Struct ``decoded, draw_date, winning_numbers, multiplier, source_line_number`` of a datum column.

    ``decoded`` is false (and the other fields NULL) when the value is NULL or
    is not exactly one valid datum of the draw record.
    """
    return _decode_udf(_col(value))


def decode_record(value, schema: T.StructType) -> Column:
    """Struct of ``decoded`` and the record's fields, read from a datum column.

    ``decoded`` is false (and the other fields NULL) when the value is NULL or
    is not exactly one valid datum of the schema.
    """
    if schema == MESSAGE:
        return decode_draw(value)

    def decode(values: pa.Array) -> pa.Array:
        return _parse_all(values.to_pylist(), schema)

    return F.arrow_udf(decode, decoded_type(schema))(_col(value))

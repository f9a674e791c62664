"""The Avro codec of the draw record: golden vectors, an independent encoder, edge cases of decoding."""

import io
import random

import pytest
from pyspark.sql import functions as F

from sluice.functions.avro import decode_draw, decode_draw_bytes, encode_draw

GOLDEN = [
    (("2021-03-06", [4, 15, 23, 38, 64, 9], 3, 2), "14323032312d30332d30360c081e2e4c80011200000604"),
    (("2021-03-10", [1, 2, 3, 4, 5, 6], None, 3), "14323032312d30332d31300c020406080a0c000206"),
    (("2021-03-13", [], -1, 300), "14323032312d30332d3133000001d804"),
]
SCHEMA = "draw_date string, winning_numbers array<int>, multiplier int, source_line_number int"


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 31)
    z &= 0xFFFFFFFF
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            return bytes(out)
        out.append((z & 0x7F) | 0x80)
        z >>= 7


def write_record(date, numbers, mult, line) -> bytes:
    raw = date.encode("utf-8")
    out = zigzag_varint(len(raw)) + raw
    if numbers:
        out += zigzag_varint(len(numbers)) + b"".join(zigzag_varint(x) for x in numbers)
    out += b"\x00"
    out += b"\x02" if mult is None else b"\x00" + zigzag_varint(mult)
    return out + zigzag_varint(line)


def read_varint(stream: io.BytesIO) -> int:
    shift, acc = 0, 0
    for _ in range(5):
        b = stream.read(1)
        if not b:
            raise ValueError("truncated")
        acc |= (b[0] & 0x7F) << shift
        if b[0] < 0x80:
            if acc >= 1 << 32:
                raise ValueError("beyond 32 bits")
            return (acc >> 1) ^ -(acc & 1)
        shift += 7
    raise ValueError("varint too long")


def read_record(value):
    """Independent reading of the record, from a stream, for brute-force comparison."""
    if value is None:
        return None
    s = io.BytesIO(value)
    try:
        n = read_varint(s)
        if n < 0:
            return None
        raw = s.read(n)
        if len(raw) != n:
            return None
        date = raw.decode("utf-8")
        items = []
        while (count := read_varint(s)) != 0:
            if count < 0:
                read_varint(s)
                count = -count
            items.extend(read_varint(s) for _ in range(count))
        branch = read_varint(s)
        if branch not in (0, 1):
            return None
        mult = read_varint(s) if branch == 0 else None
        line = read_varint(s)
    except (ValueError, UnicodeDecodeError):
        return None
    if s.read(1):
        return None
    return date, items, mult, line


def test_golden_vectors_encode(spark):
    df = spark.createDataFrame([rec for rec, _ in GOLDEN], SCHEMA)
    got = df.select(F.hex(encode_draw("draw_date", "winning_numbers", "multiplier", "source_line_number"))).collect()
    assert [r[0].lower() for r in got] == [h for _, h in GOLDEN]


def test_golden_vectors_decode():
    for rec, hexed in GOLDEN:
        assert decode_draw_bytes(bytes.fromhex(hexed)) == (rec[0], rec[1], rec[2], rec[3])


def _random_records(seed: int, n: int):
    rng = random.Random(seed)
    edge = [0, 1, -1, 63, 64, -64, -65, 2**31 - 1, -(2**31), 8191, 8192, 2**20, -(2**27)]
    texts = ["2021-03-06", "", "é ü", "日付", "x" * 200, "Draw Date", " "]
    out = []
    for _ in range(n):
        pick = lambda: rng.choice(edge) if rng.random() < 0.4 else rng.randint(-(2**31), 2**31 - 1)
        numbers = [pick() for _ in range(rng.choice([0, 1, 5, 6, 7, 70]))]
        mult = None if rng.random() < 0.3 else pick()
        out.append((rng.choice(texts), numbers, mult, pick()))
    return out


def test_encoder_matches_independent_encoder(spark):
    recs = _random_records(7, 300)
    df = spark.createDataFrame(recs, SCHEMA)
    got = df.select(encode_draw("draw_date", "winning_numbers", "multiplier", "source_line_number")).collect()
    assert [bytes(r[0]) for r in got] == [write_record(*rec) for rec in recs]


def test_six_columns_form_matches_array_form(spark):
    recs = [r for r in _random_records(11, 200) if len(r[1]) == 6]
    rows = [(d, *nums, m, s) for d, nums, m, s in recs]
    cols = ["d"] + [f"n{i}" for i in range(6)] + ["m", "s"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c == 'd' else 'int'}" for c in cols))
    got = df.select(encode_draw("d", [f"n{i}" for i in range(6)], "m", "s")).collect()
    assert [bytes(r[0]) for r in got] == [write_record(*rec) for rec in recs]


def test_encode_is_null_when_schema_forbids_null(spark):
    df = spark.createDataFrame(
        [(None, [1], 1, 2), ("d", None, 1, 2), ("d", [1, None], 1, 2), ("d", [1], 1, None)], SCHEMA
    )
    got = df.select(encode_draw("draw_date", "winning_numbers", "multiplier", "source_line_number")).collect()
    assert [r[0] for r in got] == [None] * 4


def test_round_trip(spark):
    recs = _random_records(3, 300)
    df = spark.createDataFrame(recs, SCHEMA)
    enc = df.select(encode_draw("draw_date", "winning_numbers", "multiplier", "source_line_number").alias("v"))
    got = enc.select(decode_draw("v").alias("x")).select("x.*").collect()
    assert [tuple(r) for r in got] == [(True, *rec) for rec in recs]


zz = zigzag_varint

# Made-up byte strings exercising each decoding rule, with the record each should give (None: undecodable).
EDGE_VALUES = {
    "multi_block": (zz(1) + b"A" + zz(2) + zz(1) + zz(2) + zz(3) + zz(3) + zz(4) + zz(5) + zz(0) + zz(1) + zz(7),
                    ("A", [1, 2, 3, 4, 5], None, 7)),
    "negative_count": (zz(1) + b"A" + zz(-3) + zz(3) + zz(1) + zz(2) + zz(3) + zz(0) + zz(0) + zz(9) + zz(7),
                       ("A", [1, 2, 3], 9, 7)),
    "overlong_varint": (zz(1) + b"A" + zz(0) + zz(1) + b"\x82\x00", ("A", [], None, 1)),
    "truncated": (bytes.fromhex(GOLDEN[0][1])[:-3], None),
    "trailing_byte": (bytes.fromhex(GOLDEN[1][1]) + b"\x00", None),
    "bad_utf8": (zz(1) + b"\xff" + zz(0) + zz(1) + zz(3), None),
    "bad_branch": (zz(1) + b"A" + zz(0) + zz(2) + zz(3), None),
    "six_byte_varint": (zz(1) + b"A" + zz(0) + zz(1) + b"\x80\x80\x80\x80\x80\x00", None),
    "beyond_32_bits": (zz(1) + b"A" + zz(0) + zz(1) + b"\xff\xff\xff\xff\x1f", None),
    "negative_length": (zz(-1), None),
    "length_past_end": (zz(40) + b"abc", None),
    "empty": (b"", None),
    "null": (None, None),
}


@pytest.mark.parametrize("name", sorted(EDGE_VALUES))
def test_decoding_rules(name):
    value, expected = EDGE_VALUES[name]
    assert decode_draw_bytes(value) == expected
    assert read_record(value) == expected


def test_decoding_rules_in_spark(spark):
    names = sorted(EDGE_VALUES)
    df = spark.createDataFrame([(n, EDGE_VALUES[n][0]) for n in names], "name string, value binary")
    got = {r["name"]: r["x"] for r in df.select("name", decode_draw("value").alias("x")).collect()}
    for n in names:
        expected = EDGE_VALUES[n][1]
        x = got[n]
        assert x["decoded"] == (expected is not None)
        if expected is not None:
            assert (x["draw_date"], x["winning_numbers"], x["multiplier"], x["source_line_number"]) == expected


def test_topic_values_decode_as_an_independent_reader_does(spark, data_root):
    records = spark.read.parquet(str(data_root / "odd" / "topic_messages.parquet"))
    got = records.select("value", decode_draw("value").alias("x")).collect()
    for row in got:
        expected = read_record(row["value"])
        x = row["x"]
        if expected is None:
            assert not x["decoded"]
        else:
            assert x["decoded"]
            assert (x["draw_date"], x["winning_numbers"], x["multiplier"], x["source_line_number"]) == expected


def _layouts(rng):
    """Made-up datums in every layout the batch reader must route correctly."""
    date = rng.choice(["2021-03-06", "", "ü-date", "x" * 70, "Draw Date"]).encode("utf-8")
    if rng.random() < 0.05:
        date = b"\xff\xfe"  # not UTF-8
    items = [rng.choice([0, 1, -1, 63, 64, 300, 40000, 2**31 - 1, -(2**31)]) for _ in range(rng.choice([0, 1, 5, 6, 7]))]
    out = zz(len(date)) + date
    style = rng.random()
    if items and style < 0.2:  # two blocks
        out += zz(1) + zz(items[0]) + (zz(len(items) - 1) + b"".join(zz(x) for x in items[1:]) if len(items) > 1 else b"")
    elif items and style < 0.35:  # negative count with a byte size
        body = b"".join(zz(x) for x in items)
        out += zz(-len(items)) + zz(len(body)) + body
    elif items:
        out += zz(len(items)) + b"".join(zz(x) for x in items)
    out += zz(0)
    out += zz(1) if rng.random() < 0.3 else zz(0) + zz(rng.choice([2, -5, 40000]))
    out += zz(rng.choice([2, 300, 2**31 - 1]))
    mutate = rng.random()
    if mutate < 0.1:
        out = out[: rng.randrange(len(out))]
    elif mutate < 0.2:
        out += bytes([rng.randrange(256)])
    elif mutate < 0.3:
        i = rng.randrange(len(out))
        out = out[:i] + bytes([rng.randrange(256)]) + out[i + 1 :]
    return out


def test_batch_reader_routes_every_layout_like_the_scalar_parser():
    import pyarrow as pa

    from sluice.functions.avro import _decode_batch, _parse_all
    from sluice.schemas import MESSAGE

    rng = random.Random(41)
    values = [_layouts(rng) for _ in range(5000)] + [None, b"", b"\x00", b"\x80"]
    rng.shuffle(values)
    arr = pa.array(values, pa.binary())
    assert _decode_batch(arr).to_pylist() == _parse_all(values, MESSAGE).to_pylist()
    part = arr.slice(123, 2000)
    assert _decode_batch(part).to_pylist() == _parse_all(part.to_pylist(), MESSAGE).to_pylist()

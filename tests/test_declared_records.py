"""Scan, encoding and decoding under a schema of the caller's own, on a made-up record layout."""

import random

from pyspark.sql import types as T

from sluice.functions.avro import decode_record, encode_record
from sluice.operators import scan
from tests.lines import lines_df
from tests.test_avro import write_record

STATION = T.StructType(
    [
        T.StructField("station", T.StringType(), False),
        T.StructField("reading_id", T.LongType(), False),
        T.StructField("note", T.StringType()),
        T.StructField("levels", T.ArrayType(T.IntegerType())),
        T.StructField("tags", T.ArrayType(T.StringType(), False), False),
    ]
)
LOOSE = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType.elementType) if isinstance(f.dataType, T.ArrayType) else f.dataType) for f in STATION])


def test_scan_with_declared_columns(spark):
    schema = T.StructType([T.StructField("station", T.StringType()), T.StructField("reading_id", T.LongType()), T.StructField("level", T.IntegerType())])
    text = "north,9000000000, -7 ,ignored\nsouth,12x,3000000000\n\n,5"
    got = scan.csv_scan(lines_df(spark, {"f": text}), schema=schema)
    assert [f.dataType for f in got.schema][2:] == [f.dataType for f in schema]
    assert [tuple(r)[2:] for r in got.orderBy("line_no").collect()] == [("north", 9_000_000_000, -7), ("south", None, None), (None, 5, None)]


def test_records_survive_a_round_trip(spark):
    draw = random.Random(3)
    longs = [0, -1, 63, 64, -64, -65, 2**31, 2**63 - 1, -(2**63), *[draw.randrange(-(2**k), 2**k) for k in range(1, 63)]]
    rows = [
        (f"stätion {i}", n, draw.choice([None, "", "é"]), draw.choice([None, [], [1, None, -(2**31)]]), draw.choice([[], ["a", ""]]))
        for i, n in enumerate(longs)
    ]
    values = spark.createDataFrame(rows, LOOSE).select(encode_record(STATION).alias("v"))
    got = values.select(decode_record("v", STATION).alias("x")).select("x.*").collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(repr((True, *r)) for r in rows)


def test_bytes_of_known_record(spark):
    """Longs are written like ints where they fit, so the draw message's writer gives the same bytes."""
    schema = T.StructType([T.StructField("d", T.StringType(), False), T.StructField("n", T.ArrayType(T.LongType(), False), False), T.StructField("m", T.LongType()), T.StructField("s", T.LongType(), False)])
    rows = [("x", [1, -300], None, 70_000), ("", [], 2**31 - 1, -(2**31))]
    df = spark.createDataFrame(rows, "d string, n array<long>, m long, s long")
    assert {bytes(r.v) for r in df.select(encode_record(schema).alias("v")).collect()} == {write_record(*r) for r in rows}


def test_forbidden_nulls_and_damaged_values(spark):
    rows = [(None, 1, None, None, []), ("a", None, None, None, []), ("a", 1, None, None, None), ("a", 1, None, None, [None])]
    assert {r[0] for r in spark.createDataFrame(rows, LOOSE).select(encode_record(STATION)).collect()} == {None}
    whole = spark.createDataFrame([("a", 2**40, "n", [5], ["t"])], LOOSE).select(encode_record(STATION)).first()[0]
    damaged = [None, b"", bytes(whole[:-1]), bytes(whole) + b"\0", b"\x02a" + b"\xff" * 10 + b"\x01"]
    got = spark.createDataFrame([(x,) for x in damaged], "v binary").select(decode_record("v", STATION).alias("x")).select("x.*").collect()
    assert {tuple(r) for r in got} == {(False, None, None, None, None, None)}

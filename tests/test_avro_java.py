"""The Avro codec against the Apache Avro Java library on Spark's classpath, record by record."""

import random

import pytest
from pyspark.sql import functions as F

from sluice.functions.avro import decode_draw, encode_draw
from sluice.schemas import avro_schema

SCHEMA = "draw_date string, winning_numbers array<int>, multiplier int, source_line_number int"


class JavaAvro:
    def __init__(self, spark):
        self.jvm = spark.sparkContext._jvm
        avro = self.jvm.org.apache.avro
        self.schema = avro.Schema.Parser().parse(avro_schema())
        self.writer = avro.generic.GenericDatumWriter(self.schema)
        self.reader = avro.generic.GenericDatumReader(self.schema)
        self.avro = avro

    def encode(self, rec) -> bytes:
        date, numbers, mult, line = rec
        record = self.avro.generic.GenericData.Record(self.schema)
        items = self.jvm.java.util.ArrayList()
        for n in numbers:
            items.add(self.jvm.java.lang.Integer(n))
        record.put("draw_date", date)
        record.put("winning_numbers", items)
        record.put("multiplier", None if mult is None else self.jvm.java.lang.Integer(mult))
        record.put("source_line_number", self.jvm.java.lang.Integer(line))
        out = self.jvm.java.io.ByteArrayOutputStream()
        encoder = self.avro.io.EncoderFactory.get().binaryEncoder(out, None)
        self.writer.write(record, encoder)
        encoder.flush()
        return bytes(out.toByteArray())

    def decode(self, value: bytes):
        decoder = self.avro.io.DecoderFactory.get().binaryDecoder(bytearray(value), None)
        rec = self.reader.read(None, decoder)
        numbers = [int(x) for x in rec.get("winning_numbers")]
        mult = rec.get("multiplier")
        return str(rec.get("draw_date")), numbers, None if mult is None else int(mult), int(rec.get("source_line_number"))


@pytest.fixture(scope="module")
def java(spark):
    return JavaAvro(spark)


def _records(seed, n):
    rng = random.Random(seed)
    edge = [0, 1, -1, 63, 64, -64, -65, 127, 128, 2**31 - 1, -(2**31), 2**14, 2**21, 2**28, -(2**28)]
    texts = ["2021-03-06", "", "ü", "日付 x", "y" * 130, "Draw Date"]
    pick = lambda: rng.choice(edge) if rng.random() < 0.5 else rng.randint(-(2**31), 2**31 - 1)
    return [
        (rng.choice(texts), [pick() for _ in range(rng.choice([0, 1, 6, 7, 65]))], None if rng.random() < 0.3 else pick(), pick())
        for _ in range(n)
    ]


def test_encoder_matches_java_writer(spark, java):
    recs = _records(23, 150)
    df = spark.createDataFrame(recs, SCHEMA)
    got = [bytes(r[0]) for r in df.select(encode_draw("draw_date", "winning_numbers", "multiplier", "source_line_number")).collect()]
    assert got == [java.encode(r) for r in recs]


def test_decoder_reads_java_writer_output(spark, java):
    recs = _records(29, 150)
    values = [(java.encode(r),) for r in recs]
    df = spark.createDataFrame(values, "value binary")
    got = [tuple(r) for r in df.select(decode_draw("value").alias("x")).select("x.*").collect()]
    assert got == [(True, *r) for r in recs]


def test_java_reader_reads_topic_values_we_accept(spark, java, data_root):
    records = spark.read.parquet(str(data_root / "odd" / "topic_messages.parquet")).where(F.col("value").isNotNull())
    rows = records.select("value", decode_draw("value").alias("x")).collect()
    accepted = [r for r in rows if r.x.decoded]
    assert accepted
    for r in accepted[:400]:
        assert java.decode(bytes(r.value)) == (r.x.draw_date, r.x.winning_numbers, r.x.multiplier, r.x.source_line_number)

"""Topics and streams: idempotent publishing, resuming, replaying, late records, strict stops, raw landing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.avro import encode_draw
from sluice.plans import draws
from sluice.schemas import FLAT_COLUMNS, TOPIC_RECORD
from sluice.sources import tables as catalog
from sluice.sources.topics import FileTopic, keyed_by, keyless, publish, published_messages, read_records
from sluice.streaming import ingest
from tests.lines import lines_df

GOOD = "Draw Date,W,M\n" + "\n".join(f"1/{d}/2021,1 2 3 4 5 {d},2" for d in range(1, 11))


def _setup(spark, scratch, ns):
    topic = FileTopic(str(scratch / "topic"))
    tables = draws.DrawTables(namespace=ns, location=str(scratch / "wh"))
    return topic, tables


def test_publish_is_idempotent_per_ingest_id(spark, scratch):
    topic, tables = _setup(spark, scratch, "s_pub")
    lines = lines_df(spark, {"f": GOOD})
    assert draws.csv_to_topic(spark, lines, topic, tables, "one").published
    assert not draws.csv_to_topic(spark, lines, topic, tables, "one").published
    assert read_records(spark, topic).count() == 10
    assert draws.csv_to_topic(spark, lines, topic, tables, "two").published
    records = read_records(spark, topic)
    assert records.count() == 20
    assert records.select("partition", "offset").distinct().count() == 20
    assert published_messages(spark, topic, "two").where(F.col("key").isNull()).count() == 10


def test_keyed_messages_share_partitions_by_key(spark, scratch):
    topic = FileTopic(str(scratch / "topic"), partitions=4)
    df = spark.createDataFrame([("k1", b"a"), ("k2", b"b"), ("k1", b"c")] * 5, "k string, value binary").repartition(3)
    publish(spark, keyed_by(df, F.col("k")), topic, "r")
    got = read_records(spark, topic).groupBy("key").agg(F.countDistinct("partition").alias("p")).collect()
    assert {bytes(r.key): r.p for r in got} == {b"k1": 1, b"k2": 1}


def _count(spark, tables):
    return catalog.scan(spark, tables.flat).count()


def test_resume_add_and_replay(spark, scratch):
    topic, tables = _setup(spark, scratch, "s_resume")
    draws.csv_to_topic(spark, lines_df(spark, {"f": GOOD}), topic, tables, "first")
    ck = str(scratch / "ck1")
    draws.topic_to_table(spark, topic, tables, ck, available_now=True)
    assert _count(spark, tables) == 10
    draws.topic_to_table(spark, topic, tables, ck, available_now=True)
    assert _count(spark, tables) == 10
    more = "Draw Date,W,M\n1/1/2022,9 9 9 9 9 9,\n1/2/2022,1 2 3,"
    draws.csv_to_topic(spark, lines_df(spark, {"g": more}), topic, tables, "second")
    draws.topic_to_table(spark, topic, tables, ck, available_now=True)
    assert _count(spark, tables) == 11
    quarantined = spark.table(tables.name(tables.record_quarantine)).collect()
    assert [r.reason for r in quarantined] == ["short_list"]
    draws.topic_to_table(spark, topic, tables, str(scratch / "ck2"), available_now=True)
    assert _count(spark, tables) == 22


def test_failure_between_write_and_commit_writes_once(spark, scratch, monkeypatch):
    topic, tables = _setup(spark, scratch, "s_crash")
    draws.csv_to_topic(spark, lines_df(spark, {"f": GOOD}), topic, tables, "first")
    real = ingest.write_classified
    calls = []

    def write_then_fail(batch, sinks, load_id):
        real(batch, sinks, load_id)
        calls.append(load_id)
        if len(calls) == 1:
            raise RuntimeError("simulated crash after writing, before the checkpoint commit")

    monkeypatch.setattr(ingest, "write_classified", write_then_fail)
    ck = str(scratch / "ck")
    with pytest.raises(Exception, match="simulated crash"):
        draws.topic_to_table(spark, topic, tables, ck, available_now=True)
    assert _count(spark, tables) == 10
    draws.topic_to_table(spark, topic, tables, ck, available_now=True)
    assert calls[0] == calls[1]  # the replayed batch wrote under the same load id
    assert _count(spark, tables) == 10


def _records(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _value_rows(spark, specs):
    df = spark.createDataFrame(specs, "d string, n array<int>, m int, s int")
    return [r.v for r in df.select(encode_draw("d", "n", "m", "s").alias("v")).collect()]


def test_late_records_are_kept_under_a_zero_watermark(spark, scratch):
    values = _value_rows(spark, [("2021-01-01", [1, 2, 3, 4, 5, 6], 2, 2), ("2021-01-02", [1, 2, 3, 4, 5, 6], None, 3)])
    t0 = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(None, values[0], "draws.avro", 0, 1, t0, 0), (None, values[1], "draws.avro", 0, 2, t0 - dt.timedelta(days=7), 0)]
    folder = scratch / "topic"
    _records(spark, rows[:1]).write.parquet(str(folder / "run=a"))
    topic = FileTopic(str(folder))
    tables = draws.DrawTables(namespace="s_late", location=str(scratch / "wh"))
    ck = str(scratch / "ck")
    draws.topic_to_table(spark, topic, tables, ck, available_now=True, watermark_delay="0 seconds")
    _records(spark, rows[1:]).write.parquet(str(folder / "run=b"))
    draws.topic_to_table(spark, topic, tables, ck, available_now=True, watermark_delay="0 seconds")
    assert sorted(r.draw_date for r in catalog.scan(spark, tables.flat).collect()) == ["2021-01-01", "2021-01-02"]


def test_strict_stream_stops_at_first_bad_record(spark, scratch):
    good = _value_rows(spark, [("2021-01-01", [1, 2, 3, 4, 5, 6], 2, 2)])[0]
    t0 = dt.datetime(2024, 5, 1)
    rows = [(None, good, "draws.avro", 0, 1, t0, 0), (None, b"\x01\x02", "draws.avro", 0, 2, t0, 0)]
    folder = scratch / "topic"
    _records(spark, rows).write.parquet(str(folder / "run=a"))
    tables = draws.DrawTables(namespace="s_strict", location=str(scratch / "wh"))
    with pytest.raises(Exception, match="cannot load record 0/2: undecodable"):
        draws.topic_to_table(spark, FileTopic(str(folder)), tables, str(scratch / "ck"), available_now=True, strict=True)
    assert _count(spark, tables) == 0


def test_rejection_reasons_and_narrowing(spark, scratch):
    specs = [
        ("ok", [1, 2, 3, 4, 5, 6, 7], -3, 2),
        ("short", [1, 2, 3, 4, 5], 1, 3),
        ("wide", [1, 2, 3, 4, 5, 40000], 1, 4),
        ("wide_mult", [1, 2, 3, 4, 5, 6], 40000, 5),
        ("neg", [-1, -2, -3, -4, -5, -32768], None, 6),
    ]
    values = _value_rows(spark, specs)
    t0 = dt.datetime(2024, 5, 1)
    rows = [(None, v, "draws.avro", 1, i, t0, 0) for i, v in enumerate(values)]
    rows += [(None, None, "draws.avro", 1, 90, t0, 0), (None, b"", "draws.avro", 1, 91, t0, 0),
             (None, values[0], "draws.avro.qa", 0, 92, t0, 0)]
    classified = ingest.classified_records(_records(spark, rows))
    got = {r.offset: r.reason for r in classified.collect()}
    assert got == {0: None, 1: "short_list", 2: "out_of_range", 3: "out_of_range", 4: None, 90: "null_value", 91: "undecodable", 92: None}
    ok = {r.offset: tuple(r[c] for c in FLAT_COLUMNS) for r in classified.where("reason IS NULL").collect()}
    assert ok[0] == ("ok", 1, 2, 3, 4, 5, 6, -3, 2)
    assert ok[4] == ("neg", -1, -2, -3, -4, -5, -32768, None, 6)


def test_raw_landing_is_exactly_once_across_restarts(spark, scratch):
    topic, tables = _setup(spark, scratch, "s_raw")
    draws.create_draw_tables(spark, tables)
    raw = tables.name(tables.raw)
    publish(spark, keyless(spark.createDataFrame([(b"x",), (None,), (b"",)], "value binary")), topic, "a")
    ck = str(scratch / "ck")
    ingest.raw_landing(spark, topic, raw, ck, available_now=True)
    ingest.raw_landing(spark, topic, raw, ck, available_now=True)
    publish(spark, keyless(spark.createDataFrame([(b"y",)], "value binary")), topic, "b")
    ingest.raw_landing(spark, topic, raw, ck, available_now=True)
    landed = catalog.scan(spark, raw)
    assert landed.count() == 4
    assert landed.select("partition", "offset").distinct().count() == 4
    assert landed.columns == TOPIC_RECORD.fieldNames()


def test_table_rows_round_trip_through_the_topic(spark, scratch):
    from collections import Counter

    from sluice.schemas import FLAT_TABLE

    rows = [
        ("2021-03-06", 4, 15, 23, 38, 64, 9, 3, 2),
        ("2021-03-06", 4, 15, 23, 38, 64, 9, 3, 2),
        ("3/6/2021", -1, 0, 32767, -32768, 5, 6, None, 9),
        (" x ", 1, 2, 3, 4, 5, 6, 2, 7),
        (None, 1, 2, 3, 4, 5, 6, 2, 7),
        ("2021-03-07", 1, 2, 3, 4, 5, None, 2, 8),
        ("2021-03-08", 1, 2, 3, 4, 5, 6, 2, None),
    ]
    df = spark.createDataFrame(rows, FLAT_TABLE)
    topic, tables = _setup(spark, scratch, "s_republish")
    assert draws.table_to_topic(spark, df, topic, tables, "r", key=F.col("draw_date"))
    assert not draws.table_to_topic(spark, df, topic, tables, "r", key=F.col("draw_date"))
    back = ingest.classified_records(read_records(spark, topic))
    assert back.where("reason IS NOT NULL").count() == 0
    assert Counter(tuple(r[c] for c in FLAT_COLUMNS) for r in back.collect()) == Counter(rows[:4])
    assert {bytes(r.key).decode() for r in back.collect()} == {"2021-03-06", "3/6/2021", " x "}
    assert spark.table(tables.name(tables.row_quarantine)).count() == 3


def test_runs_claim_distinct_numbers(spark, scratch):
    from sluice.sources.topics import _claim_run_number

    topic = FileTopic(str(scratch / "topic"))
    numbers = [_claim_run_number(spark, topic) for _ in range(3)]
    assert numbers == [0, 1, 2]
    (scratch / "topic" / "_runs" / "000000000004").write_text("")  # a number another publisher holds
    # claims start at the number of markers (4) and skip any number already held
    assert [_claim_run_number(spark, topic) for _ in range(2)] == [5, 6]


def test_topic_round_trips_arbitrary_messages(spark, scratch):
    import random
    from collections import Counter

    rng = random.Random(9)
    # made-up message bytes, including empty and missing values and keys
    rows = [
        (rng.choice([None, b"", bytes(rng.randrange(256) for _ in range(rng.randrange(1, 9)))]),
         rng.choice([None, b"", bytes(rng.randrange(256) for _ in range(rng.randrange(1, 40)))]))
        for _ in range(500)
    ]
    topic = FileTopic(str(scratch / "topic"), partitions=5)
    publish(spark, spark.createDataFrame(rows, "key binary, value binary").repartition(4), topic, "r")
    back = read_records(spark, topic).collect()
    assert Counter((r.key, r.value) for r in back) == Counter(rows)
    assert all(0 <= r.partition < 5 and r.topic == "draws.avro" for r in back)

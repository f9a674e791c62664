"""Streams over files and topic runs with old times, started before anything is there; numbers with a line break."""

import os
import time

from pyspark.sql import functions as F

from sluice.functions.text import lenient_smallint, strict_signed_smallint
from sluice.plans import runs
from sluice.sources.landed import stream_landed_files
from sluice.sources.topics import FileTopic, publish, run_path, stream_records

MONTH = 30 * 24 * 3600


def _age(folder) -> None:
    then = time.time() - MONTH
    for top, _, names in os.walk(folder):
        for name in names:
            os.utime(os.path.join(top, name), (then, then))


def _run(df, out, checkpoint) -> None:
    df.writeStream.format("parquet").option("path", str(out)).option("checkpointLocation", str(checkpoint)).trigger(availableNow=True).start().awaitTermination()


def test_a_file_older_than_those_read_is_loaded(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    for name, old in (("new.csv", False), ("old.csv", True)):
        (landing / name).write_text(f"{name}\n")
        if old:
            _age(landing)
        _run(stream_landed_files(spark, str(landing)), scratch / "out", scratch / "ck")
    assert sorted(x.line for x in spark.read.parquet(str(scratch / "out")).collect()) == ["new.csv", "old.csv"]


def test_a_consumer_started_first_reads_every_run_once(spark, scratch):
    topic = FileTopic(str(scratch / "topic"))
    _run(stream_records(spark, topic), scratch / "out", scratch / "ck")
    for name in ("a", "b"):
        publish(spark, spark.createDataFrame([(None, name.encode())], "key binary, value binary"), topic, name)
        if name == "b":
            _age(run_path(topic, name))
        _run(stream_records(spark, topic), scratch / "out", scratch / "ck")
    assert sorted(bytes(x.value) for x in spark.read.parquet(str(scratch / "out")).collect()) == [b"a", b"b"]


def test_a_number_with_a_line_break_is_null(spark):
    rows = spark.createDataFrame([("3",), ("3\r",), ("3\n",), ("-4",)], "t string")
    found = rows.select(lenient_smallint(F.col("t")), strict_signed_smallint(F.col("t"))).collect()
    assert [tuple(x) for x in found] == [(3, 3), (None, None), (None, None), (-4, -4)]


def test_typed_map_covers_lines_and_messages(spark, data_root):
    folder = str(data_root / "odd")
    found = {(x.source, x.place): (x.size, x["head"]) for x in runs.typed_map(spark, folder).collect()}
    lines = spark.read.parquet(runs.table_path(folder, "draw_lines")).collect()
    for row in lines:
        parts = row.line.split(",") if row.line else []
        assert found[row.file_path, str(row.line_no)] == (len(parts), parts[0] if parts else None)
    messages = spark.read.parquet(runs.table_path(folder, "topic_messages")).where("topic = 'draws.avro'").collect()
    for row in messages:
        want = (None, None) if row.value is None else (len(row.value), bytes(row.value[:4]).hex())
        assert found[row.topic, f"{row.partition}/{row.offset}"] == want

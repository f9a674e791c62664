"""Landed text files read as lines: exact per-file line numbers whatever the split size."""

import re

import pytest

from sluice.operators import records
from sluice.sources.landed import read_landed_files

# Made-up landed files: mixed terminators, a byte-order mark, blank lines, no final newline.
FILES = {
    "a.csv": "Draw Date,Winning Numbers,Multiplier\n" + "".join(f"1/{d % 28 + 1}/2021,1 2 3 4 5 6,{d}\n" for d in range(300)),
    "b.csv": "﻿Draw Date,Winning Numbers,Multiplier\r\n1/2/2020,1 2 3 4 5 6,\r\n\r\n1/3/2020,7 8 9 10 11 12,2",
    "c.csv": "only one line",
    "d.csv": "x\ry\r\rz\n",
}


def expected_lines(text: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", text.removeprefix("\ufeff"))
    if text.endswith(("\n", "\r")):
        parts = parts[:-1]
    return parts


@pytest.fixture()
def landing(scratch):
    folder = scratch / "landing"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode("utf-8"))
    return folder


@pytest.mark.parametrize("split_bytes", ["64", "1000", "134217728"])
def test_line_numbers_are_exact(spark, landing, split_bytes):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        rows = read_landed_files(spark, str(landing)).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    got = {}
    for r in rows:
        got.setdefault(r.file_path.rsplit("/", 1)[1], {})[r.line_no] = r.line
    assert set(got) == set(FILES)
    for name, text in FILES.items():
        want = expected_lines(text)
        assert got[name] == {i + 1: line for i, line in enumerate(want)}, name
    assert len({r.line_id for r in rows}) == len(rows)


def test_landed_files_feed_the_jobs(spark, landing):
    lines = read_landed_files(spark, str(landing))
    out = {(r.file_path.rsplit("/", 1)[1], r.line_no): r.source_line_number for r in records.normalize_records(lines).collect()}
    assert out[("b.csv", 2)] == 2 and out[("b.csv", 4)] == 3
    assert out[("a.csv", 301)] == 301


def test_text_files_are_ingested_once_as_they_land(spark, scratch):
    from pyspark.sql import functions as F

    from sluice.plans import draws
    from sluice.sources import tables as catalog
    from sluice.streaming.ingest import landed_text_files

    landing = scratch / "incoming"
    (landing / "2024" / "05").mkdir(parents=True)
    tables = draws.DrawTables(namespace="landed_ns", location=str(scratch / "wh"))
    checkpoint = str(scratch / "ck")
    calls = []

    def load_then_fail_once(lines, load_id):
        draws.load_lines(lines.sparkSession, lines, tables, load_id)
        calls.append(load_id)
        if len(calls) == 1:
            raise RuntimeError("simulated stop after writing, before recording progress")

    (landing / "2024" / "05" / "a.csv").write_text(FILES["a.csv"])
    with pytest.raises(Exception, match="simulated stop"):
        landed_text_files(spark, str(landing), load_then_fail_once, checkpoint, recursive=True)
    landed_text_files(spark, str(landing), load_then_fail_once, checkpoint, recursive=True)
    assert calls[0] == calls[1]
    (landing / "2024" / "06").mkdir()
    (landing / "2024" / "06" / "b.csv").write_text(FILES["b.csv"])
    landed_text_files(spark, str(landing), load_then_fail_once, checkpoint, recursive=True)
    landed_text_files(spark, str(landing), load_then_fail_once, checkpoint, recursive=True)
    table = catalog.scan(spark, tables.flat)
    assert table.count() == 300 + 2
    assert table.where(F.col("draw_date") == "2020-01-03").collect()[0].source_line_number == 3

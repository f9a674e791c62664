"""Scans, header filter, normalisation and quarantine of landed draw lines, on hand-made files."""

import pytest
from pyspark.sql import functions as F

from sluice.operators import records, scan
from sluice.plans import draws
from sluice.sources.topics import FileTopic, KafkaTopic, published_messages
from tests.lines import lines_df

# A made-up draw file with the kinds of damage landed files show.
DIRTY = "\n".join(
    [
        "Draw Date,Winning Numbers,Multiplier",
        "03/06/2021,04 15 23 38 64 09,3",
        "03/10/2021,01 02 03 04 05 06,",
        "3/7/2021,1 2 3 4 5 6,x",
        "03/13/2021, 7  8 9 10 11 12 ,40000",
        "Draw Date,Winning Numbers,Multiplier",
        "",
        "03/17/2021,1 2 3 4 5 6 7,2",
        "03/20/2021,1 x -2 3.5 4 5 6 6 6,2",
        "03/06/2021,04 15 23 38 64 09,3",
    ]
)

DIRTY_EXPECTED = [
    ("2021-03-06", [4, 15, 23, 38, 64, 9], 3, 2),
    ("2021-03-10", [1, 2, 3, 4, 5, 6], None, 3),
    ("2021-03-07", [1, 2, 3, 4, 5, 6], None, 4),
    ("2021-03-13", [7, 8, 9, 10, 11, 12], None, 5),
    ("2021-03-17", [1, 2, 3, 4, 5, 6, 7], 2, 6),
    ("2021-03-20", [1, 4, 5, 6, 6, 6], 2, 7),
    ("2021-03-06", [4, 15, 23, 38, 64, 9], 3, 8),
]


def test_dirty_file_normalizes(spark):
    got = records.normalize_records(lines_df(spark, {"s3://in/dirty.csv": DIRTY})).orderBy("line_no").collect()
    assert [(r.draw_date, r.winning_numbers, r.multiplier, r.source_line_number) for r in got] == DIRTY_EXPECTED
    assert [r.line_no for r in got] == [2, 3, 4, 5, 8, 9, 10]


# Made-up bad lines, one per rule, with the reason each is quarantined for (None: published).
POISON = [
    ("02/30/2021,1 2 3 4 5 6,2", "bad_date"),
    ("03/07/21,1 2 3 4 5 6,2", "bad_date"),
    ("2021-03-07,1 2 3 4 5 6,2", "bad_date"),
    ("00/10/2021,1 2 3 4 5 6,2", "bad_date"),
    ("1/1/0000,1 2 3 4 5 6,2", "bad_date"),
    ("﻿Draw Date,Winning Numbers,Multiplier", "bad_date"),
    ("draw date,winning numbers,multiplier", "bad_date"),
    ("Draw Date ,Winning Numbers,Multiplier", "bad_date"),
    ("   ", "bad_date"),
    ("０７/１２/２０１７,61 12 13 01 57 17,3", "bad_date"),
    ("03/07/2021,1 2 99999999999 4 5 6,2", "number_overflow"),
    ("02/29/2024,1 2 3 4 5,2", None),
    ("02/29/2024,,2", None),
    ("02/29/2024,1 2 3 4 5 40000,2", None),
]


def test_quarantine_reasons(spark):
    text = "\n".join(["Draw Date,Winning Numbers,Multiplier"] + [line for line, _ in POISON] + [",1 2 3 4 5 6,2"])
    df = lines_df(spark, {"s3://in/poison.csv": text})
    got = {r.line_no: r.reason for r in records.quarantine_bad_lines(df).collect()}
    expected = {i + 2: reason for i, (_, reason) in enumerate(POISON) if reason}
    assert got == expected
    published = {r.line_no for r in records.normalize_records(df).collect()}
    assert published == {i + 2 for i, (_, reason) in enumerate(POISON) if reason is None}


def test_header_filter_is_exact(spark):
    text = "Draw Date,a,b\n﻿Draw Date,a,b\ndraw date,a,b\nDraw Date ,a,b\n,a,b\n1/1/2020,a,b"
    got = scan.header_filter(scan.csv_scan_lenient(lines_df(spark, {"f": text}))).collect()
    assert sorted(r.line_no for r in got) == [2, 3, 4, 6]


def test_csv_fields(spark):
    text = '"1/2/2020,3",x\n  \na,b,c,d,e\nonly\n,,'
    got = {r.line_no: r for r in scan.csv_scan(lines_df(spark, {"f": text})).collect()}
    assert (got[1].draw_date, got[1].winning_numbers, got[1].multiplier) == ('"1/2/2020', '3"', "x")
    assert (got[2].draw_date, got[2].winning_numbers) == ("  ", None)
    assert (got[3].draw_date, got[3].winning_numbers, got[3].multiplier) == ("a", "b", "c")
    assert (got[4].draw_date, got[4].winning_numbers, got[4].multiplier) == ("only", None, None)
    assert (got[5].draw_date, got[5].winning_numbers, got[5].multiplier) == (None, None, None)


def test_lenient_multiplier(spark):
    values = ["3", " 7 ", "-2", "40000", "x", "3.0", "+3", "", "３", "-32768", "32767", "\t3"]
    text = "\n".join(f"1/1/2020,1,{v}" for v in values)
    got = {r.line_no: r.multiplier for r in scan.csv_scan_lenient(lines_df(spark, {"f": text})).collect()}
    assert [got[i + 1] for i in range(len(values))] == [3, 7, -2, None, None, None, None, None, None, -32768, 32767, None]


def test_header_array(spark):
    text = "anything\nDraw Date,1 2,3\n1/1/2020,1  -2 x 99999,4\n1/1/2020,,"
    got = {r.line_no: r for r in scan.csv_scan_header_array(lines_df(spark, {"f": text})).collect()}
    assert 1 not in got
    assert got[2].winning_numbers == [1, 2]
    assert got[3].winning_numbers == [1, None, -2, None, None]
    assert got[4].winning_numbers is None and got[4].multiplier is None


def test_number_parsing(spark):
    text = "\n".join(
        [
            "d,\t09 1 ,",
            "d,1\t2 3,",
            "d,١٨ 4,",
            "d,2147483647 2147483648,",
            "nocomma",
            "d,,",
        ]
    )
    got = {r.line_id: r.winning_numbers for r in scan.parse_numbers(lines_df(spark, {"f": text})).collect()}
    assert got == {1: [9, 1], 2: [3], 3: [4], 4: [2147483647, None], 5: [], 6: []}


def test_strict_publish_fails_and_leaves_nothing(spark, scratch):
    topic = FileTopic(str(scratch / "topic"))
    tables = draws.DrawTables(namespace="strict_ns", location=str(scratch / "wh"))
    df = lines_df(spark, {"f": "Draw Date,a,b\n1/1/2020,1 2 3 4 5 6,\n02/30/2021,1,2"})
    with pytest.raises(draws.InvalidDrawRow, match="f:3"):
        draws.csv_to_topic(spark, df, topic, tables, "run1", strict=True)
    assert published_messages(spark, topic, "run1").count() == 0
    ok = lines_df(spark, {"f": "Draw Date,a,b\n1/1/2020,1 2 3 4 5 6,\n1/2/2020,,x"})
    run = draws.csv_to_topic(spark, ok, topic, tables, "run2", strict=True)
    assert run.published and published_messages(spark, topic, "run2").count() == 2


def test_line_stages_of_publish_run(spark, scratch):
    topic = FileTopic(str(scratch / "topic"))
    tables = draws.DrawTables(namespace="stages_ns", location=str(scratch / "wh"))
    run = draws.csv_to_topic(spark, lines_df(spark, {"f": DIRTY + "\n02/30/2021,1,1"}), topic, tables, "r")
    assert run.stage_counts == {"lines_read": 10, "header_filtered": 8, "lines_published": 7, "lines_quarantined": 1}
    assert spark.table(tables.name(tables.line_quarantine)).where(F.col("reason") == "bad_date").count() == 1


def test_strict_publish_checks_every_row_before_a_broker_gets_any(spark, scratch, monkeypatch):
    """No broker runs here: the test stands in for the writer and records whether it was reached."""
    sent = []
    monkeypatch.setattr(draws, "publish", lambda *args: sent.append(args[-1]) or True)
    topic, tables = KafkaTopic("broker:9092"), draws.DrawTables(namespace="strict_broker", location=str(scratch / "wh"))
    head = "Draw Date,W,M\n1/1/2021,1 2 3 4 5 6,2\n"
    with pytest.raises(draws.InvalidDrawRow, match="f:3"):
        draws.csv_to_topic(spark, lines_df(spark, {"f": head + "not a date,1 2 3 4 5 6,"}), topic, tables, "bad", strict=True)
    assert draws.csv_to_topic(spark, lines_df(spark, {"f": head}), topic, tables, "good", strict=True).published
    assert sent == ["good"]

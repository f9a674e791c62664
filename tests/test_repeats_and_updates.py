"""Streams over topics that repeat messages or bring them late: each row once, and the newest row per date."""

import datetime as dt
from collections import Counter
from itertools import permutations

import pytest

from sluice.operators.records import line_outcomes
from sluice.plans import draws
from sluice.schemas import TOPIC_RECORD
from sluice.sources import tables as catalog
from sluice.sources.topics import FileTopic, publish, read_once, read_records, run_path
from sluice.streaming.current import CURRENT_TABLE, keep_current
from tests.lines import lines_df
from tests.test_avro import write_record


def test_a_stream_reads_repeated_messages_once(spark, scratch):
    topic, tables = FileTopic(str(scratch / "topic"), max_files_per_trigger=1), draws.DrawTables("read_once", str(scratch / "wh"))
    lines = lines_df(spark, {"f": "1/1/2021,1 2 3 4 5 6,2\n1/1/2021,1 2 3 4 5 6,2\n1/2/2021,1 2 3 4 5 6,"})
    messages = draws.line_messages(line_outcomes(lines).where("outcome = 'published'"), "a")
    for attempt in ("a-1", "a-2"):
        publish(spark, messages.coalesce(1), topic, attempt)
        draws.topic_to_table(spark, topic, tables, str(scratch / "ck"), available_now=True, once=True)
    publish(spark, messages.drop("headers").coalesce(1), topic, "unnamed")
    draws.topic_to_table(spark, topic, tables, str(scratch / "ck"), available_now=True, once=True)
    assert catalog.scan(spark, tables.flat).count() == 3 + 3
    found = read_once(read_records(spark, topic, headers=True))
    assert Counter((r.ingest_id, r.line_no) for r in found.collect()) == {("a", 1): 1, ("a", 2): 1, ("a", 3): 1, (None, None): 3}


# Made-up records of one date and another, as (seconds, partition, offset, date text, multiplier).
ARRIVALS = [
    [(10, 0, 1, "2021-01-01", 7), (30, 0, 2, "x", 1)], [(20, 1, 1, "1/1/2021", None), (20, 0, 9, "2021-01-01", 5)], [(5, 3, 99, "01/01/2021", 2), (30, 0, 3, "x", 2)],
]


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_the_newest_record_wins_in_any_order(spark, scratch, order):
    topic, name = FileTopic(str(scratch / "topic")), f"current_{''.join(map(str, order))}.draws"
    catalog.ensure_namespace(spark, name.split(".")[0], str(scratch / "ns"))
    catalog.create_table_if_absent(spark, name, CURRENT_TABLE, location=str(scratch / "t"), with_load_id=False)
    for i in (*order, order[0]):  # the first records arrive a second time
        rows = [
            (None, bytes(write_record(date, [1, 2, 3, 4, 5, 6], m, 2)), topic.name, p, o, dt.datetime(2024, 1, 1, 0, 0, s), 0) for s, p, o, date, m in ARRIVALS[i]
        ]
        spark.createDataFrame(rows, TOPIC_RECORD).write.mode("append").parquet(run_path(topic, str(i)))
        keep_current(spark, topic, name, str(scratch / "ck"), available_now=True)
    assert {(r.draw_date, r.multiplier) for r in catalog.scan(spark, name).collect()} == {("2021-01-01", None), ("x", 2)}
    keep_current(spark, topic, name, str(scratch / "another"), available_now=True)
    assert catalog.scan(spark, name).count() == 2

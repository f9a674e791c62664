"""Topic-side queries against a plain-Python reading of the same records."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from sluice.plans import runs
from tests.compare import norm
from tests.test_avro import read_record

SMALL = range(-32768, 32768)


def expected(folder):
    table = pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()
    accepted, rejected, spread, narrowed = Counter(), {}, {}, {}
    for r in table:
        if r["topic"] != "draws.avro":
            continue
        key = (r["partition"], r["offset"])
        rec = None if r["value"] is None else read_record(r["value"])
        if rec is not None:
            date, numbers, mult, line = rec
            six = [numbers[i] if i < len(numbers) else None for i in range(6)]
            spread[key] = (date, *six, mult, line)
            narrowed[key] = (date, *[x if x in SMALL else None for x in six], mult if mult in SMALL else None, line)
        if r["value"] is None:
            rejected[key] = "null_value"
        elif rec is None:
            rejected[key] = "undecodable"
        elif len(rec[1]) < 6:
            rejected[key] = "short_list"
        elif any(x not in SMALL for x in rec[1][:6]) or (rec[2] is not None and rec[2] not in SMALL):
            rejected[key] = "out_of_range"
        else:
            accepted[(rec[0], *rec[1][:6], rec[2], rec[3])] += 1
    return accepted, rejected, spread, narrowed


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_topic_queries_match_a_plain_reading(spark, data_root, scale):
    folder = str(data_root / scale)
    accepted, rejected, spread, narrowed = expected(folder)
    got_table = Counter(tuple(norm(x) for x in r) for r in runs.topic_to_table(spark, folder).collect())
    assert got_table == accepted
    got_rejected = {(r.partition, r.offset): r.reason for r in runs.quarantine_bad_messages(spark, folder).collect()}
    assert got_rejected == rejected
    cols = ["draw_date"] + [f"winning_number_{i}" for i in range(1, 7)] + ["multiplier", "source_line_number"]
    got_spread = {(r.partition, r.offset): tuple(r[c] for c in cols) for r in runs.array_to_columns(spark, folder).collect()}
    assert got_spread == spread
    got_narrow = {(r.partition, r.offset): tuple(r[c] for c in cols) for r in runs.conform_to_table(spark, folder).collect()}
    assert got_narrow == narrowed

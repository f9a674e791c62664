"""Audit rows, stage counts and table encodings against independent computations."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sluice.plans import runs
from tests.compare import norm
from tests.test_avro import write_record

FLAT = ["draw_date"] + [f"winning_number_{i}" for i in range(1, 7)] + ["multiplier", "source_line_number"]


@pytest.mark.parametrize("scale", ["odd"])
def test_table_encodings_and_republished_messages(spark, data_root, scale):
    folder = data_root / scale
    rows = pq.read_table(f"{folder}/draw_results.parquet").to_pylist()
    want = Counter()
    for r in rows:
        fields = [r[c] for c in FLAT]
        value = None
        if r["draw_date"] is not None and r["source_line_number"] is not None and None not in fields[1:7]:
            value = write_record(r["draw_date"], fields[1:7], r["multiplier"], r["source_line_number"]).hex()
        want[(*[norm(x) for x in fields], value)] += 1
    got = Counter(tuple(norm(x) for x in r) for r in runs.avro_encode(spark, str(folder)).collect())
    assert got == want
    values = Counter(v for (*_, v), n in want.items() for _ in range(n) if v is not None)
    keyed_want = Counter((date.encode("utf-8").hex(), v) for (date, *_, v), n in want.items() for _ in range(n) if v is not None)
    keyed = runs.topic_publish_keyed(spark, str(folder)).collect()
    assert Counter((bytes(r.key).hex(), bytes(r.value).hex()) for r in keyed) == keyed_want
    keyless = runs.table_to_topic(spark, str(folder)).collect()
    assert Counter(bytes(r.value).hex() for r in keyless) == values and all(r.key is None for r in keyless)

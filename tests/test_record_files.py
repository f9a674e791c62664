"""Fixed-width files of several record types: lines belong to what stands above them, however files are split."""

from collections import Counter

import pytest

from sluice.operators.carry import carry_down, in_chunks
from sluice.plans import fixed_width
from sluice.sources.landed import read_landed_files
from tests.lines import lines_df

CHUNKS = [1, 2, 5, 1 << 18]


def record(kind, *numbers):
    return kind + "".join("" .rjust(20) if n is None else str(n).rjust(20) for n in numbers)


# Made-up files: a detail above any header, headers without details, blanks, equal lines, an unknown type.
ORDERS = {
    "a": [record("D", 9, 9, 9), record("H", 1, 10), record("H", 2, None), record("D", 5, None, 1), record("D", 5, None, 1), "", "X?"],
    "b": [record("H", None, 30), *[record("D", n, 7, 1) for n in range(12)], record("H", 4, 40)],
}
DETAILS = Counter([(None, None, 9, 9, 9), (2, None, 5, None, 1), (2, None, 5, None, 1), *[(None, 30, n, 7, 1) for n in range(12)]])


@pytest.mark.parametrize("chunk_rows", CHUNKS)
def test_details_get_the_header_above_them(spark, chunk_rows):
    lines = lines_df(spark, {k: "\n".join(v) for k, v in ORDERS.items()}).repartition(3)
    assert Counter(map(tuple, fixed_width.order_details(lines, chunk_rows).collect())) == DETAILS


def test_splits_of_a_file_do_not_matter(spark, scratch):
    for name, lines in ORDERS.items():
        (scratch / f"{name}.txt").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("100b", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = fixed_width.order_details(read_landed_files(spark, str(scratch))).collect()
            assert Counter(map(tuple, found)) == DETAILS
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_header_is_carried_over_chunks_without_any(spark):
    lines = spark.range(1, 1001).selectExpr("'f' AS file_path", "id AS line_no", "IF(id = 3, 'x', NULL) AS v")
    found = carry_down(in_chunks(lines, 10), mark=lines["v"]).groupBy("mark").count().collect()
    assert {r.mark: r["count"] for r in found} == {None: 2, "x": 998}


PAYMENTS = [
    (record("7", 1), "outside_a_batch"), (record("5", 1), None), (record("7", 50), None), (record("6", 11), None), (record("7", 51), None),
    (record("7", 51), None), (record("8", 4), None), (record("5", 2), "no_total"), (record("6", 12), "no_total"),
    (record("5", 3), "wrong_total"), (record("6", 13), "wrong_total"), (record("8", 2), "wrong_total"), (record("5", 4), "several_totals"),
    (record("8", 0), "several_totals"), (record("8", 0), "several_totals"), (record("5", None), None), (record("7", None), None),
    (record("8", 1), None), (record("5", 6), "wrong_total"), (record("8", None), "wrong_total"),
]


@pytest.mark.parametrize("chunk_rows", CHUNKS)
def test_batches_are_taken_or_held_back_whole(spark, chunk_rows):
    lines = lines_df(spark, {"p": "\n".join(line for line, _ in PAYMENTS)})
    taken = Counter(map(tuple, fixed_width.accepted_payments(lines, chunk_rows).collect()))
    assert taken == Counter([("7", 1, None, 50), ("6", 1, 11, None), ("7", 1, 11, 51), ("7", 1, 11, 51), ("7", None, None, None)])
    held = {r.line_no: r.reason for r in fixed_width.rejected_payments(lines, chunk_rows).collect()}
    assert held == {i: reason for i, (_, reason) in enumerate(PAYMENTS, 1) if reason}


@pytest.mark.parametrize("load", [fixed_width.accepted_payments, fixed_width.rejected_payments, fixed_width.order_details])
def test_lines_are_shuffled_once(spark, scratch, load):
    (scratch / "p.txt").write_text("\n".join(line for line, _ in PAYMENTS))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        plan = load(read_landed_files(spark, str(scratch)))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

"""Per-file numbering equals a brute-force count, whatever the chunk size or partitioning."""

import random

import pytest

from sluice.operators.numbering import number_within_files


def brute_force(rows):
    out = {}
    by_file = {}
    for f, n in rows:
        by_file.setdefault(f, []).append(n)
    for f, ns in by_file.items():
        for i, n in enumerate(sorted(ns)):
            out[(f, n)] = i + 2
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    # one file much larger than the others, as a history file is
    for f, size in [("hot", 3000), ("a", 40), ("b", 1), ("c", 257)]:
        kept = sorted(rng.sample(range(1, size * 2), size))
        out.extend((f, n) for n in kept)
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("chunk_rows", [1, 2, 7, 64, 1 << 20])
@pytest.mark.parametrize("partitions", [1, 13])
def test_numbering_is_exact(spark, rows, chunk_rows, partitions):
    df = spark.createDataFrame(rows, "file_path string, line_no bigint").repartition(partitions)
    got = {(r.file_path, r.line_no): r.source_line_number for r in number_within_files(df, chunk_rows=chunk_rows).collect()}
    assert got == brute_force(rows)


def test_rows_without_keys_are_kept(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 4), ("a", 3)], "file_path string, line_no bigint")
    got = sorted(number_within_files(df, chunk_rows=2).collect(), key=lambda r: (r.file_path or "", r.line_no or 0))
    assert [(r.file_path, r.line_no, r.source_line_number) for r in got] == [
        (None, 4, None), ("a", None, None), ("a", 1, 2), ("a", 3, 3)
    ]


def test_plan_has_no_single_partition_window(spark, rows):
    df = spark.createDataFrame(rows, "file_path string, line_no bigint")
    plan = number_within_files(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan

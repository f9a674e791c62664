"""Plan properties that must hold at any scale: no Python in native steps, no single task, pruned scans."""

import pytest

from sluice.operators import records
from sluice.plans import runs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_QUERIES = [
    "csv_scan", "csv_scan_lenient", "csv_scan_header_array", "header_filter", "source_line_number", "date_reformat",
    "parse_int_list", "normalize_records", "quarantine_bad_lines", "file_load_summary", "validate_draw_files",
    "table_count", "duplicate_rows_report", "avro_encode",
]


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_native_queries_have_no_python_step_and_no_single_task(spark, data_root, name):
    plan = physical(getattr(runs, name)(spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    # a global count may end in one task over partial counts; a window or sort never may
    if "SinglePartition" in plan:
        assert "Window" not in plan and "Sort [" not in plan, name


def test_spreading_and_narrowing_are_native(spark):
    df = spark.createDataFrame(
        [(1, 5, "2021-01-01", [1, 2, 3, 4, 5, 40000], 2, 2)],
        "partition int, offset bigint, draw_date string, winning_numbers array<int>, multiplier int, source_line_number int",
    )
    plan = physical(records.conform_to_table(records.array_to_columns(df)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_decoding_runs_once_per_record(spark, data_root):
    plan = physical(runs.quarantine_bad_messages(spark, str(data_root / "sf0.001")))
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name, unused", [("csv_scan", "line_id"), ("csv_scan", "file_time"), ("date_reformat", "file_path")])
def test_scans_read_only_needed_columns(spark, data_root, name, unused):
    plan = physical(getattr(runs, name)(spark, str(data_root / "sf0.001")))
    schemas = [part.split(",")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all(unused not in s for s in plan.split("ReadSchema: ")[1:])

"""The command-line runner lists the queries and runs one."""

from sluice import cli


def test_lists_the_queries():
    names = cli.query_names()
    assert {"csv_to_table", "topic_to_table", "file_load_summary", "partition_pruned_scan"} <= set(names)
    assert "register_loaded_table" not in names


def test_runs_a_query(spark, data_root, capsys):
    cli.main(["table_count", str(data_root / "sf0.001"), "--master", "local[2]", "--show", "1"])
    assert "row_count" in capsys.readouterr().out

"""Loads into tables made elsewhere with plain DDL: rows stay, retries add nothing twice, no partitions appear."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.plans import draws
from sluice.schemas import FLAT_TABLE, ddl
from sluice.sources import fs, table_files
from sluice.sources import tables as catalog
from sluice.sources.topics import FileTopic
from tests.lines import lines_df


def _table(spark, scratch, namespace):
    catalog.ensure_namespace(spark, namespace, str(scratch / "ns"))
    name = f"{namespace}.lottery"
    spark.sql(f"CREATE TABLE {name} ({ddl(FLAT_TABLE)}) USING parquet LOCATION '{scratch / 'flat'}'")
    spark.sql(f"INSERT INTO {name} VALUES ('2020-01-01', 1, 2, 3, 4, 5, 6, NULL, 2)")
    return name


def _rows(spark, dates):
    return spark.createDataFrame([(d, 1, 2, 3, 4, 5, 6, None, 2) for d in dates], FLAT_TABLE).repartition(len(dates))


def test_a_stream_appends_to_a_plain_table(spark, scratch):
    name = _table(spark, scratch, "plain_stream")
    topic, tables = FileTopic(str(scratch / "topic")), draws.DrawTables("plain_stream", str(scratch / "wh"))
    for run, total in (("a", 3), ("b", 5)):
        lines = lines_df(spark, {run: "Draw Date,W,M\n1/1/2021,1 2 3 4 5 6,2\n1/2/2021,1 2 3 4 5 6,"})
        draws.csv_to_topic(spark, lines, topic, tables, run)
        draws.topic_to_table(spark, topic, tables, str(scratch / "ck"), available_now=True, via_view="new_draws")
        assert catalog.scan(spark, name).count() == total
    assert spark.table(name).columns == FLAT_TABLE.fieldNames()


def test_a_load_cut_off_while_its_files_move_is_finished_by_the_retry(spark, scratch, monkeypatch):
    name = _table(spark, scratch, "plain_retry")
    rename, moved = fs.rename, []

    def stops_after_two(session, src, dst):
        if len(moved) == 2:
            raise ConnectionError("made-up loss of the storage")
        moved.append(dst)
        return rename(session, src, dst)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "rename", stops_after_two)
        with pytest.raises(ConnectionError):
            catalog.load(_rows(spark, ["a", "b", "c"]), name, "x")
    for _ in range(2):
        catalog.load(_rows(spark, ["a", "b", "c"]), name, "x")
        assert sorted(r.draw_date for r in catalog.scan(spark, name).collect()) == ["2020-01-01", "a", "b", "c"]
    catalog.load(_rows(spark, ["d"]), name, "x-1")
    assert sorted(r.draw_date for r in catalog.rows_of_loads(spark, name, ["x"]).collect()) == ["a", "b", "c"]
    assert catalog.rows_of_loads(spark, name, ["x-1"]).count() == 1


LAYOUTS = {
    "columnar": "USING parquet",
    "delimited": "USING csv OPTIONS (sep ';', header 'true', nullValue '-', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')",
    "partitioned": "USING parquet PARTITIONED BY (multiplier)",
    "bucketed": "USING parquet CLUSTERED BY (draw_date) INTO 3 BUCKETS",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_any_layout_takes_loads_and_new_versions(spark, scratch, layout):
    catalog.ensure_namespace(spark, "layouts", str(scratch / "ns"))
    name = f"layouts.{layout}"
    spark.sql(f"CREATE TABLE {name} ({ddl(FLAT_TABLE)}) {LAYOUTS[layout]} LOCATION '{scratch / layout}'")
    rows = [(" 2020-01-01 ", 1, 2, 3, 4, 5, 6, None, 2), ("a;b\"", 1, 2, 3, 4, 5, None, 3, 2), (None,) * 9, ("", 1, 2, 3, 4, 5, 6, 3, 2)]
    df = spark.createDataFrame(rows, FLAT_TABLE)
    df.select(*spark.table(name).columns).write.insertInto(name)
    columns = spark.table(name).columns

    def stored():
        return Counter(map(tuple, spark.table(name).select(*FLAT_TABLE.names).collect()))

    for load in ("x", "x", "y"):
        catalog.load(df.repartition(2), name, load)
    assert stored() == Counter(rows * 3) and spark.table(name).columns == columns
    assert spark.table(name).groupBy("draw_date").count().count() == 4
    assert catalog.rows_of_loads(spark, name, ["x"]).count() == 4
    if layout == "partitioned":  # its partitions can't be swapped in one step
        with pytest.raises(table_files.UnsuitableTable):
            table_files.replace_rows(df, name)
        return
    table_files.replace_rows(catalog.scan(spark, name).distinct(), name)
    catalog.load(df, name, "y")  # a late retry of a load that the new version holds already
    assert stored() == Counter(rows) and spark.table(name).columns == columns
    catalog.load(df, name, "z")
    assert stored() == Counter(rows * 2)


def test_unsuitable_tables_are_refused_before_anything_is_written(spark, scratch):
    catalog.ensure_namespace(spark, "unsuitable", str(scratch / "ns"))
    row = spark.createDataFrame([(" a ", 70_000)], "a string, b int")
    for i, (columns, options) in enumerate([
        ("a STRING", "USING parquet"), ("a STRING, c INT", "USING parquet"), ("a STRING, b SMALLINT", "USING parquet"), ("a STRING, b INT", "USING csv"),
    ]):
        spark.sql(f"CREATE TABLE unsuitable.t{i} ({columns}) {options} LOCATION '{scratch / str(i)}'")
        with pytest.raises(Exception):
            catalog.load(row, f"unsuitable.t{i}", "x")
        assert spark.table(f"unsuitable.t{i}").count() == 0
    spark.sql("CREATE VIEW unsuitable.v AS SELECT 'a' AS a, 1 AS b")
    with pytest.raises(table_files.UnsuitableTable):
        catalog.load(row, "unsuitable.v", "x")
    assert {r.tableName for r in spark.sql("SHOW TABLES IN unsuitable").collect()} == {"t0", "t1", "t2", "t3", "v"}


def test_a_replacement_cut_off_or_overtaken_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    name = _table(spark, scratch, "replace_cut")
    with pytest.raises(Exception, match="made-up"):
        table_files.replace_rows(_rows(spark, ["a"]).withColumn("draw_date", F.raise_error(F.lit("made-up failure")).cast("string")), name)
    assert [r.draw_date for r in catalog.scan(spark, name).collect()] == ["2020-01-01"]
    listed, calls = table_files._data_files, []

    def overtaken(session, table):
        calls.append(table)
        if len(calls) == 2:
            catalog.load(_rows(spark, ["late"]), name, "late")
        return listed(session, table)

    monkeypatch.setattr(table_files, "_data_files", overtaken)
    with pytest.raises(RuntimeError, match="changed"):
        table_files.replace_rows(_rows(spark, ["a"]), name)
    assert sorted(r.draw_date for r in catalog.scan(spark, name).collect()) == ["2020-01-01", "late"]


def test_compaction_keeps_rows_and_later_loads(spark, scratch):
    name = _table(spark, scratch, "compacted")
    for i in range(6):
        catalog.load(_rows(spark, ["a", "b"]), name, str(i))
    assert table_files.compact(spark, name) == 1 == table_files.compact(spark, name)
    catalog.load(_rows(spark, ["c"]), name, "later")
    assert Counter(r.draw_date for r in catalog.scan(spark, name).collect()) == {"2020-01-01": 1, "a": 6, "b": 6, "c": 1}

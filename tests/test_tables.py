"""Catalog tables: create-if-absent keeps rows, loads are idempotent, drop works without files, partitions prune."""

import shutil

from pyspark.sql import functions as F

from sluice.schemas import FLAT_TABLE, TRIPS_TABLE
from sluice.sources import tables as catalog


def _flat_rows(spark, n, start=0):
    rows = [(f"2021-01-{(i % 28) + 1:02d}", 1, 2, 3, 4, 5, 6, None if i % 3 else 2, i + 2) for i in range(start, start + n)]
    return spark.createDataFrame(rows, FLAT_TABLE)


def test_create_if_absent_keeps_rows_and_loads_are_idempotent(spark, scratch):
    catalog.ensure_namespace(spark, "t_ns1", str(scratch / "ns"))
    name = "t_ns1.flat"
    catalog.create_table_if_absent(spark, name, FLAT_TABLE, location=str(scratch / "flat"))
    catalog.load(_flat_rows(spark, 5), name, "a")
    catalog.create_table_if_absent(spark, name, FLAT_TABLE, location=str(scratch / "flat"))
    assert catalog.scan(spark, name).count() == 5
    catalog.load(_flat_rows(spark, 5), name, "a")  # a retry of the same load
    assert catalog.scan(spark, name).count() == 5
    catalog.load(_flat_rows(spark, 3, 100), name, "b")
    assert catalog.scan(spark, name).count() == 8
    assert catalog.rows_of_loads(spark, name, ["b"]).count() == 3
    assert catalog.scan(spark, name).columns == FLAT_TABLE.fieldNames()
    assert catalog.count_rows(spark, name).collect()[0].row_count == 8


def test_listing_and_dropping_a_table_whose_files_are_gone(spark, scratch):
    catalog.ensure_namespace(spark, "t_ns2", str(scratch / "ns"))
    name = "t_ns2.flat"
    location = scratch / "flat"
    catalog.create_table_if_absent(spark, name, FLAT_TABLE, location=str(location))
    catalog.load(_flat_rows(spark, 2), name, "a")
    listed = catalog.list_catalog(spark, "t_ns2").collect()
    assert ("table", "t_ns2", "flat") in [(r.kind, r.namespace, r.name) for r in listed]
    assert ("namespace", None, "t_ns2") in [(r.kind, r.namespace, r.name) for r in listed]
    shutil.rmtree(location)  # the files this test wrote disappear under the catalog entry
    assert catalog.drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
    assert not catalog.drop_table(spark, name)


def test_partitioned_trips_keep_values_order_and_prune(spark, scratch):
    rows = [
        (1, 10, 1.25, 7.5, "N"),
        (1, 10, 1.25, 7.5, "N"),
        (2, 11, None, -3.0, "y"),
        (None, 12, 9999.9, None, "N "),
        (2, 13, 0.1, 2.0, ""),
        (3, 14, -1.0, 1.0, None),
    ]
    src = spark.createDataFrame(rows, TRIPS_TABLE)
    catalog.ensure_namespace(spark, "t_ns3", str(scratch / "ns"))
    name = "t_ns3.trips"
    catalog.create_table_if_absent(
        spark, name, TRIPS_TABLE, partitioned_by=("vendor_id",), location=str(scratch / "trips"), with_load_id=False
    )
    catalog.write_by_name(src, name)
    back = spark.table(name).select(*TRIPS_TABLE.fieldNames())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    dirs = sorted(p.name for p in (scratch / "trips").iterdir() if p.name.startswith("vendor_id="))
    assert dirs == ["vendor_id=1", "vendor_id=2", "vendor_id=3", "vendor_id=__HIVE_DEFAULT_PARTITION__"]
    one = spark.table(name).where(F.col("vendor_id") == 2)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(vendor_id" in plan and "(vendor_id" in plan
    assert one.count() == 2

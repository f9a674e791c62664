"""Appends to, and new versions of, catalog tables kept as plain files, whoever created them.

Rows are first written to a table of the same layout beside the target
(``CREATE TABLE ... LIKE``), so Spark applies the target's format, options,
partitions and buckets. Nothing is in the target until all of it is written:

* ``append_files`` then moves the files in, under names that start with the load
  id. One rename settles a load, so a retry only moves what is left.
* ``replace_rows`` points the catalog at the new files, in one step. Readers see the
  old rows or the new ones, and a run that fails leaves the table as it was.

One load id must not be written by two jobs at once, and no other job may load
into a table while its rows are replaced (this is checked just before the swap).
Files of earlier versions stay until you remove them, for readers still at work.
Renames are atomic on HDFS and local disks; on object stores use a table format.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.sources import fs

COLUMNAR = ("parquet", "orc")
TEXT = ("json", "csv")
HOME_PROPERTY = "sluice.home"  # the folder a table had before its rows were first replaced
TARGET_FILE_BYTES = 128 << 20


class UnsuitableTable(ValueError):
    """The table can't take the rows unchanged; nothing was written to it."""


@dataclass(frozen=True)
class PlainTable:
    """Where a table's files are: ``folder`` now, ``home`` since its creation."""

    name: str
    provider: str
    folder: str
    home: str
    partitions_in_catalog: bool


def quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def plain_table(spark: SparkSession, name: str) -> PlainTable:
    """The table's files, or ``UnsuitableTable`` if it isn't a table of plain files."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    provider = facts.get("Provider", "").lower()
    if facts.get("Type") == "VIEW" or provider not in COLUMNAR + TEXT:
        raise UnsuitableTable(f"{name} isn't a table of {', '.join(COLUMNAR + TEXT)} files")
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    folder = facts["Location"].rstrip("/")
    return PlainTable(name, provider, folder, properties.get(HOME_PROPERTY, folder), facts.get("Partition Provider") == "Catalog")


def _digest(df: DataFrame) -> list:
    return [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)).cast("decimal(38,0)")).alias("sum")]


@contextmanager
def _written_beside(rows: DataFrame, table: PlainTable, path: str, view: str | None = None) -> Iterator[None]:
    """Write ``rows`` under ``path`` in the table's layout, columns matched by name; drops the helper table afterwards."""
    spark = rows.sparkSession
    schema = spark.table(table.name).schema
    if sorted(map(str.lower, rows.columns)) != sorted(map(str.lower, schema.names)):
        raise UnsuitableTable(f"{table.name} has the columns {', '.join(schema.names)}; the rows have {', '.join(rows.columns)}")
    rows = rows.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema))
    checked = Observation()
    if table.provider in TEXT:
        rows = rows.observe(checked, *_digest(rows))
    helper, source = f"{table.name}_{uuid.uuid4().hex}", view or f"sluice_rows_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {helper} LIKE {table.name} LOCATION {quoted(path)}")
    try:
        rows.createOrReplaceTempView(source)
        spark.sql(f"INSERT INTO {helper} SELECT * FROM {source}")
        if table.provider in TEXT:  # text formats may trim or merge values, depending on the table's options
            back = spark.table(helper)
            if tuple(back.agg(*_digest(back)).first()) != tuple(checked.get.values()):
                raise UnsuitableTable(f"{table.name} would change values of the rows under its {table.provider} options")
        yield
    finally:
        if view is None:
            spark.catalog.dropTempView(source)
        spark.sql(f"DROP TABLE IF EXISTS {helper}")  # its files stay: it was created with a location


def file_prefix(load_id: str) -> str:
    return f"load-{load_id}~"


def append_files(rows: DataFrame, name: str, load_id: str, view: str | None = None) -> None:
    """Add ``rows`` to the table as load ``load_id``, once, however often this is called."""
    spark = rows.sparkSession
    table = plain_table(spark, name)
    settled = f"{table.home}/_loads/{load_id}"
    if not fs.exists(spark, settled):
        attempt = f"{table.home}/_loads/_attempts/{load_id}-{uuid.uuid4().hex}"
        with _written_beside(rows, table, attempt, view):
            fs.mkdirs(spark, attempt)  # no rows may leave no folder
        if not fs.rename(spark, attempt, settled):
            raise RuntimeError(f"could not settle load {load_id!r} of {name}")
    _move_in(spark, table, settled, load_id)


def _move_in(spark: SparkSession, table: PlainTable, settled: str, load_id: str) -> None:
    folders = set()
    for path in fs.files_below(spark, settled):
        parent, _, file = path.rpartition("/")
        if file.startswith(("_", ".")):
            continue
        target = f"{table.folder}/{parent}".rstrip("/")
        if parent and parent not in folders:
            fs.mkdirs(spark, target)
            folders.add(parent)
        if not fs.rename(spark, f"{settled}/{path}", f"{target}/{file_prefix(load_id)}{file}"):
            raise RuntimeError(f"could not move {path} of load {load_id!r} into {table.name}")
    if folders and table.partitions_in_catalog:
        spark.sql(f"MSCK REPAIR TABLE {table.name}")
    spark.catalog.refreshTable(table.name)


def replace_rows(rows: DataFrame, name: str) -> str:
    """Make ``rows``, which may be read from the table itself, its only rows; the folder of the new version."""
    spark = rows.sparkSession
    table = plain_table(spark, name)
    if table.partitions_in_catalog:
        raise UnsuitableTable(f"the catalog keeps a folder for each partition of {name}, so they can't be swapped in one step")
    before = _data_files(spark, table)
    version = f"{table.home}/_versions/{uuid.uuid4().hex}"
    with _written_beside(rows, table, version):
        fs.mkdirs(spark, version)
    if _data_files(spark, plain_table(spark, name)) != before:
        raise RuntimeError(f"{name} changed while its rows were replaced; run the job again")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{HOME_PROPERTY}' = {quoted(table.home)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(version)}")
    spark.catalog.refreshTable(name)
    return version


def _data_files(spark: SparkSession, table: PlainTable) -> dict[str, int]:
    """Sizes of the files that readers of the table see."""
    return {x: size for x, size in fs.files_below(spark, table.folder).items() if not re.search(r"(^|/)[_.]", x)}


def compact(spark: SparkSession, name: str, file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Merge the table's files into one for each ``file_bytes`` begun; how many there are now.

    No row changes. A table with as few files already is left alone. A partitioned
    table gets at least one file for each partition.
    """
    sizes = _data_files(spark, plain_table(spark, name))
    wanted = max(1, -(-sum(sizes.values()) // file_bytes))
    if len(sizes) > wanted:
        spark.catalog.refreshTable(name)
        replace_rows(spark.table(name).coalesce(wanted), name)
    return len(_data_files(spark, plain_table(spark, name)))


def drop_repeated_rows(spark: SparkSession, name: str) -> None:
    """Store each distinct row of the table once; NULLs are equal, and text compares exactly."""
    spark.catalog.refreshTable(name)
    replace_rows(spark.table(name).distinct(), name)

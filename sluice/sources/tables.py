"""Catalog tables: create if absent, idempotent loads, scans, listing and dropping.

A load has an id, and a retry under the same id adds nothing twice, which makes
batch appends and micro-batch commits retry-safe:

* into a table of plain files, made here or elsewhere, its files are moved in whole
  under names that start with the id (see ``sluice.sources.table_files``);
* into an Iceberg table, the id is written into the snapshot that adds the rows;
* into a table with a ``load_id`` partition column, the load is written with ``INSERT
  OVERWRITE ... PARTITION (load_id = ...)`` and replaces its own rows only. This also
  works on object stores, but costs a catalog partition for each load.

Readers see only the declared columns (``scan``).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.schemas import ddl
from sluice.sources import table_files

LOAD_COLUMN = "load_id"
FILE_FORMATS = table_files.COLUMNAR + table_files.TEXT
SNAPSHOT_LOAD = "sluice-load"  # summary key of an Iceberg snapshot
_SAFE_LOAD_ID = re.compile(r"^[A-Za-z0-9_.-]+$")
_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}$")


def _check_name(name: str) -> str:
    if not _SAFE_NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _check_load_id(load_id: str) -> str:
    if not _SAFE_LOAD_ID.match(load_id):
        raise ValueError(f"load ids use letters, digits, '_', '.' and '-' only: {load_id!r}")
    return load_id


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace unless it exists."""
    where = f" LOCATION {table_files.quoted(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_check_name(namespace)}{where}")


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    *,
    using: str = "parquet",
    partitioned_by: tuple[str, ...] = (),
    location: str | None = None,
    with_load_id: bool = True,
) -> None:
    """Create ``name`` with the declared columns unless it exists; an existing table and its rows are kept.

    With ``with_load_id`` the table gets a trailing ``load_id`` partition
    column, the unit of idempotent loads.
    """
    cols = ddl(schema)
    parts = list(partitioned_by)
    if with_load_id:
        cols += f", `{LOAD_COLUMN}` STRING"
        parts.append(LOAD_COLUMN)
    part_sql = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    loc_sql = f" LOCATION {table_files.quoted(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_check_name(name)} ({cols}) USING {using}{part_sql}{loc_sql}"
    )


def data_columns(spark: SparkSession, name: str) -> list[str]:
    """Declared columns of a table, without the ``load_id`` bookkeeping column."""
    return [c for c in spark.table(name).columns if c != LOAD_COLUMN]


def load(df: DataFrame, name: str, load_id: str, view_name: str | None = None) -> None:
    """Add ``df`` to table ``name`` as load ``load_id``; a retry of the same load adds nothing twice.

    Columns are matched by name (by position where the table has a ``load_id``
    partition). A table that can't take the rows unchanged raises
    ``UnsuitableTable`` before anything is written to it. The rows go through a
    temporary view, named ``view_name`` if given, as a SQL user would append them.
    """
    spark = df.sparkSession
    _check_load_id(load_id)
    if LOAD_COLUMN not in spark.table(_check_name(name)).columns:
        if _provider(spark, name) == "iceberg":
            _append_snapshot(df, name, load_id)
        else:
            table_files.append_files(df, name, load_id, view_name)
        return
    view = view_name or f"sluice_load_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{LOAD_COLUMN}` = '{load_id}') SELECT * FROM {view}")
    finally:
        if view_name is None:
            spark.catalog.dropTempView(view)


def _provider(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first()
    return described.data_type.lower() if described else ""


def _append_snapshot(df: DataFrame, name: str, load_id: str) -> None:
    """Append through Iceberg's own writer, unless a snapshot of the table carries this load already."""
    snapshots = df.sparkSession.table(f"{name}.snapshots")
    if snapshots.where(F.col("summary")[SNAPSHOT_LOAD] == load_id).isEmpty():
        df.writeTo(name).option(f"snapshot-property.{SNAPSHOT_LOAD}", load_id).append()


def _fresh(spark: SparkSession, name: str) -> DataFrame:
    # Streams commit from their own session; drop this session's cached file listing first.
    spark.catalog.refreshTable(_check_name(name))
    return spark.table(name)


def scan(spark: SparkSession, name: str) -> DataFrame:
    """All committed rows of a table, declared columns only (``SELECT *`` without bookkeeping)."""
    return _fresh(spark, name).select(*data_columns(spark, name))


def rows_of_loads(spark: SparkSession, name: str, load_ids: list[str]) -> DataFrame:
    """Rows written by the given loads; reads only their partitions or files."""
    ids = [_check_load_id(i) for i in load_ids]
    table = _fresh(spark, name)
    if LOAD_COLUMN in table.columns:
        wanted = F.col(LOAD_COLUMN).isin(ids)
    else:
        wanted = F.substring_index("_metadata.file_name", "~", 1).isin([table_files.file_prefix(i)[:-1] for i in ids])
    return table.where(wanted).select(*data_columns(spark, name))


def count_rows(spark: SparkSession, name: str) -> DataFrame:
    """One row, ``row_count``: every stored row, duplicates and all-NULL rows included."""
    return _fresh(spark, name).agg(F.count(F.lit(1)).alias("row_count"))


def list_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """The catalog's namespaces, then the tables of ``namespace``: ``kind, namespace, name``."""
    namespaces = spark.sql("SHOW NAMESPACES").select(
        F.lit("namespace").alias("kind"), F.lit(None).cast("string").alias("namespace"),
        F.col("namespace").alias("name"),
    )
    tables = spark.sql(f"SHOW TABLES IN {_check_name(namespace)}").where(~F.col("isTemporary")).select(
        F.lit("table").alias("kind"), F.col("namespace"), F.col("tableName").alias("name")
    )
    return namespaces.unionByName(tables)


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop the table from the catalog if it is there, also when its data files are already gone.

    An external table's files are left in place. Returns whether the table existed.
    """
    existed = spark.catalog.tableExists(_check_name(name))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def write_by_name(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table, matching columns by name.

    Partitioned Parquet tables store partition columns last, so a positional
    insert of the declared order would shift columns; this reorders first.
    Partitioned writes need no shuffle: each task writes the partitions it
    holds, so a dominant partition value is spread over all tasks.
    """
    target = df.sparkSession.table(_check_name(name)).columns
    df.select(*target).write.insertInto(name)

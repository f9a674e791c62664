"""Audit rows and stage metrics, in place of logging every row a mapping stage emits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("stage", "origin", "record")


def audit_rows(df: DataFrame, stage: str, origin: Column, fields: list[str]) -> DataFrame:
    """One audit row per row: the stage name, where the row came from, and its fields as JSON.

    NULL fields are written as JSON null rather than left out.
    """
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.lit(stage).alias("stage"), origin.alias("origin"), record.alias("record"))


def stage_counts(counts: DataFrame, stages: list[str]) -> DataFrame:
    """Turn one row of per-stage counts into one ``stage, row_count`` row per stage."""
    pairs = ", ".join(f"'{s}', CAST(`{s}` AS BIGINT)" for s in stages)
    return counts.selectExpr(f"stack({len(stages)}, {pairs}) AS (stage, row_count)")

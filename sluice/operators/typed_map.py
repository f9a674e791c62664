"""Apply a user's one-to-one row function with a declared output schema.

The function sees one row at a time as a dict and returns a dict (or tuple)
for the declared schema. It runs in Arrow batches through ``mapInArrow``, so
rows move between the JVM and Python in columnar blocks, never one by one.
Select the input columns the function needs first: the mapping is opaque to
the optimizer, so nothing is pruned through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def typed_map(df: DataFrame, fn: Callable[[dict], dict | tuple], schema: T.StructType) -> DataFrame:
    """Exactly one output row per input row: ``fn(row)`` under ``schema``."""
    arrow_schema = to_arrow_schema(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                res = fn(row)
                out.append(dict(zip(names, res)) if isinstance(res, tuple) else res)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)

"""Build small landed-lines tables from file texts, for tests."""

from __future__ import annotations

import datetime as dt

from sluice.schemas import LINES

LANDED = dt.datetime(2024, 1, 2, 3, 4, 5)


def lines_df(spark, files: dict[str, str], landed: dict[str, dt.datetime] | None = None):
    """One row per physical line of each file text (split at newlines, as landed)."""
    rows = []
    line_id = 0
    for path, text in files.items():
        for no, line in enumerate(text.split("\n"), start=1):
            line_id += 1
            rows.append((line_id, path, no, line, (landed or {}).get(path, LANDED)))
    return spark.createDataFrame(rows, LINES)

"""Oracle SQL (DuckDB dialect) that states what some queries return, for checking them.

Each ``sql/*.sql`` file reads the input tables as views named after them
(``draw_lines``, ``draw_results``, ``taxi_trips``) and computes a query's rows
with no code shared with the Spark jobs: dates are checked with calendar
arithmetic, numbering is a plain ``row_number``. Files that read ``outcomes``
get the per-line classification of ``line_outcomes.sql`` as a CTE.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> SQL file stem, for queries whose file is named for what it computes.
QUERY_SQL = {
    "csv_scan": "csv_scan",
    "csv_scan_lenient": "csv_scan_lenient",
    "csv_scan_header_array": "csv_scan_header_array",
    "header_filter": "header_filter",
    "source_line_number": "source_line_number",
    "date_reformat": "date_reformat",
    "parse_int_list": "parse_int_list",
    "normalize_records": "normalize_records",
    "quarantine_bad_lines": "quarantine_bad_lines",
    "file_load_summary": "file_load_summary",
    "validate_draw_files": "validate_draw_files",
    "csv_to_table": "flat_rows_from_lines",
    "csv_to_table_batch": "flat_rows_from_lines",
    "draw_files_incremental": "flat_rows_from_lines",
    "table_scan": "table_rows",
    "table_count": "table_count",
    "duplicate_rows_report": "duplicate_rows_report",
    "partitioned_table_write": "trips_rows",
    "partition_pruned_scan": "partition_pruned_scan",
}


def _text(stem: str) -> str:
    body = (SQL_DIR / f"{stem}.sql").read_text()
    if "FROM outcomes" not in body:
        return body
    outcomes = (SQL_DIR / "line_outcomes.sql").read_text()
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    query = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if query.upper().startswith("WITH "):
        query = ",\n" + query[5:]
    else:
        query = "\n" + query
    return "\n".join(comments) + f"\nWITH outcomes AS (\n{outcomes}\n){query}"


def oracle_sql() -> dict[str, str]:
    """Query name -> oracle SQL text."""
    return {name: _text(stem) for name, stem in QUERY_SQL.items()}

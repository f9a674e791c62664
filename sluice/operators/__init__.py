"""DataFrame operators: scans of landed lines, per-file numbering, record conversion, reports, audit."""

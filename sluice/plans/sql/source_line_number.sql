-- Header-filtered rows numbered by line order within each file, the first getting 2.
SELECT file_path, line_no,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY line_no) + 1 AS INTEGER) AS source_line_number
FROM (SELECT file_path, line_no, line, string_split(line, ',') AS parts FROM draw_lines)
WHERE length(line) > 0 AND nullif(parts[1], '') IS NOT NULL AND parts[1] <> 'Draw Date'

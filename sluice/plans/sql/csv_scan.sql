-- One row per non-empty landed line; the first three comma-separated fields as text, empty -> NULL.
SELECT file_path, line_no,
       nullif(parts[1], '') AS draw_date,
       nullif(parts[2], '') AS winning_numbers,
       nullif(parts[3], '') AS multiplier
FROM (SELECT file_path, line_no, line, string_split(line, ',') AS parts FROM draw_lines)
WHERE length(line) > 0

-- Lenient rows without header rows (first field exactly 'Draw Date') and without dateless rows.
SELECT file_path, line_no,
       nullif(parts[1], '') AS draw_date,
       nullif(parts[2], '') AS winning_numbers,
       CASE WHEN regexp_full_match(trim(parts[3], ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(parts[3], ' ') AS SMALLINT) END AS multiplier
FROM (SELECT file_path, line_no, line, string_split(line, ',') AS parts FROM draw_lines)
WHERE length(line) > 0 AND nullif(parts[1], '') IS NOT NULL AND parts[1] <> 'Draw Date'

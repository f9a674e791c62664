-- Line 1 of each file is the header; the numbers field as SMALLINT pieces split at single spaces.
SELECT file_path, line_no,
       nullif(parts[1], '') AS draw_date,
       CASE WHEN nullif(parts[2], '') IS NOT NULL THEN
            list_transform(string_split(parts[2], ' '),
                           lambda p: CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS SMALLINT) END)
       END AS winning_numbers,
       CASE WHEN regexp_full_match(trim(parts[3], ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(parts[3], ' ') AS SMALLINT) END AS multiplier
FROM (SELECT file_path, line_no, line, string_split(line, ',') AS parts FROM draw_lines)
WHERE length(line) > 0 AND line_no <> 1

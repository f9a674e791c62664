-- Every landed line with its parsed fields and outcome: empty, dropped, quarantined or published.
WITH s AS (
  SELECT file_path, line_no, line, file_time, string_split(line, ',') AS parts FROM draw_lines
), f AS (
  SELECT file_path, line_no, line, file_time,
         nullif(parts[1], '') AS raw_date,
         nullif(parts[2], '') AS raw_numbers,
         CASE WHEN regexp_full_match(trim(parts[3], ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(parts[3], ' ') AS SMALLINT) END AS multiplier
  FROM s
), d AS (
  SELECT *, CASE WHEN regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN string_split(raw_date, '/') END AS ps
  FROM f
), e AS (
  SELECT *, CAST(ps[1] AS INTEGER) AS mm, CAST(ps[2] AS INTEGER) AS dd, CAST(ps[3] AS INTEGER) AS yy FROM d
), g AS (
  SELECT file_path, line_no, line, file_time, raw_date, multiplier,
         CASE WHEN yy >= 1 AND mm BETWEEN 1 AND 12 AND dd >= 1
               AND dd <= CASE WHEN mm = 2 THEN CASE WHEN (yy % 4 = 0 AND yy % 100 <> 0) OR yy % 400 = 0 THEN 29 ELSE 28 END
                              WHEN mm IN (4, 6, 9, 11) THEN 30 ELSE 31 END
              THEN lpad(CAST(yy AS VARCHAR), 4, '0') || '-' || lpad(CAST(mm AS VARCHAR), 2, '0') || '-'
                   || lpad(CAST(dd AS VARCHAR), 2, '0') END AS draw_date,
         list_transform(
           list_filter(
             string_split(
               regexp_replace(coalesce(raw_numbers, ''),
                 '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
                 '', 'g'),
               ' '),
             lambda t: regexp_full_match(t, '[0-9]+')),
           lambda t: TRY_CAST(t AS INTEGER)) AS winning_numbers
  FROM e
)
SELECT *,
       CASE WHEN coalesce(length(line), 0) = 0 THEN 'empty'
            WHEN raw_date IS NULL OR raw_date = 'Draw Date' THEN 'dropped'
            WHEN draw_date IS NULL THEN 'quarantined'
            WHEN len(list_filter(winning_numbers, lambda x: x IS NULL)) > 0 THEN 'quarantined'
            ELSE 'published' END AS outcome,
       CASE WHEN draw_date IS NULL THEN 'bad_date' ELSE 'number_overflow' END AS bad_reason
FROM g

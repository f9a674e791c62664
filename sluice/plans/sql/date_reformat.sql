-- The first field of each line and its ISO form when it is a real M/D/YYYY Gregorian date.
WITH p AS (
  SELECT line_id, nullif(string_split(line, ',')[1], '') AS raw_date FROM draw_lines
), q AS (
  SELECT line_id, raw_date,
         CASE WHEN regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN string_split(raw_date, '/') END AS ps
  FROM p
), r AS (
  SELECT line_id, raw_date, CAST(ps[1] AS INTEGER) AS m, CAST(ps[2] AS INTEGER) AS d, CAST(ps[3] AS INTEGER) AS y
  FROM q
)
SELECT line_id, raw_date,
       CASE WHEN y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
             AND d <= CASE WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END
                           WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END
            THEN lpad(CAST(y AS VARCHAR), 4, '0') || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-'
                 || lpad(CAST(d AS VARCHAR), 2, '0') END AS draw_date
FROM r

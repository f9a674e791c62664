-- The flat-table rows landed lines become: valid rows numbered per file, then those that fill six SMALLINTs.
WITH n AS (
  SELECT draw_date, winning_numbers, multiplier,
         CAST(row_number() OVER (PARTITION BY file_path ORDER BY line_no) + 1 AS INTEGER) AS source_line_number
  FROM outcomes
  WHERE outcome = 'published'
)
SELECT draw_date,
       CAST(winning_numbers[1] AS SMALLINT) AS winning_number_1,
       CAST(winning_numbers[2] AS SMALLINT) AS winning_number_2,
       CAST(winning_numbers[3] AS SMALLINT) AS winning_number_3,
       CAST(winning_numbers[4] AS SMALLINT) AS winning_number_4,
       CAST(winning_numbers[5] AS SMALLINT) AS winning_number_5,
       CAST(winning_numbers[6] AS SMALLINT) AS winning_number_6,
       CAST(multiplier AS SMALLINT) AS multiplier,
       source_line_number
FROM n
WHERE len(winning_numbers) >= 6 AND list_max(winning_numbers[1:6]) <= 32767

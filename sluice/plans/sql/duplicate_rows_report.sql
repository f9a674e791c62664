-- Rows of the flat draw table stored more than once, with their number of copies.
SELECT draw_date, winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5,
       winning_number_6, multiplier, source_line_number, count(*) AS copies
FROM draw_results
GROUP BY ALL
HAVING count(*) > 1

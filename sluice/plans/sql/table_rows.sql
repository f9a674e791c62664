-- Every stored row of the flat draw table.
SELECT * FROM draw_results

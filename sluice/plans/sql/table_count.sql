-- Number of stored rows of the flat draw table.
SELECT count(*) AS row_count FROM draw_results

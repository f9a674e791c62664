-- The second field of each line and its integers: strip white space, split at single spaces, keep digit tokens.
WITH p AS (
  SELECT line_id, nullif(string_split(line, ',')[2], '') AS raw_numbers FROM draw_lines
)
SELECT line_id, raw_numbers,
       list_transform(
         list_filter(
           string_split(
             regexp_replace(coalesce(raw_numbers, ''),
               '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g'),
             ' '),
           lambda t: regexp_full_match(t, '[0-9]+')),
         lambda t: TRY_CAST(t AS INTEGER)) AS winning_numbers
FROM p

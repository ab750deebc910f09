-- Blank fixture dates filled from the nearest earlier row of the same page, then parsed.
SELECT page_id, row_no, date_text, try_strptime(date_text, '%d/%m/%Y')::DATE AS date
FROM (SELECT page_id, row_no,
             last_value(nullif(date, '') IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS date_text
      FROM ({extract_fixture_rows}))

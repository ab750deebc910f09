-- Position of each report row by channel, date, start, file and row number.
SELECT file, row_no,
       row_number() OVER (ORDER BY channel ASC NULLS LAST, date ASC NULLS LAST, start_ts ASC NULLS LAST,
                          file ASC NULLS LAST, row_no ASC NULLS LAST) AS pos
FROM ({match_report})

-- Header row (first row naming a date and a start) and first metric position of every export sheet.
WITH hdr AS (
    SELECT file, sheet,
           min(row_no) FILTER (WHERE len(list_filter(cells, lambda c: contains(lower(c), 'date'))) > 0
                                 AND len(list_filter(cells, lambda c: contains(lower(c), 'start'))) > 0)
               AS header_row
    FROM export_grid GROUP BY file, sheet
)
SELECT h.file, h.sheet, h.header_row::INT AS header_row,
       CASE WHEN h.header_row IS NULL THEN NULL
            WHEN coalesce(list_position(a.cells, 'Targets'), 0) > 0 THEN list_position(a.cells, 'Targets')
            WHEN coalesce(list_position(list_transform(a.cells, lambda c: c IS NOT NULL), true), 0) > 0
                THEN list_position(list_transform(a.cells, lambda c: c IS NOT NULL), true) - 1
       END::INT AS metric_from
FROM hdr h
LEFT JOIN export_grid a ON a.file = h.file AND a.sheet = h.sheet AND a.row_no = h.header_row - 1

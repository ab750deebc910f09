-- Span request lines numbered in line order within each league's sheet.
SELECT league, row_number() OVER (PARTITION BY league ORDER BY line)::INT AS position, line
FROM ({span_requests})

-- Rated airings the report cannot place, with the reason.
SELECT file, row_no, league, title, description, channel,
       CASE WHEN round IS NULL THEN 'no round' ELSE 'no fixture' END AS reason
FROM ({matched_airings}) WHERE NOT matched

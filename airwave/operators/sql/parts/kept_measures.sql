-- Kept live-or-first showings with their duration and headline values.
SELECT k.air_type, r.*
FROM ({keep_live_or_first}) k JOIN ({report_measures}) r ON r.file = k.file AND r.row_no = k.row_no

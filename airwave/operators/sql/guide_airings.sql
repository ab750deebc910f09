-- EPL slot-export rows attached to the October 2024 guide slots with the same slot key.
WITH k AS (
    SELECT slot_key,
           arg_min({'title': programme, 'description': description,
                    'dur': lpad((date_diff('second', start_ts, end_ts) // 3600)::VARCHAR, 2, '0') || ':'
                           || lpad(((date_diff('second', start_ts, end_ts) // 60) % 60)::VARCHAR, 2, '0') || ':'
                           || lpad((date_diff('second', start_ts, end_ts) % 60)::VARCHAR, 2, '0')},
                   {'p': programme, 'd': description}) AS slot
    FROM ({period_guide_slots}) GROUP BY slot_key
)
SELECT x.file, x.row_no, x.slot_key, x.market, k.slot.title AS title, k.slot.description AS description,
       x.channel, x.date, x.weekday, x.start, x."end", k.slot.dur AS dur, x.metrics
FROM ({clean_slot_export}) x JOIN k ON k.slot_key = x.slot_key
WHERE x.league = 'EPL'

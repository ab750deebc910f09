-- Channels of the cleaned programme and slot exports that have no channel code.
WITH used AS (
    SELECT channel FROM ({clean_programme_export})
    UNION ALL
    SELECT channel FROM ({clean_slot_export})
)
SELECT channel, count(*) AS n FROM used
WHERE channel IS NOT NULL AND channel NOT IN (SELECT channel FROM channel_codes)
GROUP BY channel

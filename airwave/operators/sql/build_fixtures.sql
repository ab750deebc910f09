-- Numbered, team-resolved 2024-2025 fixtures of the latest fetch of every round page, in report time.
WITH latest AS (
    SELECT page_id FROM (
        SELECT page_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
        FROM web_pages WHERE contains(url, 'fixtures.example.test/') AND contains(url, '-2024-2025/round-'))
    WHERE k = 1
),
rows AS (
    SELECT r.*, f.date AS day
    FROM ({extract_fixture_rows}) r
    JOIN ({fill_fixture_dates}) f ON f.page_id = r.page_id AND f.row_no = r.row_no
    WHERE r.page_id IN (SELECT page_id FROM latest)
      AND r.time IS NOT NULL
      AND regexp_replace(r.time, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') <> ''
),
directory AS (
    SELECT a.alias, n.name FROM (SELECT alias, min(team_code) AS team_code FROM team_aliases GROUP BY alias) a
    LEFT JOIN team_names n ON n.team_code = a.team_code
),
k AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(trim(r.time), '[0-9]{1,2}:[0-9]{2}') THEN
               r.day::TIMESTAMP + to_seconds(split_part(trim(r.time), ':', 1)::INT * 3600
                                             + split_part(trim(r.time), ':', 2)::INT * 60)
                   + INTERVAL 7 HOUR END AS kickoff,
           h.name AS home_team, a.name AS away_team
    FROM rows r
    LEFT JOIN directory h ON h.alias = regexp_replace(r.home, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g')
    LEFT JOIN directory a ON a.alias = regexp_replace(r.away, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g')
),
s AS (
    SELECT *, kickoff + INTERVAL 2 HOUR AS finish FROM k
)
SELECT league, round,
       row_number() OVER (PARTITION BY league ORDER BY kickoff NULLS LAST, round, row_no, page_id)::INT
           AS match_in_season,
       home_team, away_team, kickoff,
       CASE WHEN hour(kickoff) < 2 THEN kickoff::DATE - 1 ELSE kickoff::DATE END AS date,
       home_team || ' vs. ' || away_team AS detail,
       CASE WHEN kickoff IS NOT NULL THEN
           ((hour(kickoff) + CASE WHEN hour(kickoff) < 2 THEN 24 ELSE 0 END)::VARCHAR || ':'
            || lpad(minute(kickoff)::VARCHAR, 2, '0') || '-'
            || (hour(finish) + CASE WHEN hour(finish) < 2 THEN 24 ELSE 0 END)::VARCHAR || ':'
            || lpad(minute(finish)::VARCHAR, 2, '0')) END AS live_timeslot
FROM s

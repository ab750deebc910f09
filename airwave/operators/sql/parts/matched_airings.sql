-- Rated airings with round, resolved teams, timestamps, their fixture (if any) and the Live rule.
WITH rated AS (SELECT * FROM ({rated_airings})),
fx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league, round, home_team, away_team
                                     ORDER BY match_in_season) AS k
        FROM ({build_fixtures}) WHERE home_team IS NOT NULL AND away_team IS NOT NULL)
    WHERE k = 1
),
directory AS (
    SELECT a.alias, n.name FROM (SELECT alias, min(team_code) AS team_code FROM team_aliases GROUP BY alias) a
    LEFT JOIN team_names n ON n.team_code = a.team_code
),
p AS (
    SELECT *,
           regexp_extract(title, '^[^第]*第([^轮]*)轮', 1) AS r,
           strpos(description, 'VS') AS vs_at
    FROM rated
),
n AS (
    SELECT *,
           CASE WHEN regexp_full_match(r, '[0-9]{1,9}') THEN r::INT
                WHEN regexp_full_match(r, '[一二三四五六七八九]') THEN translate(r, '一二三四五六七八九', '123456789')::INT
                WHEN regexp_full_match(r, '[一二三四五六七八九]?十[一二三四五六七八九]?') THEN
                    coalesce(nullif(translate(split_part(r, '十', 1), '一二三四五六七八九', '123456789'), '')::INT, 1) * 10
                    + coalesce(nullif(translate(split_part(r, '十', 2), '一二三四五六七八九', '123456789'), '')::INT, 0)
           END::INT AS round,
           regexp_replace(CASE WHEN vs_at > 0 THEN left(description, vs_at - 1) ELSE description END,
                          '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS home_text,
           regexp_replace(replace(regexp_replace(CASE WHEN vs_at > 0 THEN substr(description, vs_at + 2) END,
                                                 '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'),
                                  '(直播)', ''),
                          '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS away_text,
           CASE WHEN regexp_full_match(start, '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part(start, ':', 1)::INT * 3600 + split_part(start, ':', 2)::INT * 60
               + split_part(start, ':', 3)::INT END AS start_s,
           CASE WHEN regexp_full_match("end", '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part("end", ':', 1)::INT * 3600 + split_part("end", ':', 2)::INT * 60
               + split_part("end", ':', 3)::INT END AS end_s,
           CASE WHEN regexp_full_match(dur, '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part(dur, ':', 1)::INT * 3600 + split_part(dur, ':', 2)::INT * 60
               + split_part(dur, ':', 3)::INT END AS dur_s
    FROM p
),
t AS (
    SELECT n.*, h.name AS home_team, a.name AS away_team,
           n.date::TIMESTAMP + to_seconds(n.start_s) AS st, n.date::TIMESTAMP + to_seconds(n.end_s) AS en
    FROM n
    LEFT JOIN directory h ON h.alias = n.home_text
    LEFT JOIN directory a ON a.alias = n.away_text
),
j AS (
    SELECT t.*, t.st AS start_ts, CASE WHEN t.en < t.st THEN t.en + INTERVAL 1 DAY ELSE t.en END AS end_ts,
           f.match_in_season, f.kickoff, f.detail, f.live_timeslot
    FROM t LEFT JOIN fx f ON f.league = t.league AND f.round = t.round
                         AND f.home_team = t.home_team AND f.away_team = t.away_team
)
SELECT *,
       coalesce(kickoff <= end_ts AND kickoff + INTERVAL 2 HOUR >= start_ts, false) AS live,
       round IS NOT NULL AND match_in_season IS NOT NULL AS matched
FROM j

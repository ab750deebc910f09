-- Round, competition, season, team texts and live marker read from each cleaned airing.
WITH p AS (
    SELECT file, row_no, title, description,
           regexp_extract(title, '^[^第]*第([^轮]*)轮', 1) AS r,
           strpos(description, 'VS') AS vs_at
    FROM ({clean_programme_export})
),
n AS (
    SELECT *,
           CASE WHEN regexp_full_match(r, '[0-9]{1,9}') THEN r::INT
                WHEN regexp_full_match(r, '[一二三四五六七八九]') THEN translate(r, '一二三四五六七八九', '123456789')::INT
                WHEN regexp_full_match(r, '[一二三四五六七八九]?十[一二三四五六七八九]?') THEN
                    coalesce(nullif(translate(split_part(r, '十', 1), '一二三四五六七八九', '123456789'), '')::INT, 1) * 10
                    + coalesce(nullif(translate(split_part(r, '十', 2), '一二三四五六七八九', '123456789'), '')::INT, 0)
           END AS round,
           CASE WHEN vs_at > 0 THEN left(description, vs_at - 1) ELSE description END AS home_raw,
           CASE WHEN vs_at > 0 THEN substr(description, vs_at + 2) END AS away_raw
    FROM p
),
t AS (
    SELECT *,
           regexp_replace(home_raw, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS home,
           regexp_replace(replace(regexp_replace(away_raw, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'),
                                  '(直播)', ''),
                          '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS away
    FROM n
)
SELECT file, row_no, round::INT AS round,
       (SELECT arg_min(k.value, k.ord) FROM keyword_rules k
        WHERE k.kind = 'competition' AND contains(t.title, k.keyword)) AS competition,
       (SELECT arg_min(k.value, k.ord) FROM keyword_rules k
        WHERE k.kind = 'season' AND contains(t.title, k.keyword)) AS season,
       home, away, coalesce(contains(description, '直播'), false) AS live_marker
FROM t

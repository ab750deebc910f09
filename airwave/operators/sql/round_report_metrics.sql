-- Report metrics rounded half-even to the digits of the first precision row of their league's report.
WITH spec AS (
    SELECT report, digits FROM (
        SELECT *, row_number() OVER (PARTITION BY report ORDER BY ord) AS k FROM precision_spec)
    WHERE k = 1
),
d AS (
    SELECT report,
           CASE WHEN ltrim(digits) LIKE '[%'
                THEN list_transform(json_extract(digits, '$[*].Digit'), lambda x: x::INT)
                ELSE from_json(digits, '{"Digit": "INTEGER[]"}').Digit END AS ds
    FROM spec
)
SELECT r.file, r.row_no,
       CASE WHEN d.ds IS NULL OR len(d.ds) = 0 THEN r.metrics
            ELSE list_transform(r.metrics, lambda m, i: {'target': m.target, 'name': m.name,
                 'value': (CASE d.ds[((i - 1) % len(d.ds)) + 1] WHEN 0 THEN round_even(m.value, 0) WHEN 1 THEN round_even(m.value, 1) WHEN 2 THEN round_even(m.value, 2) WHEN 3 THEN round_even(m.value, 3) WHEN 4 THEN round_even(m.value, 4) WHEN 5 THEN round_even(m.value, 5) WHEN 6 THEN round_even(m.value, 6) ELSE m.value END)::DECIMAL(18, 6)}) END AS metrics
FROM ({match_report}) r LEFT JOIN d ON d.report = r.league || '-Match'

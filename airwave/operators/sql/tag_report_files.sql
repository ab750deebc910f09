-- League by file-name prefix, layout by sheet name, and row count of each export sheet.
SELECT file, sheet,
       CASE WHEN starts_with(file, 'EPL_') THEN 'EPL' WHEN starts_with(file, 'ESP_') THEN 'La Liga'
            WHEN starts_with(file, 'GER_') THEN 'Bundesliga' WHEN starts_with(file, 'FRA_') THEN 'Ligue 1'
       END AS league,
       CASE sheet WHEN '节目' THEN 'programme' WHEN '交互分析' THEN 'crosstab' WHEN '载体' THEN 'slot' END AS layout,
       count(*) AS n_rows
FROM export_grid GROUP BY file, sheet

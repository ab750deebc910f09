-- Hand-entered guide rows dated on a gap date, repeats kept.
SELECT date, time, title FROM manual_guide WHERE date IN (SELECT date FROM ({guide_gap_dates}))

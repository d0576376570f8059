WITH gaps AS (
    SELECT *, (epoch_us(instant) - epoch_us(lag(instant) OVER series)) / 1e6 AS gap
    FROM $clean_series
    WINDOW series AS (PARTITION BY feed, subject ORDER BY instant)
)
SELECT feed, subject, count(*) AS n_rows, min(instant) AS first_at, max(instant) AS last_at,
       count(DISTINCT instant::DATE) AS n_days, median(gap) AS median_gap_s, max(gap) AS max_gap_s
FROM gaps
GROUP BY feed, subject

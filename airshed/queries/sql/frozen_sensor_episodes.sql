WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed, subject ORDER BY instant)
              - row_number() OVER (PARTITION BY feed, subject, value ORDER BY instant) AS island
    FROM $clean_series
)
SELECT feed, subject, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS n_rows,
       value AS stuck_value
FROM islands
WHERE value IS NOT NULL
GROUP BY feed, subject, value, island
HAVING count(*) >= 6

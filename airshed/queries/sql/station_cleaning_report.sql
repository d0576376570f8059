WITH flagged AS (
    SELECT * FROM $flagged_station_rows
), counts AS (
    SELECT count(*) AS n_raw,
           count(measured_at) AS n_timed,
           count(measured_at) FILTER (a_pm25_status = 'Ok') AS n_valid,
           (SELECT count(*) FROM flagged) AS n_stacked,
           (SELECT count(*) FROM flagged WHERE sensor_frozen = 1) AS n_frozen,
           (SELECT count(DISTINCT (site, station, measured_at)) FROM flagged) AS n_unique
    FROM $typed_sheets
), steps (step_no, step, rows_before, rows_after, affected) AS (
    SELECT 1, 'bad_time', n_raw, n_timed, n_raw - n_timed FROM counts UNION ALL
    SELECT 2, 'status_a', n_timed, n_valid, n_timed - n_valid FROM counts UNION ALL
    SELECT 3, 'stack', n_timed + n_valid, n_stacked, 0 FROM counts UNION ALL
    SELECT 4, 'frozen', n_stacked, n_stacked, n_frozen FROM counts UNION ALL
    SELECT 5, 'duplicate', n_stacked, n_unique, n_stacked - n_unique FROM counts
)
SELECT step_no, step, rows_before, rows_after, rows_before - rows_after AS removed,
       coalesce(round_even(100 * removed / nullif(rows_before, 0), 2), 0) AS pct_removed, affected
FROM steps

WITH files AS MATERIALIZED (
    SELECT *, feed IN ('sensor', 'station') AND suffix(file_name, '.csv') AS is_finished
    FROM $bronze_ingest
), lines AS MATERIALIZED (
    SELECT file_id, feed, site, line_no, line, string_split(line, ';') AS cells
    FROM (SELECT file_id, line_no, line FROM $file_lines) JOIN files USING (file_id)
    WHERE is_finished
), sheets AS (
    SELECT file_id, list_position(cells, 'Data/Hora') AS time_at,
           list_position(cells, 'Status PM25') AS status_at,
           list_position(list_transform(cells, lambda title: prefix(title, 'PM25')), true) AS pm25_at
    FROM lines
    WHERE feed = 'station' AND line_no = 3 AND list_contains(cells, 'Data/Hora')
), screened AS (
    SELECT 'sensor' AS feed, file_id, line_no, sensor_location AS series, created_at AS time_text,
           if(aqi BETWEEN 0 AND 500, aqi, NULL) AS watched,
           if(pm25 BETWEEN 0 AND 500, pm25, NULL) AS pm25
    FROM $sensor_csv_read SEMI JOIN lines USING (file_id)
    WHERE sensor_location IS NOT NULL AND aqi_category IS DISTINCT FROM 'não encontrado'
    UNION ALL
    SELECT feed, file_id, line_no, site, cells[time_at],
           CASE WHEN regexp_full_match(cells[pm25_at], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(cells[pm25_at] AS DOUBLE))
                THEN least(greatest(try_cast(cells[pm25_at] AS DOUBLE), 0), 500) END AS clipped,
           clipped
    FROM lines JOIN sheets USING (file_id)
    WHERE line_no > 3 AND (status_at IS NULL OR cells[status_at] = 'Ok')
), kept AS (
    SELECT *, try_cast(time_text AS TIMESTAMP) AS instant
    FROM screened
    WHERE regexp_full_match(
              time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND time_text >= '0001' AND instant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, series, instant ORDER BY file_id, line_no) = 1
), silver AS (
    SELECT file_id, pm25,
           count(watched) OVER six = 6 AND min(watched) OVER six = max(watched) OVER six AS is_frozen
    FROM kept
    WINDOW six AS (PARTITION BY feed, series ORDER BY instant ROWS 5 PRECEDING)
), loaded AS (
    SELECT file_id,
           (SELECT count(*) FROM lines
            WHERE lines.file_id = readable.file_id AND line_no > if(feed = 'sensor', 1, 3)
              AND line <> '') AS n_raw,
           count(silver.file_id) AS n_kept, count(*) FILTER (is_frozen) AS n_frozen,
           avg(pm25) AS pm25_mean
    FROM (SELECT file_id FROM $sensor_file_column_check SEMI JOIN lines USING (file_id) WHERE accepted
          UNION ALL
          SELECT file_id FROM sheets) AS readable
    LEFT JOIN silver USING (file_id)
    GROUP BY readable.file_id
)
SELECT file_id, feed, site, file_name, size_bytes, md5,
       CASE WHEN NOT is_finished THEN 'skipped' WHEN n_raw IS NULL THEN 'refused' ELSE 'loaded' END
           AS outcome,
       n_raw, n_kept, n_frozen, pm25_mean
FROM files LEFT JOIN loaded USING (file_id)

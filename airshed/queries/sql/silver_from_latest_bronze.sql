WITH chosen AS (
    SELECT feed, site, file_id
    FROM $bronze_ingest
    WHERE feed IN ('sensor', 'station') AND suffix(file_name, '.csv')
    QUALIFY row_number() OVER (PARTITION BY feed, site ORDER BY modified_at DESC, file_id DESC) = 1
), lines AS (
    SELECT file_id, line_no, line, string_split(line, ';') AS cells,
           if(feed = 'sensor', 1, 3) AS header_no
    FROM $file_lines SEMI JOIN chosen USING (file_id)
), sheets AS (
    SELECT file_id, list_position(cells, 'Data/Hora') AS time_at,
           list_position(cells, 'Status PM25') AS status_at
    FROM lines
    WHERE header_no = 3 AND line_no = 3 AND list_contains(cells, 'Data/Hora')
), screened AS (
    SELECT file_id, sensor_location AS series, created_at AS time_text
    FROM $sensor_csv_read
    WHERE sensor_location IS NOT NULL AND aqi_category IS DISTINCT FROM 'não encontrado'
    UNION ALL
    SELECT file_id, 'main', cells[time_at]
    FROM lines JOIN sheets USING (file_id)
    WHERE line_no > 3 AND (status_at IS NULL OR cells[status_at] = 'Ok')
), kept AS (
    SELECT DISTINCT file_id, series, try_cast(time_text AS TIMESTAMP) AS instant
    FROM screened
    WHERE regexp_full_match(
              time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND time_text >= '0001' AND instant IS NOT NULL
), counted AS (
    SELECT file_id,
           (SELECT count(*) FROM lines
            WHERE lines.file_id = readable.file_id AND line_no > header_no AND line <> '') AS n_raw,
           (SELECT count(*) FROM kept WHERE kept.file_id = readable.file_id) AS n_clean
    FROM (SELECT file_id FROM $sensor_file_column_check WHERE accepted
          UNION ALL
          SELECT file_id FROM sheets) AS readable
)
SELECT feed, site, file_id, n_raw IS NOT NULL AS accepted, n_raw, n_clean,
       round_even(100 * n_clean / nullif(n_raw, 0), 1) AS pct_kept
FROM chosen LEFT JOIN counted USING (file_id)

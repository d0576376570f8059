SELECT file_id, feed, site, landed_at::DATE AS partition_date, file_name, landed_at, modified_at,
       strlen(file_text) AS size_bytes, round_even(size_bytes / 1024, 1) AS size_kb,
       md5(file_text) AS md5
FROM landed_files
QUALIFY file_id = max(file_id) OVER (PARTITION BY feed, site, landed_at::DATE, file_name)

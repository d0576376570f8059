SELECT sensor_location, records, round(COLUMNS('.*_(?:mean|max|std)'), 2) AS "\0"
FROM $unrounded_sensor_stats

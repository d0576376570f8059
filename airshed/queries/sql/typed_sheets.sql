-- Every sheet row with its time read, and each cell read as a number under its name plus _value.
SELECT *,
       CASE WHEN regexp_full_match(
                     sheet_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND sheet_time >= '0001'
            THEN try_cast(sheet_time AS TIMESTAMP) END AS measured_at,
       CASE WHEN regexp_full_match(COLUMNS('^[ab]_.*'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(COLUMNS('^[ab]_.*') AS DOUBLE))
            THEN try_cast(COLUMNS('^[ab]_.*') AS DOUBLE) END AS "\0_value"
FROM station_sheets

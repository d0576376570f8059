-- The twelve calendar columns of every instant in either feed.
SELECT instant, year(instant)::INT AS year, month(instant)::INT AS month, day(instant)::INT AS day,
       hour(instant)::INT AS hour, (isodow(instant) - 1)::INT AS weekday,
       (isodow(instant) >= 6)::INT AS is_weekend,
       CASE WHEN month <= 6 THEN 'chuva' WHEN month <= 10 THEN 'seca' ELSE 'transição' END AS season,
       (season = 'seca')::INT AS is_dry_season,
       round(sin(2 * pi() * hour / 24), 14) AS hour_sin,
       round(cos(2 * pi() * hour / 24), 14) AS hour_cos,
       round(sin(2 * pi() * month / 12), 14) AS month_sin,
       round(cos(2 * pi() * month / 12), 14) AS month_cos
FROM (SELECT created_at AS instant FROM $sensor_light_load UNION SELECT measured_at FROM $typed_sheets)

SELECT sensor_location, site, reading_id, created_at, aqi, pm25, temperature,
       coalesce(aqi < 20 AND temperature < 30, false) AS favourable,
       if(temperature > 22, 'Leve/Ventilada', 'Pesada') AS jacket
FROM $sensor_clean
QUALIFY created_at = max(created_at) OVER (PARTITION BY sensor_location)

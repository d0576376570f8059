SELECT site, avg(aqi) AS aqi_mean, avg(temperature) AS temp_mean,
       coalesce(round(aqi_mean, 9) < 20 AND round(temp_mean, 9) < 30, false) AS favourable,
       if(favourable, 82, 45) AS card_score,
       if(round(temp_mean, 9) > 22, 'Leve/Ventilada', 'Pesada') AS jacket
FROM $sensor_clean
GROUP BY site

WITH judged AS (
    SELECT site, measured_at,
           if(pm25 > 12, ['filter_helmet'], []) || if(pm25 > 15, ['extra_caution'], [])
           || if(pm25 > 25, ['n95_mask'], []) || if(no2 > 40, ['closed_visor'], [])
           || if(round(rain_acc6h, 6) > 5, ['rain_cover'], [])
           || if(month IN (6, 7, 8), ['lined_jacket'], []) AS needed
    FROM $silver_station_build
)
SELECT site, measured_at, if(len(needed) > 0, needed, ['standard']) AS advice FROM judged

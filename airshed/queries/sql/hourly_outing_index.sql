SELECT site, measured_at, pm25,
       least(greatest(round_even(100 - 80 * pm25 / 50 - if(season = 'Seca', 10, 0), 0), 0), 100)::INT
           AS score,
       CASE WHEN score >= 75 THEN 'Ótimo para sair' WHEN score >= 55 THEN 'Favorável'
            WHEN score >= 35 THEN 'Use filtro de ar' ELSE 'Evite ou use EPI completo' END AS band,
       CASE WHEN score BETWEEN 65 AND 74 THEN 'Bom para sair'
            WHEN score BETWEEN 45 AND 54 THEN 'Use máscara N95' ELSE band END AS fine_band
FROM $seasonal_hours
WHERE pm25 IS NOT NULL

SELECT site, measured_at, pm25,
       if(5 * (rank() OVER (ORDER BY measured_at) - 1) < 4 * count(*) OVER (), 'train', 'test') AS split
FROM $model_feature_frame

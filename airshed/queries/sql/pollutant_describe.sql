SELECT measure, n_values, round(COLUMNS('mean|std|minimum|p\d\d|maximum'), 2) AS "\0"
FROM $unrounded_pollutant_figures

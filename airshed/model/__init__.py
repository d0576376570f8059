"""PM2.5 regression: feature engineering, training, scoring, forecasting and backtesting."""

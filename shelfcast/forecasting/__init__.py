"""Demand model training, recursive forecasting, and backtesting against baselines."""

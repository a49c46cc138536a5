"""The holdout split and baseline forecasts that require no training."""

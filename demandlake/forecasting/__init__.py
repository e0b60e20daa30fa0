"""Day-ahead model training, calibration, evaluation, persistence and forecasting."""

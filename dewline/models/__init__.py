"""Models trained on logger readings: calibration, zones, forecasts and fault detection."""

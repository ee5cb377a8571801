"""Score validation: ranking metrics, calibration, bootstrap tests and backtests. Requires only scores, not a model."""

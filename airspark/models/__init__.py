"""MLlib models: training with hold-out metrics, scoring, forecasting and attributions."""

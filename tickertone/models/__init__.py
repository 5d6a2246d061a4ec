"""Fitted models and inference: tone models, the feature scaler and the price forecaster."""

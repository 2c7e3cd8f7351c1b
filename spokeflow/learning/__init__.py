"""Training, inference and evaluation for demand forecasting models."""

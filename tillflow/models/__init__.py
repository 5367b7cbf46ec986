"""Forecasting, classification and scoring models trained on the stored tables."""

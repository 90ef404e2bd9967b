"""Prediction and scoring models trained on order data."""

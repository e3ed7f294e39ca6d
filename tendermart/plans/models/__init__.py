"""Prediction and clustering models trained on warehouse data."""

"""Lightweight models trained on warehouse data to impute missing values and compare processors."""

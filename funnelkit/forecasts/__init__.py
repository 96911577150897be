"""Forecasts and estimates: landing forecasts, close probability models, and sketch-based aggregates."""

"""Funnel reports: the scorecard, weekly and quarterly views, record lists and credit attribution."""

"""Scheduled jobs that refresh stored tables, and the daily run that orchestrates them."""

"""Reusable DataFrame operators: cleaning, profiling, ordered scans, metrics, splits."""

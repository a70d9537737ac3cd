"""Structured Streaming jobs that keep churn features current as feeds arrive."""

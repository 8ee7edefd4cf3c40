"""Structured Streaming landing of metric-service responses."""

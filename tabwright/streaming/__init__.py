"""Structured Streaming jobs that can be stopped at any point and resumed from their checkpoint."""

"""Spark runtime utilities for session configuration, shared storage and parallelism."""

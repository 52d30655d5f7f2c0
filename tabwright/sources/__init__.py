"""Readers for tables, CSV files and zip archives, and writers for reports."""

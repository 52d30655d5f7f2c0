"""Evaluation metrics for prediction tables, grouped by columns such as model and split."""

"""Model evaluation and comparison based on logged predictions."""

"""Nearest-neighbour classification of precomputed vectors that need no preprocessing."""

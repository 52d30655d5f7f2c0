"""Nearest-neighbour joins, voting and distance diagnostics."""

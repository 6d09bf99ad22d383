"""Queries on the ratings log."""

"""Queries that produce estimates using sketches and machine learning models."""

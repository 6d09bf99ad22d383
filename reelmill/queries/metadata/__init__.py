"""Queries on the metadata export."""

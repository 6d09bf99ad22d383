"""Queries that join the wiki films to the metadata."""

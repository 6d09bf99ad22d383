"""Queries on the scraped wiki pages."""

"""Queries that load incoming batches into target tables and read those tables back."""

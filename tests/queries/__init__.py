"""Integration tests that run the named queries against complete data directories."""

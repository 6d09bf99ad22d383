"""Unit tests for the operators, using small inline DataFrames."""

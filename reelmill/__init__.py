"""PySpark jobs that turn messy film catalogues and rating logs into clean tables.

Each layer builds on those listed above it:

- ``functions``: column expressions for semi-structured JSON, money, dates, durations and numbers.
- ``operators``: domain-agnostic DataFrame transformations.
- ``sources`` and ``sinks``: JSON and CSV readers, and Parquet and SQL table writers.
- ``plans``, ``models`` and ``streaming``: film-specific jobs on caller-supplied DataFrames.
- ``queries``: named jobs and reports that run on a directory of Parquet tables.
"""

__version__ = "0.1.0"

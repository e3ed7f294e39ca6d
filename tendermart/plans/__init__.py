"""The jobs and reports, by subject.

Each package has modules that work on DataFrames, a ``queries`` module whose functions run them
from a session and a data folder, and under ``sql/`` plain DuckDB statements of the same results,
which the tests compare them with.
"""

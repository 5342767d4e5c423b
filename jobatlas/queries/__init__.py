"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job use a temporary workspace and return the job's output; they never modify
the data directory. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which
the tests use as a reference.
"""

"""Named jobs: each takes ``(spark, path)`` with the ledger tables under ``path``.

Each job's module also holds DuckDB SQL that states the same result
independently of the Spark plan; the tests compare the two.
"""

"""Jobs grouped by domain. Each package has the same layout.

batch: DataFrame transformations, and `run_*` jobs that read from and write to storage.
streams: `start_*` streaming jobs that consume logs and resume from a state directory.
queries: each job as a function that takes a session and a dataset directory and returns its result.
sql: independent DuckDB reference queries that give the expected results for the tests.
"""

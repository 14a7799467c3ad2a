"""Named queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that run a write job create a new workspace for it in the shared checkpoint folder. To set
the output paths yourself, call the job in :mod:`slottrace.jobs` or use the CLI.
"""

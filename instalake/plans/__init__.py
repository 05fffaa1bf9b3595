"""Batch jobs and reports, one package per domain.

There are three kinds of functions:

* transformations take DataFrames and return a DataFrame;
* jobs, named `run_*`, also take their sinks and write to them;
* named queries take `(spark, data_dir)` and run a transformation or job on the tables in a data directory. Any output
  is written to a new directory in the workspace, so they never modify their input.

Each package's `sql` module has reference implementations of its queries in DuckDB SQL, which the tests compare against.
"""

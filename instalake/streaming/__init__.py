"""Structured Streaming jobs.

Each `start_*` function takes an input stream, its sinks and a `Progress`, and returns the running query. All jobs
write each row exactly once across restarts and drop late rows only if configured to. The named queries, which take
`(spark, data_dir)`, run one of these jobs over all available data in an input table and return the sink's contents.
"""

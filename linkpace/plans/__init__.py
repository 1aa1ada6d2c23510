"""Predefined jobs that run on a dataset directory (see `linkpace.sources.dataset`).

Every public function in these modules is a job: it takes `(spark, data_dir)` and returns a DataFrame. Jobs
that write output also take `output_dir`, which defaults to a new directory in the cluster's shared storage.

A constant named after a job, with the suffix `_SQL`, holds the equivalent DuckDB query. The tests compare
their results.
"""

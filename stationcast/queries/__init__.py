"""Predefined queries over a data folder, each a function `(spark, data_dir) -> DataFrame`.

A data folder contains the Parquet tables described in `dataset`. Queries that run a job give it a
new output folder under the shared checkpoint folder and return what it wrote; call the jobs in
`stationcast.plans` and `stationcast.streaming` directly to keep their output.

The `*_sql` modules provide equivalent DuckDB SQL as an independent reference implementation.
"""

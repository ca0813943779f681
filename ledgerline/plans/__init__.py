"""Whole jobs and reports, each a function of ``(spark, data_dir, ...)`` returning a DataFrame.

* ``loads``       batch views (latest landing, keyed rows, new rows, counts) and the warehouse loads
* ``builds``      daily collection from stored pages: URL lists, batch builds, the daily run, intake checks
* ``extraction``  links, posts, comments, element text, bad pages and extraction statistics
* ``reports``     analytics over the final batches and the warehouse tables
* ``sketches``    approximate distinct counts, percentiles and heavy hitters
* ``similarity``  near-duplicate posts, copy clusters and co-commenting author groups

Modules keep the DuckDB check SQL of a job beside it as ``<NAME>_SQL``.
"""

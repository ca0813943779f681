"""ledgerline: an incrementally loaded warehouse of forum and news comments, on Spark.

Stored pages are parsed into posts and comments, assembled into daily batches,
cleaned, fingerprinted by a content hash and appended to a warehouse table
only when the hash is new.  Every step is a DataFrame plan; the packages are:

* ``functions``  column expressions (hashing, date keys, display-time parsing, text forms)
* ``sources``    tables, daily batch objects, URL lists and warehouse tables
* ``operators``  DataFrame -> DataFrame building blocks (parsing, landing, dedup, sketches)
* ``plans``      whole jobs and reports, each a function of (spark, data_dir, ...)
* ``streaming``  Structured Streaming loads and running totals over landings
"""

import sys

# Executor-side Python (the page parser, NFC, heavy-hitter summaries) travels with
# each task by value, so workers need no installed copy of this package;
# session.ship_library switches back to by-reference once workers can import it.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

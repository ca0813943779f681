"""Structured Streaming over landed batch files and stored pages.

* ``landings``   the landing folder as a stream and the run-until-caught-up trigger
* ``recurring``  the recurring warehouse load, one landing at a time, restartable
* ``activity``   running per-post totals, hot-thread alerts and first-seen authors
* ``live``       comments as the pages fetched so far show them
* ``totals``     totals that every micro-batch adds to, merged from time to time
"""

"""DataFrame -> DataFrame building blocks shared by the jobs.

* ``html``        per-page helper: tolerant element tree, selector subset, visible text
* ``extract``     the one parsing pass over stored pages and the native steps after it
* ``landing``     which landed rows count (the latest landing of each feed and day)
* ``dedup``       null filter, content key and the difference against warehouse history
* ``threads``     link union, page lookup and the post-comment join
* ``comments``    distinct comments, top-k per group, wall-clock parts in UTC+9
* ``quantiles``   exact nearest-rank percentiles from a value histogram
* ``components``  connected components by label propagation
"""

"""Exact nearest-rank percentiles from a value histogram.

Lengths and minute counts take few distinct values, so the exact
distribution is the histogram (group, value) -> count, which partial
aggregation builds without moving every row.  A running count over the
sorted histogram then gives each percentile: the smallest value L such that
at least p of the rows are <= L.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame, group: Sequence[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Per ``group``: ``n`` and, for each name -> percent, the nearest-rank percentile of ``value``.

    Percents are integers so the rank test ``cum * 100 >= p * n`` is exact.
    """
    group = list(group)
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    w_all = Window.partitionBy(*group)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_n", F.sum("_cnt").over(w_all)).withColumn("_cum", F.sum("_cnt").over(w_cum))
    aggs = [F.first("_n").alias("n")]
    for name, p in percents.items():
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.lit(p) * F.col("_n"), F.col(value))).alias(name))
    return hist.groupBy(*group).agg(*aggs)

"""Approximate reports that stay cheap over years of batches.

* Distinct counts use Theta sketches (``theta_sketch_agg``): mergeable, so
  partial aggregation ships one small sketch per task, and exact while the
  distinct count stays below the sketch's nominal entries.
* Percentiles use ``percentile_approx`` (a mergeable quantile summary) whose
  answers are values that occur, with rank error at most n / accuracy.
* Heavy hitters use Misra-Gries summaries: each task summarizes its rows
  into at most K counters in one pass, and the summaries are merged by key.
  A counter never exceeds its author's true count and falls short of it by
  at most 2N/(K+1).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import code_points
from ..operators.comments import top_n
from ..operators.dedup import keyed_batch
from ..sources.tables import both_histories, daily_batches
from .loads import latest_batches

# Theta sketch sizes (log2 of nominal entries): exact below 2^lg distinct values,
# relative standard error about 1/sqrt(2^lg) above it.
DAILY_AUTHORS_LG = 14  # 16384 entries: 0.8% error, 5% is over 6 standard errors
HASHES_LG = 16  # 65536 entries: 0.4% error, 2% is 5 standard errors

# Percentile summary accuracy: rank error at most n / accuracy (0.1% of n).
PERCENTILE_ACCURACY = 1_000

# Misra-Gries counters per summary: error at most 2N/1001, about 0.2% of N.
HEAVY_HITTER_COUNTERS = 1000

# An author is reported when its counter reaches this fraction of the feed's rows.
HEAVY_HITTER_REPORT_FRACTION = 0.0025


def approx_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and final batch: exact rows and an estimate of distinct comment authors."""
    latest = latest_batches(spark, data_dir)
    # Sketches skip empty strings; a character in front makes an empty name count.
    return latest.groupBy("feed", "batch_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "c_author"), DAILY_AUTHORS_LG))).cast("long").alias("authors"),
    )


def approx_distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: estimated distinct hashes in history, in the final batches, and in both."""
    hist = both_histories(spark, data_dir).groupBy("feed").agg(F.theta_sketch_agg("dup_hash", HASHES_LG).alias("_h"))
    batch = keyed_batch(latest_batches(spark, data_dir)).groupBy("feed").agg(
        F.theta_sketch_agg("dup_hash", HASHES_LG).alias("_b")
    )
    both = hist.join(batch, "feed", "full")

    def est(c):
        return F.coalesce(F.round(F.theta_sketch_estimate(c)).cast("long"), F.lit(0).cast("long"))

    union = F.when(F.col("_h").isNull(), F.col("_b")).when(F.col("_b").isNull(), F.col("_h")).otherwise(
        F.theta_union("_h", "_b", HASHES_LG)
    )
    return both.select("feed", est("_h").alias("history_hashes"), est("_b").alias("batch_hashes"), est(union).alias("all_hashes"))


def approx_comment_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and final batch: exact count and approximate p50/p90/p99 comment lengths."""
    rows = latest_batches(spark, data_dir).filter(F.col("c_content").isNotNull())
    q = F.percentile_approx(code_points("c_content"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = rows.groupBy("feed", "batch_key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("feed", "batch_key", "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def _summaries(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        string_type = None
        for batch in batches:
            string_type = batch.schema.field("feed").type
            counts.update(zip(batch.column("feed").to_pylist(), batch.column("c_author").to_pylist()))
            if len(counts) > 8 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        if string_type is None:
            return
        feeds, authors, values = [], [], []
        for (feed, author), n in counts.items():
            feeds.append(feed)
            authors.append(author)
            values.append(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(feeds, type=string_type), pa.array(authors, type=string_type), pa.array(values, type=pa.int64())],
            names=["feed", "c_author", "count"],
        )

    return run


def _reduce(counts: Counter, k: int) -> Counter:
    """Misra-Gries reduction per feed: keep at most k counters, less the (k+1)-th largest count."""
    by_feed: dict = {}
    for (feed, author), n in counts.items():
        by_feed.setdefault(feed, []).append((n, author))
    out: Counter = Counter()
    for feed, items in by_feed.items():
        items.sort(reverse=True)
        cut = items[k][0] if len(items) > k else 0
        for n, author in items[:k]:
            if n - cut > 0:
                out[(feed, author)] = n - cut
    return out


def heavy_hitters(rows: DataFrame, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Per feed, Misra-Gries counters (never above the true count) for ``c_author`` of ``rows``."""
    schema = T.StructType(
        [T.StructField("feed", T.StringType()), T.StructField("c_author", T.StringType()), T.StructField("count", T.LongType())]
    )
    local = rows.select("feed", "c_author").mapInArrow(_summaries(k), schema)
    merged = local.groupBy("feed", "c_author").agg(F.sum("count").alias("count"))
    ranked = top_n(merged, ["feed"], [F.desc("count"), F.asc("c_author")], k + 1)
    cut = ranked.groupBy("feed").agg(
        F.when(F.max("rank") > k, F.min("count")).otherwise(F.lit(0)).alias("_cut")
    )
    kept = ranked.filter(F.col("rank") <= k).join(cut, "feed")
    return kept.select("feed", "c_author", (F.col("count") - F.col("_cut")).alias("rows")).filter(F.col("rows") > 0)


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter comment authors per feed over every landing, with lower-bound row estimates."""
    rows = daily_batches(spark, data_dir).filter(F.col("c_author").isNotNull())
    totals = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("_n"))
    hh = heavy_hitters(rows).join(totals, "feed")
    return hh.filter(F.col("rows") >= F.lit(HEAVY_HITTER_REPORT_FRACTION) * F.col("_n")).select("feed", "c_author", "rows")

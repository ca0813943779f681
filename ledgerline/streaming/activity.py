"""Running totals over the stream of landings: per-post activity, hot-thread alerts, first-seen authors.

Each micro-batch is reduced to small partial aggregates keyed by landing,
written under ``partials/batch=<id>`` (replaced when a micro-batch is
replayed).  The current totals are the aggregate of all partials, so a
restart resumes from the checkpoint without counting any landing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import is_incomplete
from ..session import work_folder
from .landings import landing_stream, read_if_exists, run_available, table_pattern

# Rows of one post within one landing that raise an alert.
HOT_THREAD_ROWS = 100

POST_PARTIALS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("batch_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("incomplete_rows", T.LongType()),
    ]
)

LANDED_POST = ["feed", "batch_key", "landed_at", "url"]
ALERTS = "feed string, batch_key string, landed_at timestamp, url string, rows long, share double, batch int"

AUTHOR_PARTIALS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("c_author", T.StringType()),
        T.StructField("batch_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _post_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feed", "url", "batch_key", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_incomplete()).alias("incomplete_rows")
    )


class PostActivity:
    """Per-post totals and hot-thread alerts kept under ``root``.

    Alerts are written as landings arrive, each once, for posts with at least ``threshold`` rows in
    a landing; without a threshold only totals are kept.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: int | None = HOT_THREAD_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.threshold = threshold
        self.partials = f"{self.root}/partials"
        self.told = f"{self.root}/alerts"

    def process(self, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.partials}/batch={batch_id}"
        _post_partials(rows).write.mode("overwrite").parquet(path)
        if self.threshold is not None:
            # Files of a landing may arrive apart, so its earlier rows count too; older landings are not read.
            oldest = self.spark.read.schema(POST_PARTIALS).parquet(path).agg(F.min("landed_at")).first()[0]
            told = read_if_exists(self.spark, self.told, ALERTS).filter(F.col("batch") < batch_id)
            fresh = self._hot(F.col("landed_at") >= F.lit(oldest)).join(told, LANDED_POST, "left_anti")
            fresh.write.mode("overwrite").parquet(f"{self.told}/batch={batch_id}")

    def run(self, folder: str, file_glob: str | None = None) -> None:
        run_available(landing_stream(self.spark, folder, file_glob), f"{self.root}/checkpoint", self.process)

    def totals(self) -> DataFrame:
        p = read_if_exists(self.spark, self.partials, POST_PARTIALS)
        return p.groupBy("feed", "url").agg(
            F.sum("rows").cast("long").alias("rows"),
            F.countDistinct("batch_key", "landed_at").alias("landings"),
            F.countDistinct("batch_key").alias("days"),
            F.max("landed_at").alias("last_landed_at"),
            F.sum("incomplete_rows").cast("long").alias("incomplete_rows"),
        )

    def _hot(self, landings: Column) -> DataFrame:
        landing = ["feed", "batch_key", "landed_at"]
        rows = read_if_exists(self.spark, self.partials, POST_PARTIALS).filter(landings)
        posts = rows.groupBy(*LANDED_POST).agg(F.sum("rows").alias("rows"))
        totals = posts.groupBy(*landing).agg(F.sum("rows").alias("_total"))
        hot = posts.filter(F.col("rows") >= self.threshold).join(totals, landing)
        return hot.select(*LANDED_POST, "rows", (F.col("rows") / F.col("_total")).alias("share"))

    def emitted(self) -> DataFrame:
        """Alerts as they were written, with the counts of that moment and the micro-batch that raised them."""
        return read_if_exists(self.spark, self.told, ALERTS)

    def alerts(self) -> DataFrame:
        """The alerts with their landing's counts as they now stand."""
        return self._hot(F.lit(True))


class FirstSeenAuthors:
    """The first landing and landing count of every comment author per feed, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partials = f"{self.root}/partials"

    def process(self, rows: DataFrame, batch_id: int) -> None:
        seen = rows.filter(F.col("c_author").isNotNull()).select("feed", "c_author", "batch_key", "landed_at").distinct()
        seen.write.mode("overwrite").parquet(f"{self.partials}/batch={batch_id}")

    def run(self, folder: str, file_glob: str | None = None) -> None:
        run_available(landing_stream(self.spark, folder, file_glob), f"{self.root}/checkpoint", self.process)

    def authors(self) -> DataFrame:
        p = read_if_exists(self.spark, self.partials, AUTHOR_PARTIALS)
        g = p.groupBy("feed", "c_author").agg(
            F.min(F.struct("landed_at", "batch_key")).alias("_first"),
            F.countDistinct("batch_key", "landed_at").alias("landings"),
        )
        return g.select(
            "feed", "c_author", F.col("_first.landed_at").alias("first_landed_at"), F.col("_first.batch_key").alias("first_key"), "landings"
        )


def stream_post_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per post: rows, landings, days, last landing time and incomplete rows over every landing streamed."""
    job = PostActivity(spark, root or work_folder(spark, "post-activity"), threshold=None)
    job.run(table_pattern(data_dir, "daily_batches"))
    return job.totals()


def stream_hot_thread_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Posts holding at least 100 rows of a landing, flagged once per landing as landings stream in."""
    job = PostActivity(spark, root or work_folder(spark, "hot-threads"))
    job.run(table_pattern(data_dir, "daily_batches"))
    return job.alerts()


def stream_first_seen_authors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """When each comment author first appeared in each feed, over the streamed landings."""
    job = FirstSeenAuthors(spark, root or work_folder(spark, "first-seen-authors"))
    job.run(table_pattern(data_dir, "daily_batches"))
    return job.authors()


STREAM_POST_ACTIVITY_SQL = """
SELECT feed, url, count(*) AS "rows", count(DISTINCT (batch_key, landed_at)) AS landings,
       count(DISTINCT batch_key) AS days, max(landed_at) AS last_landed_at,
       count(*) FILTER (WHERE title IS NULL OR url IS NULL OR datetime IS NULL OR content IS NULL
                        OR c_author IS NULL OR c_datetime IS NULL OR c_content IS NULL) AS incomplete_rows
FROM daily_batches GROUP BY feed, url
"""

STREAM_HOT_THREAD_ALERTS_SQL = f"""
WITH u AS (SELECT feed, batch_key, landed_at, url, count(*) AS "rows" FROM daily_batches GROUP BY ALL),
t AS (SELECT feed, batch_key, landed_at, sum("rows") AS total FROM u GROUP BY ALL)
SELECT u.feed, u.batch_key, u.landed_at, u.url, u."rows", u."rows" / t.total AS share
FROM u JOIN t ON u.feed = t.feed AND u.batch_key = t.batch_key AND u.landed_at = t.landed_at
WHERE u."rows" >= {HOT_THREAD_ROWS}
"""

STREAM_FIRST_SEEN_AUTHORS_SQL = """
WITH a AS (SELECT DISTINCT feed, c_author, batch_key, landed_at FROM daily_batches WHERE c_author IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, c_author ORDER BY landed_at, batch_key) AS rn,
             count(*) OVER (PARTITION BY feed, c_author) AS landings FROM a)
SELECT feed, c_author, landed_at AS first_landed_at, batch_key AS first_key, landings FROM r WHERE rn = 1
"""

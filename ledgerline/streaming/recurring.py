"""Recurring load: every batch landing of both feeds, loaded into its warehouse as it arrives.

A landing (all rows of one feed, batch key and landing time) is loaded as
a day's load is: complete rows only, keyed by content hash, kept when the
hash is neither in the feed's warehouse nor in an earlier loaded landing of
that feed; all copies within the landing stay.  Superseded landings are
loaded too, when they arrive.

Within one micro-batch the landings are taken in (landed_at, batch_key)
order per feed: a row is kept when its landing is the first holding its
hash, which is what loading them one by one gives.  The kept rows go to a log
that names their landing, and from there to the feed's warehouse, as one folder
per micro-batch each; a replayed micro-batch reads history without its own
folders and rewrites them.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import is_incomplete, join_posts, keyed_batch, new_rows, split_posts
from ..operators.landing import LANDING
from ..plans.loads import COMPLETE_SQL, first_occurrence_rows
from ..schemas import CONTENT_COLUMNS, LOAD_LOG
from ..session import work_folder
from ..sources.tables import table_path
from ..sources.warehouse import ParquetWarehouse, stage
from .landings import landing_stream, read_if_exists, run_available, table_pattern

# The warehouse log: appended rows with their landing, one folder per micro-batch.
APPENDED = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("batch_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("dup_hash", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in CONTENT_COLUMNS],
        T.StructField("concatenated", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

OUTPUT_COLUMNS = ["feed", "batch_key", "landed_at", "dup_hash", *CONTENT_COLUMNS, "concatenated"]


class RecurringLoad:
    """Loads landings from a folder into ``warehouses``, one per feed.

    ``root`` keeps the stream's progress and log.  Feeds named only in
    ``seed_histories`` (feed to stored history table) get a warehouse there too.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_histories: dict[str, str],
        warehouses: dict[str, ParquetWarehouse] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        own = {feed: ParquetWarehouse(spark, f"{self.root}/warehouse/{feed}", [path]) for feed, path in seed_histories.items()}
        self.warehouses = own | (warehouses or {})
        self.log = f"{self.root}/appended"
        # Names this stream's loads in the warehouses, also after a restart.
        self.writer = f"stream-{zlib.crc32(self.root.encode()):08x}"

    def history(self) -> DataFrame:
        """(feed, dup_hash) of everything in the warehouses that this stream did not append."""
        parts = [self.spark.createDataFrame([], "feed string, dup_hash string")]
        for feed, warehouse in self.warehouses.items():
            parts.append(warehouse.read(except_writer=self.writer).select(F.lit(feed).alias("feed"), "dup_hash"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def load_micro_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's new rows as the folder of this micro-batch.

        A replay of the same micro-batch reads history without its own folder
        and replaces that folder, so it appends exactly what the first attempt did.
        """
        keyed, posts = split_posts(keyed_batch(rows))
        fresh = new_rows(keyed, self.history(), keys=("feed", "dup_hash"))
        # Files of one landing may arrive apart, so only rows of other landings make a row known.
        log = read_if_exists(self.spark, self.log, APPENDED).filter(F.col("batch") < batch_id).alias("log")
        fresh = fresh.alias("new").join(
            log.select("feed", "dup_hash", "landed_at", "batch_key").distinct(),
            F.expr(
                "new.feed = log.feed AND new.dup_hash = log.dup_hash"
                " AND (new.landed_at != log.landed_at OR new.batch_key != log.batch_key)"
            ),
            "left_anti",
        )
        for feed, warehouse in self.warehouses.items():
            fresh = warehouse.admitted(fresh, F.col("feed") == feed)
        kept = first_occurrence_rows(fresh, ["landed_at", "batch_key"], ["feed", "dup_hash"])
        path = f"{self.log}/batch={batch_id}"
        join_posts(kept, posts, OUTPUT_COLUMNS).write.mode("overwrite").parquet(path)
        logged = self.spark.read.schema(APPENDED).parquet(path)
        runs = stage(self.spark, self.describe(rows, logged), "stream-log")
        for feed, warehouse in self.warehouses.items():
            own = F.col("feed") == feed
            warehouse.append_numbered(logged.filter(own), self.writer, batch_id, runs.filter(own))

    @staticmethod
    def describe(rows: DataFrame, appended: DataFrame) -> DataFrame:
        """A log row for each landing in ``rows``, of which ``appended`` were loaded."""
        read = rows.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(is_incomplete()).alias("dropped"))
        runs = read.join(appended.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("_n")), LANDING, "left")
        runs = runs.withColumn("appended", F.coalesce("_n", F.lit(0))).withColumns({
            "run_time": F.current_timestamp(),
            "status": F.lit("loaded"),
            "known": F.col("rows_read") - F.col("dropped") - F.col("appended"),
        })
        return runs.select(*LOAD_LOG.names)

    def run(self, folder: str, file_glob: str | None = None) -> None:
        """Load every landing in ``folder`` not loaded before, in order of landing, then stop."""
        stream = landing_stream(self.spark, folder, file_glob)
        run_available(stream, f"{self.root}/checkpoint", self.load_micro_batch)

    def appended(self) -> DataFrame:
        return read_if_exists(self.spark, self.log, APPENDED).select(*OUTPUT_COLUMNS)


def recurring_load(
    spark: SparkSession, data_dir: str, root: str | None = None, warehouses: dict[str, ParquetWarehouse] | None = None
) -> DataFrame:
    """Stream every landing of ``daily_batches`` into the feeds' warehouses; returns all appended rows."""
    root = root or work_folder(spark, "recurring-load")
    seeds = {feed: table_path(data_dir, f"{feed}_history") for feed in ("forum", "news")}
    job = RecurringLoad(spark, root, seeds, warehouses)
    job.run(table_pattern(data_dir, "daily_batches"))
    return job.appended()


RECURRING_LOAD_SQL = f"""
WITH k AS (
  SELECT feed, batch_key, landed_at, sha256(title || content || c_content) AS dup_hash,
         title, url, datetime, content, c_author, c_datetime, c_content, title || content || c_content AS concatenated
  FROM daily_batches WHERE {COMPLETE_SQL}),
hist AS (SELECT 'forum' AS feed, dup_hash FROM forum_history UNION ALL SELECT 'news', dup_hash FROM news_history),
fresh AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.feed = k.feed AND h.dup_hash = k.dup_hash)),
f AS (SELECT feed, dup_hash, landed_at, batch_key FROM (
        SELECT feed, dup_hash, landed_at, batch_key,
               row_number() OVER (PARTITION BY feed, dup_hash ORDER BY landed_at, batch_key) AS rn FROM fresh)
      WHERE rn = 1)
SELECT fresh.* FROM fresh JOIN f
  ON fresh.feed = f.feed AND fresh.dup_hash = f.dup_hash AND fresh.landed_at = f.landed_at AND fresh.batch_key = f.batch_key
"""

"""Comments as they stand, from pages as they are stored.

Every micro-batch of fetched pages is parsed once.  Its comments and posts are reduced
to partial totals that add up in any order: how many pages show a comment, the first and
last fetch among them, and the latest page of each post.  A comment is still
shown when the latest page showing it is the latest page of its post, so a
page that arrives late corrects earlier results.  Detail pages that give no post
change nothing and go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import Feed, load_feeds
from ..operators.extract import comments_of, posts_of
from ..plans.extraction import parse_details, with_outcome
from ..schemas import COMMENT_KEY, CRAWLED_PAGES
from ..session import work_folder
from ..sources.warehouse import stage
from .landings import file_stream, read_if_exists, run_available, table_pattern
from .totals import RunningTotals

PAGE = "struct<fetched_at:timestamp,page_id:bigint>"
COMMENTS = (
    "feed string, url string, c_author string, c_datetime string, c_content string,"
    f" pages long, first_fetched_at timestamp, latest {PAGE}"
)
POSTS = f"feed string, url string, latest {PAGE}"
QUARANTINE = "page_id long, feed string, url string, reason string"


def _add_comments(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*COMMENT_KEY).agg(
        F.sum("pages").alias("pages"), F.min("first_fetched_at").alias("first_fetched_at"), F.max("latest").alias("latest")
    )


def _add_posts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("feed", "url").agg(F.max("latest").alias("latest"))


class LiveComments:
    """Comment table, post table, quarantine and progress of one stream of pages, kept under ``root``.

    Page ids are unique; a page is taken once, also after a restart.
    """

    def __init__(self, spark: SparkSession, root: str, feeds: dict[str, Feed]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feeds = feeds
        self.comment_totals = RunningTotals(spark, f"{self.root}/comments", COMMENTS, _add_comments)
        self.post_totals = RunningTotals(spark, f"{self.root}/posts", POSTS, _add_posts)

    def process(self, pages: DataFrame, batch_id: int) -> None:
        """Take one micro-batch of pages; taking it again replaces what it gave before."""
        parsed = stage(self.spark, parse_details(self.spark, pages, self.feeds), "live-pages")
        bad = with_outcome(parsed).filter(F.col("reason").isNotNull()).select("page_id", "feed", "url", "reason")
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        posts = posts_of(parsed)
        page = F.struct("fetched_at", "page_id").alias("latest")
        self.post_totals.add(_add_posts(posts.select("feed", "url", page)), batch_id)
        shown = comments_of(posts).select(*COMMENT_KEY, "fetched_at", "page_id").distinct()
        shown = shown.select(*COMMENT_KEY, F.lit(1).cast("long").alias("pages"), F.col("fetched_at").alias("first_fetched_at"), page)
        self.comment_totals.add(_add_comments(shown), batch_id)

    def run(self, folder: str) -> None:
        """Take every page file in ``folder`` not taken before, then stop."""
        run_available(file_stream(self.spark, folder, CRAWLED_PAGES), f"{self.root}/checkpoint", self.process)

    def comments(self) -> DataFrame:
        """One row per comment, as all pages taken so far show it."""
        newest = self.post_totals.read().withColumnRenamed("latest", "_newest")
        return self.comment_totals.read().join(newest, ["feed", "url"]).select(
            *COMMENT_KEY,
            "pages",
            "first_fetched_at",
            F.col("latest.fetched_at").alias("last_fetched_at"),
            (F.col("latest") == F.col("_newest")).alias("still_shown"),
        )

    def quarantine(self) -> DataFrame:
        """Detail pages that gave no post, with the first reason that applies."""
        return read_if_exists(self.spark, f"{self.root}/quarantine", QUARANTINE)


def stream_live_comments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every comment on the stored pages: pages showing it, first and last fetch, and whether it is still shown."""
    job = LiveComments(spark, root or work_folder(spark, "live-comments"), load_feeds(spark, data_dir))
    job.run(table_pattern(data_dir, "crawled_pages"))
    return job.comments()

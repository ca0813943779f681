"""Second looks at stored pages: posts that a daily build missed, and pages whose landed rows differ from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..feeds import load_feeds
from ..functions.text import row_digest
from ..operators.extract import crawl_day, flatten_comments, parse_pages, posts_of
from ..operators.threads import latest_pages
from ..schemas import CONTENT_COLUMNS
from ..session import work_folder
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse, stage
from .builds import ParsedDays, parse_run_days
from .loads import FEEDS, default_warehouse, latest_batches, load_days

# ---------------------------------------------------------------------------
# Late pages
# ---------------------------------------------------------------------------


def missed_urls(days: ParsedDays) -> DataFrame:
    """Listed URLs from which their run day's build takes no post, with ``page_id`` of the first usable later page or null.

    A URL's misses and usable pages are put in one order, latest first, so that the page last seen before a miss is the
    earliest one of a later day; misses never meet pages pair by pair.
    """
    day = ["feed", "run_day", "url"]
    listed = days.links().groupBy(*day, "batch_key").agg(F.count(F.lit(1)).alias("times"))
    details = days.details()
    posts = posts_of(details).select("page_id", "feed", "url", "fetched_at", crawl_day().alias("run_day"))
    taken = posts.join(latest_pages(details, ["feed", "run_day"]).select("page_id"), "page_id", "left_semi")
    missed = listed.join(taken, day, "left_anti").select(*day, "batch_key", "times")
    order = [F.desc("run_day"), F.desc(F.col("times").isNotNull()), F.desc("fetched_at"), F.desc("page_id")]
    both = missed.unionByName(posts.select(*day, "fetched_at", "page_id"), allowMissingColumns=True)
    later = F.last("page_id", ignorenulls=True).over(Window.partitionBy("feed", "url").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("page_id", later).filter("times is not null").select("feed", "batch_key", "url", "times", "page_id")


def late_page_recovery(
    spark: SparkSession, data_dir: str, root: str | None = None, warehouses: dict[str, Warehouse] | None = None
) -> DataFrame:
    """Batch rows of posts whose page was stored, or became readable, only after their run day; loads them.

    A URL listed n times with m comments gives n * n * m rows, as its day's build would have.  URLs that still have no usable
    page are written to ``refetch`` under ``root`` for fetching again.  Rows with a new hash are appended to
    the warehouses; a second run appends nothing.
    """
    root = root or work_folder(spark, "late-pages")
    warehouses = warehouses or {feed: default_warehouse(spark, data_dir, feed) for feed in FEEDS}
    days = parse_run_days(spark, data_dir, list(load_feeds(spark, data_dir)), None)
    missed = stage(spark, missed_urls(days), "missed-urls")
    missed.filter("page_id is null").select("feed", "batch_key", "url").write.mode("overwrite").parquet(f"{root}/refetch")
    found = missed.filter("page_id is not null").select("page_id", "batch_key", "times")
    posts = posts_of(days.details()).join(found, "page_id")
    copies = F.explode(F.sequence(F.lit(1), F.col("times") * F.col("times"))).alias("copy")
    rows = flatten_comments(posts, ["feed", "batch_key", "page_id", "times"]).select("feed", "batch_key", "page_id", *CONTENT_COLUMNS, copies)
    rows = stage(spark, rows.drop("copy"), "recovered-rows")
    runs = rows.select("feed", "batch_key").distinct().withColumn("run_time", F.current_timestamp())
    load_days(spark, rows, runs, warehouses)
    return rows


# ---------------------------------------------------------------------------
# Parity of pages and landed rows
# ---------------------------------------------------------------------------


def extraction_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that an archived page gives but its batch lacks (``side`` is ``page``), and the reverse (``landed``).

    Each page is compared with the rows of its URL in the latest landing of its day, as sets of distinct rows.
    """
    pages = read_table(spark, data_dir, "archived_pages")
    parsed = parse_pages(spark, pages.withColumnRenamed("archive_id", "page_id"), load_feeds(spark, data_dir))
    extracted = flatten_comments(posts_of(parsed), ["page_id"]).withColumnRenamed("page_id", "archive_id")
    keys = ["feed", "batch_key", "url"]
    landed = latest_batches(spark, data_dir).join(pages.select("archive_id", *keys), keys)
    sides = [df.select("archive_id", F.lit(side).alias("side"), *CONTENT_COLUMNS) for df, side in ((extracted, "page"), (landed, "landed"))]
    # Rows meet under a short digest; texts are only carried along.
    grouped = sides[0].unionByName(sides[1]).groupBy("archive_id", row_digest(*CONTENT_COLUMNS).alias("row"))
    compared = grouped.agg(F.min("side").alias("side"), F.max("side").alias("_other"), *[F.any_value(c).alias(c) for c in CONTENT_COLUMNS])
    return compared.filter(F.col("side") == F.col("_other")).select("archive_id", "side", *CONTENT_COLUMNS)


def parity_summary(spark: SparkSession, data_dir: str, differences: DataFrame | None = None) -> DataFrame:
    """Per feed, how many archived pages agree with their landed rows and how many differ."""
    differences = differences or extraction_parity(spark, data_dir)
    differ = differences.select("archive_id").distinct().withColumn("differs", F.lit(True))
    pages = read_table(spark, data_dir, "archived_pages").select("archive_id", "feed").join(differ, "archive_id", "left")
    return pages.groupBy("feed").agg(F.count_if(F.col("differs").isNull()).alias("agree"), F.count_if("differs").alias("differ"))

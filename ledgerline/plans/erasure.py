"""Erasing comment authors on request, for good.

An erasure takes the authors' rows out of the warehouses and out of every landed batch.  Each
warehouse keeps the erased names and refuses their rows from then on, so a day that is loaded again, or
rebuilt from stored pages first, brings nothing back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CONTENT_COLUMNS, LANDED_BATCHES
from ..session import path_exists
from ..sources.batches import write_batch
from ..sources.warehouse import ParquetWarehouse, author_name, stage
from .loads import FEEDS, both_warehouses, default_warehouse


def _marked(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` with the request (``author``) that they belong to, or null."""
    named = rows.withColumn("_name", author_name("c_author"))
    asked = requests.select(F.col("feed").alias("_feed"), "author")
    return named.join(asked, (named["feed"] == asked["_feed"]) & (named["_name"] == asked["author"]), "left").drop("_feed", "_name")


def erase_from_batches(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Rewrite the landed batches under ``root`` that hold rows of ``requests``; returns the rows erased per request.

    Only touched days are rewritten, each as a whole, from a copy staged before.
    """
    counts = spark.createDataFrame([], "feed string, author string, rows long")
    if not path_exists(spark, root):
        return counts
    marked = _marked(spark.read.schema(LANDED_BATCHES).parquet(root), requests)
    day = ["feed", "batch_key"]
    touched = stage(spark, marked.filter("author is not null").groupBy(*day, "author").agg(F.count(F.lit(1)).alias("rows")), "erased-days")
    kept = marked.filter("author is null").join(touched.select(*day), day, "left_semi")
    kept = stage(spark, kept.select(*day, *CONTENT_COLUMNS), "kept-rows")
    # One row per feed and calendar day.
    emptied = touched.select(*day).distinct().join(kept.select(*day).distinct(), day, "left_anti").collect()
    kept.hint("rebalance", *day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*day).parquet(root)
    for feed, key in emptied:
        write_batch(kept.limit(0), root, feed, key)
    return touched.groupBy("feed", "author").agg(F.sum("rows").alias("rows"))


def erase_authors(
    spark: SparkSession, requests: Sequence[tuple[str, str]], warehouses: dict[str, ParquetWarehouse], landing: str | None = None
) -> DataFrame:
    """Erase the rows of every requested (feed, author) and return how many each table held.

    Names are compared in NFC and without whitespace at the ends; case matters.  ``landing`` is the folder of landed
    batches.  The report has ``feed``, ``author``, ``table`` (``warehouse`` or ``batches``) and ``rows``, 0 where nothing was found.
    """
    asked = spark.createDataFrame([tuple(pair) for pair in requests], "feed string, author string").dropna()
    asked = stage(spark, asked.select("feed", author_name("author").alias("author")).distinct(), "erasures")
    found = stage(
        spark, _marked(both_warehouses(warehouses), asked).filter("author is not null").groupBy("feed", "author").agg(F.count(F.lit(1)).alias("rows")),
        "erased-rows",
    )
    report = asked.join(found, ["feed", "author"], "left").withColumn("table", F.lit("warehouse"))
    if landing:
        batches = erase_from_batches(spark, f"{landing.rstrip('/')}/batches", asked)
        report = report.unionByName(asked.join(batches, ["feed", "author"], "left").withColumn("table", F.lit("batches")))
    for feed, warehouse in warehouses.items():
        authors = asked.filter(F.col("feed") == feed)
        if not authors.isEmpty():
            warehouse.erase_authors(authors)
    return report.select("feed", "author", "table", F.coalesce("rows", F.lit(0)).alias("rows"))


def author_erasure(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[str, str]] = (),
    warehouses: dict[str, ParquetWarehouse] | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Both warehouse tables after the requested authors were erased from them and from the batches under ``landing``."""
    warehouses = warehouses or {feed: default_warehouse(spark, data_dir, feed) for feed in FEEDS}
    erase_authors(spark, requests, warehouses, landing)
    return both_warehouses(warehouses)

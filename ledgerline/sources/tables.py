"""Named input tables, always read with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema keeps the file footer from deciding types; a column
    stored with another type makes the scan fail instead of changing results.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_batches")


def crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawled_pages")


def history(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The stored warehouse table of ``feed`` (``<feed>_history``)."""
    return read_table(spark, data_dir, f"{feed}_history")


def both_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both warehouse tables with a ``feed`` column in front."""
    from pyspark.sql import functions as F

    forum = history(spark, data_dir, "forum").withColumn("feed", F.lit("forum"))
    news = history(spark, data_dir, "news").withColumn("feed", F.lit("news"))
    return forum.unionByName(news)

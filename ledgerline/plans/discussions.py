"""What threads talk about: full-text search over them, and the car models they compare.

A thread is a post with its latest title and body and all its distinct comments (``reports.thread_documents``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import words
from ..operators.comments import top_n
from ..session import path_exists, work_folder
from ..sources.warehouse import stage
from .reports import thread_documents

# ---------------------------------------------------------------------------
# Search
# ---------------------------------------------------------------------------

# BM25: weight of repeated words, and how much a long thread is marked down.
K1, B = 1.2, 0.75

THREAD = ["feed", "url"]


def thread_texts(threads: DataFrame) -> DataFrame:
    """``feed``, ``url`` and ``text``: one row for each title, body and comment, so that no text runs into the next."""
    texts = F.concat(F.array("title", "content"), F.col("comments.c_content"))
    return threads.select(*THREAD, F.explode(texts).alias("text"))


class ThreadIndex:
    """An inverted index of threads kept under ``root``: ``postings`` (token, thread, tf, length) and ``size``.

    Postings are laid out by token, so a search reads the row groups that may hold its words and nothing else.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def build(self, threads: DataFrame) -> None:
        """Index ``threads``, in place of what was indexed before."""
        tokens = thread_texts(threads).select(*THREAD, F.explode(words("text")).alias("token"))
        counts = stage(self.spark, tokens.groupBy("token", *THREAD).agg(F.count(F.lit(1)).alias("tf")), "token-counts")
        lengths = counts.groupBy(*THREAD).agg(F.sum("tf").alias("length"))
        postings = counts.join(lengths, THREAD).repartitionByRange("token", *THREAD).sortWithinPartitions("token")
        postings.write.mode("overwrite").parquet(f"{self.root}/postings")
        size = (threads.count(), counts.agg(F.sum("tf")).first()[0] or 0)
        self.spark.createDataFrame([size], "threads long, tokens long").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/size")

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.root}/size/_SUCCESS")

    def search(self, queries: Sequence[str], k: int = 20) -> DataFrame:
        """The ``k`` best threads of each distinct query by BM25: ``query``, ``rank``, ``feed``, ``url``, ``score``."""
        asked = self.spark.createDataFrame([(query,) for query in dict.fromkeys(queries) if query is not None], "query string")
        asked = asked.select("query", F.explode(F.array_distinct(words("query"))).alias("token"))
        asked = stage(self.spark, asked, "search-words")
        size = self.spark.read.parquet(f"{self.root}/size").first()
        # The words of the queries that were typed in.
        tokens = [row.token for row in asked.select("token").distinct().collect()]
        found = self.spark.read.parquet(f"{self.root}/postings").filter(F.col("token").isin(tokens))
        df = F.broadcast(found.groupBy("token").agg(F.count(F.lit(1)).alias("df")))
        idf = F.log(1 + (size.threads - F.col("df") + 0.5) / (F.col("df") + 0.5))
        average = size.tokens / size.threads if size.tokens else 1.0
        weight = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / average))
        scored = found.join(df, "token").select("token", *THREAD, (idf * weight).alias("score"))
        totals = scored.join(F.broadcast(asked), "token").groupBy("query", *THREAD).agg(F.sum("score").alias("score"))
        return top_n(totals, ["query"], [F.desc("score"), F.asc("feed"), F.asc("url")], k).select("query", "rank", *THREAD, "score")


def thread_search(spark: SparkSession, data_dir: str, queries: Sequence[str] = (), index: str | None = None) -> DataFrame:
    """The twenty best threads for each search text.

    ``index`` is the folder of the index; it is built there unless it exists, and later searches read only that.
    """
    held = ThreadIndex(spark, index or work_folder(spark, "thread-index"))
    if not held.exists():
        held.build(thread_documents(spark, data_dir))
    return held.search(queries)


# ---------------------------------------------------------------------------
# Compared models
# ---------------------------------------------------------------------------

# A model code: two capital letters and one or two digits, not part of a longer ASCII word.
MODEL_CODE = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{1,2}(?![A-Za-z0-9])"


def model_pairs(threads: DataFrame) -> DataFrame:
    """Pairs of model codes that some thread mentions together, with the number of threads and the lift.

    A code counts once a thread, so a long thread adds pairs with the number of its different models only.
    """
    codes = thread_texts(threads).select(*THREAD, F.explode(F.regexp_extract_all("text", F.lit(MODEL_CODE), 0)).alias("model"))
    mentions = stage(threads.sparkSession, codes.distinct(), "model-mentions")
    each = mentions.groupBy("model").agg(F.count(F.lit(1)).alias("threads"))
    listed = mentions.groupBy(*THREAD).agg(F.array_sort(F.collect_list("model")).alias("models")).filter(F.size("models") > 1)
    first = listed.select("models", F.posexplode("models").alias("at", "model_a"))
    rest = F.slice("models", F.col("at") + 2, F.size("models"))
    pairs = first.select("model_a", F.explode(rest).alias("model_b")).groupBy("model_a", "model_b").agg(F.count(F.lit(1)).alias("threads"))
    total = threads.count()
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("model").alias(f"model_{side}"), F.col("threads").alias(f"threads_{side}")), f"model_{side}")
    lift = F.col("threads") * float(total) / (F.col("threads_a") * F.col("threads_b"))
    return pairs.select("model_a", "model_b", "threads", "threads_a", "threads_b", lift.alias("lift"))


def compared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which car models people discuss together."""
    return model_pairs(thread_documents(spark, data_dir))

"""Near-duplicate posts, clusters of copies and groups of co-commenting authors.

Post similarity is the Jaccard index of the sets of 3-token shingles of the
post bodies.  Pairs above a threshold t are found exactly with prefix
filtering: order every shingle by how many bodies hold it (rarest first);
two sets with Jaccard >= t must share a shingle among the first
``|s| - ceil(t * |s|) + 1`` of each.  Candidates are pairs sharing such a
prefix shingle; each is then verified with its exact Jaccard index.  Bodies
with identical shingle sets are grouped first, so copies of one article are
compared once, not pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import nfc
from ..operators.components import connected_components
from ..sources.warehouse import stage
from .loads import latest_batches
from .reports import current_posts

# Tokens split on runs of Unicode whitespace (with separator controls) and punctuation.
TOKEN_SPLIT = r"(?U)[\s\x{1c}-\x{1f}\p{P}]+"

# Posts with fewer tokens are not compared.
MIN_TOKENS = 10

# Consecutive tokens per shingle.
SHINGLE = 3

# Pairs reported as near duplicates, and the link threshold of copy clusters.
NEAR_DUPLICATE_JACCARD = 0.9
CLUSTER_JACCARD = 0.8


def post_shingles(posts: DataFrame) -> DataFrame:
    """(feed, url, shingles): the distinct 64-bit hashes of each body's 3-token shingles."""
    tokens = F.filter(F.split(nfc("content"), TOKEN_SPLIT), lambda t: t != "")
    with_tokens = posts.select("feed", "url", tokens.alias("_t")).filter(F.size("_t") >= MIN_TOKENS)
    idx = F.sequence(F.lit(0), F.size("_t") - SHINGLE)
    shingles = F.transform(
        idx, lambda i: F.xxhash64(F.concat_ws("\u0001", *[F.element_at("_t", i + 1 + j) for j in range(SHINGLE)]))
    )
    return with_tokens.select("feed", "url", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def distinct_sets(shingled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group posts by identical shingle set: (sets: sid, shingles, n), (members: sid, feed, url)."""
    sid = F.sha2(F.array_join(F.transform("shingles", lambda x: x.cast("string")), ","), 256)
    members = shingled.select(sid.alias("sid"), "feed", "url", "shingles")
    sets = members.groupBy("sid").agg(F.first("shingles").alias("shingles"), F.count(F.lit(1)).alias("n"))
    return sets, members.select("sid", "feed", "url")


def similar_set_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Exact pairs (sid_a < sid_b) of distinct shingle sets with Jaccard >= ``threshold``."""
    exploded = sets.select("sid", F.size("shingles").alias("len"), F.explode("shingles").alias("sh"))
    freq = exploded.groupBy("sh").agg(F.count(F.lit(1)).alias("_f"))
    ranked = exploded.join(freq, "sh")
    w = Window.partitionBy("sid").orderBy("_f", "sh")
    prefix_len = F.col("len") - F.ceil(F.col("len") * F.lit(threshold)) + 1
    prefix = ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= prefix_len).select("sid", "len", "sh")
    a = prefix.select(F.col("sid").alias("sid_a"), F.col("len").alias("len_a"), "sh")
    b = prefix.select(F.col("sid").alias("sid_b"), F.col("len").alias("len_b"), "sh")
    cand = (
        a.join(b, "sh")
        .filter(F.col("sid_a") < F.col("sid_b"))
        .filter((F.col("len_a") >= F.lit(threshold) * F.col("len_b")) & (F.col("len_b") >= F.lit(threshold) * F.col("len_a")))
        .select("sid_a", "sid_b")
        .distinct()
    )
    sa = sets.select(F.col("sid").alias("sid_a"), F.col("shingles").alias("_sa"))
    sb = sets.select(F.col("sid").alias("sid_b"), F.col("shingles").alias("_sb"))
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - inter
    scored = cand.join(sa, "sid_a").join(sb, "sid_b").select("sid_a", "sid_b", (inter / union).alias("similarity"))
    return scored.filter(F.col("similarity") >= F.lit(threshold))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_posts(latest_batches(spark, data_dir)).select("feed", "url", "content")


def staged_sets(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shingle the bodies once, stage the result in the shared folder, and group identical sets.

    Every later step (prefix index, verification, member expansion) reads the
    staged shingles instead of re-reading batches and re-normalizing text.
    """
    shingled = stage(posts.sparkSession, post_shingles(posts), "post-shingles")
    return distinct_sets(shingled)


def near_duplicates(posts: DataFrame, threshold: float = NEAR_DUPLICATE_JACCARD) -> DataFrame:
    """Pairs of distinct posts (a before b by feed, url) whose bodies have Jaccard >= ``threshold``."""
    sets, members = staged_sets(posts)
    pairs = similar_set_pairs(sets, threshold)
    ma = members.select(F.col("sid").alias("sid_a"), F.col("feed").alias("fa"), F.col("url").alias("ua"))
    mb = members.select(F.col("sid").alias("sid_b"), F.col("feed").alias("fb"), F.col("url").alias("ub"))
    across = pairs.join(ma, "sid_a").join(mb, "sid_b").select("fa", "ua", "fb", "ub", "similarity")
    copies = (
        ma.join(mb, F.col("sid_a") == F.col("sid_b"))
        .filter(F.struct("fa", "ua") < F.struct("fb", "ub"))
        .select("fa", "ua", "fb", "ub", F.lit(1.0).alias("similarity"))
    )
    both = across.unionByName(copies)
    first = F.struct("fa", "ua") <= F.struct("fb", "ub")
    return both.select(
        F.when(first, F.col("fa")).otherwise(F.col("fb")).alias("feed_a"),
        F.when(first, F.col("ua")).otherwise(F.col("ub")).alias("url_a"),
        F.when(first, F.col("fb")).otherwise(F.col("fa")).alias("feed_b"),
        F.when(first, F.col("ub")).otherwise(F.col("ua")).alias("url_b"),
        "similarity",
    )


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct posts whose current bodies are at least 90% alike (3-token shingle Jaccard)."""
    return near_duplicates(_posts(spark, data_dir))


def copy_clusters(posts: DataFrame, threshold: float = CLUSTER_JACCARD) -> DataFrame:
    """Posts in clusters of two or more, clusters being components of pairs with Jaccard >= ``threshold``."""
    sets, members = staged_sets(posts)
    pairs = similar_set_pairs(sets, threshold).select(F.col("sid_a").alias("src"), F.col("sid_b").alias("dst"))
    comp = connected_components(pairs).select(F.col("node").alias("sid"), "component")
    placed = members.join(comp, "sid", "left").withColumn("component", F.coalesce("component", "sid"))
    summary = placed.groupBy("component").agg(
        F.min(F.struct("feed", "url")).alias("_rep"), F.count(F.lit(1)).alias("size")
    )
    out = placed.join(summary.filter(F.col("size") >= 2), "component")
    return out.select(
        "feed", "url", F.col("_rep.feed").alias("cluster_feed"), F.col("_rep.url").alias("cluster_url"), "size"
    )


def duplicate_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of copied posts: components of posts linked at 80% body similarity or more."""
    return copy_clusters(_posts(spark, data_dir))


# Two authors are linked after commenting together on this many posts ...
CO_COMMENT_MIN_POSTS = 3
# ... counting only posts with at most this many distinct authors.
CO_COMMENT_MAX_AUTHORS = 200


def co_comment_groups(rows: DataFrame) -> DataFrame:
    """Authors linked by commenting on at least 3 common posts (posts of <= 200 authors), grouped transitively."""
    ua = rows.filter(F.col("c_author").isNotNull() & F.col("url").isNotNull()).select("feed", "url", "c_author").distinct()
    small = ua.groupBy("feed", "url").agg(F.count(F.lit(1)).alias("_a")).filter(F.col("_a") <= CO_COMMENT_MAX_AUTHORS)
    ua = ua.join(small.select("feed", "url"), ["feed", "url"], "left_semi")
    a = ua.select("feed", "url", F.col("c_author").alias("src"))
    b = ua.select("feed", "url", F.col("c_author").alias("dst"))
    pairs = a.join(b, ["feed", "url"]).filter(F.col("src") < F.col("dst"))
    links = pairs.groupBy("feed", "src", "dst").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= CO_COMMENT_MIN_POSTS
    )
    comp = connected_components(links.select("feed", "src", "dst"), keys=["feed"])
    sizes = comp.groupBy("feed", "component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, ["feed", "component"]).select(
        "feed", F.col("node").alias("c_author"), F.col("component").alias("group_author"), "size"
    )


def author_co_comment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of authors repeatedly commenting on the same posts, per feed."""
    return co_comment_groups(latest_batches(spark, data_dir))


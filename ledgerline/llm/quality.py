"""Quality rules: fixed limits on length and repetition, and robust multivariate outliers.

Each text is summarised by counts, which turn into a vector of transformed
statistics (word length, symbols, exclamation marks, capitals, repeated lines,
repeated passages).  For each language and source the centre and covariance
of the bulk of the documents are estimated by minimum covariance determinant:
starting from medians, the closest share of the documents is kept, its mean and covariance
are taken, and distances are measured anew.  Every language and the whole table have
such an estimate too, from all their documents, which judges those of small sources.  Documents far from
the bulk in Mahalanobis distance are rejected.

Every step works on the small table of statistics: one grouped quantile and one
grouped sum per step, both combined before the shuffle, so a source with most
of the documents is no heavier for any one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus_table, small_side, staged

# Up to this many groups' estimates travel to the documents; beyond it both sides are shuffled.
GROUPS_TO_SEND = 20_000

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclaims")

# Statistics and the spread that each has at least: differences below it carry no
# meaning, and a statistic that is constant in a group must not reject by itself.
FEATURES = {
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(n_words, 1))", 0.06),
    "exclaims": ("sqrt(n_exclaims / greatest(n_words, 1))", 0.06),
    "capitals": ("sqrt(n_capitals / greatest(word_chars, 1))", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / greatest(n_lines, 1))", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.12),
}
SIZE = len(FEATURES)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - window + 1, np.uint64)
    for at in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + len(windows)]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again).astype(np.int64)
    covered = np.convolve(starts, np.ones(window, np.int64))
    return int((covered > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    letters = np.frombuffer(data, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int((letters - np.uint8(65) < 26).sum()),
        text.count("!"),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the values of ``COUNTS`` of every whole text; a null text counts as empty."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t or "") for t in batch["text"].to_pylist()], np.int64).reshape(-1, len(COUNTS))
            columns = {name: batch[name] for name in ("doc_id", "lang", "source")}
            yield pa.record_batch(columns | {name: counts[:, i] for i, name in enumerate(COUNTS)})

    texts = docs.select(
        F.col("doc_id").cast("long"), *[F.col(name).cast("string") for name in ("lang", "source", "text")]
    )
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in COUNTS)
    return texts.mapInArrow(count_texts, schema)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _with_groups(stats: DataFrame, min_group: int) -> DataFrame:
    """Add ``scopes``: those of language and source, and language alone, that have ``min_group`` documents, and everything.

    A document counts in the estimates of all its scopes and is judged by the first.
    """
    by_source = F.to_json(F.array("lang", "source"))
    by_lang = F.to_json(F.array("lang"))
    counted = stats.filter(~base_failed()).groupBy(by_source.alias("_source"), by_lang.alias("_lang")).agg(F.count(F.lit(1)).alias("n"))
    langs = counted.groupBy("_lang").agg(F.sum("n").alias("n_lang"))
    scopes = counted.join(langs, "_lang").select(
        "_source",
        F.array_compact(
            F.array(F.when(F.col("n") >= min_group, F.col("_source")), F.when(F.col("n_lang") >= min_group, F.col("_lang")), F.lit("all"))
        ).alias("scopes"),
    )
    marked = stats.withColumn("_source", by_source).join(scopes, "_source", "left").drop("_source")
    return marked.withColumn("scopes", F.coalesce("scopes", F.array(F.lit("all"))))


def _distance(centre: str = "centre", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance of ``x`` from the scope's estimate."""
    gaps = [F.col("x")[i] - F.col(centre)[i] for i in range(SIZE)]
    terms = [
        (1 if i == j else 2) * F.col(inverse)[i * SIZE + j] * gaps[i] * gaps[j] for i in range(SIZE) for j in range(i, SIZE)
    ]
    return sum(terms[1:], terms[0])


def _estimates(closest: DataFrame) -> DataFrame:
    """Centre and inverse covariance of ``x`` in every scope, from grouped sums."""
    x = [F.col("x")[i] for i in range(SIZE)]
    products = [F.avg(x[i] * x[j]) for i in range(SIZE) for j in range(SIZE)]
    sums = closest.groupBy("scope").agg(F.array(*[F.avg(v) for v in x]).alias("centre"), F.array(*products).alias("products"))
    floors = np.diag([floor**2 for _, floor in FEATURES.values()])

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            inverses = []
            for centre, products in zip(rows["centre"], rows["products"]):
                covariance = np.reshape(products, (SIZE, SIZE)) - np.outer(centre, centre) + floors
                inverses.append(np.linalg.inv(covariance).ravel())
            yield pd.DataFrame({"scope": rows["scope"], "centre": rows["centre"], "inverse": inverses})

    return sums.mapInPandas(invert, "scope string, centre array<double>, inverse array<double>")


def outlier_distances(stats: DataFrame, share: float = 0.75, steps: int = 3, min_group: int = 200) -> DataFrame:
    """``stats`` with ``distance``: the squared distance from the bulk of the document's language and source.

    Groups under ``min_group`` documents are measured against their language, or against everything.
    ``share`` of the documents make up the bulk.
    """
    vectors = F.array(*[F.expr(value).cast("double") for value, _ in FEATURES.values()])
    vectors = staged(_with_groups(stats, min_group).withColumn("x", vectors), "quality-vectors")
    usual = vectors.filter(~base_failed()).select(F.explode("scopes").alias("scope"), "x")
    start = np.diag([1 / floor**2 for _, floor in FEATURES.values()]).ravel().tolist()
    medians = [F.percentile_approx(F.col("x")[i], 0.5) for i in range(SIZE)]
    fit = usual.groupBy("scope").agg(F.array(*medians).alias("centre")).withColumn("inverse", F.lit(start))
    fit = small_side(staged(fit, "quality-fit"), GROUPS_TO_SEND)
    for _ in range(steps):
        measured = usual.join(fit, "scope").select("scope", "x", _distance().alias("d"))
        cut = measured.groupBy("scope").agg(F.percentile_approx("d", share).alias("cut"))
        cut = small_side(staged(cut, "quality-cut"), GROUPS_TO_SEND)
        fit = small_side(staged(_estimates(measured.join(cut, "scope").filter("d <= cut")), "quality-fit"), GROUPS_TO_SEND)
    judged = vectors.withColumn("scope", F.col("scopes")[0]).join(fit, "scope", "left")
    return judged.withColumn("distance", F.coalesce(_distance(), F.lit(0.0))).drop("centre", "inverse", "scope", "scopes", "x")


def judge_quality(docs: DataFrame, max_distance: float = 60.0) -> DataFrame:
    """Counts of every text with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 20 words, or with over 30% of their words in passages that
    the text repeats.  ``kept`` is false for these and for outliers among the others: documents
    whose squared distance is over ``max_distance``.  Null and empty texts have
    no words and fail.  Repeated rows are judged alike; other columns are ignored.
    """
    judged = outlier_distances(staged(text_statistics(docs), "quality-counts"))
    return judged.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document, with the counts behind it."""
    judged = judge_quality(read_corpus_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")

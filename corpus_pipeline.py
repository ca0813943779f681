"""Turn raw documents into token ids for training a language model.

Each stage takes the documents that the stage before it kept and decides on all of them:

1. quality rules drop junk and outliers;
2. near-duplicate groups keep their first document;
3. secrets are masked in the text;
4. sources are mixed to their target weights by dropping or repeating documents;
5. texts become token ids.

The result of every stage is written as Parquet under the session's shared
checkpoint folder and read again by the next, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_pairs, mixing, quality, secret_scan, simhash
from ledgerline.llm.common import read_corpus_table, small_side, staged

# Up to this many ids travel to the documents; beyond it both sides are shuffled.
IDS_TO_SEND = 2_000_000


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``; rows without an id go."""
    ids = small_side(staged(ids.select("doc_id").distinct(), "kept-ids"), IDS_TO_SEND)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _keep(docs, quality.judge_quality(docs).filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.  Rows that repeat an id stay together."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, distance=2)
    return _keep(docs, groups.filter("doc_id = component_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    masked = secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as often as the mix takes them; those not taken go."""
    copies = mixing.mix_sources(docs).filter("copies > 0").select("doc_id", "copies")
    copies = small_side(staged(copies.dropDuplicates(["doc_id"]), "mix-copies"), IDS_TO_SEND)
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return rows.join(copies, "doc_id").select(F.inline(F.array_repeat("row", F.col("copies"))))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them: ``doc_id``, ``ids``, ``n_tokens`` and ``text``."""
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    decoded = byte_pairs.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_to_targets),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's word
shingles have it set in their 64-bit hash.  Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Search by the pigeonhole principle: a fingerprint is cut into ``distance + 3``
blocks, so two fingerprints within ``distance`` bits agree on at least three
whole blocks.  Fingerprints are joined on every choice of three blocks and
the true distance is then checked.  Copies share one fingerprint and enter the
search once.

Some choices of blocks are shared by thousands of different fingerprints (edited
copies of one text).  Checking all their pairs would grow with the square of the
group, so there the search goes through bit neighbours instead:
each fingerprint is filed under itself and its variants with up to half the
distance in flipped bits.  Members of one file are within the distance of each
other by construction, and every close pair meets in some file.  A file holds at
most as many fingerprints as there are variants.  Both ways find the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .common import lower_ascii, read_corpus_table, staged

SEED = 42
SHARED_BLOCKS = 3
# Block choices shared by more fingerprints than this are searched through bit neighbours.
CROWDED = 64
CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit integer; 0 for a text without words."""
    words = text.encode().split()  # splits at the six ASCII white-space bytes only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK], ends[at : at + CHUNK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every document; a null text counts as empty."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or "", shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": prints.view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("long"), lower_ascii(F.col("text")).alias("text"))
    return texts.mapInArrow(hash_texts, "doc_id long, fp long")


def _masks(distance: int) -> list[int]:
    """One signed 64-bit mask per choice of three of the ``distance + 3`` blocks."""
    blocks = np.array_split(np.arange(64), distance + SHARED_BLOCKS)
    masks = [sum(1 << int(bit) for block in chosen for bit in block) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _neighbours(distance: int) -> list[int]:
    """Every signed 64-bit pattern with at most half of ``distance`` bits set."""
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    return [f - (1 << 64) if f >> 63 else f for f in flips]


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints of ``prints`` (column ``fp``, distinct) within ``distance`` bits.

    Not every close pair has its own link, but each is connected by a path of
    links between fingerprints that are themselves within the distance.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_masks(distance))])
    blocks = staged(prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.i", "k.bits"), "blocks")
    sizes = blocks.groupBy("i", "bits").count().filter("count > 1")
    shared = staged(blocks.join(sizes, ["i", "bits"]), "shared-blocks")
    sparse = shared.filter(F.col("count") <= CROWDED).select("i", "bits", "fp")
    pairs = (
        sparse.withColumnRenamed("fp", "src")
        .join(sparse.withColumnRenamed("fp", "dst"), ["i", "bits"])
        .filter((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance))
        .select("src", "dst")
    )
    crowded = shared.filter(F.col("count") > CROWDED).select("fp").distinct()
    files = (
        crowded.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(f)) for f in _neighbours(distance)])).alias("file"))
        .groupBy("file").agg(F.collect_set("fp").alias("members")).filter(F.size("members") > 1)
    )
    stars = files.select(F.array_min("members").alias("src"), F.explode("members").alias("dst")).filter("src != dst")
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits (an even number), followed transitively.

    Returns one row per input row: ``doc_id``, ``fp`` and ``component_id``, the
    smallest doc_id of the group.  Documents without words (null, empty,
    only white space) have fingerprint 0 and are linked like any other.  Repeated
    rows stay, in the same group.  An empty table gives no rows.  Other columns are ignored.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    marked = staged(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(prints.select("fp"), distance))
    named = prints.join(groups.withColumnRenamed("node", "fp"), "fp").select("fp", "first_id", "component")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(least, "component").select("fp", "component_id")
    alone = prints.join(linked, "fp", "left_anti").select("fp", F.col("first_id").alias("component_id"))
    return marked.join(linked.unionByName(alone), "fp")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")

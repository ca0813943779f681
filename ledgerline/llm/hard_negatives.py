"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers, computed by look-ups in the way of the Four Russians.  For each
group of eight dimensions an anchor gets a table of its 256 subset sums.  Candidates are stored as bit planes, eight
dimensions to a byte, so a byte of a plane names the subset of dimensions that have this bit.  One look-up per byte,
planes shifted and added from the highest to the lowest, gives the full product.

Anchors come in blocks and candidates in shards of bounded size.  Every block meets every shard once for the
positives and once for the negatives, and only each anchor's best rows leave a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 1024

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of ``vectors``, padded with zeros to ``width``."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


class BitPlanes:
    """Candidates as bit planes: ``planes[p][g]`` holds a byte per candidate, for eight dimensions and one bit."""

    def __init__(self, rows: np.ndarray):
        self.least = int(rows.min())
        above = rows - self.least
        bits = range(int(above.max()).bit_length())
        packed = [np.packbits((above >> bit & 1).astype(bool), axis=1, bitorder="little").T for bit in reversed(bits)]
        self.planes = np.array(packed, np.uint8).reshape(len(bits), rows.shape[1] // 8, len(rows))

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Inner products of all candidates with ``anchor``."""
        sums = np.zeros((len(anchor) // 8, 1), np.int64)
        for values in anchor.reshape(-1, 8).T:
            sums = np.hstack((sums, sums + values[:, None]))
        total = np.zeros(self.planes.shape[2], np.int64)
        for plane in self.planes:
            total <<= 1
            for table, subsets in zip(sums, plane):
                total += table[subsets]
        return total + self.least * anchor.sum()


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, smaller ids first on a tie; ``ids`` ascend."""
    rows = np.arange(len(ids))
    if len(ids) > k:
        rows = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return rows[np.argsort(-scores[rows], kind="stable")[:k]]


def _meet(anchors: DataFrame, vectors: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame, int], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``search`` yields for every block of ``anchors`` with every shard of ``vectors``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            width = -(-max(asked["v"].map(len).max(), rows["v"].map(len).max(), 1) // 8) * 8
            found = list(search(asked, rows.sort_values("vec_id", ignore_index=True), width))
        return pd.DataFrame(found, columns=names).astype("int64")

    shards = vectors.agg(F.max("shard")).first()[0] or 0
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    # Both sides come from one table; new aliases keep their columns apart.
    asked = anchors.select(*[F.col(c).alias(c) for c in anchors.columns if c != "shard"], block.alias("block"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards))))
    spread = vectors.select(*[F.col(c).alias(c) for c in vectors.columns], F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return asked.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInPandas(run, schema)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """The best rows of other labels that score ``least`` to ``most`` percent of a positive, for every anchor and positive.

    ``vectors`` holds ``vec_id``, ``label`` and ``v``, an array of whole numbers; ``anchors`` holds the ``vec_id`` of some
    of them.  An anchor's positives are its ``positives`` highest-scoring other rows of the same label.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores; ties go to the smaller id.

    Rows with a null id, label or vector take no part, rows that share an id count once, and vectors of different
    length count as padded with zeros.  Scores must fit 64 bits.  An anchor without positives, or a positive without
    negatives, gives no row, and neither does an empty table.
    """

    def find_positives(asked: pd.DataFrame, rows: pd.DataFrame, width: int) -> Iterator[tuple]:
        same_label = dict(iter(rows.groupby("label")))
        for label, group in asked.groupby("label"):
            if label not in same_label:
                continue
            others = same_label[label]
            ids, planes = others["vec_id"].to_numpy(), BitPlanes(_matrix(others["v"], width))
            for anchor, vector in zip(group["vec_id"], _matrix(group["v"], width)):
                scores, other = planes.scores(vector), ids != anchor
                kept, scores = ids[other], scores[other]
                for at in _best(kept, scores, positives):
                    yield anchor, kept[at], scores[at]

    def find_negatives(asked: pd.DataFrame, rows: pd.DataFrame, width: int) -> Iterator[tuple]:
        ids, labels, planes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), BitPlanes(_matrix(rows["v"], width))
        for anchor, label, found, vector in zip(asked["vec_id"], asked["label"], asked["found"], _matrix(asked["v"], width)):
            scores = planes.scores(vector)
            for positive in found:
                score = int(positive["positive_score"])
                fits = (scores >= -(-least * score // 100)) & (scores <= most * score // 100) & (labels != label)
                kept, close = ids[fits], scores[fits]
                for at in _best(kept, close, negatives):
                    yield anchor, positive["positive_id"], score, kept[at], close[at]

    usable = vectors.dropna(subset=["vec_id", "label", "v"]).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
    shards = -(-usable.count() // SHARD_ROWS) or 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    usable = staged(usable.select("vec_id", "row.label", "row.v", shard.alias("shard")), "labelled-vectors")
    asked = usable.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    near = _meet(asked, usable, find_positives, POSITIVES)
    order = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives)
    found = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    asked = staged(asked.join(found, "vec_id"), "anchors")

    hard = _meet(asked, usable, find_negatives, NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

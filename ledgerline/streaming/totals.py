"""Totals that grow with every micro-batch of a stream.

Each micro-batch adds one folder of partial results, replaced when the
micro-batch is replayed.  Every ``MERGE_EVERY`` micro-batches all folders so far are
combined into one, so reading the totals takes that one and the few folders after it,
however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..session import list_children, path_exists

MERGE_EVERY = 32


@dataclass
class RunningTotals:
    """Rows of ``schema`` under ``root``; ``combine`` adds up partial rows and keeps their schema."""

    spark: SparkSession
    root: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def add(self, part: DataFrame, batch_id: int) -> None:
        """Store the partial rows of micro-batch ``batch_id``."""
        part.write.mode("overwrite").parquet(f"{self.root}/batch-{batch_id:010d}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            self._read(batch_id).write.mode("overwrite").parquet(f"{self.root}/upto-{batch_id:010d}")

    def read(self) -> DataFrame:
        """The totals over all micro-batches."""
        return self._read(None)

    def _read(self, last: int | None) -> DataFrame:
        """Totals up to micro-batch ``last``, from merged folders older than it."""
        merged, single = -1, []
        for name in list_children(self.spark, self.root):
            kind, number = name.split("-")
            if last is not None and int(number) >= last + (kind == "batch"):
                continue
            if kind == "batch":
                single.append(int(number))
            elif path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                merged = max(merged, int(number))
        names = [f"batch-{n:010d}" for n in single if n > merged] + ([f"upto-{merged:010d}"] if merged >= 0 else [])
        parts = [self.spark.read.schema(self.schema).parquet(f"{self.root}/{name}") for name in names]
        return self.combine(reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], self.schema)))

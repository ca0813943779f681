"""Tables that a merge replaces as a whole.

Each version is a new folder under the table's root, and the newest finished
one counts, so readers see the old table or the new one and a failed merge
changes nothing.  Older versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..session import list_children, path_exists


@dataclass
class SnapshotTable:
    spark: SparkSession
    root: str
    schema: str

    def read(self) -> DataFrame:
        """The newest finished version, or no rows before the first."""
        for name in reversed(list_children(self.spark, self.root)):
            if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                return self.spark.read.schema(self.schema).parquet(f"{self.root}/{name}")
        return self.spark.createDataFrame([], self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the next version and return it read back.  Of two merges at once, one fails."""
        names = list_children(self.spark, self.root)
        number = int(names[-1].removeprefix("version-")) + 1 if names else 1
        df.write.mode("errorifexists").parquet(f"{self.root}/version-{number:08d}")
        return self.read()

"""Landed batch objects as a stream, and the restart-safe way each job consumes it.

Batch objects land as Parquet files in a folder; ``landing_stream`` reads
that folder as a file stream with the declared schema.  Jobs run it with an
``availableNow`` trigger: each run processes the files not yet processed
(tracked in the checkpoint folder) and stops.

Each micro-batch writes its output to a location named by the micro-batch
id, replacing what is there.  A micro-batch replayed after a failure (its
output written, its offset not yet committed) therefore rewrites the same
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import DAILY_BATCHES
from ..session import path_exists
from ..sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None) -> DataFrame:
    """The rows of the Parquet files in ``folder`` (those matching ``file_glob``) as a streaming DataFrame.

    Every waiting file is taken at once, so that jobs can put what waits in order.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def landing_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """The landed batch rows of ``folder`` as a streaming DataFrame."""
    return file_stream(spark, folder, DAILY_BATCHES, file_glob)


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern that matches stored table ``name`` whether it is one file or a folder of files.

    A file stream takes a plain path for a folder; a pattern matches either.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def run_available(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process every landing not yet processed, one micro-batch at a time, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder written by a stream job, or an empty frame before its first output."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)

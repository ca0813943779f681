"""Helpers shared by the corpus operators: words, table reads and staged results."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_folder
from ..sources.tables import table_path

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with the letters A-Z in lower case and everything else unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    For results that several later steps use: they are not computed again, and
    a lost executor rereads them instead of repeating the work.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, which are counted; else as it is.

    For joins that would otherwise shuffle whole texts.  ``df`` should be a stored table.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

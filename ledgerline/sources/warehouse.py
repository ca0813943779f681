"""Warehouse tables: read the stored rows and append new ones.

Three stores share one interface:

* ``ParquetWarehouse``: a folder of append-only load directories, optionally on
  top of seed tables that already exist elsewhere.  Each append is one Spark
  write job into a new directory; a directory counts only once its job has
  committed (``_SUCCESS``), so a failed or retried job never leaves half a load.
* ``TableWarehouse``: a catalog table, appended with ``saveAsTable``.  Given a
  bucket count it is created bucketed by ``dup_hash``, so the daily
  anti-join against history needs no shuffle of the history side.
* ``JdbcWarehouse``: a database table through Spark's JDBC source.  Reads are
  split by the first hex digit of ``dup_hash``; appends go out from staged
  Parquet, partitioned by ``dup_hash`` so equal keys commit together.

A table that does not exist yet reads as empty history; any other read
error is raised.

Every store keeps a log with a row for each load run.  ``ParquetWarehouse`` writes it before the load and counts a
row only once its load has committed, so the two appear together.  It can also erase rows: the remaining ones
become a new base that takes the place of all earlier loads, and erased authors stay on a list that later loads consult.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import nfc, strip_space
from ..schemas import LOAD_LOG, WAREHOUSE, WAREHOUSE_COLUMNS
from ..session import hadoop_fs, list_children, path_exists, work_folder


class Warehouse:
    """Append-only store of keyed rows (``dup_hash``, the seven columns, ``concatenated``)."""

    spark: SparkSession

    def read(self) -> DataFrame:
        raise NotImplementedError

    def hashes(self) -> DataFrame:
        """The ``dup_hash`` column only; the scan reads nothing else."""
        return self.read().select("dup_hash")

    def append(self, df: DataFrame, log: DataFrame | None = None) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from where they were stored.

        ``log`` holds the rows (``LOAD_LOG``) that describe this load.
        """
        raise NotImplementedError

    def write_log(self, log: DataFrame) -> None:
        """Keep log rows of runs that append nothing."""
        raise NotImplementedError

    def log(self) -> DataFrame:
        """One row per load run."""
        raise NotImplementedError

    def admitted(self, rows: DataFrame, own: Column | bool = True) -> DataFrame:
        """Those of ``rows`` that may be loaded: all, unless their author was erased.

        ``own`` tells which rows are meant for this warehouse; the others stay.
        """
        return rows

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], WAREHOUSE)


def author_name(author: str | Column) -> Column:
    """A comment author's handle as it is compared: NFC, without whitespace at the ends."""
    return strip_space(nfc(author))


STORED_LOG = T.StructType([*LOAD_LOG.fields, T.StructField("load", T.StringType())])
# Stands for the load of runs that append nothing.
NO_LOAD = "none"


@dataclass
class ParquetWarehouse(Warehouse):
    spark: SparkSession
    root: str
    seed_paths: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    def _committed(self, folder: str) -> list[str]:
        names = list_children(self.spark, f"{self.root}/{folder}")
        return [name for name in names if path_exists(self.spark, f"{self.root}/{folder}/{name}/_SUCCESS")]

    def replaced(self) -> list[str]:
        """Folders whose rows live on in the newest base; their owner may delete them."""
        bases = self._committed("bases")
        if not bases:
            return []
        held = self.spark.read.schema("path string").json(f"{self.root}/replaced/{bases[-1]}")
        return [row.path for row in held.collect()]

    def read(self, except_writer: str | None = None) -> DataFrame:
        """All rows, or all but those that ``except_writer`` appended with ``append_numbered`` since the last erasure."""
        loads = [name for name in self._committed("loads") if not (except_writer and name.startswith(f"{except_writer}-"))]
        paths = [*self.seed_paths, *(f"{self.root}/loads/{name}" for name in loads)]
        replaced = set(self.replaced())
        paths = [f"{self.root}/bases/{name}" for name in self._committed("bases")[-1:]] + [p for p in paths if p not in replaced]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.empty()
        return self.spark.read.schema(WAREHOUSE).parquet(*paths)

    def new_load(self, label: str | None = None) -> str:
        """A new name for a load, in the order of time."""
        name = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        return f"{name}-{label}" if label else name

    def append(self, df: DataFrame, log: DataFrame | None = None) -> DataFrame:
        name = self.new_load()
        if log is not None:
            self.write_log(log, name)
        path = f"{self.root}/loads/{name}"
        df.select(*WAREHOUSE_COLUMNS).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(WAREHOUSE).parquet(path)

    def append_numbered(self, df: DataFrame, writer: str, number: int, log: DataFrame | None = None) -> None:
        """Append ``df`` as load ``number`` of ``writer``; the same load written again takes the place of the first."""
        if log is not None:
            self.write_log(log, f"{writer}-{number}")
        df.select(*WAREHOUSE_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/loads/{writer}-{number}")

    def adopt(self, folder: str, name: str) -> str:
        """Append a folder of Parquet files with the warehouse columns by moving it into the loads as ``name``.

        The folder must be one this job wrote and no longer needs, on the
        warehouse's filesystem.  Its commit marker is written first and the
        move is one rename, so the load appears whole or not at all.
        """
        fs, src = hadoop_fs(self.spark, folder)
        fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(src, "_SUCCESS"), True).close()
        dst_path = f"{self.root}/loads/{name}"
        _, dst = hadoop_fs(self.spark, dst_path)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not move {folder} into {dst_path}")
        return dst_path

    def write_log(self, log: DataFrame, load: str | Column = NO_LOAD) -> None:
        """Keep log rows, each to be counted once its ``load`` (a name, or a column of names) has committed.

        Rows written again for the same load take the place of the first; those without a load are added.
        """
        added = load is NO_LOAD
        writer = log.withColumn("load", F.lit(load) if isinstance(load, str) else load).coalesce(1).write.partitionBy("load")
        if added:
            writer.mode("append").parquet(f"{self.root}/log")
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/log")

    def log(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/log"):
            return self.spark.createDataFrame([], LOAD_LOG)
        # One short name per load.
        names = self.spark.createDataFrame([(name,) for name in [*self._committed("loads"), NO_LOAD]], "load string")
        rows = self.spark.read.schema(STORED_LOG).parquet(f"{self.root}/log")
        return rows.join(names, "load", "left_semi").select(*LOAD_LOG.names)

    def admitted(self, rows: DataFrame, own: Column | bool = True) -> DataFrame:
        path = f"{self.root}/erased_authors"
        if not path_exists(self.spark, path):
            return rows
        erased = self.spark.read.schema("author string").parquet(path).distinct()
        name = F.when(F.lit(own) if own is True else own, F.col("c_author"))
        kept = rows.withColumn("_author", author_name(name)).join(erased, F.col("_author") == F.col("author"), "left_anti")
        return kept.select(*rows.columns)

    def erase_authors(self, authors: DataFrame) -> None:
        """Drop all rows of ``authors`` (column ``author``, as ``author_name`` gives it), and refuse such rows from now on.

        The list is stored first: an erasure that fails half-way is completed by running it again.  Files of
        the tables and loads that the new base replaces stay where they are; ``replaced`` lists them.
        """
        authors.select("author").write.mode("append").parquet(f"{self.root}/erased_authors")
        held = [(path,) for path in dict.fromkeys([*self.replaced(), *self.seed_paths, *(f"{self.root}/loads/{n}" for n in self._committed("loads"))])]
        name = self.new_load()
        self.spark.createDataFrame(held, "path string").coalesce(1).write.json(f"{self.root}/replaced/{name}")
        self.admitted(self.read()).write.parquet(f"{self.root}/bases/{name}")


@dataclass
class TableWarehouse(Warehouse):
    spark: SparkSession
    name: str
    buckets: int | None = None

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            return self.empty()
        return self.spark.table(self.name).select(*WAREHOUSE_COLUMNS)

    def append(self, df: DataFrame, log: DataFrame | None = None) -> DataFrame:
        staged = stage(self.spark, df.select(*WAREHOUSE_COLUMNS), "table-append")
        if self.spark.catalog.tableExists(self.name):
            # insertInto keeps the table's own layout (its buckets, if any).
            cols = self.spark.table(self.name).columns
            staged.select(*cols).write.insertInto(self.name)
        else:
            writer = staged.write.mode("append")
            if self.buckets:
                writer = writer.bucketBy(self.buckets, "dup_hash").sortBy("dup_hash")
            writer.saveAsTable(self.name)
        if log is not None:
            self.write_log(log)
        return staged

    def write_log(self, log: DataFrame) -> None:
        log.coalesce(1).write.mode("append").saveAsTable(f"{self.name}_load_log")

    def log(self) -> DataFrame:
        name = f"{self.name}_load_log"
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else self.spark.createDataFrame([], LOAD_LOG)


# SQL states for a table that does not exist: PostgreSQL, Derby, and the general one.
MISSING_TABLE_STATES = {"42P01", "42X05", "42S02"}


def sql_state(exc: BaseException) -> str | None:
    """SQL state of the database error behind ``exc``, if there is one."""
    error = getattr(getattr(exc, "_origin", None) or exc, "java_exception", None) or getattr(exc, "_origin", None)
    while error is not None:
        if any(c.getName() == "java.sql.SQLException" for c in _classes(error)):
            return error.getSQLState()
        error = error.getCause()
    return None


def _classes(error):
    kind = error.getClass()
    while kind is not None:
        yield kind
        kind = kind.getSuperclass()


# Read split of a JDBC table: one partition per leading hex digit of dup_hash.
HEX_DIGITS = "0123456789abcdef"


@dataclass
class JdbcWarehouse(Warehouse):
    spark: SparkSession
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    write_partitions: int = 8

    def _read(self, table: str, predicates: list[str]) -> DataFrame | None:
        try:
            return self.spark.read.jdbc(self.url, table, predicates=predicates, properties=self.properties)
        except Exception as exc:
            if sql_state(exc) in MISSING_TABLE_STATES:
                return None
            raise

    def read(self) -> DataFrame:
        # Spark creates the columns as quoted identifiers, so the split quotes them too.
        # The parts are disjoint and cover every row: one per leading hex digit, nulls,
        # and anything else.
        by_digit = [f"\"dup_hash\" LIKE '{d}%'" for d in HEX_DIGITS]
        df = self._read(self.table, by_digit + ['"dup_hash" IS NULL', f"NOT ({' OR '.join(by_digit)})"])
        if df is None:
            return self.empty()
        return df.select(*[df[c].cast("string").alias(c) for c in WAREHOUSE_COLUMNS])

    def append(self, df: DataFrame, log: DataFrame | None = None) -> DataFrame:
        staged = stage(self.spark, df.select(*WAREHOUSE_COLUMNS), "jdbc-append")
        props = {"createTableColumnTypes": "dup_hash VARCHAR(64)", **self.properties}
        (
            staged.repartition(self.write_partitions, "dup_hash")
            .write.mode("append")
            .jdbc(self.url, self.table, properties=props)
        )
        if log is not None:
            self.write_log(log)
        return staged

    def write_log(self, log: DataFrame) -> None:
        log.coalesce(1).write.mode("append").jdbc(self.url, f"{self.table}_load_log", properties=self.properties)

    def log(self) -> DataFrame:
        rows = self._read(f"{self.table}_load_log", ["1 = 1"])
        return self.spark.createDataFrame([], LOAD_LOG) if rows is None else rows.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_LOG.fields])


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it read back.

    Staging fixes the rows before they are appended: the result can then be
    counted and returned after the target table has changed, and a retried
    write repeats the same rows.
    """
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)



"""Session settings and the shared work folder.

Jobs that must materialize intermediate results (staged appends, lineage
cuts, stream checkpoints) write them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  The library never
picks a machine-local folder itself.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import SparkSession

# Settings a job over the batch tables wants; callers building their own
# session can pass these to ``SparkSession.builder.config``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024, cores: int | None = None) -> dict[str, str]:
    """Partition sizing for a job reading ``input_bytes``: splits and shuffle partitions of ~``partition_bytes``.

    Shuffle partitions start at one per ``partition_bytes`` of input (at least
    twice the cores, when given) and AQE coalesces the small ones and splits
    skewed ones at run time, so every task's share fits executor memory.
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    if cores:
        partitions = max(partitions, 2 * cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (the context's checkpoint folder).

    Raises when it is absent on a cluster: without a shared folder a job that
    stages data cannot survive the loss of the machine that wrote it.  In
    local mode a new local folder is used.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # One machine runs every task in local mode, so its own folder is shared by all of them.
        import tempfile

        root = tempfile.mkdtemp(prefix="ledgerline-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s cluster.

    Zips the package in memory, writes the archive to the shared work folder
    through the Hadoop FileSystem API (so any shared filesystem works) and
    adds it with ``addPyFile`` (once per SparkContext).  Clusters that install
    the package on every node do not need this.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ledgerline_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{work_folder(spark, 'library')}/ledgerline.zip"
    fs, path = hadoop_fs(spark, target)
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(str(path))
    sc._ledgerline_shipped = True
    # Workers can now import the package: send its functions by reference again,
    # which keeps every task's pickled closure small.
    try:
        from pyspark import cloudpickle

        cloudpickle.unregister_pickle_by_value(sys.modules["ledgerline"])
    except (ImportError, AttributeError, ValueError, KeyError):
        pass

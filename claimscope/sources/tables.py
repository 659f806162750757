"""Table access and the folders where jobs write their stages.

Every job writes each stage as Parquet before the next stage reads it. That
cuts the lineage (a lost executor recomputes from the last written stage, not
from the raw scan) and it is the hand-off between stages. Stage folders live
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Tables with more scan splits are never dealt out anew before the work starts.
SMALL_SPLITS = 4


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Reads the Parquet table ``name`` from the folder ``data_dir``.

    With ``spread``, a table of at most ``SMALL_SPLITS`` scan splits (a few
    hundred MB) is spread round-robin over the cluster's cores, so row-level
    work before the first shuffle is not left to a single task. Larger tables
    are read as they are, however many cores there are. Use ``spread=False``
    where row order matters.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Deals a table of at most ``SMALL_SPLITS`` partitions over the cluster's cores; others keep their partitions."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() <= min(SMALL_SPLITS, target - 1) else df


def scan_claims(spark: SparkSession, source: str) -> DataFrame:
    """Scans a claims table given either as a catalog table name or a Parquet path."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local session without one gets a fresh folder of
    its own; a cluster session without one is an error, since a machine-local
    folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; claimscope writes its stages to that shared folder"
        )
    root = tempfile.mkdtemp(prefix="claimscope-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/claimscope/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at the new path ``path`` and reads it back.

    The result's lineage starts at the written files. An existing path is never
    replaced (the write fails): a rerun writes to a fresh folder, and the newer
    table supersedes the older one. Zstandard makes claim tables about a third
    smaller than Spark's default codec, in no more time.
    """
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """The finished table at ``path`` or at a retry sibling ``path.<id>``, if any."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        return path
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}.*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    for status in sorted(found, key=lambda s: s.getPath().getName()):
        candidate = status.getPath().toString()
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def fresh_path(spark: SparkSession, path: str) -> str:
    """``path`` if nothing is there yet, else a new sibling ``path.<id>`` (a rerun after a partial write)."""
    if not path_exists(spark, path):
        return path
    return f"{path}.{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI (other paths are returned unchanged)."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

"""Tables under fixed names, replaced in one step.

A new version of one or several tables is written to folders of its own first. Then one small record, which lists
the folder behind every name, makes all of them current at once. Readers take the newest record, so they see
either all old or all new tables, in this session or a later one. If two jobs finish at the same moment, the second
builds its record on the first's, so neither undoes the other's tables.

Earlier versions stay on storage, since a running query may still read them; ``outdated_folders`` lists what can go.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimscope.sources.tables import path_exists, shared_dir


def tables_root(spark: SparkSession, root: str | None = None) -> str:
    """Where the records are kept: ``root``, or a folder under the cluster's shared one."""
    return (root or f"{shared_dir(spark)}/claimscope/tables").rstrip("/")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_new_file(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a small text file; false, without a change, if ``path`` exists. Readers never see a part of it."""
    jvm = spark.sparkContext._jvm
    final, _ = _file_system(spark, path)
    draft, fs = _file_system(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(draft, final, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Exception:
        fs.delete(draft, False)
        if path_exists(spark, path):
            return False
        raise
    return True


def read_file(spark: SparkSession, path: str) -> str:
    where, fs = _file_system(spark, path)
    stream = fs.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it doesn't exist."""
    where, fs = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def _records(spark: SparkSession, root: str) -> list[str]:
    return [n for n in file_names(spark, f"{root}/versions") if n.endswith(".json")]


def current_tables(spark: SparkSession, root: str | None = None) -> dict[str, str]:
    """The folder behind each name."""
    root = tables_root(spark, root)
    records = _records(spark, root)
    return json.loads(read_file(spark, f"{root}/versions/{records[-1]}")) if records else {}


def replace_tables(spark: SparkSession, folders: Mapping[str, str], root: str | None = None) -> None:
    """Puts the written Parquet tables in ``folders`` under their names, all in one step. Other names keep their tables."""
    root = tables_root(spark, root)
    for name, folder in folders.items():
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            raise ValueError(f"the new table {name} in {folder} is not completely written")
    while True:
        records = _records(spark, root)
        known = json.loads(read_file(spark, f"{root}/versions/{records[-1]}")) if records else {}
        following = int(records[-1].removesuffix(".json")) + 1 if records else 1
        if write_new_file(spark, f"{root}/versions/{following:012d}.json", json.dumps({**known, **folders}, indent=1)):
            return


def replace_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replaces the table ``name`` by the rows of ``df``, which may come from the earlier version; returns the new table."""
    spark = df.sparkSession
    folder = f"{tables_root(spark, root)}/data/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    replace_tables(spark, {name: folder}, root)
    return spark.read.parquet(folder)


def named_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest version of the table ``name``."""
    tables = current_tables(spark, root)
    if name not in tables:
        raise ValueError(f"there is no table {name}; there are: {', '.join(sorted(tables)) or 'none'}")
    return spark.read.parquet(tables[name])


def create_views(spark: SparkSession, root: str | None = None) -> list[str]:
    """Makes every named table known to this session's SQL, as it is now."""
    tables = current_tables(spark, root)
    for name, folder in tables.items():
        spark.read.parquet(folder).createOrReplaceTempView(name)
    return sorted(tables)


def outdated_folders(spark: SparkSession, root: str | None = None) -> list[str]:
    """Folders of earlier versions that no name points to any more."""
    root = tables_root(spark, root)
    ever = {folder for r in _records(spark, root) for folder in json.loads(read_file(spark, f"{root}/versions/{r}")).values()}
    return sorted(ever - set(current_tables(spark, root).values()))

"""Helpers shared by the jobs: input tables, run folders and small result shaping."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators.ranking import top_k
from claimscope.operators.stats import release_persisted

from claimscope.sources.named_tables import file_names, read_file, write_new_file
from claimscope.sources.tables import finished_copy, fresh_path, materialize, new_run_dir, path_exists, read_table, shared_dir

__all__ = ["Run", "raw_claims", "export_table", "labelled_claims", "top_k"]

RAW_TABLE = "inpatient_claims"
EXPORT_TABLE = "claims_export"
LABELLED_TABLE = "synthetic_claims"


#: In a run's folder: what the run reads and how it is set, and that it is complete.
RECORD, FINISHED = "record.json", "finished"


class Run:
    """One run of a job: a folder, and a writer for its stages."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = folder or new_run_dir(spark, job)

    @classmethod
    def restarted(cls, spark: SparkSession, job: str, **record) -> Run:
        """The newest run of ``job`` that stopped before its end and has the same record, or a new run.

        ``record`` says what the stages depend on: the input's version and the job's settings. A complete run is never used again.
        """
        jobs = f"{shared_dir(spark)}/claimscope/{job}"
        for name in reversed(file_names(spark, jobs)):
            run = cls(spark, job, f"{jobs}/{name}")
            if path_exists(spark, run.path(RECORD)) and not path_exists(spark, run.path(FINISHED)) and run.record() == record:
                return run
        run = cls(spark, job)
        run.claim(record)
        return run

    def record(self) -> dict:
        return json.loads(read_file(self.spark, self.path(RECORD)))

    def claim(self, record: dict) -> None:
        """Notes what the stages of this folder come from; raises ``ValueError`` if it holds stages of something else."""
        if not write_new_file(self.spark, self.path(RECORD), json.dumps(record)) and self.record() != record:
            raise ValueError(f"{self.folder} holds stages of another input or with other settings: {self.record()}")

    def finish(self) -> None:
        write_new_file(self.spark, self.path(FINISHED), "")

    def path(self, stage: str) -> str:
        return f"{self.folder}/{stage}"

    def write(self, df: DataFrame, stage: str, partitions: int | None = None) -> DataFrame:
        """Writes a stage as Parquet and returns it read back from the files.

        A stage left half-written by an earlier attempt is not removed; the new
        copy goes to a sibling folder. Tables cached along the way are released:
        later stages read the files.
        """
        out = materialize(df, fresh_path(self.spark, self.path(stage)), partitions)
        release_persisted()
        return out

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reads stage ``name`` if a finished copy is in the folder, else builds and writes it."""
        done = finished_copy(self.spark, self.path(name))
        return self.write(build(), name) if done is None else self.spark.read.parquet(done)


def table_version(spark: SparkSession, path: str) -> list:
    """What changes when a table is written anew: its path, size, number of files and time of change. Reads no rows."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(where)
    return [path, content.getLength(), content.getFileCount(), fs.getFileStatus(where).getModificationTime()]


def input_version(spark: SparkSession, data_dir: str, name: str) -> list:
    return table_version(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_TABLE)


def labelled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELLED_TABLE)

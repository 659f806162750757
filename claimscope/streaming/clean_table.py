"""The clean claims table, kept up to date from the cleaning log.

An update reads only log files that no earlier update has read. New clean rows become one more part of the table. If a negative
segment arrives for claims that are already in the table, only the parts that hold them are written anew, without them. The ids of
all negative claims are kept, so later segments of those claims never get in. Each update ends with one small record that
lists the parts, so readers see the table before it or after it, and an update that stopped halfway has changed nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from claimscope.schema import CLEAN_SCHEMA, EXPORT_COLUMNS
from claimscope.sources.named_tables import file_names, read_file, write_new_file
from claimscope.sources.tables import materialize

NEGATIVE = "_negative"
KEPT = "_kept"
LOG_SCHEMA = StructType([*CLEAN_SCHEMA.fields, StructField(NEGATIVE, BooleanType()), StructField(KEPT, BooleanType())])


def _records(spark: SparkSession, table: str) -> list[dict]:
    names = [n for n in file_names(spark, f"{table}/versions") if n.endswith(".json")]
    return [json.loads(read_file(spark, f"{table}/versions/{n}")) for n in names]


def clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean claims as of the last update."""
    records = _records(spark, table)
    parts = records[-1]["parts"] if records else []
    return spark.read.schema(CLEAN_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], CLEAN_SCHEMA)


def without_claims(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose claim id isn't in ``ids``; a NULL id matches a NULL id."""
    ids = ids.select(F.col("CLM_ID").alias("_id"))
    return rows.join(ids, rows["CLM_ID"].eqNullSafe(ids["_id"]), "left_anti")


def parts_with(spark: SparkSession, parts: list[str], ids: DataFrame) -> list[str]:
    """The parts that hold a row of one of the claims ``ids``."""
    ids = ids.select(F.col("CLM_ID").alias("_id"))
    rows = spark.read.parquet(*parts).select("CLM_ID", F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("_part"))
    hit = {r["_part"].rsplit("/", 2)[-2] for r in rows.join(ids, rows["CLM_ID"].eqNullSafe(ids["_id"]), "left_semi").select("_part").distinct().collect()}
    return [p for p in parts if p.rsplit("/", 2)[-2] in hit]


def update_clean_table(spark: SparkSession, log_path: str, table: str) -> DataFrame:
    """Brings the table in the folder ``table`` up to the cleaning log at ``log_path``, and returns it."""
    records = _records(spark, table)
    read = {f for r in records for f in r["files"]}
    parts, negatives = (records[-1]["parts"], records[-1]["negatives"]) if records else ([], [])
    files = sorted(set(spark.read.schema(LOG_SCHEMA).parquet(log_path).inputFiles()) - read)
    if not files:
        return clean_table(spark, table)
    new = spark.read.schema(LOG_SCHEMA).parquet(*files)
    folder = f"{table}/data/{uuid.uuid4().hex}"
    late = materialize(new.where(F.col(NEGATIVE)).select("CLM_ID").distinct(), f"{folder}/negatives")
    known = spark.read.schema(late.schema).parquet(*negatives, f"{folder}/negatives")
    materialize(without_claims(new.where(F.col(KEPT)).select(*EXPORT_COLUMNS), known), f"{folder}-new/rows")
    outdated = parts_with(spark, parts, late) if parts and not late.isEmpty() else []
    following = [p for p in parts if p not in outdated] + [f"{folder}-new/rows"]
    if outdated:
        materialize(without_claims(spark.read.schema(CLEAN_SCHEMA).parquet(*outdated), late), f"{folder}-rest/rows")
        following.append(f"{folder}-rest/rows")
    record = {"parts": following, "negatives": [*negatives, f"{folder}/negatives"], "files": files}
    if not write_new_file(spark, f"{table}/versions/{len(records) + 1:012d}.json", json.dumps(record)):
        return update_clean_table(spark, log_path, table)  # another update was faster; go on from its table
    return clean_table(spark, table)

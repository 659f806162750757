"""Streaming cleaning, billing-velocity counts, duplicate-billing alerts and the quality profile.

Cleaning cannot be decided row by row: a negative segment that arrives months
late removes every earlier segment of its claim. The stream therefore appends
each typed row to an event log (Spark's exactly-once file sink) with two
marks: whether the row survives the physician rule, and whether it carries a
negative amount. The clean table is the kept rows whose claim id has no
negative row anywhere in the log, so late arrivals count exactly as in the batch
job; ``clean_table`` keeps it up to date without reading old log files again.
Duplicate alerts are read from a log of arriving claims.

Billing-velocity counts are maintained incrementally: every micro-batch writes
how many rows it adds per claim, provider and day and, when a negative row
arrives, takes back what the claim had counted. The counts are the sums of those
changes.

The quality profile is a plain running aggregate: Spark keeps the totals in
the query's state store and every micro-batch writes the current row to its
own folder, the newest committed one being the current profile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimscope.functions import parse_number
from claimscope.operators import features, quality
from claimscope.operators.cleaning import all_physicians_blank, export_claims, fill_blank, keep_claim_columns
from claimscope.operators.stats import keep_cached, release_persisted
from claimscope.schema import AMOUNT_COLUMNS, EXPORT_COLUMNS, RAW_SCHEMA
from claimscope.sources.named_tables import file_names
from claimscope.sources.tables import path_exists
from claimscope.streaming.clean_table import KEPT, NEGATIVE, without_claims

DUP_KEYS = ["DESYNPUF_ID", "ICD9_DGNS_CD_1", "CLM_DRG_CD"]


def read_landing(spark: SparkSession, landing: str, schema=RAW_SCHEMA, files_per_batch: int = 1) -> DataFrame:
    """Streams Parquet files from ``landing`` in arrival (file time) order, ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def cleaning_events(raw: DataFrame) -> DataFrame:
    """Typed rows marked as kept (some physician present) and/or negative (a negative amount).

    Rows that are neither cannot affect the clean table and are not logged.
    """
    negative = None
    for c in AMOUNT_COLUMNS:
        term = F.coalesce(parse_number(c) < 0, F.lit(False))
        negative = term if negative is None else (negative | term)
    marked = keep_claim_columns(raw).withColumns({NEGATIVE: negative, KEPT: ~all_physicians_blank()})
    typed = export_claims(fill_blank(marked), carry=[NEGATIVE, KEPT])
    return typed.where(F.col(KEPT) | F.col(NEGATIVE))


def start_event_log(events: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends ``events`` to the Parquet log at ``log_path`` (exactly once, resumable)."""
    writer = events.writeStream.format("parquet").option("path", log_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_clean_claims(raw_stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the cleaning stream: raw rows in, marked typed rows appended to the event log."""
    return start_event_log(cleaning_events(raw_stream), log_path, checkpoint, available_now)


def clean_claims_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The current clean claims, computed from the whole log: kept rows whose claim id has no negative row in it.

    ``clean_table.update_clean_table`` keeps the same rows as a table, and reads only what is new in the log.
    """
    log = spark.read.parquet(log_path)
    return without_claims(log.where(F.col(KEPT)).select(*EXPORT_COLUMNS), log.where(F.col(NEGATIVE)).select("CLM_ID").distinct())


def provider_daily_counts_table(spark: SparkSession, log_path: str) -> DataFrame:
    """Current claims per provider per start day, computed from the cleaning event log."""
    return features.provider_daily_counts(clean_claims_table(spark, log_path))


CHANGE_SCHEMA = "CLM_ID string, PRVDR_NUM string, CLM_FROM_DT date, d_rows long, _negative boolean"


def written_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """One finished folder per micro-batch under ``root``, of those earlier than ``before`` if it is given. Attempts at a batch hold the same rows."""
    found = []
    for batch in file_names(spark, root):
        if before is None or int(batch.removeprefix("batch-")) < before:
            attempts = [f"{root}/{batch}/{name}" for name in file_names(spark, f"{root}/{batch}")]
            found += [path for path in attempts if path_exists(spark, f"{path}/_SUCCESS")][:1]
    return found


def count_changes(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """What new ``events`` change in the counted rows per claim, provider and day, given the ``earlier`` changes.

    A claim's rows count until a negative row of it arrives. Then a mark says that it is negative, what was counted is taken back,
    and nothing of it counts any more. NULL claim ids are one claim here, as in the batch job.
    """
    place = ["CLM_ID", "PRVDR_NUM", "CLM_FROM_DT"]
    marked = earlier.where(F.col(NEGATIVE)).select("CLM_ID")
    negative = keep_cached(without_claims(events.where(F.col(NEGATIVE)).select("CLM_ID").distinct(), marked))
    countable = events.where(F.col(KEPT) & F.col("PRVDR_NUM").isNotNull() & F.col("CLM_FROM_DT").isNotNull())
    new = without_claims(countable, marked.union(negative)).groupBy(*place).agg(F.count("*").alias("d_rows"))
    changes = new.withColumn(NEGATIVE, F.lit(False))
    if negative.isEmpty():
        return changes
    ids = negative.select(F.col("CLM_ID").alias("_id"))
    counted = earlier.where(~F.col(NEGATIVE)).join(ids, F.col("CLM_ID").eqNullSafe(F.col("_id")), "left_semi")
    back = counted.groupBy(*place).agg((-F.sum("d_rows")).alias("d_rows")).withColumn(NEGATIVE, F.lit(False))
    marks = negative.select("CLM_ID", F.lit(None).cast("string"), F.lit(None).cast("date"), F.lit(0).cast("long"), F.lit(True))
    return changes.union(back).union(marks)


def start_provider_daily_counts(raw_stream: DataFrame, delta_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintains billing-velocity counts incrementally as raw claims arrive.

    Each micro-batch is cleaned row by row and writes its count changes to a folder of its own under ``delta_path``. A batch that is
    repeated after a stop counts once. Late rows count in their own start day, and no day is closed early.
    """
    events = cleaning_events(raw_stream).select("CLM_ID", "PRVDR_NUM", "CLM_FROM_DT", NEGATIVE, KEPT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = written_batches(spark, delta_path, batch_id)
        earlier = spark.read.schema(CHANGE_SCHEMA).parquet(*before) if before else spark.createDataFrame([], CHANGE_SCHEMA)
        changes = count_changes(keep_cached(batch), earlier)
        changes.write.parquet(f"{delta_path}/batch-{batch_id:012d}/{uuid.uuid4().hex}")
        release_persisted()

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def provider_daily_counts_from_deltas(spark: SparkSession, delta_path: str) -> DataFrame:
    """The current counts: count changes added per (provider, day); days left with no rows drop out."""
    written = written_batches(spark, delta_path)
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(*written) if written else spark.createDataFrame([], CHANGE_SCHEMA)
    return (
        changes.where(~F.col(NEGATIVE)).groupBy("PRVDR_NUM", "CLM_FROM_DT")
        .agg(F.sum("d_rows").alias("rows"), F.sum(F.when(F.col("CLM_ID").isNotNull(), F.col("d_rows")).otherwise(0)).alias("claim_ct"))
        .where(F.col("rows") > 0)
        .select("PRVDR_NUM", "CLM_FROM_DT", F.col("claim_ct").cast("long").alias("claim_ct"))
    )


def start_claim_log(claims_stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends the duplicate-billing keys of arriving claims to a log (exactly once, resumable)."""
    keyed = claims_stream.select("CLM_ID", *DUP_KEYS, "CLM_FROM_DT")
    return start_event_log(keyed, log_path, checkpoint, available_now)


def duplicate_alerts_table(spark: SparkSession, log_path: str) -> DataFrame:
    """One alert per claim with at least one partner: same patient, diagnosis and DRG within five days.

    partner_ct counts the partners that have arrived so far; both dates must be present.
    """
    log = spark.read.parquet(log_path)
    return features.duplicate_billing_candidates(log).withColumnRenamed("patient_dx_drg_dup_ct", "partner_ct")


def start_quality_profile(raw_stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the raw-claims profile current: running totals in the state store, one folder per batch."""
    profile = quality.quality_profile(raw_stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.parquet(f"{out_root}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    writer = (
        profile.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_profile(spark: SparkSession, out_root: str) -> DataFrame:
    """The profile written by the newest committed micro-batch."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    if fs.exists(root):
        for batch in sorted((s.getPath() for s in fs.listStatus(root)), key=lambda p: p.getName(), reverse=True):
            for attempt in fs.listStatus(batch):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                    best = attempt.getPath().toString()
                    break
            if best:
                break
    if best is None:
        return spark.createDataFrame([], ", ".join(f"{c} bigint" for c in quality.PROFILE_COLUMNS))
    return spark.read.parquet(best).select(*quality.PROFILE_COLUMNS)

"""Jobs on the raw claims table: profiling, cleaning, summaries and raw-data features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import cleaning, features, quality, summaries
from claimscope.operators.cleaning import clean_claims
from claimscope.plans.common import Run, raw_claims
from claimscope.schema import RAW_COLUMNS
from claimscope.sources.csv import write_csv
from claimscope.sources.named_tables import named_table, replace_tables

#: Names under which the database step leaves its tables; every run replaces them.
WORKING_TABLE, CLEANED_TABLE = "project_clean", "project_v2"
DIAGNOSIS_TABLE, PROVIDER_TABLE = "diagnosisFREQUENCY", "claimcountProvider"
EXPORTED_TABLE = "clean_claims"


def run_cleaning(spark: SparkSession, raw: DataFrame, run: Run, export: bool = False) -> DataFrame:
    """Writes the typed clean table and returns it read back from Parquet.

    With ``export`` (the database step in full), the raw profile is computed and
    written before cleaning starts, and the clean table is also written as a
    15-column CSV export with a header row, and the table ``clean_claims`` is
    replaced by it. The Parquet table is the hand-off to the feature, rule and
    summary jobs.
    """
    if export:
        run.write(quality.quality_profile(raw), "raw_profile")
    clean = run.stage("clean_claims", lambda: clean_claims(raw))
    if export:
        write_csv(clean, run.path("claims_export_csv"))
        replace_tables(spark, {EXPORTED_TABLE: run.path("clean_claims")})
    return clean


def cleaned(spark: SparkSession, data_dir: str, job: str, run: Run | None = None) -> tuple[Run, DataFrame]:
    run = run or Run(spark, job)
    return run, run_cleaning(spark, raw_claims(spark, data_dir), run)


def raw_claims_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, negative amounts and unparseable amounts or stays in the raw claims."""
    run = Run(spark, "raw_claims_quality_profile")
    return run.write(quality.quality_profile(raw_claims(spark, data_dir)), "raw_profile")


def clean_claims_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 15-column clean claims table, written as Parquet and as a CSV export."""
    run = Run(spark, "clean_claims_export")
    return run_cleaning(spark, raw_claims(spark, data_dir), run, export=True)


def cleaning_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in, rows removed by each cleaning rule, clean rows out."""
    run = Run(spark, "cleaning_row_audit")
    return run.write(cleaning.cleaning_audit(raw_claims(spark, data_dir)), "audit")


def negative_claim_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows removed because their claim id has a negative amount on some row."""
    raw = raw_claims(spark, data_dir)
    run = Run(spark, "negative_claim_quarantine")
    return run.write(cleaning.negative_claim_rows(raw).select(*RAW_COLUMNS), "quarantine")


def blank_physician_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped because all three physicians are blank (after the negative-claim rule)."""
    raw = raw_claims(spark, data_dir)
    kept = cleaning.drop_negative_claims(raw)
    run = Run(spark, "blank_physician_rows")
    return run.write(cleaning.blank_physician_rows(kept).select(*RAW_COLUMNS), "blank_physician_rows")


def _kept_text_rows(raw: DataFrame) -> DataFrame:
    """Rows kept by the negative-claim and blank-physician rules, still as text."""
    return cleaning.drop_all_blank(cleaning.drop_negative_claims(raw))


def payment_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per payment range, with the database summary's rules on the text amount."""
    kept = _kept_text_rows(raw_claims(spark, data_dir))
    run = Run(spark, "payment_range_counts")
    return run.write(summaries.payment_range_counts(kept), "payment_ranges")


def diagnosis_patient_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per primary diagnosis among clean claims; replaces the summary table of that name."""
    run, clean = cleaned(spark, data_dir, "diagnosis_patient_frequency")
    out = run.write(summaries.diagnosis_frequency(clean), "diagnosis_frequency")
    replace_tables(spark, {DIAGNOSIS_TABLE: run.path("diagnosis_frequency")})
    return out.orderBy(F.desc("patient_frequency"))


def provider_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims per provider among clean claims; replaces the summary table of that name."""
    run, clean = cleaned(spark, data_dir, "provider_claim_counts")
    out = run.write(summaries.provider_claim_counts(clean), "provider_claim_counts")
    replace_tables(spark, {PROVIDER_TABLE: run.path("provider_claim_counts")})
    return out.orderBy(F.desc("claim_count"))


def database_preprocessing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles, cleans, exports and summarises the raw claims, and replaces the four tables that this leaves.

    ``project_clean`` holds all rows as text, ``project_v2`` the cleaned ones, still as text, and the other two count patients per
    diagnosis and claims per provider. All four change in one step, after the export is written. Returns the
    rows found under each name.
    """
    run = Run(spark, "database_preprocessing_run")
    raw = raw_claims(spark, data_dir)
    run.write(quality.quality_profile(raw), "raw_profile")
    working = run.write(cleaning.keep_claim_columns(raw), WORKING_TABLE)
    clean = run.write(cleaning.fill_blank(_kept_text_rows(working)), CLEANED_TABLE)
    write_csv(cleaning.export_claims(clean), run.path("claims_export_csv"))
    run.write(summaries.diagnosis_frequency(clean), DIAGNOSIS_TABLE)
    run.write(summaries.provider_claim_counts(clean), PROVIDER_TABLE)
    names = [WORKING_TABLE, CLEANED_TABLE, DIAGNOSIS_TABLE, PROVIDER_TABLE]
    replace_tables(spark, {name: run.path(name) for name in names})
    counts = [named_table(spark, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name in names]
    return reduce(DataFrame.unionByName, counts)


def approx_payment_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate payment quartiles of the clean claims (rank error at most n / 10000)."""
    run, clean = cleaned(spark, data_dir, "approx_payment_quartile_edges")
    return run.write(summaries.approx_quartiles(clean), "quartiles")


def approx_diagnosis_patient_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per primary diagnosis (HyperLogLog++, 1% relative sd)."""
    run, clean = cleaned(spark, data_dir, "approx_diagnosis_patient_frequency")
    return run.write(summaries.approx_diagnosis_frequency(clean), "diagnosis_frequency")


def approx_provider_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct claims per provider (HyperLogLog++, 1% relative sd)."""
    run, clean = cleaned(spark, data_dir, "approx_provider_claim_counts")
    return run.write(summaries.approx_provider_claim_counts(clean), "provider_claim_counts")


def raw_features(spark: SparkSession, data_dir: str, job: str, run: Run | None = None) -> tuple[Run, DataFrame]:
    run, clean = cleaned(spark, data_dir, job, run)
    return run, run.stage("claim_features", lambda: features.claim_features(clean))


def raw_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the cleaned raw claims, one row per clean row."""
    _, feats = raw_features(spark, data_dir, "raw_claim_features")
    return feats


def payment_outliers_assigned_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims paid at least three deviations above their DRG, leaving out DRG 000 and 'Unknown'."""
    _, feats = raw_features(spark, data_dir, "payment_outliers_assigned_drg")
    return feats.where(
        (F.col("payment_zscore_in_drg") >= 3) & ~F.col("CLM_DRG_CD").isin("000", "Unknown")
    ).select("CLM_ID", "DESYNPUF_ID", "PRVDR_NUM", "CLM_DRG_CD", "CLM_PMT_AMT", "payment_zscore_in_drg")


def raw_duplicate_billing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw claim rows with another row of the same patient, diagnosis and DRG within five days."""
    run, clean = cleaned(spark, data_dir, "raw_duplicate_billing_candidates")
    return run.write(features.duplicate_billing_candidates(clean), "candidates")


def raw_top_payment_outliers_in_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty cleaned raw claim rows paid most above their DRG peers (ties by claim id)."""
    from claimscope.operators.ranking import top_k

    _, feats = raw_features(spark, data_dir, "raw_top_payment_outliers_in_drg")
    return top_k(
        feats, 20,
        [F.desc("payment_zscore_in_drg"), F.asc_nulls_first("CLM_ID"), F.asc_nulls_first("DESYNPUF_ID"), F.asc("CLM_PMT_AMT")],
        ["CLM_ID", "DESYNPUF_ID", "PRVDR_NUM", "CLM_DRG_CD", "CLM_PMT_AMT", "payment_zscore_in_drg"],
    )


def provider_velocity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a provider billed far more clean claims than on its other days."""
    run, clean = cleaned(spark, data_dir, "provider_velocity_outliers")
    return run.write(features.provider_velocity_outliers(clean), "provider_velocity_outliers")


def raw_exclusive_physician_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attending-operating pairs in the cleaned raw claims that hold all of one physician's volume in that role."""
    run, clean = cleaned(spark, data_dir, "raw_exclusive_physician_pairs")
    filled = clean.na.fill("Unknown", subset=[features.AT, features.OP])
    pairs = run.write(features.physician_pair_stats(filled), "physician_pairs")
    return pairs.where(
        (F.col("concentration") == 1.0)
        & (F.col(features.AT) != F.col(features.OP))
        & (F.col(features.AT) != "Unknown")
        & (F.col(features.OP) != "Unknown")
    ).select(features.AT, features.OP, "pair_ct", "attending_ct", "operating_ct")

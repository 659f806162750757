"""Jobs on the labelled claims: features, feature reviews, and the stand-in detector path.

Labels (``is_injected_fraud``, ``fraud_pattern``) are carried through the
feature table untouched and read only by the validation steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import features, validation, voting
from claimscope.operators.physician_groups import physician_groups
from claimscope.plans.common import Run, labelled_claims, top_k
from claimscope.schema import FEATURE_COLUMNS


def labelled_features(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """Writes the labelled feature table into ``run`` and returns it read back."""
    return run.stage("claim_features", lambda: features.claim_features(labelled_claims(spark, data_dir)))


def synthetic_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven features per labelled claim, labels passed through, written as the feature table."""
    return labelled_features(spark, data_dir, Run(spark, "synthetic_claim_features"))


def drg_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DRG: rows, and count, mean and sample deviation of payment and stay."""
    run = Run(spark, "drg_peer_stats")
    return run.write(features.drg_peer_stats(labelled_claims(spark, data_dir)), "drg_peer_stats")


def top_payment_outliers_in_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty claims paid most above their DRG peers."""
    feats = labelled_features(spark, data_dir, Run(spark, "top_payment_outliers_in_drg"))
    return top_k(
        feats, 20,
        [F.desc("payment_zscore_in_drg"), F.asc("CLM_ID")],
        ["CLM_ID", "DESYNPUF_ID", "PRVDR_NUM", "CLM_DRG_CD", "CLM_PMT_AMT", "payment_zscore_in_drg"],
    )


def top_stay_outliers_in_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty claims whose stay is furthest above their DRG peers."""
    feats = labelled_features(spark, data_dir, Run(spark, "top_stay_outliers_in_drg"))
    return top_k(
        feats, 20,
        [F.desc("los_zscore_in_drg"), F.asc("CLM_ID")],
        ["CLM_ID", "PRVDR_NUM", "CLM_DRG_CD", "CLM_UTLZTN_DAY_CNT", "los_zscore_in_drg"],
    )


def provider_daily_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per provider per start day (the billing-velocity signal)."""
    run = Run(spark, "provider_daily_claim_counts")
    return run.write(features.provider_daily_counts(labelled_claims(spark, data_dir)), "provider_daily")


def physician_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered attending-operating pair: joint claims, role volumes and concentration."""
    claims = labelled_claims(spark, data_dir).na.fill("Unknown", subset=[features.AT, features.OP])
    run = Run(spark, "physician_pair_stats")
    return run.write(features.physician_pair_stats(claims), "physician_pairs")


def exclusive_physician_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where one relationship is all of a physician's volume in that role."""
    pairs = physician_pair_stats(spark, data_dir)
    return pairs.where(
        (F.col("concentration") == 1.0)
        & (F.col("AT_PHYSN_NPI") != F.col("OP_PHYSN_NPI"))
        & (F.col("AT_PHYSN_NPI") != "Unknown")
        & (F.col("OP_PHYSN_NPI") != "Unknown")
    ).select("AT_PHYSN_NPI", "OP_PHYSN_NPI", "pair_ct", "attending_ct", "operating_ct")


def physician_ring_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physician's closed group: all whom a chain of shared claims connects, with the group's size and claims."""
    run = Run(spark, "physician_ring_groups")
    return run.write(physician_groups(labelled_claims(spark, data_dir), run.path("links")), "physician_groups")


def duplicate_billing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with another claim of the same patient, diagnosis and DRG within five days."""
    run = Run(spark, "duplicate_billing_candidates")
    return run.write(features.duplicate_billing_candidates(labelled_claims(spark, data_dir)), "candidates")


def pattern_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every feature per injected pattern ('none' for unlabelled claims)."""
    feats = labelled_features(spark, data_dir, Run(spark, "pattern_feature_means"))
    return (
        feats.groupBy(F.coalesce(F.col("fraud_pattern"), F.lit("none")).alias("fraud_pattern"))
        .agg(F.count(F.lit(1)).alias("claims"), *[F.avg(c).cast("double").alias(f"mean_{c}") for c in FEATURE_COLUMNS])
        .orderBy("fraud_pattern")
    )


# The stand-in detector path: deterministic flags, so votes and validation are exact.

STANDIN = list(voting.STANDIN_MODELS)


def standin_scored(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    run = Run(spark, job)
    feats = labelled_features(spark, data_dir, run)
    return run.write(voting.standin_flags(feats), "standin_scored")


def standin_feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stand-in flags, their vote count and the labels, per claim."""
    scored = standin_scored(spark, data_dir, "standin_feature_flags")
    return scored.select(
        "CLM_ID", *[f"{m}_is_fraud" for m in STANDIN], voting.AGREEMENT, "is_injected_fraud", "fraud_pattern"
    )


def flags_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many claims each stand-in detector flags."""
    return voting.flags_per_model(standin_scored(spark, data_dir, "flags_per_model"), STANDIN)


def agreement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per number of agreeing stand-in detectors."""
    return voting.agreement_distribution(standin_scored(spark, data_dir, "agreement_distribution"))


def referral_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims flagged by at least three stand-in detectors, with their labels."""
    scored = standin_scored(spark, data_dir, "referral_list")
    return voting.referral_list(scored).select(
        "CLM_ID", "DESYNPUF_ID", "PRVDR_NUM", voting.AGREEMENT, "is_injected_fraud", "fraud_pattern"
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each stand-in detector."""
    return validation.model_metrics(standin_scored(spark, data_dir, "model_metrics"), STANDIN)


def ensemble_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and referral size at one to four stand-in votes."""
    return validation.threshold_sweep(standin_scored(spark, data_dir, "ensemble_threshold_sweep"))


def recall_by_fraud_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each injected pattern referred at three stand-in votes."""
    return validation.recall_by_pattern(standin_scored(spark, data_dir, "recall_by_fraud_pattern"))


def _standin_report(spark: SparkSession, data_dir: str, job: str) -> DataFrame | None:
    run = Run(spark, job)
    scored = run.write(voting.standin_flags(labelled_features(spark, data_dir, run)), "standin_scored")
    report = validation.validation_report(scored, STANDIN)
    if report is None:
        return None
    return run.write(report.coalesce(1), "validation_report").orderBy(
        F.array_position(F.array(*[F.lit(m) for m in STANDIN] + [F.lit(f"ensemble_agree>={t}") for t in validation.THRESHOLDS]), F.col("model"))
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-row stand-in validation report (written as a table)."""
    report = _standin_report(spark, data_dir, "validation_report")
    if report is None:
        return spark.createDataFrame([], "model string, precision double, recall double, f1 double")
    return report


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ensemble rows of the stand-in report with their vote threshold."""
    report = _standin_report(spark, data_dir, "validation_curve")
    if report is None:
        return spark.createDataFrame([], "threshold int, precision double, recall double, f1 double")
    return validation.validation_curve(report)

"""Turning scores into flags and flags into votes, and the referral list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.stats import exact_percentiles, flag_above

AGREEMENT = "model_agreement_count"

# Stand-in detectors: one claim feature each, flagged above its 95th percentile.
# They are deterministic, so voting, referral and validation can be checked exactly.
STANDIN_MODELS = {
    "payment_z": "payment_zscore_in_drg",
    "daily_count": "provider_daily_claim_ct",
    "pair_concentration": "physician_pair_concentration",
    "duplicate_count": "patient_dx_drg_dup_ct",
}


def percentile_flags(df: DataFrame, score_cols: dict[str, str], percentile: float = 95) -> DataFrame:
    """Adds ``<flag>`` = 1 where ``score`` is strictly above its exact percentile, per pair.

    ``score_cols`` maps each flag column to its score column. The thresholds are
    computed from the non-NULL scores; a NULL score is not flagged.
    """
    flags = {}
    for flag, score in score_cols.items():
        _, (t,) = exact_percentiles(df, score, [percentile / 100.0])
        flags[flag] = flag_above(F.col(score), t)
    return df.withColumns(flags)


def model_agreement(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Adds model_agreement_count, the number of flags set."""
    total = None
    for c in flag_cols:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return df.withColumn(AGREEMENT, total.cast("int"))


def standin_flags(features: DataFrame, percentile: float = 95) -> DataFrame:
    """Adds the four stand-in flags (``<model>_is_fraud``) and their vote count."""
    flagged = percentile_flags(
        features, {f"{m}_is_fraud": c for m, c in STANDIN_MODELS.items()}, percentile
    )
    return model_agreement(flagged, [f"{m}_is_fraud" for m in STANDIN_MODELS])


def flags_per_model(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """How many claims each model flags, one row per model (one aggregate over the rows)."""
    sums = df.agg(*[F.sum(F.col(f"{m}_is_fraud")).cast("long").alias(m) for m in models])
    stacked = F.stack(
        F.lit(len(models)), *[x for m in models for x in (F.lit(m), F.coalesce(F.col(m), F.lit(0)))]
    )
    return sums.select(stacked.alias("model", "flagged")).select(
        "model", F.col("flagged").cast("long").alias("flagged")
    )


def agreement_distribution(df: DataFrame) -> DataFrame:
    """Claims per observed vote count, ascending."""
    return (
        df.groupBy(F.col(AGREEMENT).cast("int").alias(AGREEMENT))
        .agg(F.count(F.lit(1)).alias("claims"))
        .orderBy(AGREEMENT)
    )


def referral_list(df: DataFrame, min_votes: int = 3) -> DataFrame:
    """Claims flagged by at least ``min_votes`` models: the list for human review."""
    return df.where(F.col(AGREEMENT) >= min_votes)

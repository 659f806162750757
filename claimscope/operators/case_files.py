"""What an investigator needs to know about each referred claim, the likely duplicates by name included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.features import DIAGNOSIS, DRG, DUPLICATE_WINDOW_DAYS, PATIENT, PROVIDER, START
from claimscope.operators.voting import AGREEMENT, referral_list

CLAIM = "CLM_ID"
#: The claims of one key and day are gathered in so many parts, so that no array holds all claims of a busy key.
PARTS = 1000


def duplicate_partners(rows: DataFrame, of: DataFrame, days: int = DUPLICATE_WINDOW_DAYS) -> DataFrame:
    """Per claim id in ``of``: the other claim ids with a row of equal patient, diagnosis and DRG that starts within ``days`` of one of its rows.

    Each claim of ``of`` asks for the calendar days around it, so rows meet by key and day: a key that holds a third of all claims is
    split over all its days. Rows without a claim id or date have no partners; claims without partners are left out.
    """
    keys = [PATIENT, DIAGNOSIS, DRG]
    dated = rows.where(F.col(START).isNotNull() & F.col(CLAIM).isNotNull()).select(CLAIM, *keys, F.unix_date(START).alias("_day"))
    near = F.explode(F.sequence(F.col("_day") - days, F.col("_day") + days)).alias("_day")
    asked = dated.join(of.select(CLAIM), CLAIM, "left_semi").select(CLAIM, *keys, near).distinct()
    part = F.pmod(F.xxhash64(CLAIM), F.lit(PARTS)).alias("_part")
    there = dated.groupBy(*keys, "_day", part).agg(F.collect_set(CLAIM).alias("_ids"))
    # Null keys are equal here, as in every count of duplicates.
    same = [asked[k].eqNullSafe(there[k]) for k in keys]
    met = asked.join(there, [*same, asked["_day"] == there["_day"]]).select(CLAIM, "_ids")
    every = F.array_distinct(F.flatten(F.collect_list("_ids")))
    found = met.groupBy(CLAIM).agg(every.alias("_ids"))
    return found.select(CLAIM, F.array_sort(F.array_remove("_ids", F.col(CLAIM))).alias("duplicate_claims"))


def referral_case_files(scored: DataFrame, min_votes: int = 3) -> DataFrame:
    """One row per claim id with a row that at least ``min_votes`` detectors flag, over all rows of that claim.

    ``scored`` holds the claim features, the diagnosis and the start day, and the votes. Returns the highest vote count, the number of
    rows, the distinct patients and providers, the highest payment and stay scores, daily provider claims and pair
    concentration, and the claims that may be duplicates of it. Rows without a claim id are left out.
    """
    referred = referral_list(scored, min_votes).where(F.col(CLAIM).isNotNull()).select(CLAIM).distinct()
    rows = scored.join(referred, CLAIM, "left_semi")
    files = rows.groupBy(CLAIM).agg(
        F.max(AGREEMENT).alias("votes"), F.count("*").alias("claim_rows"),
        F.array_sort(F.collect_set(PATIENT)).alias("patients"), F.array_sort(F.collect_set(PROVIDER)).alias("providers"),
        F.max("payment_zscore_in_drg").alias("payment_zscore"), F.max("los_zscore_in_drg").alias("stay_zscore"),
        F.max("provider_daily_claim_ct").alias("provider_day_claims"), F.max("physician_pair_concentration").alias("pair_concentration"))
    partners = duplicate_partners(scored, referred)
    none = F.array().cast("array<string>")
    return files.join(partners, CLAIM, "left").withColumn("duplicate_claims", F.coalesce("duplicate_claims", none))

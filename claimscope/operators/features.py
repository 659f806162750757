"""The seven peer-normalised claim features.

Each feature is a group statistic attached back to its rows. Groups are
aggregated first and then joined to the rows, rather than computed with a
window over the rows, so a hot key (one provider, one DRG or 'Unknown' holding
a large share of the claims) is pre-aggregated map-side and a skewed join can
be split by AQE; small group tables are broadcast after a size check.

- payment_zscore_in_drg, los_zscore_in_drg: (x - DRG mean) / DRG sample
  deviation, 0 when undefined.
- payment_per_los: payment / max(stay, 1).
- provider_daily_claim_ct: claims of the same provider on the same start day.
- same_at_op_physician: attending equals operating.
- physician_pair_concentration: the pair's share of the smaller of the two
  physicians' volumes in their roles.
- patient_dx_drg_dup_ct: other claims for the same patient, diagnosis and DRG
  starting within five days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.cleaning import fill_null_keys
from claimscope.operators.stats import DEFAULT_BROADCAST_ROWS, broadcast_if_small, keep_cached, lookup_join
from claimscope.schema import FEATURE_COLUMNS, FEATURE_ID_COLUMNS, LABEL_COLUMNS

PAY, STAY, DRG = "CLM_PMT_AMT", "CLM_UTLZTN_DAY_CNT", "CLM_DRG_CD"
PROVIDER, START = "PRVDR_NUM", "CLM_FROM_DT"
AT, OP = "AT_PHYSN_NPI", "OP_PHYSN_NPI"
PATIENT, DIAGNOSIS = "DESYNPUF_ID", "ICD9_DGNS_CD_1"
# Keys that read 'Unknown' when NULL before the physician and duplicate features.
FILLED_KEYS = [AT, OP, PATIENT, DIAGNOSIS, DRG]
DUPLICATE_WINDOW_DAYS = 5
# What the features are made from. Rows may be shuffled once per group table, so jobs pass no more columns than they keep.
FEATURE_INPUTS = [*FEATURE_ID_COLUMNS, START, DIAGNOSIS]


def drg_peer_stats(df: DataFrame, by: str = DRG, pay: str = PAY, stay: str = STAY) -> DataFrame:
    """One row per non-NULL group: row count, and count, mean and sample deviation of payment and stay.

    A deviation is NULL below two values or when it is 0.
    """
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("claim_rows"),
            F.count(pay).alias("payment_n"),
            F.avg(pay).alias("payment_mean"),
            F.nullif(F.stddev_samp(pay), F.lit(0.0)).alias("payment_sd"),
            F.count(stay).alias("stay_n"),
            F.avg(stay).alias("stay_mean"),
            F.nullif(F.stddev_samp(stay), F.lit(0.0)).alias("stay_sd"),
        )
    )


def _zscore(x: str, mean: str, sd: str):
    return F.coalesce(F.try_divide(F.col(x) - F.col(mean), F.col(sd)), F.lit(0.0))


def add_drg_zscores(df: DataFrame, by: str = DRG, no_payment_peers: Sequence[str] = (), only: str | None = None,
                    peers: DataFrame | None = None) -> DataFrame:
    """Adds payment_zscore_in_drg and los_zscore_in_drg, or ``only`` one of them (0 when the score is undefined).

    Groups listed in ``no_payment_peers`` have no payment statistics (payment
    score 0). No other score changes, since each group uses only its own rows.
    ``peers`` are the rows that the groups consist of, if they aren't those of ``df``.
    """
    stats = drg_peer_stats(df if peers is None else peers, by).select(by, "payment_mean", "payment_sd", "stay_mean", "stay_sd")
    if no_payment_peers:
        stats = stats.withColumn("payment_sd", F.when(~F.col(by).isin(list(no_payment_peers)), F.col("payment_sd")))
    joined = df.join(broadcast_if_small(stats), on=by, how="left")
    scores = {
        "payment_zscore_in_drg": _zscore(PAY, "payment_mean", "payment_sd"),
        "los_zscore_in_drg": _zscore(STAY, "stay_mean", "stay_sd"),
    }
    wanted = {only: scores[only]} if only else scores
    return joined.withColumns(wanted).drop("payment_mean", "payment_sd", "stay_mean", "stay_sd")


def payment_per_los_expr():
    """payment / max(stay, 1); a missing payment or stay stays missing."""
    stay = F.col(STAY)
    return F.col(PAY) / F.when(stay < 1, F.lit(1.0)).otherwise(stay)


def provider_daily_counts(df: DataFrame) -> DataFrame:
    """One row per (provider, start day), both non-NULL: claim_ct counts rows with a claim id."""
    return (
        df.where(F.col(PROVIDER).isNotNull() & F.col(START).isNotNull())
        .groupBy(PROVIDER, START)
        .agg(F.count("CLM_ID").alias("claim_ct"))
    )


def add_provider_daily_claim_ct(df: DataFrame) -> DataFrame:
    """Adds provider_daily_claim_ct; NULL when the provider or the start day is NULL."""
    daily = provider_daily_counts(df).withColumnRenamed("claim_ct", "provider_daily_claim_ct")
    return df.join(daily, on=[PROVIDER, START], how="left")


def physician_pair_stats(df: DataFrame) -> DataFrame:
    """Per ordered (attending, operating) pair: pair_ct, attending_ct, operating_ct, concentration.

    Expects NULL physicians already read as 'Unknown'. Counts are of rows with a
    claim id; the role totals are rolled up from the pair counts, so the rows
    are aggregated once.
    """
    pairs = keep_cached(df.groupBy(AT, OP).agg(F.count("CLM_ID").alias("pair_ct")))
    at_tot = pairs.groupBy(AT).agg(F.sum("pair_ct").alias("attending_ct"))
    op_tot = pairs.groupBy(OP).agg(F.sum("pair_ct").alias("operating_ct"))
    out = pairs.join(broadcast_if_small(at_tot), AT, "left").join(broadcast_if_small(op_tot), OP, "left")
    conc = F.when(F.col(AT) == F.col(OP), F.lit(0.0)).otherwise(
        F.try_divide(F.col("pair_ct"), F.least("attending_ct", "operating_ct")).cast("double")
    )
    return out.select(
        AT, OP,
        F.col("pair_ct").cast("long").alias("pair_ct"),
        F.col("attending_ct").cast("long").alias("attending_ct"),
        F.col("operating_ct").cast("long").alias("operating_ct"),
        conc.alias("concentration"),
    )


def add_physician_features(df: DataFrame) -> DataFrame:
    """Adds same_at_op_physician and physician_pair_concentration (physicians already filled)."""
    pairs = physician_pair_stats(df).select(
        AT, OP, F.col("concentration").alias("physician_pair_concentration")
    )
    out = df.join(broadcast_if_small(pairs), on=[AT, OP], how="left")
    return out.withColumn("same_at_op_physician", (F.col(AT) == F.col(OP)).cast("int"))


def duplicate_cells(df: DataFrame, days: int = DUPLICATE_WINDOW_DAYS) -> DataFrame:
    """Per (patient, diagnosis, DRG, start day): rows that day and rows within ``days`` either side.

    Rows are first counted per day, so the range window runs over at most one
    cell per calendar day of a key, however many claims the key holds.
    """
    keys = [PATIENT, DIAGNOSIS, DRG]
    cells = (
        df.where(F.col(START).isNotNull())
        .groupBy(*keys, START)
        .agg(F.count(F.lit(1)).alias("day_ct"))
        .withColumn("_day", F.unix_date(START))
    )
    w = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-days, days)
    return cells.withColumn("window_ct", F.sum("day_ct").over(w)).drop("_day")


def add_duplicate_count(df: DataFrame, days: int = DUPLICATE_WINDOW_DAYS) -> DataFrame:
    """Adds patient_dx_drg_dup_ct: other rows of the key starting within ``days``; 0 without a date."""
    cells = duplicate_cells(df, days).select(
        PATIENT, DIAGNOSIS, DRG, START, (F.col("window_ct") - 1).alias("patient_dx_drg_dup_ct")
    )
    out = df.join(cells, on=[PATIENT, DIAGNOSIS, DRG, START], how="left")
    return out.withColumn(
        "patient_dx_drg_dup_ct", F.coalesce(F.col("patient_dx_drg_dup_ct"), F.lit(0)).cast("long")
    )


def with_claim_features(
    claims: DataFrame, no_payment_peers: Sequence[str] = (), max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """All input columns plus the seven features; the filled keys read 'Unknown' where NULL.

    Every group table is aggregated from the input itself (not from rows that
    already carry other joins), then the tables are joined to the rows, which
    are read once: small tables are broadcast after a size check, large ones
    shuffled on their key with hot keys (a provider-day or physician pair
    holding a large share of the rows) dealt over several tasks. DRGs in
    ``no_payment_peers`` have a payment z-score of 0.

    Most provider-days hold one claim and most claims have no duplicate. Only the other groups are looked up, so
    their tables stay small and the rows need no shuffle for most of them. The scores that follow from a row and its DRG
    are added last, so no shuffle moves them.
    """
    # The DRG as it was: a missing one has no peers, not even those that read 'Unknown'.
    claims = claims.withColumn("_drg", F.col(DRG))
    daily = provider_daily_counts(claims).where(F.col("claim_ct") != 1).withColumnRenamed("claim_ct", "provider_daily_claim_ct")
    filled = fill_null_keys(claims, FILLED_KEYS)
    pairs = physician_pair_stats(filled).select(
        AT, OP, F.col("concentration").alias("physician_pair_concentration"), F.col("pair_ct").alias("_w")
    )
    cells = duplicate_cells(filled).where(F.col("window_ct") > 1).select(
        PATIENT, DIAGNOSIS, DRG, START, (F.col("window_ct") - 1).alias("patient_dx_drg_dup_ct"), F.col("day_ct").alias("_w")
    )
    total = claims.count()

    def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
        return lookup_join(rows, table, keys, "_w", total, max_broadcast_rows=max_broadcast_rows).drop("_w")

    df = look_up(claims, daily.withColumn("_w", F.col("provider_daily_claim_ct")), [PROVIDER, START])
    df = look_up(fill_null_keys(df, FILLED_KEYS), pairs, [AT, OP])
    df = look_up(df, cells, [PATIENT, DIAGNOSIS, DRG, START])
    df = df.withColumn("same_at_op_physician", (F.col(AT) == F.col(OP)).cast("int"))
    df = payment_per_los(add_drg_zscores(df, "_drg", no_payment_peers, peers=claims)).drop("_drg")
    has_day = F.col(PROVIDER).isNotNull() & F.col(START).isNotNull()
    return df.withColumns(
        {
            "provider_daily_claim_ct": F.when(has_day, F.coalesce("provider_daily_claim_ct", F.lit(1))).cast("long"),
            "patient_dx_drg_dup_ct": F.coalesce(F.col("patient_dx_drg_dup_ct"), F.lit(0)).cast("long"),
        }
    )


def claim_features(claims: DataFrame, **options) -> DataFrame:
    """The feature table: 8 identifying columns, 7 features, then labels when present.

    ``options`` go to ``with_claim_features``.
    """
    labels = [c for c in LABEL_COLUMNS if c in claims.columns]
    return with_claim_features(claims.select(*FEATURE_INPUTS, *labels), **options).select(*FEATURE_ID_COLUMNS, *FEATURE_COLUMNS, *labels)


def provider_velocity_outliers(claims: DataFrame, least_zscore: float = 3.0) -> DataFrame:
    """Provider-days whose claim count is at least ``least_zscore`` deviations above the provider's daily mean.

    Mean and sample deviation are over the provider's days with a row. The
    window holds one row per calendar day of a provider, however busy it is.
    """
    own = Window.partitionBy(PROVIDER)
    days = provider_daily_counts(claims).withColumns(
        {"mean_ct": F.avg("claim_ct").over(own), "sd_ct": F.nullif(F.stddev_samp("claim_ct").over(own), F.lit(0.0))}
    )
    score = (F.col("claim_ct") - F.col("mean_ct")) / F.col("sd_ct")
    return days.withColumn("velocity_zscore", score).where(F.col("velocity_zscore") >= least_zscore)


def duplicate_billing_candidates(claims: DataFrame) -> DataFrame:
    """Claims sharing patient, diagnosis and DRG with another claim starting within five days."""
    df = add_duplicate_count(claims.na.fill("Unknown", subset=[PATIENT, DIAGNOSIS, DRG]))
    return df.where(F.col("patient_dx_drg_dup_ct") >= 1).select(
        "CLM_ID", PATIENT, DIAGNOSIS, DRG, START, "patient_dx_drg_dup_ct"
    )


# One operator per feature, for use on their own; ``claim_features`` builds all
# seven in one plan.

def peer_stats(df: DataFrame, value: str, by: str = DRG) -> DataFrame:
    """Attaches ``<value>_peer_mean`` and ``<value>_peer_sd`` of the row's group (NULL-grouped rows get none).

    The row itself is included; a zero deviation or one of fewer than two values is NULL.
    """
    stats = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.avg(value).alias(f"{value}_peer_mean"), F.nullif(F.stddev_samp(value), F.lit(0.0)).alias(f"{value}_peer_sd"))
    )
    return df.join(broadcast_if_small(stats), on=by, how="left")


def payment_zscore_in_drg(df: DataFrame, by: str = DRG) -> DataFrame:
    """Adds payment_zscore_in_drg: (payment - DRG mean) / DRG sample deviation, 0 when undefined."""
    return add_drg_zscores(df, by, only="payment_zscore_in_drg")


def los_zscore_in_drg(df: DataFrame, by: str = DRG) -> DataFrame:
    """Adds los_zscore_in_drg, the same score for the length of stay."""
    return add_drg_zscores(df, by, only="los_zscore_in_drg")


def payment_per_los(df: DataFrame) -> DataFrame:
    """Adds payment_per_los: payment / max(stay, 1)."""
    return df.withColumn("payment_per_los", payment_per_los_expr())


def provider_daily_claim_ct(df: DataFrame) -> DataFrame:
    """Adds provider_daily_claim_ct (NULL when the provider or the start day is NULL)."""
    return add_provider_daily_claim_ct(df)


def same_at_op_physician(df: DataFrame) -> DataFrame:
    """Adds same_at_op_physician after reading NULL physicians as 'Unknown'."""
    filled = df.na.fill("Unknown", subset=[AT, OP])
    return filled.withColumn("same_at_op_physician", (F.col(AT) == F.col(OP)).cast("int"))


def physician_pair_concentration(df: DataFrame) -> DataFrame:
    """Adds physician_pair_concentration (and same_at_op_physician) after reading NULL physicians as 'Unknown'."""
    return add_physician_features(df.na.fill("Unknown", subset=[AT, OP]))


def patient_dx_drg_dup_ct(df: DataFrame, days: int = DUPLICATE_WINDOW_DAYS) -> DataFrame:
    """Adds patient_dx_drg_dup_ct after reading NULL patient, diagnosis and DRG as 'Unknown'."""
    return add_duplicate_count(df.na.fill("Unknown", subset=[PATIENT, DIAGNOSIS, DRG]), days)

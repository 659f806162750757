"""Scoring jobs: four detectors over the claim feature table, their votes, and what is built on them.

The feature table is read from its written copy and given a stable row id; the model
inputs (logged and standardised) are made from it in each pass, which costs less than a second copy.
Every model is fitted on them and saved; all scores are then added to the rows in
place (never joined back on CLM_ID, which may repeat) and written. Each flag is 1 exactly when its
score is strictly above the exact 95th percentile of that detector's non-NULL scores.

A job that stopped before its end goes on with what it had written, models included, if its
input and settings are still the same. Saved models also score later claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import case_files, clustering, isolation_forest, ocsvm, summaries, validation, voting
from claimscope.operators.detector_models import RAW_SCORES, SavedModels
from claimscope.operators.features import DIAGNOSIS, FEATURE_INPUTS, START, claim_features, with_claim_features
from claimscope.operators.detectors import (
    add_cblof, add_ecod, add_flag, add_isolation_forest, add_ocsvm, finish_isolation_forest, fit_kmeans,
)
from claimscope.operators.model_inputs import (
    FIT, ROW_ID, add_model_inputs, add_standardized, input_scaling, scaled_array, scaling_constants,
)
from claimscope.operators.physician_groups import add_group_density, physician_groups
from claimscope.plans.client_export import export_features
from claimscope.plans.common import EXPORT_TABLE, LABELLED_TABLE, RAW_TABLE, Run, input_version, labelled_claims, table_version
from claimscope.plans.labelled import labelled_features
from claimscope.plans.raw_claims import cleaned, raw_features
from claimscope.schema import FEATURE_COLUMNS, FEATURE_ID_COLUMNS, LABEL_COLUMNS, LOGGED_FEATURES, MODELS
from claimscope.sources.tables import new_run_dir, spread_small

SCORE_COLUMNS = [c for m in MODELS for c in (f"{m}_score", f"{m}_is_fraud")]

#: What a list of referred claims says about each besides its scores.
REFERRAL_COLUMNS = ["CLM_ID", "DESYNPUF_ID", "PRVDR_NUM", "CLM_DRG_CD", "CLM_PMT_AMT"]

#: What the fits depend on besides their input.
SETTINGS = {
    "trees": isolation_forest.N_TREES, "tree_rows": isolation_forest.MAX_SAMPLES, "clusters": clustering.N_CLUSTERS,
    "starts": clustering.N_STARTS, "nu": ocsvm.NU, "landmarks": ocsvm.LANDMARKS,
    "seeds": [isolation_forest.SEED, clustering.SEED, ocsvm.SEED],
}


def scoring_run(spark: SparkSession, data_dir: str, job: str, table: str) -> Run:
    """The stopped run of ``job`` on this version of ``table``, or a new one."""
    return Run.restarted(spark, job, table=input_version(spark, data_dir, table), settings=SETTINGS)


def model_inputs(features: DataFrame, run: Run) -> tuple[DataFrame, int]:
    """Writes the model-input table (row id, features, logged and standardised inputs)."""

    def build():
        with_ids = features.withColumn(ROW_ID, F.monotonically_increasing_id())
        inputs = add_model_inputs(with_ids)
        _, means, sds = scaling_constants(inputs)
        return spread_small(add_standardized(inputs, means, sds))

    inputs = run.stage("model_inputs", build)
    n_fit = inputs.where(F.col(FIT)).count()
    return inputs, n_fit


def train_detectors(features: DataFrame, run: Run, columns: Sequence[str] = FEATURE_COLUMNS,
                    logged: Sequence[str] = LOGGED_FEATURES,
                    keep: Sequence[str] | None = None) -> tuple[SavedModels, DataFrame]:
    """Fits the detectors on ``features`` and saves them with their thresholds in ``run``; also returns the rows with their raw scores.

    ``columns`` are the features that the detectors see, those in ``logged`` on a log scale. The raw scores are written with the columns
    ``keep``, or with all of ``features``. What ``run`` already holds is read, not made again.
    """
    models = SavedModels(run.spark, run.path("models"), columns, logged)
    inputs = spread_small(models.prepared(features, fit=True))
    models.fit(inputs)
    kept = features.columns if keep is None else keep
    scored = run.stage("raw_scores", lambda: models.raw_scores(inputs).select(*kept, *RAW_SCORES))
    models.thresholds(scored)
    return models, scored


def with_votes(scored: DataFrame, models: SavedModels, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep``, then each detector's score and flag, and the number of flags."""
    flagged = models.flagged(scored, models.thresholds())
    return voting.model_agreement(flagged, [f"{m}_is_fraud" for m in MODELS]).select(*keep, *SCORE_COLUMNS, voting.AGREEMENT)


def score_claims(features: DataFrame, run: Run, keep: Sequence[str] | None = None, columns: Sequence[str] = FEATURE_COLUMNS,
                 logged: Sequence[str] = LOGGED_FEATURES) -> DataFrame:
    """The scoring stage: four detectors, their flags and model_agreement_count, written with features and labels.

    A job that only goes on from the scores names the columns that it needs in ``keep``. Then the raw scores are written with those
    columns alone, and flags and votes follow from them whenever they are read: the rows are written once instead of twice.
    """
    models, scored = train_detectors(features, run, columns, logged, keep)
    if keep is not None:
        run.finish()
        return with_votes(scored, models, keep)
    labels = [c for c in LABEL_COLUMNS if c in features.columns]
    keep = [c for c in features.columns if c not in labels] + labels
    out = run.stage("scored_claims", lambda: with_votes(scored, models, keep))
    run.finish()
    return out


def score_new_claims(features: DataFrame, folder: str) -> DataFrame:
    """Scores written ``features`` with the detectors saved in ``folder`` alone: nothing is fitted, and no new claim affects another."""
    models = SavedModels(features.sparkSession, folder)
    return with_votes(models.raw_scores(models.prepared(features), unseen=True), models, features.columns)


def score_feature_table(spark: SparkSession, features_path: str, out_dir: str) -> DataFrame:
    """Scores a written feature table, keeping every stage and the models (under ``models``) in ``out_dir``.

    Run again with the same ``out_dir`` after a stop, it resumes: finished
    stages and models are read back, not made again. Raises ``ValueError``
    if ``out_dir`` holds stages of another feature table or other settings.
    """
    run = Run(spark, "score_feature_table", folder=out_dir.rstrip("/"))
    run.claim({"features": table_version(spark, features_path), "settings": SETTINGS})
    return score_claims(spark.read.parquet(features_path), run)


def labelled_scored(spark: SparkSession, data_dir: str, job: str, keep: Sequence[str] | None = None) -> tuple[Run, DataFrame]:
    """Scores and votes of the labelled claims, with those of the columns ``keep`` that there are (all, if none are given)."""
    run = scoring_run(spark, data_dir, job, LABELLED_TABLE)
    feats = labelled_features(spark, data_dir, run)
    return run, score_claims(feats, run, keep if keep is None else [c for c in keep if c in feats.columns])


def raw_scored(spark: SparkSession, data_dir: str, job: str, keep: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Features of the cleaned raw claims, and their scores with the columns ``keep`` (all, if none are given)."""
    run, feats = raw_features(spark, data_dir, job, scoring_run(spark, data_dir, job, RAW_TABLE))
    return feats, score_claims(feats, run, keep)


# Model inputs and single detectors on the labelled claims.

def _labelled_inputs(spark: SparkSession, data_dir: str, job: str):
    run = Run(spark, job)
    feats = labelled_features(spark, data_dir, run)
    inputs, n_fit = model_inputs(feats, run)
    return run, inputs, n_fit


def model_input_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each logged model input over the fit rows."""
    run = Run(spark, "model_input_scaling")
    feats = labelled_features(spark, data_dir, run)
    return run.write(input_scaling(add_model_inputs(feats)), "input_scaling")


def standardized_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fit row's seven logged and standardised inputs as one array."""
    _, inputs, _ = _labelled_inputs(spark, data_dir, "standardized_model_inputs")
    return inputs.where(F.col(FIT)).select("CLM_ID", scaled_array().alias("scaled"))


def ecod_scored(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    run, inputs, n_fit = _labelled_inputs(spark, data_dir, job)
    scored = run.stage("scored_ecod", lambda: add_ecod(inputs, n_fit))
    return add_flag(scored, "ecod")


def ecod_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ECOD score and top-5% flag of every labelled claim."""
    return ecod_scored(spark, data_dir, "ecod_scores").select("CLM_ID", "ecod_score", "ecod_is_fraud")


def ecod_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-bin histogram of the ECOD scores."""
    return summaries.score_histogram(ecod_scored(spark, data_dir, "ecod_score_histogram"), "ecod_score")


def ecod_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kernel density of the ECOD scores, scaled to histogram counts."""
    return summaries.score_density(ecod_scored(spark, data_dir, "ecod_score_density"), "ecod_score")


def ecod_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count, precision, recall and F1 of the ECOD flags against the labels."""
    scored = ecod_scored(spark, data_dir, "ecod_validation_metrics")
    metrics = validation.model_metrics(scored, ["ecod"], with_flagged=True)
    return metrics.select("model", "flagged", "precision", "recall", "f1")


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score and top-5% flag of every labelled claim."""
    run, inputs, n_fit = _labelled_inputs(spark, data_dir, "isolation_forest_scores")
    s1 = run.stage("scored_iforest", lambda: add_isolation_forest(inputs, n_fit))
    s1 = finish_isolation_forest(s1) if "_iforest_raw" in s1.columns else s1
    return s1.select("CLM_ID", "isolation_forest_score", "isolation_forest_is_fraud")


def kmeans_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fit row's cluster (best of ten k-means starts, k = 8) and that cluster's centre."""
    _, inputs, n_fit = _labelled_inputs(spark, data_dir, "kmeans_feature_clusters")
    centres, _, _ = fit_kmeans(inputs)
    idx, _ = clustering.nearest_centre(centres)
    centre_arrays = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    fit = inputs.where(F.col(FIT)).withColumn("cluster", idx)
    return fit.select("CLM_ID", "cluster", F.element_at(centre_arrays, F.col("cluster") + 1).alias("center"))


def cblof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """CBLOF score and top-5% flag of every labelled claim."""
    _, inputs, n_fit = _labelled_inputs(spark, data_dir, "cblof_scores")
    return add_cblof(inputs, n_fit).select("CLM_ID", "cblof_score", "cblof_is_fraud")


def ocsvm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-class SVM score and top-5% flag of every labelled claim."""
    run, inputs, n_fit = _labelled_inputs(spark, data_dir, "ocsvm_scores")
    scored = run.stage("scored_ocsvm", lambda: add_ocsvm(inputs, n_fit))
    return add_flag(scored, "ocsvm").select("CLM_ID", "ocsvm_score", "ocsvm_is_fraud")


# The real four-detector path on the labelled claims.

def synthetic_scored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four detectors' scores and flags and the vote count per labelled claim."""
    _, scored = labelled_scored(spark, data_dir, "synthetic_scored_claims")
    return scored.select("CLM_ID", *SCORE_COLUMNS, voting.AGREEMENT)


def detector_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the four detectors and the ensemble at one to four votes."""
    run, scored = labelled_scored(spark, data_dir, "detector_validation_report", LABEL_COLUMNS)
    report = validation.validation_report(scored, MODELS)
    if report is None:
        return spark.createDataFrame([], "model string, precision double, recall double, f1 double")
    order = F.array(*[F.lit(m) for m in MODELS] + [F.lit(f"ensemble_agree>={t}") for t in validation.THRESHOLDS])
    return run.write(report.coalesce(1), "validation_report").orderBy(F.array_position(order, F.col("model")))


def detector_recall_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each injected pattern referred by the four-detector ensemble at three votes."""
    _, scored = labelled_scored(spark, data_dir, "detector_recall_by_pattern", LABEL_COLUMNS)
    return validation.recall_by_pattern(scored)


def detector_referral_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled claims flagged by at least three of the four detectors."""
    _, scored = labelled_scored(spark, data_dir, "detector_referral_list", ["CLM_ID", "DESYNPUF_ID", "PRVDR_NUM"])
    return voting.referral_list(scored).select(
        "CLM_ID", "DESYNPUF_ID", "PRVDR_NUM", *[f"{m}_is_fraud" for m in MODELS], voting.AGREEMENT
    )


def detector_agreement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per number of agreeing detectors."""
    _, scored = labelled_scored(spark, data_dir, "detector_agreement_distribution", [])
    return voting.agreement_distribution(scored)


def detector_flags_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many claims each detector flags."""
    _, scored = labelled_scored(spark, data_dir, "detector_flags_per_model", [])
    return voting.flags_per_model(scored, MODELS)


def _per_model(scored: DataFrame, fn) -> DataFrame:
    parts = [fn(scored, f"{m}_score").select(F.lit(m).alias("model"), "*") for m in MODELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def detector_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-bin histogram of each detector's scores."""
    _, scored = labelled_scored(spark, data_dir, "detector_score_histograms", [])
    return _per_model(scored, summaries.score_histogram).orderBy("model", "bin")


def detector_score_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kernel density of each detector's scores, scaled to histogram counts."""
    _, scored = labelled_scored(spark, data_dir, "detector_score_densities", [])
    return _per_model(scored, summaries.score_density).orderBy("model", "point")


def referrals_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referred claims per provider, with the provider's claim count and the referred share."""
    _, scored = labelled_scored(spark, data_dir, "referrals_per_provider", ["PRVDR_NUM"])
    referred = voting.referral_list(scored).groupBy("PRVDR_NUM").agg(F.count(F.lit(1)).alias("referred"))
    claims = labelled_claims(spark, data_dir).groupBy(F.col("PRVDR_NUM").alias("_p")).agg(
        F.count(F.lit(1)).alias("claims")
    )
    out = referred.join(claims, referred["PRVDR_NUM"].eqNullSafe(claims["_p"]), "left")
    return out.select(
        "PRVDR_NUM", F.col("referred").cast("long"), F.col("claims").cast("long"),
        (F.col("referred") / F.col("claims")).alias("share"),
    ).orderBy(F.desc("referred"), "PRVDR_NUM")


# The real-data path on the raw table and on the client export.

def raw_scored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw claims scored by the four detectors, with flags and vote counts."""
    return raw_scored(spark, data_dir, "raw_scored_claims")[1]


def raw_referral_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw claims flagged by at least three detectors: the list for human review."""
    _, scored = raw_scored(spark, data_dir, "raw_referral_list", REFERRAL_COLUMNS)
    return voting.referral_list(scored).select(
        *REFERRAL_COLUMNS,
        *SCORE_COLUMNS, voting.AGREEMENT,
    )


def drg000_excluded_referral_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-data referral list without a payment peer group for the unassigned DRG 000, whose payments are mostly zero.

    Seeds are those of ``raw_referral_list``, so the two lists differ by the exclusion only.
    """
    job = "drg000_excluded_referral_list"
    run, clean = cleaned(spark, data_dir, job, scoring_run(spark, data_dir, job, RAW_TABLE))
    scored = score_claims(run.stage("claim_features", lambda: claim_features(clean, no_payment_peers=["000"])), run,
                          [*REFERRAL_COLUMNS, "payment_zscore_in_drg"])
    return voting.referral_list(scored).select(
        *REFERRAL_COLUMNS, "payment_zscore_in_drg",
        *[f"{m}_is_fraud" for m in MODELS], voting.AGREEMENT,
    )


def export_referral_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-export claims flagged by at least three detectors."""
    run = scoring_run(spark, data_dir, "export_referral_list", EXPORT_TABLE)
    scored = score_claims(export_features(spark, data_dir, run), run, REFERRAL_COLUMNS)
    return voting.referral_list(scored).select(
        *REFERRAL_COLUMNS,
        *SCORE_COLUMNS, voting.AGREEMENT,
    )


def raw_referrals_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referred rows per provider on the raw-data referral list, with the provider's clean rows and the share."""
    feats, scored = raw_scored(spark, data_dir, "raw_referrals_per_provider", ["PRVDR_NUM"])
    referred = voting.referral_list(scored).groupBy("PRVDR_NUM").agg(F.count(F.lit(1)).alias("referred"))
    rows = feats.groupBy(F.col("PRVDR_NUM").alias("_p")).agg(F.count(F.lit(1)).alias("claims"))
    out = referred.join(rows, referred["PRVDR_NUM"].eqNullSafe(rows["_p"]), "left")
    return out.select(
        "PRVDR_NUM", F.col("referred").cast("long"), F.col("claims").cast("long"),
        (F.col("referred") / F.col("claims")).alias("share"),
    ).orderBy(F.desc("referred"), "PRVDR_NUM")


# Saved detectors on later claims.

#: Claims that start before this day train the detectors that score the later ones.
NEW_CLAIMS_FROM = "2010-01-01"


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of the last year, scored by detectors that were fitted on the earlier ones and saved."""
    run = scoring_run(spark, data_dir, "saved_model_scoring", LABELLED_TABLE)
    claims = labelled_claims(spark, data_dir)
    feats = run.stage("claim_features", lambda: with_claim_features(claims.select(*FEATURE_INPUTS)).select("CLM_ID", START, *FEATURE_COLUMNS))
    train_detectors(feats.where(F.col(START) < F.lit(NEW_CLAIMS_FROM).cast("date")), run, keep=[])
    new = feats.where(F.col(START) >= F.lit(NEW_CLAIMS_FROM).cast("date"))
    out = run.stage("scored_claims", lambda: score_new_claims(new, run.path("models")))
    run.finish()
    return out.select("CLM_ID", *SCORE_COLUMNS, voting.AGREEMENT)


# Evidence for the referred claims, and a graph view of physicians as one more feature.

def referral_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evidence behind each claim on the raw-data referral list."""
    run = scoring_run(spark, data_dir, "referral_case_files", RAW_TABLE)
    _, clean = cleaned(spark, data_dir, run.job, run)
    wanted = [*FEATURE_ID_COLUMNS, START, DIAGNOSIS, *FEATURE_COLUMNS]
    feats = run.stage("claim_features", lambda: with_claim_features(clean.select(*FEATURE_INPUTS)).select(*wanted))
    return run.write(case_files.referral_case_files(score_claims(feats, run, wanted)), "case_files")


GROUP_DENSITY = "physician_group_density"


def graph_feature_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each injected pattern that at least three detectors flag, without and with a graph feature of the claim's physicians.

    Both runs read the same written rows and draw with the same seeds, so only the added feature makes a difference.
    """
    run = scoring_run(spark, data_dir, "graph_feature_recall", LABELLED_TABLE)
    plain = labelled_features(spark, data_dir, run)

    def build() -> DataFrame:
        groups = physician_groups(labelled_claims(spark, data_dir), new_run_dir(spark, "physician-groups"))
        return add_group_density(plain, groups, GROUP_DENSITY)

    feats = run.stage("features_with_groups", build)
    labels = [c for c in LABEL_COLUMNS if c in feats.columns]
    without = score_claims(feats, Run(spark, run.job, run.path("without")), labels)
    graph = score_claims(feats, Run(spark, run.job, run.path("with")), labels, [*FEATURE_COLUMNS, GROUP_DENSITY], [*LOGGED_FEATURES, GROUP_DENSITY])

    recall = validation.recall_by_pattern
    out = recall(without).withColumnRenamed("recall", "recall_without").join(
        recall(graph).select("fraud_pattern", F.col("recall").alias("recall_with")), "fraud_pattern")
    result = run.write(out, "recall")
    run.finish()
    return result

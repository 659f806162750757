"""The four detectors as DataFrame operators over a model-input frame.

A model-input frame holds the feature columns plus a row id (``_row_id``), the
fit mark (``_fit``), the logged inputs (``_x0`` .. ``_x6``) and the standardised
inputs (``_z0`` .. ``_z6``); ``prepare_model_inputs`` builds one from a feature
table. Each detector appends ``<model>_score`` and ``<model>_is_fraud``: the
flag is 1 exactly when the score is strictly above the exact 95th percentile of
the detector's non-NULL scores. Rows outside the fit get a NULL score and flag 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators import clustering, ecod as ecod_op, isolation_forest as iforest_op, ocsvm as ocsvm_op
from claimscope.operators.model_inputs import (
    FIT, ROW_ID, SCALED, add_model_inputs, add_standardized, scaling_constants,
)
from claimscope.operators.stats import exact_percentiles, flag_above, keep_cached

CONTAMINATION_PERCENTILE = 95


def prepare_model_inputs(features: DataFrame) -> DataFrame:
    """Adds a row id, the logged inputs, the fit mark and the standardised inputs to a feature table.

    The row id is taken from the scan, so ``features`` should be read from
    written files for the ids to be stable across retries.
    """
    inputs = add_model_inputs(features.withColumn(ROW_ID, F.monotonically_increasing_id()))
    _, means, sds = scaling_constants(inputs)
    return add_standardized(inputs, means, sds)


def fit_count(inputs: DataFrame) -> int:
    return inputs.where(F.col(FIT)).count()


def _threshold(df: DataFrame, score: str) -> float | None:
    _, (t,) = exact_percentiles(df, score, [CONTAMINATION_PERCENTILE / 100.0])
    return t


def add_isolation_forest(inputs: DataFrame, n_fit: int) -> DataFrame:
    """Appends isolation_forest_score (raw score minus its 95th percentile) and its flag."""
    if n_fit == 0:
        return inputs.withColumns({"isolation_forest_score": F.lit(None).cast("double"), "isolation_forest_is_fraud": F.lit(0)})
    raw = iforest_op.isolation_forest_raw(inputs, n_fit)
    return raw


def finish_isolation_forest(scored: DataFrame) -> DataFrame:
    t = _threshold(scored, "_iforest_raw")
    raw = F.col("_iforest_raw")
    return scored.withColumns(
        {
            "isolation_forest_score": raw - F.lit(t) if t is not None else F.lit(None).cast("double"),
            "isolation_forest_is_fraud": flag_above(raw, t),
        }
    ).drop("_iforest_raw")


def add_ecod(inputs: DataFrame, n_fit: int) -> DataFrame:
    """Appends ecod_score (NULL outside the fit rows); the flag is added from the written scores."""
    if n_fit == 0:
        return inputs.withColumn("ecod_score", F.lit(None).cast("double"))
    scores = ecod_op.ecod_scores(inputs, n_fit)
    return inputs.join(scores, ROW_ID, "left")


def add_flag(df: DataFrame, model: str) -> DataFrame:
    t = _threshold(df, f"{model}_score")
    return df.withColumn(f"{model}_is_fraud", flag_above(F.col(f"{model}_score"), t))


def fit_kmeans(inputs: DataFrame):
    return clustering.kmeans_fit(clustering.fit_rows(inputs))


def add_cblof(inputs: DataFrame, n_fit: int, kmeans=None) -> DataFrame:
    """Appends cblof_score and its flag; all NULL and 0 when no large/small boundary exists."""
    if n_fit == 0:
        return inputs.withColumns({"cblof_score": F.lit(None).cast("double"), "cblof_is_fraud": F.lit(0)})
    centres, sizes, _ = kmeans if kmeans is not None else fit_kmeans(inputs)
    large = clustering.large_clusters(list(sizes))
    if large is None:
        return inputs.withColumns({"cblof_score": F.lit(None).cast("double"), "cblof_is_fraud": F.lit(0)})
    scored = inputs.withColumn("cblof_score", F.when(F.col(FIT), clustering.cblof_score_expr(centres, large)))
    return add_flag(scored, "cblof")


def add_ocsvm(inputs: DataFrame, n_fit: int) -> DataFrame:
    """Appends ocsvm_score (NULL outside the fit rows)."""
    if n_fit == 0:
        return inputs.withColumn("ocsvm_score", F.lit(None).cast("double"))
    fit = inputs.where(F.col(FIT)).select(ROW_ID, *SCALED)
    model = ocsvm_op.ocsvm_fit(fit, n_fit)
    return ocsvm_op.score_ocsvm(inputs, model, n_fit)


def isolation_forest(inputs: DataFrame, n_trees: int = iforest_op.N_TREES, seed: int = iforest_op.SEED) -> DataFrame:
    """Appends isolation_forest_score (raw score minus its 95th percentile) and its flag.

    Fitted on the logged, unscaled inputs of the fit rows.
    """
    n = fit_count(inputs)
    if n == 0:
        return add_isolation_forest(inputs, 0)
    raw = keep_cached(iforest_op.isolation_forest_raw(inputs, n, n_trees=n_trees, seed=seed))
    return finish_isolation_forest(raw)


def ecod(inputs: DataFrame) -> DataFrame:
    """Appends ecod_score and its flag (exact empirical tail probabilities)."""
    return add_flag(keep_cached(add_ecod(inputs, fit_count(inputs))), "ecod")


def kmeans_clusters(inputs: DataFrame, k: int = clustering.N_CLUSTERS, n_init: int = clustering.N_STARTS,
                    seed: int = clustering.SEED) -> DataFrame:
    """Appends ``cluster`` and ``center`` for the fit rows: best of ``n_init`` k-means starts on the scaled inputs."""
    fit = clustering.fit_rows(inputs)
    centres, _, _ = clustering.kmeans_fit(fit, k=k, n_starts=n_init, seed=seed)
    idx, _ = clustering.nearest_centre(centres)
    arrays = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    return inputs.withColumn("cluster", F.when(F.col(FIT), idx)).withColumn(
        "center", F.when(F.col(FIT), F.element_at(arrays, F.col("cluster") + 1))
    )


def cblof(inputs: DataFrame, k: int = clustering.N_CLUSTERS, centers=None) -> DataFrame:
    """Appends cblof_score and its flag; given ``centers`` (with their sizes) skips the clustering."""
    n = fit_count(inputs)
    kmeans = None
    if centers is not None:
        centres, sizes = centers
        kmeans = (centres, sizes, None)
    elif n:
        kmeans = clustering.kmeans_fit(clustering.fit_rows(inputs), k=k)
        return add_cblof(inputs, n, kmeans)


def ocsvm(inputs: DataFrame, nu: float = ocsvm_op.NU, gamma: float | None = None) -> DataFrame:
    """Appends ocsvm_score and its flag (RBF one-class SVM on the scaled inputs)."""
    n = fit_count(inputs)
    if n == 0:
        return add_flag(add_ocsvm(inputs, 0), "ocsvm")
    fit = inputs.where(F.col(FIT)).select(ROW_ID, *SCALED)
    model = ocsvm_op.ocsvm_fit(fit, n, nu=nu, gamma=gamma)
    return add_flag(keep_cached(ocsvm_op.score_ocsvm(inputs, model, n, nu=nu)), "ocsvm")

"""The four detectors as fitted models that are saved, read back and applied to the same or to other claims.

Each model is a few arrays of bounded size, saved as a small table: the forest's nodes, the cluster centres, the support vector machine's
landmarks and weights. Only the distributions behind ECOD grow with the claims, and stay a distributed table. A model that
is already saved is not fitted again. With the scaling and the thresholds, which are saved too, later claims are scored from the files alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import clustering, ecod, isolation_forest, ocsvm
from claimscope.operators.model_inputs import (
    FIT, ROW_ID, add_model_inputs, add_standardized, input_names, scaled_names, scaling_constants,
)
from claimscope.operators.stats import exact_percentiles, flag_above
from claimscope.schema import FEATURE_COLUMNS, LOGGED_FEATURES, MODELS
from claimscope.sources.tables import finished_copy, fresh_path

CONTAMINATION_PERCENTILE = 95
#: The scores before the forest's is set off by its threshold.
RAW_SCORES = [f"{m}_raw" for m in MODELS]


def save_arrays(spark: SparkSession, path: str, arrays: dict[str, np.ndarray]) -> None:
    """Writes arrays of numbers as a table with a row each."""
    rows = [(name, list(np.shape(a)), np.asarray(a, dtype=float).ravel().tolist()) for name, a in arrays.items()]
    spark.createDataFrame(rows, "name string, shape array<int>, numbers array<double>").coalesce(1).write.mode("errorifexists").parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {r.name: np.array(r.numbers, dtype=float).reshape(r.shape) for r in spark.read.parquet(path).collect()}


class SavedModels:
    """The models in one folder, for claims with the given feature ``columns``."""

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str] = FEATURE_COLUMNS, logged: Sequence[str] = LOGGED_FEATURES):
        self.spark, self.folder, self.columns, self.logged = spark, folder, list(columns), list(logged)
        self.inputs, self.scaled = input_names(len(self.columns)), scaled_names(len(self.columns))

    def arrays(self, name: str, fit: Callable[[], dict[str, np.ndarray]] | None = None) -> dict[str, np.ndarray]:
        """A saved model's arrays; if it isn't saved yet, those that ``fit`` returns, which are saved first."""
        path = f"{self.folder}/{name}"
        done = finished_copy(self.spark, path)
        if done is None:
            if fit is None:
                raise ValueError(f"no model is saved at {path}")
            done = fresh_path(self.spark, path)
            save_arrays(self.spark, done, fit())
        return load_arrays(self.spark, done)

    def cells(self, build: Callable[[], DataFrame] | None = None) -> DataFrame:
        """The saved value counts of each feature."""
        path = f"{self.folder}/ecod_values"
        done = finished_copy(self.spark, path)
        if done is None:
            if build is None:
                raise ValueError(f"no distributions are saved at {path}")
            done = fresh_path(self.spark, path)
            build().write.mode("errorifexists").parquet(done)
        return self.spark.read.parquet(done)

    def prepared(self, features: DataFrame, fit: bool = False) -> DataFrame:
        """Adds a row id and the model inputs, scaled as in the fit. The ids are taken from the scan: ``features`` should be written."""
        inputs = add_model_inputs(features.withColumn(ROW_ID, F.monotonically_increasing_id()), self.columns, self.logged)

        def constants() -> dict[str, np.ndarray]:
            n, means, sds = scaling_constants(inputs, self.columns)
            known = lambda values: np.array([np.nan if v is None else v for v in values])
            return {"rows": np.array([n]), "means": known(means), "sds": known(sds)}

        scaling = self.arrays("scaling", constants if fit else None)
        number = lambda values: [None if np.isnan(v) else float(v) for v in values]
        return add_standardized(inputs, number(scaling["means"]), number(scaling["sds"]))

    def fit_rows(self) -> int:
        return int(self.arrays("scaling")["rows"][0])

    def fit(self, inputs: DataFrame) -> None:
        """Fits and saves every model that isn't saved yet, on the rows of ``inputs`` without a missing feature."""
        n = self.fit_rows()
        if n == 0:
            return
        scaled = clustering.fit_rows(inputs, self.scaled)
        # Both fits on the scaled inputs read them many times.
        blocks = clustering.point_blocks(scaled, self.scaled)

        def forest():
            (feature, threshold, left, right, leaf), psi = isolation_forest.grown_forest(inputs, n, cols=self.inputs)
            return {"feature": feature, "threshold": threshold, "left": left, "right": right, "leaf": leaf, "psi": np.array([psi])}

        def clusters():
            centres, sizes, _ = clustering.kmeans_fit(scaled, self.scaled, blocks=blocks)
            return {"centres": centres, "sizes": sizes}

        def machine():
            landmarks, mapping, w, rho, gamma = ocsvm.ocsvm_fit(scaled, n, self.scaled, blocks=blocks)
            return {"landmarks": landmarks, "mapping": mapping, "w": w, "rho": np.array([rho]), "gamma": np.array([gamma])}

        self.arrays("isolation_forest", forest)
        self.arrays("cblof", clusters)
        self.arrays("ocsvm", machine)
        blocks.unpersist()
        logged = inputs.where(F.col(FIT)).select(ROW_ID, *self.inputs)
        self.arrays("ecod", lambda: {"signs": np.array(ecod.skewness_signs(logged, self.inputs))})
        self.cells(lambda: ecod.value_counts(logged, self.inputs))

    def raw_scores(self, inputs: DataFrame, unseen: bool = False) -> DataFrame:
        """Adds each model's raw score to the rows without a missing feature; ``unseen`` rows took no part in the fit."""
        n = self.fit_rows()
        if n == 0:
            return inputs.withColumns({c: F.lit(None).cast("double") for c in RAW_SCORES})
        forest, machine, clusters = self.arrays("isolation_forest"), self.arrays("ocsvm"), self.arrays("cblof")
        nodes = tuple(forest[k].astype(np.int32) if k in ("feature", "left", "right") else forest[k] for k in ("feature", "threshold", "left", "right", "leaf"))
        signs = self.arrays("ecod")["signs"].astype(int).tolist()
        # The lookups come first: they may read the rows more than once, and no row is to be scored twice in Python.
        if unseen:
            out = ecod.unseen_scores(inputs, self.cells(), n, signs, self.inputs, "ecod_raw")
        else:
            scores = ecod.tail_scores(ecod.ranked(self.cells()), n, signs)
            out = ecod.add_contributions(inputs, ecod.keep_cached(scores), self.inputs, n, "ecod_raw")
        out = isolation_forest.score_forest(out, nodes, int(forest["psi"][0]), "isolation_forest_raw", self.inputs)
        model = machine["landmarks"], machine["mapping"], machine["w"], float(machine["rho"][0]), float(machine["gamma"][0])
        out = ocsvm.score_ocsvm(out, model, n, cols=self.scaled, out_col="ocsvm_raw")
        large = clustering.large_clusters(clusters["sizes"].tolist())
        distance = F.lit(None).cast("double") if large is None else clustering.cblof_score_expr(clusters["centres"], large, self.scaled)
        return out.withColumn("cblof_raw", F.when(F.col(FIT), distance))

    def thresholds(self, scored: DataFrame | None = None) -> dict[str, float | None]:
        """The saved 95th percentile of each raw score, at first taken from the rows ``scored`` in the fit."""
        def percentiles():
            found = [exact_percentiles(scored, c, [CONTAMINATION_PERCENTILE / 100.0])[1][0] for c in RAW_SCORES]
            return {"thresholds": np.array([np.nan if t is None else t for t in found])}

        saved = self.arrays("thresholds", None if scored is None else percentiles)["thresholds"]
        return {m: None if np.isnan(t) else float(t) for m, t in zip(MODELS, saved)}

    def flagged(self, scored: DataFrame, thresholds: dict[str, float | None]) -> DataFrame:
        """Turns raw scores into ``<model>_score`` and ``<model>_is_fraud`` (strictly above the threshold)."""
        out = {}
        for m, t in thresholds.items():
            raw = F.col(f"{m}_raw")
            out[f"{m}_score"] = raw - F.lit(t) if m == "isolation_forest" and t is not None else raw
            out[f"{m}_is_fraud"] = flag_above(raw, t)
        return scored.withColumns(out).drop(*RAW_SCORES)

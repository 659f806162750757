"""Detectors that are saved and applied to later claims, and scoring runs that go on after a stop. All claims are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from claimscope.operators import clustering, detector_models, isolation_forest, ocsvm
from claimscope.operators.model_inputs import SCALED
from claimscope.plans import detection
from claimscope.plans.common import Run
from claimscope.schema import FEATURE_COLUMNS, LOGGED_FEATURES, MODELS

SCORES = [f"{m}_score" for m in MODELS]


def features(spark, path: str, n: int, seed: int, shift: float = 0.0):
    """A written feature table: few different values in some columns, one row in fifty without a value."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.gamma(2.0, size=(n, len(FEATURE_COLUMNS))) + shift, 1)
    x[:, 4] = rng.integers(0, 2, n)
    rows = [(f"{seed}-{i}", *(None if i % 50 == 7 and j == 2 else float(v) for j, v in enumerate(r))) for i, r in enumerate(x)]
    spark.createDataFrame(rows, "CLM_ID string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def by_claim(df) -> dict:
    return {r.CLM_ID: r for r in df.collect()}


def inputs_of(rows) -> np.ndarray:
    return np.array([[np.log1p(max(r[c], 0)) if c in LOGGED_FEATURES else r[c] for c in FEATURE_COLUMNS] for r in rows])


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("models")
    earlier = features(spark, str(root / "earlier"), 400, 1)
    run = Run(spark, "train", folder=str(root / "run"))
    detection.train_detectors(earlier, run)
    return earlier, run


def test_new_claims_are_ranked_among_the_earlier_ones(spark, trained, tmp_path):
    earlier, run = trained
    new = features(spark, str(tmp_path / "new"), 90, 2, shift=0.4)
    found = by_claim(detection.score_new_claims(new, run.path("models")))
    complete = lambda rows: [r for r in rows if all(r[c] is not None for c in FEATURE_COLUMNS)]
    known, rows = inputs_of(complete(earlier.collect())), complete(found.values())
    n, expected = len(known), np.zeros(len(rows))
    for v, x in zip(known.T, inputs_of(rows).T):
        v, x = np.round(v, 9), np.round(x, 9)
        left = -np.log(((v[None, :] <= x[:, None]).sum(1) + 1) / (n + 1))
        right = -np.log(((v[None, :] >= x[:, None]).sum(1) + 1) / (n + 1))
        third = ((v - v.mean()) ** 3).mean()
        expected += np.maximum(left, right) if third else left + right
    assert [r.ecod_score for r in rows] == pytest.approx(list(expected), abs=1e-9)
    thresholds = detector_models.SavedModels(spark, run.path("models")).thresholds()
    for r in found.values():
        missing = any(r[c] is None for c in FEATURE_COLUMNS)
        assert all((r[s] is None) == missing for s in SCORES)
        limits = {**thresholds, "isolation_forest": 0.0}
        assert [r[f"{m}_is_fraud"] for m in MODELS] == [int(not missing and r[f"{m}_score"] > limits[m]) for m in MODELS]
        assert r.model_agreement_count == sum(r[f"{m}_is_fraud"] for m in MODELS)


def test_a_new_claims_scores_do_not_depend_on_the_others(spark, trained, tmp_path):
    _, run = trained
    new = features(spark, str(tmp_path / "new"), 60, 3)
    new.where("CLM_ID < '3-3'").write.parquet(str(tmp_path / "part"))
    whole = by_claim(detection.score_new_claims(new, run.path("models")))
    part = by_claim(detection.score_new_claims(spark.read.parquet(str(tmp_path / "part")), run.path("models")))
    assert 0 < len(part) < len(whole)
    assert all(part[c][s] == whole[c][s] for c in part for s in SCORES)


def test_nothing_is_scored_without_saved_models(spark, trained, tmp_path):
    with pytest.raises(ValueError, match="no model is saved"):
        detection.score_new_claims(trained[0], str(tmp_path / "nowhere"))


def forbid_fits(monkeypatch):
    def fitted(*_, **__):
        raise AssertionError("fitted again")

    monkeypatch.setattr(clustering, "kmeans_fit", fitted)
    monkeypatch.setattr(ocsvm, "ocsvm_fit", fitted)
    monkeypatch.setattr(isolation_forest, "grown_forest", fitted)


def test_a_stopped_run_goes_on_without_fitting_again(spark, tmp_path, monkeypatch):
    path, out = str(tmp_path / "features"), str(tmp_path / "scored")
    features(spark, path, 300, 4)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(detection, "with_votes", stop)
        detection.score_feature_table(spark, path, out)
    forbid_fits(monkeypatch)
    assert detection.score_feature_table(spark, path, out).count() == 300
    features(spark, str(tmp_path / "others"), 300, 5)
    with pytest.raises(ValueError, match="another input"):
        detection.score_feature_table(spark, str(tmp_path / "others"), out)


def test_rows_are_written_once_if_a_job_names_its_columns(spark, tmp_path):
    claims = features(spark, str(tmp_path / "features"), 300, 6)
    whole = detection.score_claims(claims, Run(spark, "whole", folder=str(tmp_path / "whole")))
    run = Run(spark, "kept", folder=str(tmp_path / "kept"))
    kept = detection.score_claims(claims, run, ["CLM_ID"])
    assert kept.columns == ["CLM_ID", *detection.SCORE_COLUMNS, "model_agreement_count"]
    assert spark.read.parquet(run.path("raw_scores")).columns == ["CLM_ID", *detector_models.RAW_SCORES]
    assert (tmp_path / "whole" / "scored_claims").exists() and not (tmp_path / "kept" / "scored_claims").exists()
    expected, numbers = by_claim(whole), lambda row: [-1e9 if row[c] is None else row[c] for c in detection.SCORE_COLUMNS]
    for claim, row in by_claim(kept).items():
        assert numbers(row) == pytest.approx(numbers(expected[claim]), rel=1e-6, abs=1e-6)
    assert len(expected) == kept.count() == 300


def test_the_fits_on_scaled_inputs_share_their_cached_rows(spark, tmp_path, monkeypatch):
    made = []
    for module in (clustering, ocsvm):
        monkeypatch.setattr(module, "row_blocks", lambda *a, real=module.row_blocks: made.append(1) or real(*a))
    detection.train_detectors(features(spark, str(tmp_path / "features"), 200, 7), Run(spark, "shared", folder=str(tmp_path / "run")))
    assert len(made) == 1


def test_a_job_continues_only_its_own_unfinished_run(spark):
    first = Run.restarted(spark, "restart-test", table=["a", 1])
    first.stage("numbers", lambda: spark.range(3))
    again = Run.restarted(spark, "restart-test", table=["a", 1])
    assert again.folder == first.folder and again.stage("numbers", lambda: spark.range(9)).count() == 3
    assert Run.restarted(spark, "restart-test", table=["a", 2]).folder != first.folder
    again.finish()
    assert Run.restarted(spark, "restart-test", table=["a", 1]).folder != first.folder


def test_few_passes_settle_the_clusters(spark, monkeypatch):
    """At most twenty passes over overlapping blobs, candidates included."""
    passes = []
    for name in ("_assign", "_candidates_fn"):
        real = getattr(clustering, name)
        monkeypatch.setattr(clustering, name, lambda *a, real=real: passes.append(1) or real(*a))
    x = np.random.default_rng(6).normal(size=(4000, 7)) + np.random.default_rng(7).integers(0, 3, size=(4000, 1)) * 2.5
    points = spark.createDataFrame(x.tolist(), ", ".join(f"{c} double" for c in SCALED))
    centres, sizes, cost = clustering.kmeans_fit(points, k=3)
    assert len(passes) <= 20 and sizes.sum() == 4000
    assert cost == pytest.approx(((x[:, None] - centres[None]) ** 2).sum(2).min(1).sum())

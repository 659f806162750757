"""Detectors against brute-force NumPy versions, planted outliers and partitioning changes.

The inputs are made up for the tests: Gaussian blobs with a few far points.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.operators import clustering, ecod, isolation_forest, ocsvm
from claimscope.operators.model_inputs import FIT, INPUTS, ROW_ID, SCALED


def model_frame(spark, x: np.ndarray, partitions: int = 4):
    """A model-input frame: row id, fit mark, and the same values as logged and scaled inputs."""
    rows = [(i, True, *map(float, r), *map(float, r)) for i, r in enumerate(x)]
    schema = f"{ROW_ID} long, {FIT} boolean, " + ", ".join(f"{c} double" for c in INPUTS + SCALED)
    return spark.createDataFrame(rows, schema).repartition(partitions)


def blobs(n=600, outliers=6, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 7))
    x[:, 4] = rng.integers(0, 2, n)
    far = rng.normal(size=(outliers, 7)) + 9.0
    return np.vstack([x, far])


def test_average_path_length():
    assert isolation_forest.average_path_length(1) == 0.0
    assert isolation_forest.average_path_length(2) == 1.0
    assert isolation_forest.average_path_length(256) == pytest.approx(10.2448, abs=1e-3)


def test_vectorised_walk_matches_tree_by_tree_walk():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(64, 7))
    trees = [isolation_forest._grow_tree(x, np.random.default_rng([1, t]), 6) for t in range(5)]
    width = max(len(t[0]) for t in trees)
    arrs = [np.full((5, width), -1, dtype=np.int32), np.zeros((5, width)), np.zeros((5, width), dtype=np.int32),
            np.zeros((5, width), dtype=np.int32), np.zeros((5, width))]
    for t, tree in enumerate(trees):
        for a, col in zip(arrs, tree):
            a[t, : len(col)] = col
    probe = rng.normal(size=(40, 7)) * 2
    fast = isolation_forest.mean_path_length(probe, tuple(arrs))
    slow = []
    for row in probe:
        total = 0.0
        for feature, threshold, left, right, leaf in trees:
            node = 0
            while feature[node] >= 0:
                node = left[node] if row[feature[node]] <= threshold[node] else right[node]
            total += leaf[node]
        slow.append(total / len(trees))
    assert fast == pytest.approx(slow)


def test_scoring_hands_only_the_model_inputs_to_python(spark):
    x = blobs(n=600, outliers=20)
    frame = model_frame(spark, x).withColumn("note", F.lit("kept"))
    forest, psi = isolation_forest.grown_forest(frame, len(x), n_trees=5)
    assert (forest[0] < 0).sum(axis=1).max() > 64  # more leaves than one set holds
    scored = isolation_forest.score_forest(frame, forest, psi)
    assert "MapInArrow" not in scored._jdf.queryExecution().executedPlan().toString()
    levels, leaf = isolation_forest.tree_levels(forest)
    expected = {}
    for i, row in enumerate(x):
        node = np.zeros(5, dtype=int)
        for feature, threshold in levels:
            node = 2 * node + (row[feature[np.arange(5), node]] > threshold[np.arange(5), node])
        expected[i] = 2.0 ** (-leaf[np.arange(5), node].mean() / isolation_forest.average_path_length(psi))
    found = {r[ROW_ID]: r["_iforest_raw"] for r in scored.where("note = 'kept'").collect()}
    assert found == pytest.approx(expected)


def test_tree_levels_end_below_the_deepest_leaf():
    # One tree: a split whose right side is split once more.
    forest = tuple(np.array([v]) for v in ([0, -1, 1, -1, -1], [0.5, 0, 2.0, 0, 0], [1, -1, 3, -1, -1], [2, -1, 4, -1, -1], [0, 1.0, 0, 2.0, 3.0]))
    levels, leaf = isolation_forest.tree_levels(forest)
    assert len(levels) == 2 and leaf.tolist() == [[1.0, 1.0, 2.0, 3.0]]


def test_isolation_forest_ranks_planted_outliers_first_and_ignores_partitioning(spark):
    x = blobs()
    n = len(x)
    a = isolation_forest.isolation_forest_raw(model_frame(spark, x, 1), n, n_trees=50).select(ROW_ID, "_iforest_raw")
    b = isolation_forest.isolation_forest_raw(model_frame(spark, x, 7), n, n_trees=50).select(ROW_ID, "_iforest_raw")
    sa = dict(a.collect())
    sb = dict(b.collect())
    assert all(sa[i] == pytest.approx(sb[i], abs=1e-12) for i in range(n))
    top = sorted(sa, key=sa.get, reverse=True)[:6]
    assert set(top) == set(range(n - 6, n))


def test_ecod_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.gamma(2.0, size=(400, 7)), 1)
    x[:, 4] = 1.0  # a constant feature adds nothing
    got = dict(ecod.ecod_scores(model_frame(spark, x), len(x)).collect())
    n = len(x)
    expected = np.zeros(n)
    for j in range(7):
        v = x[:, j]
        left = -np.log((v[None, :] <= v[:, None]).sum(1) / n)
        right = -np.log((v[None, :] >= v[:, None]).sum(1) / n)
        m3 = ((v - v.mean()) ** 3).mean()
        expected += (left + right) if m3 == 0 or np.ptp(v) == 0 else np.maximum(left, right)
    assert [got[i] for i in range(n)] == pytest.approx(list(expected), abs=1e-9)


def test_ecod_ranges_cover_many_values(spark):
    x = np.random.default_rng(9).normal(size=(3000, 7))
    # Running sums cross range boundaries, and most values are looked up through a shuffle.
    got = dict(ecod.ecod_scores(model_frame(spark, x), len(x), range_values=300, max_broadcast_rows=4000).collect())
    n = len(x)
    total = np.zeros(n)
    for j in range(7):
        w = x[:, j]
        lj = -np.log((w[None, :] <= w[:, None]).sum(1) / n)
        rj = -np.log((w[None, :] >= w[:, None]).sum(1) / n)
        m3 = ((w - w.mean()) ** 3).mean()
        total += np.maximum(lj, rj) if m3 != 0 else lj + rj
    assert [got[i] for i in range(0, n, 97)] == pytest.approx(list(total[::97]), abs=1e-9)


def test_nearest_centres_in_parts_equal_brute_force():
    x, centres = blobs(n=2000, outliers=5), blobs(n=300, outliers=3, seed=4)
    labels, best = clustering._nearest(x, centres)
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (labels == d2.argmin(axis=1)).all() and np.allclose(best, d2.min(axis=1), atol=1e-9)


def test_kmeans_reaches_a_fixed_point(spark):
    x = blobs(n=500, outliers=0)
    frame = model_frame(spark, x)
    centres, sizes, _ = clustering.kmeans_fit(frame, k=8, n_starts=3)
    assert len(centres) == 8 and sizes.sum() == len(x)
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    labels = d2.argmin(axis=1)
    for c in range(len(centres)):
        members = x[labels == c]
        assert np.abs(members.mean(axis=0) - centres[c]).max() < 1e-3


def test_kmeans_with_few_distinct_points(spark):
    x = np.repeat(np.eye(7)[:3], 20, axis=0)
    centres, sizes, _ = clustering.kmeans_fit(model_frame(spark, x), k=8, n_starts=2)
    assert len(centres) == 3 and sorted(sizes) == [20, 20, 20]


def test_kmeans_finds_rare_points_among_many_rows(spark):
    # Three common points, then seven that only the last rows hold.
    common = spark.range(60_000).selectExpr("id AS row", "id % 3 AS point")
    rare = spark.range(7).selectExpr("60000 + id AS row", "10 * (id + 1) AS point")
    points = common.union(rare).selectExpr(*(f"cast(point AS double) * {i + 1} AS {c}" for i, c in enumerate(clustering.SCALED)))
    centres, sizes, _ = clustering.kmeans_fit(points, k=8, n_starts=3)
    assert len(centres) == 8 and min(sizes) > 0 and sum(sizes) == 60_007


def test_kmeans_that_does_not_settle_is_an_error(spark):
    with pytest.raises(RuntimeError):
        clustering.kmeans_fit(model_frame(spark, blobs(n=500, outliers=0)), k=8, n_starts=1, max_iter=0)


def test_cblof_scores_far_points_highest(spark):
    x = blobs(n=500, outliers=5)
    frame = model_frame(spark, x)
    centres, sizes, _ = clustering.kmeans_fit(frame, k=8, n_starts=3)
    large = clustering.large_clusters(list(sizes))
    assert large is not None
    scores = dict(frame.select(ROW_ID, clustering.cblof_score_expr(centres, large).alias("s")).collect())
    top = sorted(scores, key=scores.get, reverse=True)[:5]
    assert set(top) == set(range(500, 505))


def exact_ocsvm_decision(x: np.ndarray, nu: float, gamma: float, iters: int = 3000) -> np.ndarray:
    """Brute-force dual solve (Frank-Wolfe with line search) of the one-class SVM; returns w.phi(x) - rho."""
    n = len(x)
    k = ocsvm.rbf(x, x, gamma)
    cap = 1.0 / (nu * n)
    m = int(math.floor(nu * n))
    alpha = np.full(n, 1.0 / n)
    for _ in range(iters):
        grad = k @ alpha
        order = np.argsort(grad)
        s = np.zeros(n)
        s[order[:m]] = cap
        s[order[m]] = 1.0 - cap * m
        d = s - alpha
        kd = k @ d
        denom = d @ kd
        if denom <= 0:
            break
        step = min(1.0, max(0.0, -(alpha @ kd) / denom))
        alpha += step * d
    f = k @ alpha
    inside = (alpha > 1e-9) & (alpha < cap - 1e-9)
    rho = f[inside].mean() if inside.any() else np.quantile(f, nu)
    return f - rho


def test_ocsvm_needs_few_passes_over_all_rows(spark, monkeypatch):
    passes = []
    evaluate = ocsvm._evaluate
    monkeypatch.setattr(ocsvm, "_evaluate", lambda *args: passes.append(1) or evaluate(*args))
    x = blobs(n=300, outliers=4, seed=11)
    ocsvm.ocsvm_fit(model_frame(spark, x).select(ROW_ID, *SCALED), len(x))
    assert 0 < len(passes) <= 5


def test_ocsvm_needs_few_passes_when_the_start_saw_a_part_of_the_rows(spark, monkeypatch):
    passes = []
    evaluate = ocsvm._evaluate
    monkeypatch.setattr(ocsvm, "_evaluate", lambda *args: passes.append(1) or evaluate(*args))
    monkeypatch.setattr(ocsvm, "FIRST_ROWS", 3000)
    x = np.random.default_rng(3).gamma(2.0, size=(30_000, 7))
    ocsvm.ocsvm_fit(model_frame(spark, x).select(ROW_ID, *SCALED), len(x))
    assert 0 < len(passes) <= 7


def test_kernel_values_in_blocks_equal_the_plain_ones():
    x, landmarks = blobs(n=1200, outliers=0), blobs(n=20, outliers=2)
    blocks = list(ocsvm.kernel_blocks(x, landmarks, 1.0 / 7))
    assert len(blocks) > 1 and np.allclose(np.vstack(blocks), ocsvm.rbf(x, landmarks, 1.0 / 7), rtol=1e-9, atol=1e-12)


def test_ocsvm_ranking_matches_exact_solution(spark):
    x = blobs(n=300, outliers=4, seed=11)
    frame = model_frame(spark, x)
    model = ocsvm.ocsvm_fit(frame.select(ROW_ID, *SCALED), len(x))
    scored = dict(ocsvm.score_ocsvm(frame, model, len(x)).select(ROW_ID, "ocsvm_score").collect())
    ours = np.array([scored[i] for i in range(len(x))])
    exact = -exact_ocsvm_decision(x, 0.5, 1.0 / 7)
    rank = lambda a: np.argsort(np.argsort(a))
    corr = np.corrcoef(rank(ours), rank(exact))[0, 1]
    assert corr > 0.9
    assert set(np.argsort(-ours)[:4]) == set(range(300, 304))


def test_scoring_resumes_from_written_stages(spark, sf0001, tmp_path):
    from claimscope.operators.features import claim_features
    from claimscope.plans.detection import score_feature_table
    from claimscope.sources.tables import read_table

    feats = str(tmp_path / "features")
    claim_features(read_table(spark, sf0001, "synthetic_claims")).write.parquet(feats)
    out = str(tmp_path / "scored")
    (tmp_path / "scored" / "model_inputs").mkdir(parents=True)  # a stage left half-written by a stopped run
    (tmp_path / "scored" / "raw_scores").mkdir()
    first = {r["CLM_ID"]: r["model_agreement_count"] for r in score_feature_table(spark, feats, out).collect()}
    again = {r["CLM_ID"]: r["model_agreement_count"] for r in score_feature_table(spark, feats, out).collect()}
    assert first == again and len(first) > 0


def test_detector_operators_flag_at_most_five_percent(spark, sf0001, tmp_path):
    from claimscope.operators import detectors
    from claimscope.operators.features import claim_features
    from claimscope.sources.tables import read_table

    path = str(tmp_path / "features")
    claim_features(read_table(spark, sf0001, "synthetic_claims")).write.parquet(path)
    inputs = detectors.prepare_model_inputs(spark.read.parquet(path))
    n = detectors.fit_count(inputs)
    for op, model in [(detectors.isolation_forest, "isolation_forest"), (detectors.ecod, "ecod"),
                      (detectors.cblof, "cblof"), (detectors.ocsvm, "ocsvm")]:
        rows = op(inputs).select(f"{model}_score", f"{model}_is_fraud").collect()
        flagged = sum(r[1] for r in rows)
        assert 0 < flagged <= 0.05 * n + 1
        assert all(r[1] == 0 for r in rows if r[0] is None)
    clusters = detectors.kmeans_clusters(inputs, n_init=2).where("_fit").select("cluster").distinct().count()
    assert 1 <= clusters <= 8


def test_ocsvm_matches_exact_solution_on_claim_features(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from claimscope.operators import detectors
    from claimscope.operators.features import claim_features
    from claimscope.sources.tables import read_table

    path = str(tmp_path / "features")
    claim_features(read_table(spark, sf0001, "synthetic_claims")).write.parquet(path)
    inputs = detectors.prepare_model_inputs(spark.read.parquet(path))
    fit = inputs.where(F.col(FIT)).select(ROW_ID, *SCALED)
    rows = fit.orderBy(ROW_ID).collect()
    x = np.array([[r[c] for c in SCALED] for r in rows])
    model = ocsvm.ocsvm_fit(fit, len(x))
    scored = dict(ocsvm.score_ocsvm(inputs, model, len(x)).select(ROW_ID, "ocsvm_score").collect())
    ours = np.array([scored[r[ROW_ID]] for r in rows])
    exact = -exact_ocsvm_decision(x, 0.5, 1.0 / 7, iters=4000)
    rank = lambda a: np.argsort(np.argsort(a))
    assert np.corrcoef(rank(ours), rank(exact))[0, 1] > 0.99
    k = int(0.05 * len(x))
    assert len(set(np.argsort(-ours)[:k]) & set(np.argsort(-exact)[:k])) >= 0.9 * k

"""Isolation forest (Liu, Ting and Zhou 2008), fitted and applied on Spark.

1. Sampling: each of the trees needs ``psi = min(256, n)`` fit rows drawn
   without replacement. One seeded hash per row keeps a pool of about
   ``4 psi T`` rows (a single pass, independent of n); each pooled row gets a
   second hash per tree, and each tree keeps its ``psi`` smallest.
2. Fitting: ``groupBy('tree').applyInPandas`` grows one tree per group on its
   ``psi`` rows: a random non-constant feature, a uniform split point in the
   node's range, down to depth ceil(log2 psi).
3. Scoring: the forest (at most T (2 psi - 1) nodes, independent of n) is
   turned into tables of leaf sets: the leaf of a row is the one that its seven
   values have in common. Only the model inputs are handed to Python.

A row's path length in a tree is the leaf depth plus c(leaf size); the raw
score is 2^(-mean path / c(psi)).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.workers import ship_by_value
from claimscope.operators.model_inputs import FIT, INPUTS, ROW_ID

N_TREES = 200
MAX_SAMPLES = 256
SEED = 42
EULER_GAMMA = 0.5772156649
_U53 = float(1 << 53)

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, leaf_value double"


def average_path_length(m: float) -> float:
    """c(m): the mean path length of an unsuccessful search in a binary search tree of m items."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def _uniform(*cols) -> F.Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the columns."""
    return F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(_U53)


def draw_tree_samples(inputs: DataFrame, n: int, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED,
                      cols: Sequence[str] = INPUTS) -> DataFrame:
    """(tree, inputs...) with ``min(max_samples, n)`` distinct fit rows per tree."""
    psi = min(max_samples, n)
    fit = inputs.where(F.col(FIT)).select(ROW_ID, *cols)
    pool_rate = min(1.0, 4.0 * psi * n_trees / n)
    pool = fit.where(_uniform(F.col(ROW_ID), F.lit(seed)) < F.lit(pool_rate))
    pool_size = max(1.0, n * pool_rate)
    per_tree_rate = min(1.0, 3.0 * psi / pool_size)
    for _ in range(4):
        per_tree = pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
        per_tree = per_tree.withColumn("_u", _uniform(F.col(ROW_ID), F.col("tree"), F.lit(seed + 1)))
        per_tree = per_tree.where(F.col("_u") < F.lit(per_tree_rate))
        w = Window.partitionBy("tree").orderBy("_u", ROW_ID)
        drawn = per_tree.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= psi)
        drawn = drawn.drop("_u", "_k").persist()
        smallest = drawn.groupBy("tree").count().agg(F.min("count"), F.count("*")).first()
        if smallest[1] == n_trees and smallest[0] == psi:
            return drawn
        drawn.unpersist()
        # A tree came up short of psi rows: widen the draw (and finally take the whole pool).
        per_tree_rate = min(1.0, per_tree_rate * 4)
        pool_rate = 1.0 if per_tree_rate >= 1.0 else pool_rate
        pool = fit.where(_uniform(F.col(ROW_ID), F.lit(seed)) < F.lit(pool_rate))
    raise RuntimeError("could not draw the tree samples")


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grows one isolation tree; returns parallel lists describing its nodes in preorder."""
    feature, threshold, left, right, leaf_value = [], [], [], [], []

    def grow(idx: np.ndarray, depth: int) -> int:
        node = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        leaf_value.append(0.0)
        sub = x[idx]
        if depth < max_depth and len(idx) > 1:
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size:
                f = int(rng.choice(usable))
                t = float(rng.uniform(lo[f], hi[f]))
                go_left = sub[:, f] <= t
                feature[node] = f
                threshold[node] = t
                left[node] = grow(idx[go_left], depth + 1)
                right[node] = grow(idx[~go_left], depth + 1)
                return node
        leaf_value[node] = depth + average_path_length(len(idx))
        return node

    grow(np.arange(x.shape[0]), 0)
    return feature, threshold, left, right, leaf_value


def fit_forest(samples: DataFrame, psi: int, seed: int = SEED, cols: Sequence[str] = INPUTS) -> DataFrame:
    """One tree per ``tree`` group of ``samples``, as a node table."""
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    cols = list(cols)

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        order = np.argsort(pdf[ROW_ID].to_numpy(), kind="stable")
        x = pdf[cols].to_numpy(dtype=float)[order]
        rng = np.random.default_rng([seed, tree])
        feature, threshold, left, right, leaf_value = _grow_tree(x, rng, max_depth)
        k = len(feature)
        return pd.DataFrame(
            {
                "tree": np.full(k, tree, dtype=np.int32),
                "node": np.arange(k, dtype=np.int32),
                "feature": np.asarray(feature, dtype=np.int32),
                "threshold": np.asarray(threshold, dtype=float),
                "left": np.asarray(left, dtype=np.int32),
                "right": np.asarray(right, dtype=np.int32),
                "leaf_value": np.asarray(leaf_value, dtype=float),
            }
        )

    return samples.groupBy("tree").applyInPandas(fit_one, NODE_SCHEMA)


def forest_arrays(nodes: DataFrame, n_trees: int):
    """Packs the node table into (trees x nodes) NumPy arrays; the table is bounded by the forest size."""
    pdf = nodes.toPandas()
    width = int(pdf["node"].max()) + 1
    shape = (n_trees, width)
    feature = np.full(shape, -1, dtype=np.int32)
    threshold = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int32)
    right = np.zeros(shape, dtype=np.int32)
    leaf = np.zeros(shape)
    t, nd = pdf["tree"].to_numpy(), pdf["node"].to_numpy()
    feature[t, nd] = pdf["feature"].to_numpy()
    threshold[t, nd] = pdf["threshold"].to_numpy()
    left[t, nd] = pdf["left"].to_numpy()
    right[t, nd] = pdf["right"].to_numpy()
    leaf[t, nd] = pdf["leaf_value"].to_numpy()
    return feature, threshold, left, right, leaf


def tree_levels(forest):
    """Each level of the trees as (trees x nodes) features and thresholds, then the values under the last one.

    The children of a level's node i are the nodes 2 i and 2 i + 1 of the next; under a leaf both are the leaf again.
    """
    feature, threshold, left, right, leaf = forest
    tree, node = np.arange(len(feature))[:, None], np.zeros((len(feature), 1), dtype=np.int64)
    levels = []
    while (feature[tree, node] >= 0).any():
        inner = feature[tree, node] >= 0
        levels.append((np.where(inner, feature[tree, node], 0).astype(np.int64), threshold[tree, node]))
        children = np.where(inner, left[tree, node], node), np.where(inner, right[tree, node], node)
        node = np.stack(children, axis=2).reshape(len(feature), -1)
    return levels, leaf[tree, node]


def leaf_tables(forest):
    """The forest as leaf sets: the thresholds of each feature, and for up to 64 leaves of a tree at a time the sets and the leaf values.

    A set is a number with a bit per leaf. Entry r of a feature's sets holds the leaves that a row can reach whose value is above
    exactly r of the feature's thresholds. A row reaches one leaf, so its features' sets have just that leaf in common.
    """
    feature, threshold, left, right, leaf = forest
    edges = {f: np.unique(threshold[feature == f]) for f in np.unique(feature[feature >= 0]).tolist()}
    parts = []
    for tree in range(len(feature)):
        values, splits = [], []

        def number(node: int) -> None:
            first, f = len(values), int(feature[tree, node])
            if f < 0:
                values.append(leaf[tree, node])
                return
            number(left[tree, node])
            middle = len(values)
            number(right[tree, node])
            splits.append((f, int(np.searchsorted(edges[f], threshold[tree, node])) + 1, first, middle, len(values)))

        number(0)
        for start in range(0, len(values), 64):
            def leaves(first: int, end: int) -> np.uint64:
                first, end = (min(max(at - start, 0), 64) for at in (first, end))
                return np.uint64((1 << end) - (1 << first))

            every, sets = leaves(0, len(values)), {}
            for f, above, first, middle, end in splits:
                own = sets.setdefault(f, np.full(len(edges[f]) + 1, every))
                own[above:] &= ~leaves(first, middle)
                own[:above] &= ~leaves(middle, end)
            parts.append((list(sets.items()), np.array([0.0, *values[start: start + 64]])))
    return edges, parts


def table_path_length(x: np.ndarray, tables, n_trees: int) -> np.ndarray:
    """Mean over trees of each row's path length, from the forest's ``leaf_tables``."""
    edges, parts = tables
    # A missing value is above no threshold.
    above = {f: np.where(np.isnan(x[:, f]), 0, np.searchsorted(e, x[:, f])) for f, e in edges.items()}
    total = np.zeros(len(x))
    for sets, values in parts:
        if not sets:
            total += values[1]
            continue
        common = sets[0][1].take(above[sets[0][0]])
        for f, own in sets[1:]:
            common &= own.take(above[f])
        # The exponent of a power of two is its bit's place; no bit means that the leaf is in another part of the tree.
        place = common.astype(float).view(np.int64)
        place >>= 52
        place -= 1022
        total += values.take(np.maximum(place, 0, out=place))
    return total / n_trees


def mean_path_length(x: np.ndarray, forest) -> np.ndarray:
    """Mean over trees of each row's path length."""
    return table_path_length(x, leaf_tables(forest), len(forest[0]))


def score_forest(inputs: DataFrame, forest, psi: int, out_col: str = "_iforest_raw", cols: Sequence[str] = INPUTS) -> DataFrame:
    """Appends the raw score 2^(-mean path / c(psi)) to every fit row (NULL elsewhere)."""
    norm, tables, n_trees = average_path_length(psi), leaf_tables(forest), len(forest[0])

    @F.arrow_udf("double")
    def score(*values: pa.Array) -> pa.Array:
        x = np.column_stack([v.to_numpy(zero_copy_only=False) for v in values]).astype(float)
        return pa.array(np.power(2.0, -table_path_length(x, tables, n_trees) / norm))

    return inputs.withColumn(out_col, F.when(F.col(FIT), score(*cols)))


def grown_forest(inputs: DataFrame, n: int, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED,
                 cols: Sequence[str] = INPUTS):
    """The forest fitted on the ``n`` fit rows of ``inputs``: its arrays and the rows per tree."""
    psi = min(max_samples, n)
    samples = draw_tree_samples(inputs, n, n_trees, max_samples, seed, cols)
    forest = forest_arrays(fit_forest(samples, psi, seed, cols), n_trees)
    samples.unpersist()
    return forest, psi


def isolation_forest_raw(inputs: DataFrame, n: int, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED) -> DataFrame:
    """Fits the forest on the fit rows of ``inputs`` and appends ``_iforest_raw``."""
    return score_forest(inputs, *grown_forest(inputs, n, n_trees, max_samples, seed))


ship_by_value(__name__)

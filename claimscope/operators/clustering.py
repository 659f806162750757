"""k-means with several starts, and CBLOF (He, Xu and Deng 2003) on its clusters.

The first centres come from distributed oversampling (Bahmani et al. 2012): in a few passes over all rows, points far from the
candidates so far become candidates too, then every row is counted at its nearest one. Ten starts are picked from those weighted
candidates by k-means++ and run to a fixed point on them. One pass over all rows tells which start costs least, and only that one goes on,
until no centre moves. In every pass each partition assigns its rows and emits sums per centre; Spark adds them, so a
row per centre reaches the driver. A centre without members moves to the row farthest from all centres.

CBLOF sorts the clusters by size, finds the boundary between large and small
clusters (alpha 0.9, beta 5) and scores each row by its distance to the nearest
large centre, a native expression over the broadcast centres.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.blocks import matrices, row_blocks
from claimscope.operators.workers import ship_by_value
from claimscope.operators.model_inputs import FIT, ROW_ID, SCALED

N_CLUSTERS = 8
N_STARTS = 10
SEED = 42
ALPHA = 0.9
BETA = 5.0
# Passes that look for candidates, and about how many each adds, whatever the number of rows.
CANDIDATE_PASSES = 4
CANDIDATES_PER_PASS = 500
MAX_ITER = 300
# The centres stand once the members of each have a mean within this distance
# of it, coordinate by coordinate (inputs are standardised, so this is in units of sd).
TOL = 5e-4
CACHED_DISTANCES = 100_000


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d2 = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ centres.T) + (centres * centres).sum(axis=1)[None, :]
    return np.maximum(d2, 0.0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre and its squared distance, for so many rows at a time that their distances fit a processor's cache."""
    right = np.vstack([-2.0 * centres.T, (centres * centres).sum(axis=1)])
    labels, best = np.zeros(len(x), dtype=np.int64), np.zeros(len(x))
    size = max(1, CACHED_DISTANCES // len(centres))
    for start in range(0, len(x), size):
        part = slice(start, start + size)
        d2 = np.column_stack([x[part], np.ones(len(x[part]))]) @ right
        labels[part] = d2.argmin(axis=1)
        best[part] = d2[np.arange(len(d2)), labels[part]]
    return labels, np.maximum(best + (x * x).sum(axis=1), 0.0)


def _kmeanspp(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k different points, each drawn by its weight and squared distance from those before."""
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    d2 = ((points - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        share = d2 * weights
        centres.append(points[rng.choice(len(points), p=share / share.sum())])
        d2 = np.minimum(d2, ((points - centres[-1]) ** 2).sum(axis=1))
    return np.asarray(centres, dtype=float)


def _means(x: np.ndarray, weights: np.ndarray, labels: np.ndarray, centres: np.ndarray) -> np.ndarray:
    counts = np.bincount(labels, weights, len(centres))
    sums = np.column_stack([np.bincount(labels, weights * x[:, d], len(centres)) for d in range(x.shape[1])])
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1e-300)[:, None], centres)


def _lloyd_local(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Lloyd's iterations on the weighted candidates, so the passes over all rows begin near a fixed point."""
    for _ in range(max_iter):
        new = _means(points, weights, _squared_distances(points, centres).argmin(axis=1), centres)
        if np.allclose(new, centres, rtol=0, atol=1e-10):
            break
        centres = new
    return centres


def point_blocks(points: DataFrame, cols=SCALED, seed: int = SEED) -> DataFrame:
    """The coordinates of ``points``, then a number drawn from [0, 1) for each pass that looks for candidates, as cached blocks."""
    row = F.col(ROW_ID) if ROW_ID in points.columns else F.monotonically_increasing_id()
    draws = {f"_draw{turn}": F.xxhash64(row, F.lit(seed), F.lit(turn)).bitwiseAND((1 << 53) - 1) / float(1 << 53) for turn in range(CANDIDATE_PASSES)}
    return row_blocks(points.withColumns(draws), [*cols, *draws])


def _candidates_fn(candidates: np.ndarray, dims: int, turn: int, rate: float):
    """Emits rows drawn with probability ``rate`` times their squared distance, and the partition's total distance."""

    def step(batches):
        cost = 0.0
        for numbers in matrices(batches, dims + turn + 1):
            x = np.ascontiguousarray(numbers[:, :dims])
            _, d2 = _nearest(x, candidates)
            cost += float(d2.sum())
            drawn = numbers[:, dims + turn] < rate * d2
            if drawn.any():
                yield pa.RecordBatch.from_pydict({"cost": pa.nulls(int(drawn.sum()), pa.float64()), "point": pa.array(x[drawn].tolist(), pa.list_(pa.float64()))})
        yield pa.RecordBatch.from_pydict({"cost": pa.array([cost]), "point": pa.nulls(1, pa.list_(pa.float64()))})

    return step


def _partial_sums_fn(centres: np.ndarray, dims: int):
    """The per-partition step: nearest centre per start, then sums, counts and costs.

    Cluster number k stands for the partition's row farthest from all centres.
    """
    starts, k, _ = centres.shape

    def step(batches):
        sums = np.zeros((starts, k + 1, dims))
        counts = np.zeros((starts, k + 1))
        cost = np.zeros((starts, k + 1))
        cost[:, k] = -1.0
        for x in matrices(batches, dims):
            for s in range(starts):
                nearest, best = _nearest(x, centres[s])
                counts[s, :k] += np.bincount(nearest, minlength=k)
                cost[s, :k] += np.bincount(nearest, best, k)
                for d in range(dims):
                    sums[s, :k, d] += np.bincount(nearest, x[:, d], k)
                row = best.argmax()
                if best[row] > cost[s, k]:
                    cost[s, k], sums[s, k] = best[row], x[row]
        kept = (counts > 0) | (np.arange(k + 1) == k)[None, :]
        start, cluster = np.nonzero(kept)
        cols = {"start": pa.array(start.astype(np.int32)), "cluster": pa.array(cluster.astype(np.int32)),
                "cnt": pa.array(counts[kept]), "cost": pa.array(cost[kept])}
        yield pa.RecordBatch.from_pydict(cols | {f"s{d}": pa.array(sums[kept][:, d]) for d in range(dims)})

    return step


def _assign(data: DataFrame, centres: np.ndarray, dims: int):
    """One pass: per start and centre the members' mean, number and cost, and the row farthest from each start's centres."""
    starts, k, _ = centres.shape
    schema = "start int, cluster int, cnt double, cost double, " + ", ".join(f"s{d} double" for d in range(dims))
    sums = [F.sum(c).alias(c) for c in ("cnt", "cost", *(f"s{d}" for d in range(dims)))]
    farthest = F.max_by(F.array(*[f"s{d}" for d in range(dims)]), "cost").alias("far")
    means, far = centres.copy(), np.zeros((starts, dims))
    counts, cost = np.zeros((starts, k)), np.zeros((starts, k))
    for row in data.mapInArrow(_partial_sums_fn(centres, dims), schema).groupBy("start", "cluster").agg(*sums, farthest).collect():
        if row.cluster == k:
            far[row.start] = row.far
            continue
        counts[row.start, row.cluster], cost[row.start, row.cluster] = row.cnt, row.cost
        means[row.start, row.cluster] = [row[f"s{d}"] / row.cnt for d in range(dims)]
    return means, counts, cost.sum(axis=1), far


def weighted_candidates(blocks: DataFrame, dims: int, per_pass: int = CANDIDATES_PER_PASS):
    """Means and sizes of the groups of rows around about ``CANDIDATE_PASSES * per_pass`` candidates that cover all rows of the ``point_blocks``."""
    block = blocks.first()
    if block is None:
        return np.zeros((0, dims)), np.zeros(0)
    candidates = np.frombuffer(block.block).reshape(block.rows, -1)[:1, :dims]
    cost = float(_assign(blocks, candidates[None], dims)[2][0])
    for turn in range(CANDIDATE_PASSES):
        if cost <= 0:
            break
        found = blocks.mapInArrow(_candidates_fn(candidates, dims, turn, per_pass / cost), "cost double, point array<double>")
        # About ``per_pass`` points and a number per partition.
        rows = found.groupBy("point").agg(F.sum("cost").alias("cost")).collect()
        cost = sum(r.cost for r in rows if r.point is None)
        candidates = np.unique(np.vstack([candidates, *([r.point] for r in rows if r.point is not None)]), axis=0)
    means, counts, _, far = _assign(blocks, candidates[None], dims)
    held = counts[0] > 0
    # The farthest row is one more, of no weight: a rare point may have escaped the draws.
    return np.vstack([means[0][held], far]), np.append(counts[0][held], 0.0)


def kmeans_fit(points: DataFrame, cols=SCALED, k: int = N_CLUSTERS, n_starts: int = N_STARTS, seed: int = SEED, max_iter: int = MAX_ITER,
               blocks: DataFrame | None = None):
    """Best-of-``n_starts`` Lloyd k-means over the rows of ``points`` (numeric columns ``cols``).

    ``blocks`` are their ``point_blocks`` of the same seed, if the caller has made them for more than this fit.

    Returns (centres k x d, sizes, total cost). Fewer than k centres come back
    only when the data has fewer distinct points. Raises ``RuntimeError`` if the
    centres have not settled after ``max_iter`` passes.
    """
    dims = len(cols)
    data = point_blocks(points, cols, seed) if blocks is None else blocks
    candidates, weights = weighted_candidates(data, dims)
    if not len(candidates):
        return np.zeros((0, dims)), np.zeros(0), 0.0
    weights = np.maximum(weights, 1e-9)
    distinct = np.unique(candidates, axis=0)
    if len(distinct) < k:
        # So few points that they can be the centres themselves, if there are no more.
        distinct = np.asarray(points.select(*[F.col(c).cast("double") for c in cols]).distinct().limit(k).collect(), dtype=float)
        candidates, weights = distinct, np.ones(len(distinct))
    k = min(k, len(distinct))
    centres = np.stack([
        _lloyd_local(candidates, weights, _kmeanspp(candidates, weights, k, np.random.default_rng([seed, s]))) for s in range(n_starts)])
    for _ in range(max_iter):
        means, counts, costs, far = _assign(data, centres, dims)
        best = int(np.argmin(costs))
        means, counts, centres = means[best], counts[best], centres[best]
        if (counts == 0).any():
            # One at a time: the next pass finds the farthest row from this one too.
            means[int((counts == 0).argmax())] = far[best]
        elif (np.abs(means - centres) <= TOL).all():
            # These are the centres that the members were assigned to, so each member's centre is a nearest one.
            if blocks is None:
                data.unpersist()
            return centres, counts, float(costs[best])
        centres = means[None]
    raise RuntimeError(f"k-means has not settled after {max_iter} passes")


def nearest_centre(centres: np.ndarray, cols=SCALED) -> tuple[Column, Column]:
    """(cluster index, distance) of the nearest centre, as native expressions."""
    d2 = [
        sum(((F.col(c) - F.lit(float(ctr[i]))) ** 2 for i, c in enumerate(cols)), F.lit(0.0))
        for ctr in centres
    ]
    arr = F.array(*d2)
    idx = (F.array_position(arr, F.array_min(arr)) - 1).cast("int")
    return idx, F.sqrt(F.array_min(arr))


def large_clusters(sizes, alpha: float = ALPHA, beta: float = BETA) -> list[int] | None:
    """Indices of the large clusters, or None when no boundary passes the alpha or beta test."""
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    s = [sizes[i] for i in order]
    total = sum(s)
    k = len(s)
    alpha_ok = [sum(s[:b]) >= alpha * total for b in range(1, k)]
    beta_ok = [(s[b] == 0) or (s[b - 1] / s[b] >= beta) for b in range(1, k)]
    b = None
    for i in range(k - 1):
        if alpha_ok[i] and beta_ok[i]:
            b = i + 1
            break
    if b is None:
        b = next((i + 1 for i in range(k - 1) if alpha_ok[i]), None)
    if b is None:
        b = next((i + 1 for i in range(k - 1) if beta_ok[i]), None)
    if b is None:
        return None
    return order[:b]


def cblof_score_expr(centres: np.ndarray, large: list[int], cols=SCALED) -> Column:
    """Euclidean distance to the nearest large centre (no weighting by cluster size)."""
    d2 = [
        sum(((F.col(c) - F.lit(float(centres[j][i]))) ** 2 for i, c in enumerate(cols)), F.lit(0.0))
        for j in large
    ]
    return F.sqrt(F.least(*d2)) if len(d2) > 1 else F.sqrt(d2[0])


def fit_rows(inputs: DataFrame, cols=SCALED) -> DataFrame:
    return inputs.where(F.col(FIT)).select(ROW_ID, *cols)


ship_by_value(__name__)

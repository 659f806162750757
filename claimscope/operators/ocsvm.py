"""One-class SVM with an RBF kernel (Schoelkopf et al. 2001), trained over all rows on Spark.

The exact solver is quadratic in the rows (with nu = 0.5 at least half of
them are support vectors), so the kernel is approximated with Nystroem
features (Williams and Seeger 2001): ``m`` landmark rows drawn by seeded hash
give phi(x) = Lambda^(-1/2) U^T k(landmarks, x). The primal

    min_w,rho  1/2 |w|^2 - rho + 1/(nu n) sum_i max(0, rho - w . phi(x_i))

is then solved with L-BFGS on a softly smoothed hinge. Every function and
gradient evaluation is one distributed pass: each partition makes partial
sums (m + 2 numbers), which Spark adds before they reach the driver. As phi is
linear in the kernel values, w . phi(x) is a weighted sum of these: the map is
applied to the weights and to the summed gradient, never to a row. The search
starts from the solution for a few thousand rows and takes the curvature found
there, so few passes are left.

The score is nu n (rho - w . phi(x)): the solver's decision value with the
dual weights scaled to sum to nu n, higher meaning more anomalous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.blocks import matrices, row_blocks
from claimscope.operators.workers import ship_by_value
from claimscope.operators.model_inputs import FIT, ROW_ID, SCALED

NU = 0.5
LANDMARKS = 256
SEED = 42
SMOOTHING = 0.01
MAX_ITER = 200
# Rows whose kernel values are made at a time; they fit a processor's cache.
KERNEL_ROWS = 500
# About so many rows give the point where the search over all rows starts.
FIRST_ROWS = 20_000


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


def nystroem_map(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """The (m x r) matrix M so that phi(x) = k(x, landmarks) @ M."""
    kmm = rbf(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(kmm)
    keep = vals > 1e-10 * vals.max()
    return vecs[:, keep] / np.sqrt(vals[keep])


def kernel_blocks(x: np.ndarray, landmarks: np.ndarray, gamma: float) -> Iterator[np.ndarray]:
    """The kernel values of ``x`` at the landmarks, some rows at a time."""
    # One product gives 2 x.l - |x|^2 - |l|^2.
    right = np.vstack([2.0 * landmarks.T, -(landmarks * landmarks).sum(1), -np.ones(len(landmarks))])
    for start in range(0, len(x), KERNEL_ROWS):
        rows = x[start: start + KERNEL_ROWS]
        k = np.column_stack([rows, np.ones(len(rows)), (rows * rows).sum(1)]) @ right
        np.minimum(k, 0.0, out=k)
        k *= gamma
        yield np.exp(k, out=k)


def _sums(k: np.ndarray, weights: np.ndarray, rho: float, tau: float) -> np.ndarray:
    """Loss, weight and gradient of rows with the kernel values ``k``, in one list."""
    z = (rho - k @ weights) / tau
    sig = 0.5 * (1.0 + np.tanh(0.5 * z))
    return np.concatenate([[(tau * np.logaddexp(0.0, z)).sum(), sig.sum()], sig @ k])


def _objective_fn(landmarks, gamma, weights, rho, tau, dims):
    """``weights`` are those of the kernel values."""

    def step(batches):
        sums = np.zeros(len(landmarks) + 2)
        for x in matrices(batches, dims):
            for k in kernel_blocks(x, landmarks, gamma):
                sums += _sums(k, weights, rho, tau)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tolist()], type=pa.list_(pa.float64()))})

    return step


def _value(total: np.ndarray, params: np.ndarray, mapping: np.ndarray, nu: float, n: int):
    """The objective and its gradient, from the sums over ``n`` rows."""
    w, rho = params[:-1], params[-1]
    loss, weight, grad = total[0], total[1], total[2:] @ mapping
    c = 1.0 / (nu * n)
    return 0.5 * float(w @ w) - rho + c * loss, np.append(w - c * grad, -1.0 + c * weight)


def _evaluate(data, landmarks, mapping, gamma, params, tau, nu, n, dims):
    parts = data.mapInArrow(_objective_fn(landmarks, gamma, mapping @ params[:-1], params[-1], tau, dims), "sums array<double>")
    # Spark adds the partitions' numbers by their place, so one vector reaches the driver however many partitions there are.
    total = np.zeros(len(landmarks) + 2)
    for place, value in parts.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return _value(total, params, mapping, nu, n)


def _curvature(blocks, params: np.ndarray, mapping: np.ndarray, nu: float, n: int, tau: float) -> np.ndarray:
    """The objective's matrix of second derivatives at ``params``, from the kernel values of ``n`` rows."""
    m, r = mapping.shape
    total = np.zeros((m + 1, m + 1))
    for k in blocks:
        sig = 0.5 * (1.0 + np.tanh(0.5 * (params[-1] - k @ (mapping @ params[:-1])) / tau))
        rows = np.column_stack([-k, np.ones(len(k))])
        total += rows.T @ (rows * (sig * (1.0 - sig) / tau)[:, None])
    to_params = np.zeros((m + 1, r + 1))
    to_params[:m, :r], to_params[m, r] = mapping, 1.0
    # The offset has no curvature of its own where no row is near the boundary; a little keeps the matrix regular.
    return to_params.T @ total @ to_params / (nu * n) + np.diag([*np.ones(r), 1e-3])


def _lbfgs(fun, x0: np.ndarray, max_iter: int, history: int = 10, gtol: float = 1e-7, curvature: np.ndarray | None = None):
    """The minimum of ``fun``, which returns value and gradient. Raises ``RuntimeError`` if it isn't reached in ``max_iter`` steps.

    ``curvature`` is about the matrix of second derivatives near the minimum, if it is known.
    """
    x = x0.copy()
    f, g = fun(x)
    s_list, y_list = [], []
    for _ in range(max_iter):
        if np.abs(g).max() < gtol:
            return x
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_list, y_list))):
            a = (s @ q) / (y @ s)
            alphas.append(a)
            q -= a * y
        if curvature is not None:
            q = np.linalg.solve(curvature, q)
        elif s_list:
            s, y = s_list[-1], y_list[-1]
            q *= (s @ y) / (y @ y)
        for (s, y), a in zip(zip(s_list, y_list), reversed(alphas)):
            b = (y @ q) / (y @ s)
            q += s * (a - b)
        d = -q
        if d @ g >= 0:
            d = -g
        step = 1.0
        for _ in range(30):
            x_new = x + step * d
            f_new, g_new = fun(x_new)
            if f_new <= f + 1e-4 * step * (g @ d):
                break
            step *= 0.5
        else:
            return x  # no step improves the value any more
        s, y = x_new - x, g_new - g
        if s @ y > 1e-12:
            s_list.append(s)
            y_list.append(y)
            if len(s_list) > history:
                s_list.pop(0)
                y_list.pop(0)
        converged = abs(f - f_new) <= 1e-12 * max(1.0, abs(f))
        x, f, g = x_new, f_new, g_new
        if converged:
            return x
    raise RuntimeError(f"the one-class SVM has not settled after {max_iter} steps")


def ocsvm_fit(fit: DataFrame, n: int, cols=SCALED, nu: float = NU, gamma: float | None = None,
              landmarks: int = LANDMARKS, seed: int = SEED, tau: float = SMOOTHING, max_iter: int = MAX_ITER,
              blocks: DataFrame | None = None):
    """Fits the model on the rows of ``fit``; returns (landmarks, mapping, w, rho, gamma).

    ``blocks`` are the same rows as cached blocks that begin with ``cols``, if the caller has them.
    """
    dims = len(cols)
    gamma = 1.0 / dims if gamma is None else gamma
    data = fit.select(*[F.col(c).cast("double") for c in cols])
    u = F.xxhash64(F.col(ROW_ID), F.lit(seed)) if ROW_ID in fit.columns else F.rand(seed)
    picked = fit.select(*cols, u.alias("_u")).orderBy("_u").limit(landmarks).drop("_u").collect()
    lm = np.unique(np.asarray(picked, dtype=float), axis=0)
    mapping = nystroem_map(lm, gamma)
    r = mapping.shape[1]
    # The search starts at the solution for some rows and with the curvature found there. It ends at the minimum over all rows.
    draw = F.xxhash64(F.col(ROW_ID), F.lit(seed + 1)) / 2.0**64 + 0.5 if ROW_ID in fit.columns else F.rand(seed + 1)
    first = np.asarray(fit.where(draw < FIRST_ROWS / n).select(*data.columns).collect(), dtype=float).reshape(-1, dims)
    params, curvature = np.zeros(r + 1), None
    if len(first):
        kernels = list(kernel_blocks(first, lm, gamma))
        params = _lbfgs(lambda p: _value(sum(_sums(k, mapping @ p[:-1], p[-1], tau) for k in kernels), p, mapping, nu, len(first)), params, max_iter)
        curvature = _curvature(kernels, params, mapping, nu, len(first), tau)
    data = row_blocks(data, data.columns) if blocks is None else blocks
    params = _lbfgs(lambda p: _evaluate(data, lm, mapping, gamma, p, tau, nu, n, dims), params, max_iter, curvature=curvature)
    if blocks is None:
        data.unpersist()
    return lm, mapping, params[:-1], float(params[-1]), gamma


def score_ocsvm(inputs: DataFrame, model, n: int, nu: float = NU, cols=SCALED, out_col: str = "ocsvm_score") -> DataFrame:
    """Appends nu n (rho - w . phi(x)) to the fit rows of ``inputs`` (NULL elsewhere)."""
    lm, mapping, w, rho, gamma = model
    scale, weights = nu * n, mapping @ w

    @F.arrow_udf("double")
    def score(*values: pa.Array) -> pa.Array:
        x = np.column_stack([v.to_numpy(zero_copy_only=False) for v in values]).astype(float)
        # Unlike a product of matrices, this sum is the same wherever the row stands in its batch.
        return pa.array(scale * (rho - np.concatenate([np.einsum("ij,j->i", k, weights) for k in kernel_blocks(x, lm, gamma)] or [[]])))

    return inputs.withColumn(out_col, F.when(F.col(FIT), score(*cols)))


ship_by_value(__name__)

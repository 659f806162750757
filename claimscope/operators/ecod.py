"""ECOD: empirical-cumulative-distribution outlier scores (Li et al. 2022).

For each feature and row value x, L = -ln(count(v <= x) / n) and
R = -ln(count(v >= x) / n) over the n fit rows. A feature adds max(L, R) when
its skewness is non-zero and L + R when it is zero; the score is the sum over
the features. Only ranks matter, so the unscaled logged inputs are used.

At scale the counts come from distinct (feature, value) cells: the cells of a
feature are cut into value ranges (approximate quantiles over the cells), a
running sum is taken within each range, and a small table of range offsets is
added. No task ever holds a whole feature's values. Each row then looks up its
values: those of features with few distinct values in broadcast tables, without
moving the row, and only those of the others through a shuffle.

The cells of one table can also rank the values of other rows, which are counted
as one more value each: L = -ln((count(v <= x) + 1) / (n + 1)), and R likewise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.model_inputs import FIT, INPUTS, ROW_ID
from claimscope.operators.stats import DEFAULT_BROADCAST_ROWS, keep_cached, lookup_join

# Distinct values in a range, whose running sum one task takes.
RANGE_VALUES = 250_000
# More ranges than this would need finer quantiles than Spark keeps.
MOST_RANGES = 5_000

# Values are ranked after rounding to this many decimals, so that values equal in
# exact arithmetic but a few ulps apart (such as the z-scores of different
# two-claim groups) count as ties.
RANK_DECIMALS = 9


def rank_value(c: str) -> Column:
    """The value as ranked: rounded half up to RANK_DECIMALS decimals."""
    scale = float(10**RANK_DECIMALS)
    return F.floor(F.col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def _long_form(rows: DataFrame, cols: Sequence[str], features: Sequence[int] | None = None) -> DataFrame:
    """A row per value of the given features (all, if none are given): row id, feature f, value v."""
    wanted = range(len(cols)) if features is None else features
    pairs = F.array(*[F.struct(F.lit(i).alias("f"), rank_value(cols[i]).alias("v")) for i in wanted])
    return rows.select(ROW_ID, F.explode(pairs).alias("p")).select(ROW_ID, "p.f", "p.v")


def value_counts(fit: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How many rows hold each distinct value v of each feature f."""
    return _long_form(fit, cols).groupBy("f", "v").agg(F.count(F.lit(1)).alias("cnt"))


def skewness_signs(fit: DataFrame, cols: Sequence[str]) -> list[int]:
    """The sign of each feature's third central moment over the fit rows; 0 for a constant feature."""
    skew = fit.agg(*[F.skewness(rank_value(c)) for c in cols]).first()
    return [0 if k is None or k != k else (k > 0) - (k < 0) for k in skew]


def ranked(cells: DataFrame, range_values: int = RANGE_VALUES) -> DataFrame:
    """Adds ``le``, how many values of the feature are at most v. Cells may count 0 rows."""
    ranges = min(MOST_RANGES, max(1, cells.count() // range_values))
    qs = [i / ranges for i in range(1, ranges)] or [0.5]
    edges = cells.groupBy("f").agg(F.percentile_approx("v", qs, max(1000, 4 * ranges)).alias("edges"))
    cut = cells.join(F.broadcast(edges), "f").withColumn("r", F.size(F.filter("edges", lambda e: e < F.col("v")))).drop("edges")
    within = Window.partitionBy("f", "r").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = cut.groupBy("f", "r").agg(F.sum("cnt").alias("tot"))
    earlier = Window.partitionBy("f").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("before", F.coalesce(F.sum("tot").over(earlier), F.lit(0))).select("f", "r", "before")
    summed = cut.withColumn("le_in", F.sum("cnt").over(within)).join(F.broadcast(offsets), ["f", "r"])
    return summed.select("f", "v", "cnt", (F.col("before") + F.col("le_in")).alias("le"))


def tail_scores(ranks: DataFrame, n: int, signs: Sequence[int], unseen: bool = False) -> DataFrame:
    """Per (feature f, value v): the feature's contribution ``g`` for that value, for rows in the fit or ``unseen`` ones."""
    sign = F.element_at(F.array(*[F.lit(s) for s in signs]), F.col("f") + 1)
    more = int(unseen)
    left = -F.log((F.col("le") + more) / F.lit(float(n + more)))
    right = -F.log((F.lit(n) - F.col("le") + F.col("cnt") + more) / F.lit(float(n + more)))
    return ranks.select("f", "v", "cnt", F.when(sign == 0, left + right).otherwise(F.greatest(left, right)).alias("g"))


def add_contributions(rows: DataFrame, scores: DataFrame, cols: Sequence[str], n: int, out_col: str,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Adds the sum of each fit row's contributions, in feature order, so equal rows get bit-identical scores; NULL for other rows.

    ``scores`` is read several times. Value tables are broadcast, smallest first, while they have at most ``max_broadcast_rows``
    values together. ``n`` is the number of rows that the cells count.
    """
    sizes = sorted((r["count"], r.f) for r in scores.groupBy("f").count().collect())
    small, used = [], 0
    for size, f in sizes:
        used += size
        if used <= max_broadcast_rows:
            small.append(f)
    large = [f for _, f in sizes if f not in small]
    out = rows
    for f in small:
        own = scores.where(F.col("f") == f).select(F.col("v").alias(f"_v{f}"), F.col("g").alias(f"_g{f}"))
        out = out.join(F.broadcast(own), rank_value(cols[f]) == F.col(f"_v{f}"), "left").drop(f"_v{f}")
    if large:
        looked = lookup_join(_long_form(rows.where(F.col(FIT)), cols, large), scores, ["f", "v"], "cnt", n * len(cols))
        per_row = looked.groupBy(ROW_ID).agg(*[F.max(F.when(F.col("f") == f, F.col("g"))).alias(f"_g{f}") for f in large])
        out = out.join(per_row, ROW_ID, "left")
    total = sum((F.col(f"_g{f}") for f in range(1, len(cols))), F.col("_g0"))
    return out.withColumn(out_col, F.when(F.col(FIT), total)).drop(*[f"_g{f}" for f in range(len(cols))])


def ecod_scores(inputs: DataFrame, n: int, cols: Sequence[str] = INPUTS, range_values: int = RANGE_VALUES,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(``_row_id``, ``ecod_score``) for the ``n`` fit rows of ``inputs``."""
    fit = inputs.where(F.col(FIT)).select(ROW_ID, FIT, *cols)
    cells = keep_cached(value_counts(fit, cols))
    scores = keep_cached(tail_scores(ranked(cells, range_values), n, skewness_signs(fit, cols)))
    return add_contributions(fit, scores, cols, n, "ecod_score", max_broadcast_rows).select(ROW_ID, "ecod_score")


def unseen_scores(rows: DataFrame, cells: DataFrame, n: int, signs: Sequence[int], cols: Sequence[str] = INPUTS, out_col: str = "ecod_score") -> DataFrame:
    """Adds the scores of rows that took no part in the fit, ranked among the ``cells`` of the ``n`` rows that did.

    A row's score doesn't depend on the other new rows: their values are looked up, never counted.
    """
    wanted = keep_cached(value_counts(rows.where(F.col(FIT)), cols))
    both = cells.select("f", "v", "cnt").unionByName(wanted.withColumn("cnt", F.lit(0).cast("long")))
    ranks = ranked(keep_cached(both.groupBy("f", "v").agg(F.sum("cnt").alias("cnt"))))
    scores = keep_cached(tail_scores(ranks, n, signs, unseen=True).drop("cnt").join(wanted, ["f", "v"]))
    return add_contributions(rows, scores, cols, rows.count(), out_col)

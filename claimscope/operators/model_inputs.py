"""Model inputs: the claim features, some of them logged, and their standardised form.

Rows with any missing feature are left out of every fit and get no score. The
scaling statistics (mean and population deviation) come from one aggregate
over the fit rows; its few numbers are then applied as literals, so scaling is a
map-side expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.schema import FEATURE_COLUMNS, LOGGED_FEATURES

ROW_ID = "_row_id"
FIT = "_fit"


def input_names(n: int) -> list[str]:
    """Columns holding the logged model inputs, in feature order."""
    return [f"_x{i}" for i in range(n)]


def scaled_names(n: int) -> list[str]:
    """Columns holding the standardised inputs, in feature order."""
    return [f"_z{i}" for i in range(n)]


INPUTS, SCALED = input_names(len(FEATURE_COLUMNS)), scaled_names(len(FEATURE_COLUMNS))


def log_scale_expr(c: str):
    """ln(1 + max(x, 0)); a missing value stays missing."""
    x = F.col(c).cast("double")
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def add_model_inputs(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, logged: Sequence[str] = LOGGED_FEATURES) -> DataFrame:
    """Adds the inputs ``_x0``, ``_x1`` ... of ``columns``, those in ``logged`` logged, and ``_fit`` (all of them present)."""
    cols = {}
    for name, c in zip(input_names(len(columns)), columns):
        cols[name] = log_scale_expr(c) if c in logged else F.col(c).cast("double")
    fit = None
    for c in columns:
        fit = F.col(c).isNotNull() if fit is None else (fit & F.col(c).isNotNull())
    cols[FIT] = fit
    return features.withColumns(cols)


def input_scaling(inputs: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per feature: fit_rows, mean and population deviation of its model input."""
    fit = inputs.where(F.col(FIT))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, x in enumerate(input_names(len(columns))):
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = fit.agg(*aggs)
    stacked = F.stack(
        F.lit(len(columns)),
        *[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i), F.col(f"m{i}"), F.col(f"s{i}"))],
    )
    return wide.select(F.col("n").cast("long").alias("fit_rows"), stacked.alias("feature", "_order", "mean", "sd")).orderBy(
        "_order"
    ).select("feature", "fit_rows", "mean", "sd")


def scaling_constants(inputs: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> tuple[int, list[float], list[float]]:
    """(fit rows, means, deviations) of the model inputs, from one aggregate."""
    rows = input_scaling(inputs, columns).collect()
    n = rows[0]["fit_rows"] if rows else 0
    return n, [r["mean"] for r in rows], [r["sd"] for r in rows]


def add_standardized(inputs: DataFrame, means: list[float], sds: list[float]) -> DataFrame:
    """Adds ``_z0``, ``_z1`` ...: (input - mean) / sd, and 0 where sd is 0; NULL outside the fit rows."""
    cols = {}
    for x, name, m, s in zip(input_names(len(means)), scaled_names(len(means)), means, sds):
        if m is None or s is None or s == 0:
            z = F.lit(0.0)
        else:
            z = (F.col(x) - F.lit(m)) / F.lit(s)
        cols[name] = F.when(F.col(FIT), z)
    return inputs.withColumns(cols)


def scaled_array():
    """The standardised inputs as one array column, in feature order."""
    return F.array(*[F.col(c) for c in SCALED])


def log_scale(df: DataFrame, cols=LOGGED_FEATURES) -> DataFrame:
    """Replaces each column in ``cols`` by ln(1 + max(x, 0)); a missing value stays missing."""
    return df.withColumns({c: log_scale_expr(c) for c in cols})


def standardize(df: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Centres each column and divides by its population deviation (0 where the deviation is 0).

    Mean and deviation come from one aggregate over the rows with every column present.
    """
    complete = None
    for c in cols:
        complete = F.col(c).isNotNull() if complete is None else (complete & F.col(c).isNotNull())
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    st = df.where(complete).agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = st[f"m{i}"], st[f"s{i}"]
        out[c] = F.lit(0.0) if (m is None or s is None or s == 0) else (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)

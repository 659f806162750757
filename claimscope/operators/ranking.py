"""Top-k with ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order, columns, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (give a total order), numbered 1..k in ``rank_name``.

    The sort is a distributed top-k (each partition keeps its best ``k`` rows);
    the numbering window then runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias(rank_name), *columns).orderBy(rank_name)

"""Exact quantiles at any scale, and size-checked joins to small tables.

Spark's exact ``percentile`` aggregate gathers every distinct value into one
task. ``exact_percentiles`` instead narrows a bracket around each wanted order
statistic with ``percentile_approx``, checks the bracket with exact counts, and
only brings the few values left inside the bracket to the driver. The result
is exact (linear interpolation between order statistics, position p(n - 1)),
and no step holds more than ``collect_limit`` values in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Joins broadcast a side only when its row count is at most this (checked at run time).
DEFAULT_BROADCAST_ROWS = 1_000_000


_PERSISTED: list[DataFrame] = []


def release_persisted() -> None:
    """Unpersists the tables cached for size checks; called once a stage is written."""
    while _PERSISTED:
        _PERSISTED.pop().unpersist()


def keep_cached(df: DataFrame) -> DataFrame:
    """Persists a table read several times by the current stage; released when the stage is written."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(df)
    return df


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Persists ``small``, counts it, and marks it for broadcast when the count is within bound.

    Beyond the bound the caller's join stays a shuffle join (with AQE splitting
    skewed partitions). The cached copy is released when the next stage is written.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(small)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    total: int,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_share: float = 0.001,
) -> DataFrame:
    """Left-joins ``rows`` to ``table`` (one row per key), safe against hot keys.

    ``weight`` in ``table`` is how many of the ``total`` rows carry the key. A
    table within ``max_broadcast_rows`` is broadcast. Beyond it both sides are
    shuffled, and the rows of a hot key are dealt over several pieces by a hash
    of the row, each with its own copy of the key's entry, so that no piece
    holds more than about ``hot_share`` of the rows. ``rows`` is read once. Rows
    without a key are dealt out likewise.
    """
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(table)
    if table.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(table), list(keys), "left")
    pieces = F.ceil(F.col(weight) / F.lit(hot_share * total)).cast("int")
    dealt = table.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.greatest(pieces, F.lit(1)) - 1)))
    # Weights sum to the total, so there are at most 1 / hot_share hot keys.
    hot = table.where(pieces > 1).select(*keys, pieces.alias("_pieces"))
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    spread = F.coalesce(F.col("_pieces"), F.when(no_key, F.lit(math.ceil(1 / hot_share))), F.lit(1))
    tagged = rows.join(F.broadcast(hot), list(keys), "left").withColumn(
        "_piece", F.pmod(F.xxhash64(*rows.columns), spread).cast("int")
    )
    return tagged.join(dealt, [*keys, "_piece"], "left").drop("_piece", "_pieces")


def _in_bracket(v: Column, lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def order_statistics(
    vals: DataFrame,
    col: str,
    ranks: Sequence[int],
    n: int,
    *,
    accuracy: int = 10_000,
    collect_limit: int = 200_000,
    max_rounds: int = 64,
) -> dict[int, float]:
    """The values at the given 0-based ranks of the sorted non-null column ``col``.

    ``vals`` must hold only non-null, non-NaN values of ``col``, ``n`` of them.
    """
    v = F.col(col)
    # Current bracket per rank: inclusive value bounds; None means unbounded.
    bracket: dict[int, tuple[float | None, float | None]] = {r: (None, None) for r in ranks}
    # Last bracket known to hold the rank, and the margin used to narrow it.
    safe: dict[int, tuple[float | None, float | None]] = dict(bracket)
    margin = {r: 4.0 / accuracy for r in ranks}
    stalled: dict[int, tuple[float | None, float | None]] = {}
    out: dict[int, float] = {}
    for _ in range(max_rounds):
        pending = [r for r in ranks if r not in out]
        if not pending:
            break
        keys = sorted({bracket[r] for r in pending}, key=repr)
        below, upto = {}, {}
        bounded = [k for k in keys if k != (None, None)]
        if (None, None) in keys:
            below[(None, None)], upto[(None, None)] = 0, n
        if bounded:
            aggs = []
            for lo, hi in bounded:
                aggs.append(F.count_if(v < F.lit(lo)) if lo is not None else F.lit(0))
                aggs.append(F.count_if(v <= F.lit(hi)) if hi is not None else F.lit(n))
            counts = vals.agg(*aggs).first()
            for i, k in enumerate(bounded):
                below[k], upto[k] = counts[2 * i], counts[2 * i + 1]
        small_keys, big, peel = set(), [], []
        for r in pending:
            k = bracket[r]
            if not (below[k] <= r < upto[k]):
                # The approximate bracket missed the rank: go back and widen.
                bracket[r] = safe[r]
                margin[r] *= 4
                continue
            safe[r] = k
            if k[0] is not None and k[0] == k[1]:
                out[r] = k[0]
            elif upto[k] - below[k] <= collect_limit:
                small_keys.add(k)
            elif stalled.get(r) == k:
                peel.append(r)
            else:
                big.append(r)
        if small_keys:
            cond = None
            for lo, hi in small_keys:
                c = _in_bracket(v, lo, hi)
                cond = c if cond is None else (cond | c)
            # Each bracket holds at most collect_limit rows, so this is bounded.
            distinct = vals.where(cond).groupBy(col).count().collect()
            cells = sorted((row[0], row[1]) for row in distinct)
            for r in pending:
                k = bracket[r]
                if k not in small_keys or r in out:
                    continue
                lo, hi = k
                seen = below[k]
                for value, cnt in cells:
                    if (lo is not None and value < lo) or (hi is not None and value > hi):
                        continue
                    seen += cnt
                    if seen > r:
                        out[r] = value
                        break
        if peel:
            # Narrowing stalled because the bracket's end values repeat many times:
            # settle the rank on an end value, or step inside past both ends.
            aggs = []
            for r in peel:
                lo, hi = bracket[r]
                aggs += [
                    F.count_if(v == F.lit(lo)), F.count_if(v == F.lit(hi)),
                    F.min(F.when(v > F.lit(lo), v)), F.max(F.when(v < F.lit(hi), v)),
                ]
            got = vals.agg(*aggs).first()
            for i, r in enumerate(peel):
                k = bracket[r]
                at_lo, at_hi, inner_lo, inner_hi = got[4 * i: 4 * i + 4]
                stalled.pop(r, None)
                if below[k] + at_lo > r:
                    out[r] = k[0]
                elif upto[k] - at_hi <= r:
                    out[r] = k[1]
                else:
                    bracket[r] = (float(inner_lo), float(inner_hi))
        if big:
            aggs, slots = [], []
            for r in big:
                k = bracket[r]
                size = upto[k] - below[k]
                q = (r - below[k]) / max(size - 1, 1)
                ql, qh = max(0.0, q - margin[r]), min(1.0, q + margin[r])
                inside = F.when(_in_bracket(v, *k), v)
                aggs.append(F.percentile_approx(inside, [ql, qh], accuracy))
                slots.append(r)
            proposals = vals.agg(*aggs).first()
            for i, r in enumerate(slots):
                lo_new, hi_new = proposals[i]
                proposal = (float(lo_new), float(hi_new))
                if proposal == bracket[r]:
                    stalled[r] = proposal
                bracket[r] = proposal
    missing = [r for r in ranks if r not in out]
    if missing:
        raise RuntimeError(f"order statistics {missing} did not converge")
    return out


def exact_percentiles(
    df: DataFrame,
    col: str,
    ps: Sequence[float],
    *,
    accuracy: int = 10_000,
    collect_limit: int = 200_000,
) -> tuple[int, list[float | None]]:
    """Exact percentiles of the non-null values of ``col``, linearly interpolated.

    Returns ``(n, values)``; the p-th percentile of sorted ``x[0..n-1]`` sits at
    position ``p (n - 1)``. Values are ``None`` when there are no values.
    """
    vals = df.select(F.col(col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    n = vals.count()
    if n == 0:
        return 0, [None for _ in ps]
    ranks = set()
    for p in ps:
        k = math.floor(p * (n - 1))
        ranks.update({k, min(k + 1, n - 1)})
    found = order_statistics(
        vals, "_v", sorted(ranks), n, accuracy=accuracy, collect_limit=collect_limit
    )
    out: list[float | None] = []
    for p in ps:
        pos = p * (n - 1)
        k = math.floor(pos)
        frac = pos - k
        a, b = found[k], found[min(k + 1, n - 1)]
        out.append(a + (b - a) * frac if frac > 0 else a)
    return n, out


def flag_above(score: Column, threshold: float | None) -> Column:
    """1 when ``score`` is strictly above ``threshold``, else 0 (NULL scores give 0)."""
    if threshold is None:
        return F.lit(0)
    return F.when(score > F.lit(threshold), 1).otherwise(0).cast("int")


def flag_by_contamination(df: DataFrame, score: str, flag: str, percentile: float = 95) -> DataFrame:
    """Adds ``flag``: 1 for scores strictly above their exact ``percentile`` (flags about 5% at 95)."""
    _, (t,) = exact_percentiles(df, score, [percentile / 100.0])
    return df.withColumn(flag, flag_above(F.col(score), t))

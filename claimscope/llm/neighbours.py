"""Nearest neighbours by cosine with vantage-point trees, one per shard.

Unit vectors a chord apart: the smaller the chord, the larger the cosine, and chords obey the triangle
inequality. A tree node splits its vectors by their distance from a vantage point. A search skips a side if the
inequality rules out a nearer neighbour there. The margin is divided by ``factor``: 1 is exact, more skips more.

A first tree over a bounded sample cuts the space into cells, and cells into shards of bounded size. A query
starts with its nearest neighbours in the sample, whose distance already rules out most cells.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.text import column_function
from claimscope.sources.tables import materialize, new_run_dir

#: Vectors that the cells are fitted on, at most. Every vector is indexed.
SAMPLE = 4096
CELL_SAMPLE = 64
ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 1024
LEAF = 128


class Node(NamedTuple):
    point: np.ndarray
    radius: float
    inner: object
    outer: object


def build(vectors: np.ndarray, rows: np.ndarray, leaf: int):
    """A vantage-point tree: nodes, and at its leaves the numbers of their rows."""
    if len(rows) <= leaf:
        return rows
    own = vectors[rows]
    # The farthest row from the first lies at the rim, which separates best.
    point = own[np.argmin(own @ own[0])]
    distance = chord(own @ point)
    radius = float(np.median(distance))
    inside = distance <= radius
    if inside.all():
        inside = distance < radius
        if not inside.any():
            return rows  # all equally far
        radius = float(distance[inside].max())
    return Node(point, radius, build(vectors, rows[inside], leaf), build(vectors, rows[~inside], leaf))


def chord(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


class Search:
    """Keeps the ``k`` nearest of each query while the tree is walked with all queries at once."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, factor: float, within: np.ndarray | None = None):
        self.vectors, self.ids, self.queries, self.k, self.factor = vectors, ids, queries, k, factor
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.within = np.full(len(queries), np.inf) if within is None else within.copy()

    def visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            self.compare(node, active)
            return
        distance = chord(self.queries[active] @ node.point)
        near_inner = distance <= node.radius
        self.visit(node.inner, active[near_inner])
        self.visit(node.outer, active[~near_inner])
        # What was found on the near side may rule out the far side. The small addend covers rounding.
        reach = self.within[active] / self.factor + 1e-7
        self.visit(node.inner, active[~near_inner & (distance - reach <= node.radius)])
        self.visit(node.outer, active[near_inner & (distance + reach >= node.radius)])

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        # einsum sums each pair in the same order, so equal vectors get equal scores wherever they lie.
        score = np.concatenate([self.score[active], np.einsum("qd,nd->qn", self.queries[active], self.vectors[rows])], 1)
        ids = np.concatenate([self.found[active], np.broadcast_to(self.ids[rows], (len(active), len(rows)))], 1)
        best = np.lexsort((ids, -score), axis=1)[:, : self.k]
        self.score[active] = np.take_along_axis(score, best, 1)
        self.found[active] = np.take_along_axis(ids, best, 1)
        self.within[active] = np.minimum(self.within[active], chord(self.score[active][:, -1].clip(-1, 1)) + np.where(
            np.isfinite(self.score[active][:, -1]), 0, np.inf))


def cells_of(node, vectors: np.ndarray, active: np.ndarray, reach: np.ndarray | None, out: list[list[int]], first: int = 0) -> int:
    """Adds to ``out`` each vector's own cell, or with ``reach`` all cells within it; returns the next cell's number."""
    if isinstance(node, np.ndarray):
        for row in active:
            out[row].append(first)
        return first + 1
    distance = chord(vectors[active] @ node.point)
    margin = 0.0 if reach is None else reach[active] + 1e-7
    inner = distance - margin <= node.radius
    outer = distance > node.radius if reach is None else distance + margin >= node.radius
    return cells_of(node.outer, vectors, active[outer], reach, out, cells_of(node.inner, vectors, active[inner], reach, out, first))


def units(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows of length one, in double precision."""
    if not len(column):
        return np.empty((0, 1))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # keeps the squares of extreme values finite
    return flat / np.sqrt(np.einsum("nd,nd->n", flat, flat))[:, None]


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite throughout and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query row by cosine, itself excepted: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Equal scores are ranked by the smaller id. Rows that are not ``usable`` or have a null id take no part; all others must have
    one dimension. Equal vectors are searched for, and looked through, once: k + 1 of their ids are enough.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "neighbours")
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known, known_ids = units(sample["vector"].combine_chunks()), sample["id"].to_numpy()
    tree = build(known, np.arange(len(known)), CELL_SAMPLE)
    shipped = spark.sparkContext.broadcast((known, known_ids, tree))  # bounded by SAMPLE

    @column_function("int")
    def cell(column: pa.Array) -> pa.Array:
        own = units(column)
        out: list[list[int]] = [[] for _ in own]
        cells_of(shipped.value[2], own, np.arange(len(own)), None, out)
        return pa.array([c[0] for c in out], pa.int32())

    @column_function("struct<within: double, cells: array<int>>")
    def cells_in_reach(column: pa.Array) -> pa.Array:
        known, known_ids, tree = shipped.value
        own = units(column)
        search = Search(known, known_ids, own, k + 1, factor)
        search.visit(tree, np.arange(len(own)))
        out: list[list[int]] = [[] for _ in own]
        cells_of(tree, own, np.arange(len(own)), search.within / factor, out)
        return pa.StructArray.from_arrays([pa.array(search.within), pa.array(out, pa.list_(pa.int32()))], ["within", "cells"])

    @column_function("array<struct<query: int, id: long, score: double>>")
    def search_shard(shards: pa.Array, blocks: pa.Array) -> pa.Array:
        answers = []
        for shard, block in zip(shards, blocks):
            members, asking = shard.values, block.values
            own, ids = units(members.field("vector")), members.field("id").to_numpy()
            queries = units(asking.field("vector"))
            search = Search(own, ids, queries, k + 1, factor, asking.field("within").to_numpy())
            search.visit(build(own, np.arange(len(own)), LEAF), np.arange(len(queries)))
            row, column = np.nonzero(np.isfinite(search.score))
            answers.append([{"query": q, "id": i, "score": s} for q, i, s in
                            zip(row.tolist(), search.found[row, column].tolist(), search.score[row, column].tolist())])
        return pa.array(answers, pa.list_(pa.struct([("query", pa.int32()), ("id", pa.int64()), ("score", pa.float64())])))

    first_ids = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = materialize(rows.withColumn("n", first_ids).where(F.col("n") <= k + 1).select("id", "vector", cell("vector").alias("cell")),
                          f"{run}/members")
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / ROWS_PER_SHARD).alias("shards"))
    shards = (members.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64("id"), "shards").alias("shard"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("members")))

    asked = rows.where("asks").groupBy("vector").agg(F.min("id").alias("query")).withColumn("near", cells_in_reach("vector"))
    asked = materialize(asked.select("query", "vector", "near.within", F.explode("near.cells").alias("cell")), f"{run}/asked")
    crowds = asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks"))
    blocks = (asked.join(crowds, "cell").groupBy("cell", F.pmod(F.xxhash64("query"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("query", "vector", "within")).alias("asking")))

    answers = (shards.join(blocks, "cell").withColumn("answer", F.explode(search_shard("members", "asking")))
               .select(F.get("asking", F.col("answer.query"))["query"].alias("query"), "answer.id", "answer.score"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = answers.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("found"))

    groups = rows.where("asks").groupBy("vector").agg(F.min("id").alias("query"))
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(groups, "vector").drop("vector")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (queries.join(lists, "query").select("query_id", F.posexplode(others).alias("at", "near"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("near.id").alias("vec_id"), "near.score"))

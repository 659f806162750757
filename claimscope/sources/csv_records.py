"""Whole CSV records from files that many tasks read at once, although quoted values may hold line breaks.

Spark can split a text file at any line, but a line may lie inside a quoted value. A first pass looks only at lines with quotes and
finds, for each split of a file, whether it would end inside a value if it began outside one, and if it began inside. Chained along the
file, this tells how every split really begins. Then each task puts the lines of its splits together to records. Only where a
record goes over the end of a split are its pieces gathered from both.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.operators.workers import ship_by_value

#: Only this ends a line; a carriage return before it is dropped at the end of a record and kept inside a value.
LINE_END = "\n"


def open_after(line: str, inside: bool) -> bool:
    """Whether a quoted value is open at the end of ``line``, given whether one is at its begin.

    A quote opens a value only as its first character, and a doubled quote doesn't close it.
    """
    at = 0
    if not inside and line.startswith('"'):
        inside, at = True, 1
    while True:
        if inside:
            at = line.find('"', at)
            if at < 0:
                return True
            if line.startswith('"', at + 1):
                at += 2
                continue
            inside = False
        at = line.find(",", at)
        if at < 0:
            return False
        at += 1
        if line.startswith('"', at):
            inside, at = True, at + 1


def lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files at ``path``, each with its file and where its split begins there, in order within a split."""
    text = spark.read.option("lineSep", LINE_END).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _split_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether it ends inside a value if it begins outside one, and if it begins inside."""
    found: dict[tuple, list[bool]] = {}
    for batch in batches:
        for file, start, line in zip(*(c.to_pylist() for c in batch.columns)):
            ends = found.setdefault((file, start), [False, True])
            ends[:] = [open_after(line, e) for e in ends]
    if found:
        yield pa.RecordBatch.from_pydict({
            "file": [f for f, _ in found], "start": [s for _, s in found], "outside": [e[0] for e in found.values()], "inside": [e[1] for e in found.values()]})


def _chained(splits: pd.DataFrame) -> pd.DataFrame:
    """The splits of a file that have quotes, with what follows each: the next ones begin inside a value or not."""
    splits, state, after = splits.sort_values("start"), False, []
    for outside, inside in zip(splits["outside"], splits["inside"]):
        state = bool(inside if state else outside)
        after.append(state)
    return splits[["file", "start"]].assign(open=after)


def split_states(rows: DataFrame) -> DataFrame:
    """Splits (file, start) that begin or end inside a value: ``begins`` and ``ends`` say which."""
    quoted = rows.where(F.contains("value", F.lit('"'))).mapInArrow(_split_ends, "file string, start long, outside boolean, inside boolean")
    known = quoted.groupBy("file").applyInPandas(_chained, "file string, start long, open boolean")
    every = rows.select("file", "start").distinct().join(known, ["file", "start"], "left")
    # A split without quotes ends as it begins.
    order = Window.partitionBy("file").orderBy("start")
    ends = F.last("open", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    states = every.withColumn("ends", F.coalesce(ends, F.lit(False)))
    return states.withColumn("begins", F.coalesce(F.lag("ends").over(order), F.lit(False))).select("file", "start", "begins", "ends").where("begins or ends")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts lines together to records. ``piece`` is null for a whole record; otherwise 0 for the first piece of a record, 1 for others.
    ``first`` marks the first record of a file."""
    place, begun, state, held, first = None, True, False, [], False
    out: list[tuple] = []

    def close(piece) -> None:
        nonlocal first
        out.append((*place, piece, first, LINE_END.join(held)))
        held.clear()
        first = False

    def put_out() -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()))]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["file", "start", "piece", "first", "record"])

    for batch in batches:
        for file, start, line, inside in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, start) != place:
                if held:
                    close(0 if begun else 1)
                place, begun, state, first = (file, start), not inside, inside, start == 0
            held.append(line)
            state = open_after(line, state) if '"' in line else state
            if not state:
                close(None if begun else 1)
                begun = True
        if out:
            yield put_out()
    if held:
        close(0 if begun else 1)
        yield put_out()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` as text: its ``file``, whether it is the ``first`` there, and ``record``. Empty lines are left out.

    Raises ``ValueError`` if a file ends inside a quoted value.
    """
    rows = lines(spark, path)
    crossing = split_states(rows).persist()
    schema = "file string, start long, piece int, first boolean, record string"
    last = crossing.groupBy("file").agg(F.max_by("ends", "start").alias("ends"), F.max("start").alias("start"))
    crossed = crossing.count()
    if not crossed:
        crossing.unpersist()
        found = rows.withColumn("inside", F.lit(False)).mapInArrow(_records, schema)
        return found.where(F.col("record").rlike("[^\r]")).select("file", "first", "record")
    unclosed = last.where("ends").join(rows.groupBy("file").agg(F.max("start").alias("start")), ["file", "start"], "left_semi").first()
    if unclosed:
        raise ValueError(f"{unclosed.file} ends inside a quoted value")
    known = rows.join(F.broadcast(crossing), ["file", "start"], "left")
    found = known.select("file", "start", "value", F.coalesce("begins", F.lit(False)).alias("inside")).mapInArrow(_records, schema)
    # Only splits at the end of which a value is open are read once more for the pieces.
    cut = rows.join(F.broadcast(crossing), ["file", "start"]).select("file", "start", "value", "begins").mapInArrow(_records, schema)
    in_file = Window.partitionBy("file").orderBy("start", F.desc("piece")).rowsBetween(Window.unboundedPreceding, 0)
    pieces = cut.where("piece is not null").withColumn("number", F.count_if(F.col("piece") == 0).over(in_file))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("start", "record"))), lambda p: p["record"])
    joined = pieces.groupBy("file", "number").agg(F.bool_or("first").alias("first"), F.array_join(in_order, LINE_END).alias("record"))
    whole = found.where("piece is null").select("file", "first", "record").unionByName(joined.select("file", "first", "record"))
    return whole.where(F.col("record").rlike("[^\r]"))


ship_by_value(__name__)

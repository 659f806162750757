"""Helpers shared by the text operators: UTF-8 access to Arrow columns, and per-worker caches."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longer pieces of text are encoded each time instead of being remembered.
LONGEST_CACHED = 64
#: Entries of a cache's newer half; keeps a cache under about 70 MB.
CACHE_ENTRIES = 120_000
#: Rows are sent to Python in batches of so many bytes, unless the session sets a limit itself: texts can be long.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def spare(table: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``table`` has such a column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each value, null as empty, one at a time."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""


class PieceCache(dict):
    """Remembers what ``encode`` returned for short pieces of text; bounded, and exact whatever it forgets.

    When the newer half is full it becomes the older half, and what was not asked for since the last time is forgotten.
    """

    def __init__(self, encode: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.encode, self.entries, self.older = encode, entries, {}

    def __missing__(self, piece):
        value = self.older.get(piece)
        if value is None:
            value = self.encode(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value


def ship_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcasts the bytes of a vocabulary file (a few MB whatever the corpus), read where the job starts."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


_HELD: dict[tuple, object] = {}


def held(build: Callable, *content):
    """``build(*content)``, kept in this worker between tasks until another model is asked for, so that memories don't add up."""
    key = build, *content
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = build(*content)
    return _HELD[key]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the session's Python workers, once; they may not have it on their path. Also keeps their batches small."""
    top = Path(__file__).resolve().parents[1]
    if BATCH_LIMIT not in {k for k, _ in spark.sparkContext.getConf().getAll()}:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    if spark.sparkContext.applicationId in _SHIPPED or not top.is_dir():
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="claimscope-package-"), f"{top.name}.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(top.rglob("*.py")):
            file.write(source, source.relative_to(top.parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(spark.sparkContext.applicationId)


def column_function(returns: str) -> Callable:
    """Decorator for a function over Arrow columns that workers run with this package at hand."""
    ship_package(SparkSession.active())
    return F.arrow_udf(returns)

"""Removal of long byte strings that a corpus holds more than once, with a column-wise suffix order.

Every window of ``LENGTH`` bytes has an anchor: its ``ANCHOR`` bytes with the least hash. Equal windows have equal
anchors at the same place, so passages need comparing only with those around equal anchors, lined up there. A
passage is the text that the consecutive windows of one anchor cover, less than twice ``LENGTH``.

Lined-up passages are a collection of short documents. Their suffixes are put in order column by column, from
the right: each round puts one more symbol in front of every suffix and updates the order and the common prefixes of
neighbours. A window is repeated if its suffix shares ``LENGTH`` symbols with a neighbour. The order covers lined-up suffixes only,
and state per round is one number per passage, since whole documents would need a round for each byte of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.text import column_function, ship_package, spare, utf8_values
from claimscope.sources.tables import materialize, new_run_dir

LENGTH = 200
ANCHOR = 32
SPAN = LENGTH - ANCHOR
#: Bytes of text that are hashed together.
CHUNK = 1 << 21
#: Passages ordered together, and the most of one anchor; the windows of more are counted by their hashes instead.
TOGETHER = 30_000
#: Rows that a task puts out at a time.
ROWS_OUT = 100_000
RUNS = "key long, place long, anchor long, block long, copies long"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes that begin at each position, by doubling the width."""
    value = (data.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    value ^= value >> np.uint64(29)
    width = 1
    factor = MULTIPLIER
    while width < ANCHOR:
        value = value[:-width] * factor + value[width:]
        width *= 2
        factor = factor * factor
    value ^= value >> np.uint64(32)
    value *= MULTIPLIER
    return value ^ value >> np.uint64(29)


def passages_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor's position and its hash for each passage of ``data``."""
    hashes = anchor_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    # The position below the hash makes the leftmost of equal hashes the least.
    least = (hashes & np.uint64(0xFFFFFF << 40)) | places
    width = 1
    while 2 * width <= SPAN + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = SPAN + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    where = (least & np.uint64((1 << 40) - 1)).astype(np.int64)
    first = np.concatenate([[0], np.nonzero(where[1:] != where[:-1])[0] + 1])
    return first, np.diff(np.concatenate([first, [len(where)]])), where[first], hashes[where[first]].view(np.int64)


def text_passages(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(place, anchor, block) of each passage. ``place`` packs its start, number of windows and bytes before the anchor."""
    for at in range(0, len(text) - LENGTH + 1, CHUNK):  # chunks share all but a window's first byte
        part = text[at: at + CHUNK + LENGTH - 1]
        data = memoryview(part)
        for start, windows, place, anchor in zip(*(c.tolist() for c in passages_of(np.frombuffer(part, np.uint8)))):
            yield ((at + start) << 16 | windows << 8 | (place - start), anchor,
                   block_hash(data[start: start + windows + LENGTH - 1], place - start))


def block_hash(passage, lead: int) -> int:
    return xxhash.xxh3_64_intdigest(passage, lead) - (1 << 63)


def repeated_windows(passages: list[bytes], leads: list[int], windows: list[int]) -> np.ndarray:
    """For each passage and each of its columns up to the anchor, whether a window there is found in another one.

    Column ``SPAN`` is where all anchors begin. The passages must differ.
    """
    count, width = len(passages), SPAN + LENGTH
    symbols = np.zeros((width, count), np.uint16)
    for i, (passage, lead) in enumerate(zip(passages, leads)):
        symbols[SPAN - lead: SPAN - lead + len(passage), i] = np.frombuffer(passage, np.uint8)
    begins = SPAN - np.array(leads)
    ends = begins + np.array([len(p) for p in passages])
    order, shared = np.arange(count), np.zeros(count + 1, np.int32)
    found = np.zeros((SPAN + 1, count), bool)
    for column in range(width - 1, -1, -1):
        inside = (begins <= column) & (column < ends)
        symbol = np.where(inside, symbols[column] + 1, 0).astype(np.uint16)[order]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        # Neighbours with one symbol share one more than all suffixes that lay between them in the last round.
        between = np.minimum.reduceat(shared, moved + 1)[:-1]
        shared = np.zeros(count + 1, np.int32)
        shared[1:count] = np.where((symbol[1:] == symbol[:-1]) & (symbol[1:] > 0), between + 1, 0)
        order = order[moved]
        if column <= SPAN:
            found[column, order] = np.maximum(shared[:-1], shared[1:]) >= LENGTH
    return found.T


def spans_of(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def list_passages(texts: DataFrame, count_only: bool) -> DataFrame:
    """A row per passage of each text; with ``count_only`` one for all equal ones of a batch, with their number."""
    ship_package(texts.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        seen: dict[tuple[int, int], int] = {}

        def put_out() -> pa.RecordBatch:
            copies = list(seen.values()) if count_only else [1] * len(rows)
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*zip(*rows), copies)],
                                             ["key", "place", "anchor", "block", "copies"])
            rows.clear()
            seen.clear()
            return out

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                for place, anchor, block in text_passages(text):
                    if count_only:
                        seen[anchor, block] = times = seen.get((anchor, block), 0) + 1
                        if times > 1:
                            continue
                    rows.append((key, place, anchor, block))
                    if len(rows) >= ROWS_OUT:
                        yield put_out()
        if rows:
            yield put_out()

    return texts.select("key", "text").mapInArrow(find, RUNS)


def cut_out(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds each block's ``passage`` from a text that holds it."""
    wanted = blocks.groupBy("key").agg(F.collect_list(F.struct("anchor", "block", "place", "crowd")).alias("wanted"))
    distinct = texts.groupBy("key").agg(F.first("text").alias("text"))
    rows = distinct.join(wanted, "key").select("text", F.explode("wanted").alias("w")).select("w.*", "text")
    start, windows, lead = place_parts()
    passage = F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), (windows + LENGTH - 1).cast("int"))
    return rows.select("anchor", "block", "crowd", windows.cast("int").alias("windows"), lead.cast("int").alias("lead"), passage.alias("passage"))


def place_parts():
    place = F.col("place")
    return F.shiftright(place, 16), F.shiftright(place, 8).bitwiseAND(255), place.bitwiseAND(255)


def order_passages(passages: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``block`` and the ``spans`` of its windows that other passages of the same anchor hold too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: list[tuple]) -> pa.RecordBatch:
            _, blocks, windows, leads, passages = zip(*rows)
            found = repeated_windows(passages, leads, windows)
            spans = [[{"from": a, "to": b} for a, b in spans_of(f[SPAN - lead: SPAN - lead + n])] for f, lead, n in zip(found, leads, windows)]
            return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(spans, SPANS)], ["block", "spans"])

        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(waiting) >= together and row[0] != waiting[-1][0]:
                    yield judged(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield judged(waiting)

    lined_up = passages.select("anchor", "block", "windows", "lead", "passage").repartition("anchor").sortWithinPartitions("anchor")
    return lined_up.mapInArrow(compare, "block long, spans array<struct<from: int, to: int>>")


SPANS = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def count_windows(passages: DataFrame) -> DataFrame:
    """The same as ``order_passages`` for anchors with very many passages: equal windows are counted by a 128-bit hash."""
    window = F.substring("passage", F.col("at") + 1, F.lit(LENGTH))
    each = passages.select("block", "passage", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("at")).select(
        "block", "at", F.xxhash64(window).alias("one"), F.xxhash64(F.lit(1), window).alias("other"))
    often = each.groupBy("one", "other").count().where("count > 1").select("one", "other")
    return each.join(often, ["one", "other"]).groupBy("block").agg(
        F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("spans"))


def find_repeats(texts: DataFrame, folder: str, together: int = TOGETHER) -> DataFrame:
    """``key`` of each text with repeated windows, and ``cuts``: the window spans of its passages, with their blocks."""
    runs = list_passages(texts, count_only=True).repartition("anchor")
    blocks = runs.groupBy("anchor", "block").agg(
        F.sum("copies").alias("copies"), F.first("key").alias("key"), F.first("place").alias("place"))
    crowds = blocks.groupBy("anchor").agg(F.count("*").alias("crowd"), F.sum("copies").alias("all")).where("all > 1")
    blocks = materialize(blocks.join(crowds, "anchor").drop("all"), f"{folder}/blocks")
    windows = place_parts()[1].cast("int")
    whole = blocks.where("copies > 1").select("block", F.array(F.struct(F.lit(0).alias("from"), windows.alias("to"))).alias("spans"))
    passages = materialize(cut_out(blocks.where("crowd > 1"), texts), f"{folder}/passages")
    partly = order_passages(passages.where(F.col("crowd") <= together), together).union(
        count_windows(passages.where(F.col("crowd") > together)))
    single = partly.where(F.size("spans") > 0).join(whole.select("block"), "block", "left_anti")
    repeated = materialize(whole.union(single), f"{folder}/repeated")
    places = list_passages(texts, count_only=False).select("key", "place", "block")
    return places.join(repeated, "block").groupBy("key").agg(F.collect_set(F.struct("place", "block", "spans")).alias("cuts"))


def removed_ranges(text: bytes, cuts: list[dict]) -> list[tuple[int, int]]:
    """Byte ranges that the repeated windows of ``text`` cover, joined where they touch."""
    ranges = []
    for cut in cuts:
        start, windows, lead = cut["place"] >> 16, cut["place"] >> 8 & 255, cut["place"] & 255
        if block_hash(text[start: start + windows + LENGTH - 1], lead) == cut["block"]:  # else of another text with this key
            ranges += [(start + s["from"], start + s["to"] + LENGTH - 1) for s in cut["spans"]]
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def remove_repeats(docs: DataFrame, text_col: str = "text", together: int = TOGETHER) -> DataFrame:
    """Removes every byte that lies in a string of ``LENGTH`` bytes which begins anywhere else too, in any text.

    Adds ``kept_bytes``, the remaining UTF-8 bytes, and ``removed``, an array of (start, end) byte ranges; columns of these
    names are replaced, all others kept. All copies of a repeated string go, and overlaps count. A null text is empty.
    ``together`` bounds the passages that a task puts in order at once; it doesn't change the result.
    """
    folder = new_run_dir(docs.sparkSession, "passages")
    docs = docs.drop("kept_bytes", "removed")
    own_key, own_cuts, own_cut = (spare(docs, name) for name in ("_key", "_cuts", "_cut"))
    rows = docs.withColumn(own_key, F.xxhash64(F.coalesce(text_col, F.lit(""))))
    texts = rows.where(F.octet_length(text_col) >= LENGTH).select(F.col(own_key).alias("key"), F.col(text_col).alias("text"))
    cuts = find_repeats(texts, folder, together).withColumnsRenamed({"key": own_key, "cuts": own_cuts})

    @column_function("struct<kept_bytes: binary, removed: array<struct<start: int, end: int>>>")
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, cuts_here in zip(utf8_values(column), found):
            ranges = removed_ranges(text, cuts_here.as_py() or [])
            edges = [0, *(e for r in ranges for e in r), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in ranges])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept_bytes", "removed"])

    done = rows.join(cuts, own_key, "left").withColumn(own_cut, cut(F.col(text_col), F.col(own_cuts)))
    found = {name: F.col(own_cut)[name] for name in ("kept_bytes", "removed")}
    return done.withColumns(found).drop(own_key, own_cuts, own_cut)


def remaining_text(text: Column, kept_bytes: Column, removed: Column) -> Column:
    """``text`` itself if nothing was removed, else the kept bytes as text, without characters that lost a byte; null stays null."""
    @column_function("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v.decode(errors="ignore") for v in column.to_pylist()], pa.string())

    return F.when(F.size(removed) == 0, text).otherwise(decode(kept_bytes))

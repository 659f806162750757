"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``MAX_BITS`` = 2 bits share at least six of their eight bytes at the same positions.
The inverted index has one posting list for each set of six positions and the bytes there, so a pair's
tally of shared positional bytes reaches that minimum exactly if the pair meets in a list. (Lists of
single bytes would hold a 256th of all fingerprints each.) Only two bytes are free in a list, so it
holds at most 65,536 fingerprints however many documents there are; pairs are then verified by bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.text import column_function, ship_package, spare, utf8_values
from claimscope.operators.components import connected_components
from claimscope.sources.tables import materialize, new_run_dir

MAX_BITS = 2
SHINGLE_WORDS = 3
SEED = 42
#: Lists up to this length compare their pairs in one matrix; longer ones look up each possible neighbour.
MATRIX_SIZE = 48


def fingerprint_of(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 ``text`` as a signed 64-bit integer; zero if it has no word."""
    words = text.lower().split()  # on bytes: lower-cases A-Z only, splits at ASCII white space
    if not words:
        return 0
    if len(words) > words_per_shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    else:
        shingles = [b" ".join(words)]
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    count = len(digests) // 8
    ones = np.zeros(64, np.int64)
    for at in range(0, len(digests), 1 << 18):  # bounds the unpacked bits of very long texts
        ones += np.unpackbits(np.frombuffer(digests[at: at + (1 << 18)], np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def simhash(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint (long) over word shingles, repeats included; null and blank texts give zero."""

    @column_function("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, words_per_shingle) for t in utf8_values(texts)], pa.int64())

    return fingerprints(text)


def close_groups(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each distinct fingerprint of one posting list, the index of its group's first member.

    Groups are what links of at most ``max_bits`` connect. All members agree outside two bytes.
    """
    size = len(prints)
    label = np.arange(size)
    if size <= MATRIX_SIZE:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
        while True:
            lower = np.where(near, label[None, :], size).min(1)
            if (lower == label).all():
                return label
            label = lower
    differing = np.bitwise_or.reduce(prints ^ prints[0])
    bits = [np.uint64(1 << b) for b in range(64) if int(differing) >> b & 1]
    flips = [np.bitwise_or.reduce(np.array(c, np.uint64)) for n in range(1, max_bits + 1) for c in combinations(bits, n)]
    order = np.argsort(prints)
    ranked = prints[order]
    while True:
        lower = label.copy()
        for flip in flips:
            wanted = prints ^ flip
            at = np.minimum(np.searchsorted(ranked, wanted), size - 1)
            found = ranked[at] == wanted
            lower[found] = np.minimum(lower[found], label[order[at[found]]])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) within ``max_bits``.

    Each posting list gives the links of a spanning forest, so a group of m costs at most m - 1 of them.
    """
    ship_package(prints.sparkSession)
    shared = 8 - max_bits
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(signed)))
    lists = (prints.select("fingerprint", F.explode(keys).alias("key"))
             .groupBy("key.positions", "key.bytes").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower, upper = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members in batch.column(0):
                own = np.sort(members.values.to_numpy(zero_copy_only=False))
                first = close_groups(own.view(np.uint64), max_bits)
                linked = first != np.arange(len(own))
                lower.append(own[first[linked]])
                upper.append(own[linked])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lower)), pa.array(np.concatenate(upper))], ["a", "b"])

    return lists.mapInArrow(link, "a long, b long").distinct()


def linked_fingerprints(docs: DataFrame, id_col: str, text_col: str, max_bits: int, words_per_shingle: int) -> tuple[DataFrame, DataFrame]:
    """Each row's id, ``fingerprint`` and text hash ``version``; and each fingerprint's smallest id ``first_id`` and component ``root``."""
    run = new_run_dir(docs.sparkSession, "simhash")
    rows = materialize(docs.select(id_col, simhash(F.col(text_col), words_per_shingle).alias("fingerprint"), F.xxhash64(text_col).alias("version")),
                       f"{run}/fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), f"{run}/distinct")
    roots = connected_components(near_links(distinct, max_bits), f"{run}/components")
    return rows, distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS,
                              words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Returns the id column, ``fingerprint`` and ``component_id``: the smallest id that links lead to.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits; blank texts share the
    fingerprint zero. Rows with a null id keep their fingerprint and take part in links, but name no component.
    Repeated rows stay; other columns are not kept.
    """
    rows, of_print = linked_fingerprints(docs, id_col, text_col, max_bits, words_per_shingle)
    smallest = of_print.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = of_print.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS,
                         words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Of repeated rows one stays. Different texts that share an id are different documents, each judged in its own group.
    Rows without an id can't be told apart and all stay.
    """
    rows, of_print = linked_fingerprints(docs, id_col, text_col, max_bits, words_per_shingle)
    first = of_print.where(F.col("first_id").isNotNull()).groupBy("root").agg(
        F.min(F.struct(F.col("first_id").alias(id_col), "fingerprint")).alias("first")).select("first.*")
    chosen = rows.join(first, [id_col, "fingerprint"]).groupBy(id_col, "fingerprint").agg(F.min("version").alias("_version")).select(id_col, "_version")
    version, copy = spare(docs, "_version"), spare(docs, "_copy")
    copies = Window.partitionBy(id_col, version).orderBy(version)
    kept = docs.withColumn(version, F.xxhash64(text_col)).join(chosen.withColumnRenamed("_version", version), [id_col, version], "left_semi").withColumn(
        copy, F.row_number().over(copies)).where(F.col(copy) == 1).select(docs.columns)
    return kept.union(docs.where(F.col(id_col).isNull()))

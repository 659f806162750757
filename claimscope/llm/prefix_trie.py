"""The prefixes that conversations share, from adaptive radix trees.

Each turn gets an id of fixed width, and a conversation's key is its turns' ids one after another. Each task builds trees over its own
keys, a bounded number of bytes at a time, and puts out a row for every prefix that ends with a turn. Rows of one prefix are then summed
over all trees, so a turn that many conversations begin with is added up before anything is shuffled.

What the prefixes below a node hold is a sum over conversations: a conversation repeats the turns that an earlier one (of smaller id)
shares with it, and it owns the rest. So a second pass knows how many turns of each conversation are repeated, and no
level of the trie waits for another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.text import ship_package
from claimscope.operators.stats import lookup_join
from claimscope.sources.tables import materialize, new_run_dir

#: Bytes of a turn's id, the start of its SHA-256.
WIDTH = 16
#: A tree is put out when its keys have so many bytes.
TREE_BYTES = 2_000_000
#: Rows put out at a time.
ROWS_OUT = 20_000


class Branches:
    """The children of a node by their next byte. The layout grows with them: a short list that is searched (up to 16), an index of
    256 bytes into a list (up to 48), then a place for each byte."""

    __slots__ = ("bytes", "nodes")
    LISTED, INDEXED = 16, 48

    def __init__(self):
        self.bytes: bytearray | None = bytearray()
        self.nodes: list = []

    def get(self, byte: int):
        if self.bytes is None:
            return self.nodes[byte]
        if len(self.nodes) <= self.LISTED:
            at = self.bytes.find(byte)
            return self.nodes[at] if at >= 0 else None
        at = self.bytes[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node) -> None:
        """Adds or replaces a child."""
        if self.bytes is None:
            self.nodes[byte] = node
            return
        listed = len(self.nodes) <= self.LISTED
        at = self.bytes.find(byte) if listed else self.bytes[byte] - 1
        if at >= 0:
            self.nodes[at] = node
            return
        if len(self.nodes) == self.INDEXED:
            every = [self.nodes[i - 1] if i else None for i in self.bytes]
            every[byte] = node
            self.bytes, self.nodes = None, every
            return
        if len(self.nodes) == self.LISTED:
            index = bytearray(256)
            for i, b in enumerate(self.bytes, 1):
                index[b] = i
            self.bytes, listed = index, False
        self.nodes.append(node)
        if listed:
            self.bytes.append(byte)
        else:
            self.bytes[byte] = len(self.nodes)

    def __iter__(self) -> Iterator:
        return (node for node in self.nodes if node is not None)


class Node:
    """``path`` holds all bytes since the parent, so a chain without branches is one node."""

    __slots__ = ("path", "branches", "members", "least", "repeats", "leaves")

    def __init__(self, path: bytes):
        self.path, self.branches = path, Branches()
        self.members, self.least, self.repeats, self.leaves = 0, None, 0, 0


def shared_length(one: bytes, other: bytes) -> int:
    """How many bytes both begin with."""
    n = min(len(one), len(other))
    differ = int.from_bytes(one[:n]) ^ int.from_bytes(other[:n])
    return n - (differ.bit_length() + 7) // 8


class RadixTree:
    def __init__(self):
        self.root, self.size = Node(b""), 0

    def at(self, key: bytes) -> Node:
        """The node that ends with ``key``, made if it is new."""
        node, done = self.root, 0
        while done < len(key):
            child = node.branches.get(key[done])
            if child is None:
                child = Node(key[done:])
                node.branches.put(key[done], child)
                self.size += len(child.path)
                return child
            rest = key[done: done + len(child.path)]
            shared = len(rest) if rest == child.path else shared_length(rest, child.path)
            if shared < len(child.path):
                upper = Node(child.path[:shared])
                child.path = child.path[shared:]
                upper.branches.put(child.path[0], child)
                node.branches.put(upper.path[0], upper)
                child = upper
            node, done = child, done + shared
        return node

    def prefixes(self, characters: dict[bytes, int]) -> Iterator[tuple]:
        """Each prefix that ends with a turn: (id, parent's id, depth, members, least member, leaves, saved)."""
        order = []
        stack = [(self.root, None, hashlib.sha256(), b"", 0)]
        while stack:
            node, parent, digest, open_turn, depth = stack.pop()
            # Only where a whole number of turns ends does the path hold prefixes.
            ends, path = [], open_turn + node.path
            for i in range(0, len(path) - WIDTH + 1, WIDTH):
                turn = path[i: i + WIDTH]
                above = digest.digest()[:WIDTH]
                digest.update(turn)
                depth += 1
                ends.append((digest.digest()[:WIDTH], above, depth, characters[turn]))
            order.append((node, parent, ends))
            rest = path[len(path) - len(path) % WIDTH:]
            stack += [(child, node, digest.copy(), rest, depth) for child in node.branches]
        saved = {}
        for node, parent, ends in reversed(order):
            below = saved.pop(id(node), 0)
            for prefix, above, depth, length in reversed(ends):
                below += node.repeats * length
                yield prefix, above, depth, node.members, node.least, node.leaves, below
            if parent is None:
                yield hashlib.sha256().digest()[:WIDTH], None, 0, node.members, node.least, node.leaves, below
                continue
            saved[id(parent)] = saved.get(id(parent), 0) + below
            parent.members += node.members
            parent.repeats += node.repeats
            parent.leaves += node.leaves
            if node.least is not None and (parent.least is None or node.least < parent.least):
                parent.least = node.least


def prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (conversation, key, characters of each turn, repeated turns, leaf) to rows of prefixes, summed per tree."""
    names = ["prefix", "above", "depth", "members", "conv_id", "leaves", "saved"]
    tree, characters = RadixTree(), {}
    kind = pa.int64()

    def put_out() -> Iterator[pa.RecordBatch]:
        rows = []
        kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), kind, pa.int64(), pa.int64()]
        for row in tree.prefixes(characters):
            rows.append(row)
            if len(rows) == ROWS_OUT:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    started = False
    for batch in batches:
        kind = batch.column(0).type
        for conversation, key, lengths, repeated, leaf in zip(*(c.to_pylist() for c in batch.columns)):
            started = True
            for i, length in enumerate(lengths):
                characters[key[i * WIDTH: (i + 1) * WIDTH]] = length
            end = tree.at(key)
            end.members += 1
            end.leaves += leaf
            end.least = conversation if end.least is None else min(end.least, conversation)
            if repeated:
                tree.at(key[: repeated * WIDTH]).repeats += 1
            if tree.size > TREE_BYTES:
                yield from put_out()
                tree, characters, started = RadixTree(), {}, False
    if started:
        yield from put_out()


def digest_of_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (prefix, conversation) in order to one digest of the comma-joined conversations per prefix."""
    current, digest = None, None
    names = ["prefix", "ends_sha256"]
    for batch in batches:
        done = []
        for prefix, conversation in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if prefix != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = prefix, hashlib.sha256(str(conversation).encode())
            else:
                digest.update(f",{conversation}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names)


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn, in hexadecimal digits; the length keeps role and text apart."""
    return F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), F.lit(2 * WIDTH))


def conversation_keys(turns: DataFrame) -> DataFrame:
    """Each conversation's ``key`` and the characters of its turns."""
    turn = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"), F.length("text").alias("characters"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(F.col("role").isNotNull(), turn))).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.characters").alias("lengths"))


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id (an integer), turn, role and text; a null role or text counts as empty. Turns without a number
    come first, those with the same number follow by content. ``turnless`` may name (in conv_id) conversations that count even if
    ``turns`` has none of theirs. Returns, per prefix, ``conv_id`` (its smallest member, a conversation that begins with it), ``depth`` in
    turns, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless prefixes from here on),
    ``saved_tokens`` (characters of turns from here on that need no second copy) and ``ends_sha256`` (of the comma-joined members
    that end here). Without any conversation there is no row. Other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "prefix-trie")
    named = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if turnless is not None:
        named = named.unionByName(turnless.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    keys = materialize(conversation_keys(named), f"{folder}/keys")

    def summed(rows: DataFrame) -> DataFrame:
        found = rows.mapInArrow(prefix_rows, "prefix binary, above binary, depth long, members long, conv_id long, leaves long, saved long")
        return found.groupBy("prefix").agg(
            F.min("above").alias("above"), F.min("depth").alias("depth"), F.sum("members").alias("n_convs"), F.min("conv_id").alias("conv_id"),
            F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    first = materialize(summed(keys.select("*", F.lit(0).alias("repeated"), F.lit(0).alias("leaf"))), f"{folder}/prefixes")
    children = first.where("above is not null").groupBy(F.col("above").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = first.select("prefix", "depth", "conv_id").join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = materialize(nodes, f"{folder}/nodes")
    # A conversation owns its path from its first prefix without a smaller member, and the leaf at its end.
    owned = nodes.where("depth > 0 or n_children = 0").groupBy("conv_id").agg(
        F.min(F.when(F.col("depth") > 0, F.col("depth"))).alias("own"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    length = F.size("lengths")
    told = keys.join(owned, "conv_id", "left").select(
        "conv_id", "key", "lengths", F.coalesce(F.col("own") - 1, length).cast("int").alias("repeated"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    ends = keys.select(F.unhex(F.left(F.sha2("key", 256), F.lit(2 * WIDTH))).alias("prefix"), "conv_id").repartition("prefix").sortWithinPartitions(
        "prefix", "conv_id").mapInArrow(digest_of_members, "prefix binary, ends_sha256 string")
    whole = materialize(
        summed(told).join(nodes.select("prefix", "n_children"), "prefix").join(ends, "prefix", "left"), f"{folder}/trie")
    # Many prefixes can have the same parent.
    parents = whole.where("n_children > 0").select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    found = lookup_join(whole.withColumnRenamed("n_children", "children"), parents, ["above"], "n_children", max(1, nodes.count()))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

"""Finds test passages that training documents hold word for word, with suffix arrays over the training text.

Each batch of documents is a shard: its words are numbered by the vocabulary of the test items, and its
suffixes (from each word on) are ordered. Every window of the test items is then looked up by binary search, all of
them at once, which yields all places where it occurs. Where a found stretch begins, a search in the ordered suffixes of
the items gives the longest match. Documents never leave their partition, so nothing is shuffled, and
a common passage costs no more than its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.text import held, ship_package, spare, utf8_values
from claimscope.sources.tables import materialize, new_run_dir

#: Consecutive words that count as a test passage; a shorter item counts as a whole.
WINDOW = 10
#: Test items are searched in blocks of about so much text, which bounds what is broadcast and held by a worker.
BLOCK_BYTES = 8_000_000
#: Letters lower-cased, digits and everything beyond ASCII kept, the rest a space.
WORD_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 or chr(b).isdigit() else 32 for b in range(256))
#: A word of no test item, and the end of a text: no match goes beyond it.
STOP = 0

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("stretches", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "end")]))),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.StructType([
        T.StructField("start", T.LongType()), T.StructField("words", T.LongType()), T.StructField("item", T.StringType())])),
])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Suffixes:
    """The suffixes of a sequence of word numbers, ordered by their first ``depth`` words or more."""

    def __init__(self, words: np.ndarray, depth: int):
        # A margin of stops, so that no look-up runs past the end.
        self.words = np.concatenate([words, np.zeros(1, words.dtype)]).astype(np.int64)
        n, ordered = len(words), 1
        rank = self.words[:n]
        places = np.argsort(rank)
        while ordered < depth and n:
            rank = self._dense(rank, places)
            following = np.zeros(n, np.int64)
            following[: max(0, n - ordered)] = rank[ordered:]
            rank = rank * (n + 1) + following
            places = np.argsort(rank)
            ordered *= 2
        self.places = places[self.words[places] != STOP] if n else places

    @staticmethod
    def _dense(rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks from 1 without gaps; equal ones stay equal."""
        sorted_ranks = rank[places]
        dense = np.empty(len(rank), np.int64)
        dense[places] = np.concatenate([[1], 1 + np.cumsum(sorted_ranks[1:] != sorted_ranks[:-1])])
        return dense

    def _word(self, order: np.ndarray, k: np.ndarray | int) -> np.ndarray:
        return self.words[np.minimum(self.places[order] + k, len(self.words) - 1)]

    def _edge(self, low: np.ndarray, high: np.ndarray, k: int, wanted: np.ndarray, beyond: bool) -> np.ndarray:
        """For all queries at once, the first place from ``low`` whose k-th word isn't below ``wanted`` (or is beyond it)."""
        low, high = low.copy(), high.copy()
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) // 2
            word = self._word(middle, k)
            below = word <= wanted[todo] if beyond else word < wanted[todo]
            low[todo[below]] = middle[below] + 1
            high[todo[~below]] = middle[~below]
        return low

    def search(self, words: np.ndarray, starts: np.ndarray, most: np.ndarray | None = None):
        """The longest match of each suffix of ``words`` that begins at ``starts``, of at most ``most`` words.

        Returns its length and where the suffixes with that match begin and end in ``places``.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.places), np.int64)
        length = np.zeros(len(starts), np.int64)
        alive, k = np.arange(len(starts)), 0
        while len(alive):
            at = starts[alive] + k
            inside = at < len(words)
            if most is not None:
                inside &= k < most[alive]
            alive, at = alive[inside], at[inside]
            wanted = words[at].astype(np.int64)
            alive, wanted = alive[wanted != STOP], wanted[wanted != STOP]
            first = self._edge(low[alive], high[alive], k, wanted, False)
            last = self._edge(first, high[alive], k, wanted, True)
            found = first < last
            alive = alive[found]
            low[alive], high[alive] = first[found], last[found]
            k += 1
            length[alive] = k
        return length, low, high


class Matches(NamedTuple):
    n_words: int
    stretches: list[tuple[int, int]]
    items: list[int]
    longest: tuple[int, int, int] | None


class ItemIndex:
    """Test items ready for search: their vocabulary, ordered suffixes and distinct windows."""

    def __init__(self, texts: tuple[bytes, ...], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        numbered = [np.fromiter(map(number, words_of(t)), np.int64) for t in texts]
        lengths = np.array([len(w) for w in numbered], np.int64)
        self.words = np.concatenate([x for w in numbered for x in (w, [STOP])]).astype(np.int64) if numbered else np.zeros(0, np.int64)
        self.item_of = np.repeat(np.arange(len(texts)), lengths + 1)
        begins = np.cumsum(lengths + 1) - lengths - 1
        self.suffixes = Suffixes(self.words, int(lengths.max(initial=1)))
        self.window = window
        # Every window of every item, or the whole of a short one.
        windows = [np.arange(b, b + max(1, n - window + 1)) for b, n in zip(begins, lengths) if n]
        places = np.concatenate(windows) if windows else np.zeros(0, np.int64)
        sizes = np.minimum(window, lengths[self.item_of[places]]) if len(places) else places
        # Equal windows have the same place in the order.
        _, low, _ = self.suffixes.search(self.words, places, sizes)
        order = np.lexsort((self.item_of[places], sizes, low)) if len(places) else places
        low, sizes, places = low[order], sizes[order], places[order]
        new = np.concatenate([[True], (low[1:] != low[:-1]) | (sizes[1:] != sizes[:-1])]) if len(places) else np.zeros(0, bool)
        self.starts, self.sizes = places[new], sizes[new]
        self.holders = np.split(self.item_of[places], np.flatnonzero(new)[1:]) if len(places) else []

    def find(self, texts: list[bytes]) -> Iterator[Matches]:
        """What each of ``texts`` shares with the items."""
        split = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in split], np.int64)
        words = np.zeros(int(counts.sum()) + len(split), np.int64)
        begins = np.cumsum(counts + 1) - counts - 1
        for begin, found in zip(begins, split):
            words[begin: begin + len(found)] = np.fromiter(map(self.vocabulary.get, found, repeat(STOP)), np.int64, len(found))
        del split
        training = Suffixes(words, self.window)
        length, low, high = training.search(self.words, self.starts, self.sizes)
        whole = np.flatnonzero(length == self.sizes)
        times = high[whole] - low[whole]
        # All places of all windows that occur; one place has one window of each size at most.
        which = np.repeat(whole, times)
        places = training.places[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[whole], times)]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + self.sizes[which], -1)
        edges = np.diff(np.concatenate([[0], (np.cumsum(change) > 0).astype(np.int8)]))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        most, at, _ = self.suffixes.search(words, first)
        of_stretch = np.searchsorted(begins, first, "right") - 1
        of_place = np.searchsorted(begins, places, "right") - 1
        pairs = np.unique(of_place * (len(self.starts) + 1) + which)
        stretch_ends = np.searchsorted(of_stretch, np.arange(len(texts) + 1))
        pair_ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * (len(self.starts) + 1))
        for i, (n, begin) in enumerate(zip(counts.tolist(), begins.tolist())):
            own = slice(stretch_ends[i], stretch_ends[i + 1])
            if own.start == own.stop:
                yield Matches(n, [], [], None)
                continue
            best = own.start + int(most[own].argmax())
            held_by = self.item_of[self.suffixes.places[at[best]]]
            windows = pairs[pair_ends[i]: pair_ends[i + 1]] % (len(self.starts) + 1)
            yield Matches(
                n, list(zip((first[own] - begin).tolist(), (last[own] - begin).tolist())),
                np.unique(np.concatenate([self.holders[w] for w in windows])).tolist(),
                (int(first[best]) - begin, int(most[best]), int(held_by)))


def joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search_block(docs: DataFrame, block: list, text_col: str, window: int, found_col: str) -> DataFrame:
    """Adds to ``found_col`` what each text shares with the items of one block."""
    shipped = docs.sparkSession.sparkContext.broadcast((tuple((r.text or "").encode() for r in block), [r.item for r in block]))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        contents, names = shipped.value
        rows = []
        for new, old in zip(held(ItemIndex, contents, window).find(list(utf8_values(texts))), earlier.to_pylist()):
            longest = new.longest and {"start": new.longest[0], "words": new.longest[1], "item": names[new.longest[2]]}
            stretches, items = new.stretches, {names[i] for i in new.items}
            if old:
                stretches = joined([*stretches, *((s["start"], s["end"]) for s in old["stretches"])])
                items |= set(old["items"])
                longest = max(filter(None, (old["longest"], longest)), key=lambda m: m["words"], default=None)
            rows.append({"n_words": new.n_words, "stretches": [{"start": s, "end": e} for s, e in stretches],
                         "items": list(items), "longest": longest})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("stretches", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())),
            ("longest", pa.struct([("start", pa.int64()), ("words", pa.int64()), ("item", pa.string())]))]))

    return docs.withColumn(found_col, search(F.col(text_col), F.col(found_col)))


def find_test_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                       window: int = WINDOW, found_col: str = "found", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``found_col`` to ``docs``: what each whole text shares with the test ``items``.

    It holds ``n_words``, the ``stretches`` of words (from 0, ends exclusive) covered by occurring windows, the ids of all
    ``items`` with such a window as text, and the ``longest`` match that begins a stretch. Null and blank texts share
    nothing; items without words are never found; items with the same text are all named, an id once. A column
    named ``found_col`` is replaced, all others are kept. Items beyond ``block_bytes`` of text are searched block by block,
    each pass written before the next.
    """
    ship_package(docs.sparkSession)
    tests = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = docs.withColumn(found_col, F.lit(None).cast(FOUND))
    folder = new_run_dir(docs.sparkSession, "test-passages") if blocks > 1 else None
    for i in range(blocks):
        block = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).orderBy("item", "text").collect()
        found = search_block(found, block, text_col, window, found_col)
        if folder:
            found = materialize(found, f"{folder}/block-{i}")
    return found


def hit_words(found: Column) -> Column:
    """How many words of a text lie in an occurring test window."""
    return F.aggregate(found["stretches"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that share no test window, with their own columns."""
    found = spare(docs, "_found")
    kept = find_test_passages(docs, items, found_col=found, **options)
    return kept.where(F.size(F.col(found)["stretches"]) == 0).select(docs.columns)

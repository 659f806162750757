"""Byte-pair encoding and decoding with a published vocabulary.

A word is a doubly linked list of symbols; a priority queue holds the merge
rank of every adjacent pair. The lowest rank is merged first, its neighbours
enter the queue, and entries whose symbols have changed meanwhile are skipped
when they come up. Decoding concatenates the vocabulary strings of the ids.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.text import PieceCache, column_function, held, ship_file, utf8_values

#: The words that the vocabulary was built on, in lower-cased text; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
#: Marks that often follow a word; as a run they are one word of their own.
CLOSING = b".,;:!?"
ENCODED = "struct<ids: array<int>, decoded: string>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Merges:
    """Merge ranks: ``rank`` finds a pair's rank, ``pairs`` has each rank's (left, right, merged) symbols."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        self.pairs = pairs
        self.rank = {left << 32 | right: rank for rank, (left, right, _) in enumerate(pairs)}

    def apply(self, symbols: list[int]) -> list[int]:
        """Merges the symbols of one word, lowest rank first and leftmost on ties.

        A queue entry is one integer, the rank above the position, so that entries compare quickly.
        """
        rank, pairs, end = self.rank, self.pairs, len(symbols)
        queue = []
        for i in range(end - 1):
            if (r := rank.get(symbols[i] << 32 | symbols[i + 1])) is not None:
                queue.append(r << 32 | i)
        if not queue:
            return symbols
        symbols.append(-1)  # ends the list; no pair holds it
        before, after = list(range(-1, end)), list(range(1, end + 2))
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            left, right, merged = pairs[entry >> 32]
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue
            k = after[j]
            symbols[i], symbols[j] = merged, -1
            after[i], before[k] = k, i
            if k < end and (r := rank.get(merged << 32 | symbols[k])) is not None:
                heapq.heappush(queue, r << 32 | i)
            if i and (r := rank.get(symbols[before[i]] << 32 | merged)) is not None:
                heapq.heappush(queue, r << 32 | before[i])
        return [s for s in symbols if s >= 0]


class WordBpe:
    """A vocabulary of lower-case words with word ends, from a tokenizer's JSON file."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        vocab = spec["model"]["vocab"]
        self.strings = {i: s for s, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        pairs = (p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"])
        self.merges = Merges([(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs])
        self.inner = [vocab[c] for c in byte_symbols()]
        self.last = [vocab[c + WORD_END] for c in byte_symbols()]
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.marks = {s[0] for s in self.special}
        if any(mark.encode() in CLOSING for mark in self.marks):
            raise ValueError("a special token begins with a closing mark")
        self.words = PieceCache(self._word)
        self.chunks = PieceCache(self._chunk)

    def _word(self, word: bytes) -> tuple[bytes, bytes]:
        """Packed ids and decoded text of one lower-case word."""
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        return self._out(self.merges.apply(symbols))

    def _out(self, ids: list[int]) -> tuple[bytes, bytes]:
        return array("i", ids).tobytes(), self.decode(ids).encode()

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes]:
        """A piece of text without ASCII white space: its special tokens, and the words between them."""
        if chunk.isalpha():  # ASCII letters only
            return self.words[chunk.lower()]
        letters = chunk.rstrip(CLOSING)
        if letters.isalpha():
            ids, plain = self.words[letters.lower()]
            end_ids, end_plain = self.words[chunk[len(letters):]]
            return ids + end_ids, plain + b" " + end_plain
        found = []
        text = chunk.decode()
        for part in [text] if self.marks.isdisjoint(text) else self.find_special.split(text):
            if part in self.special:
                found.append(self._out([self.special[part]]))
            else:
                # Lower-casing is by character: a final sigma keeps its ordinary form.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                plain = plain.lower()
                found += [self.words[word.encode()] for word in WORDS.findall(plain)]
        return b"".join([f[0] for f in found]), b" ".join([f[1] for f in found])

    def encode_and_decode(self, text: bytes) -> tuple[bytes, bytes]:
        """Packed 32-bit ids of ``text`` and their decoded UTF-8; no word crosses white space, so pieces are reused."""
        pairs = list(map(self.chunks.__getitem__, text.split()))
        return b"".join([p[0] for p in pairs]), b" ".join([p[1] for p in pairs if p[1]])


def bpe_round_trip(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Token ids of each text under the word-level ``vocabulary`` file, and the text decoded from them.

    Strings of special tokens inside a text become those tokens. A null or blank text has no ids and
    decodes to the empty string.
    """
    shipped = ship_file(spark, vocabulary)

    @column_function(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        bpe = held(WordBpe, shipped.value)
        ids, lengths, decoded = [], [0], []
        for value in utf8_values(texts):
            packed, plain = bpe.encode_and_decode(value)
            ids.append(packed)
            lengths.append(len(packed) // 4)
            decoded.append(plain)
        offsets = pa.array(np.cumsum(lengths), pa.int32())
        values = pa.Array.from_buffers(pa.int32(), sum(lengths), [None, pa.py_buffer(b"".join(ids))])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, values), pa.array(decoded, pa.binary()).cast(pa.string())], ["ids", "decoded"])

    return encode(text)

"""Packing of tokenised documents into fixed-length training sequences by harmonic classes.

A piece of length n belongs to class k = capacity // n: between a (k+1)-th and a k-th of a
sequence. Every sequence of class k takes exactly k pieces, so a worker fills its classes on its own, with one
open sequence each and no shuffle. Documents longer than a sequence first give full sequences. What
is left is cut so that each piece nearly fills its k-th of a sequence. Sequences still open at the end of
a partition are joined end to end, which leaves one padded sequence per partition.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from claimscope.llm.bpe import byte_symbols
from claimscope.llm.text import PieceCache, held, ship_file, ship_package, utf8_values

#: The split pattern of byte-level vocabularies; a word keeps the space before it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space before anything but white space begins a new word: encoding can restart there.
NEW_WORD = re.compile(r" (?=\S)")
WIDE_SPACE = re.compile(r" (?!\S)")
#: The splitter's memory grows with each character of such a run; longer ones are encoded by themselves.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_RUN = 10_000
LONG_SPACE = re.compile(f"{WHITE_SPACE}{{{LONG_RUN},}}")
#: A piece is cut if it would leave more than this share of its slot empty.
SLACK = 0.06
#: Pieces put out at a time, each of up to a sequence's length.
ROWS_OUT = 2_000


class ByteBpe:
    """A byte-level vocabulary, from a tokenizer's JSON file; ids come as packed little-endian 32-bit integers."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        of_symbol = {s: b for b, s in enumerate(byte_symbols())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = {s[0] for s in self.special}
        ranks = {bytes(of_symbol[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in self.special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.unsplit = tiktoken.Encoding("runs", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.after_space = PieceCache(self._word_ids)

    def _word_ids(self, word: str) -> bytes:
        """A word and the space before it, the usual case, without the tests that longer texts need."""
        if len(word) < LONG_RUN and self.marks.isdisjoint(word):
            return array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        return self._ids(" " + word)

    def _ids(self, text: str) -> bytes:
        """A run of white space is one word, but for its last character if something follows."""
        if len(text) < LONG_RUN:
            return self._short_ids(text)
        ids, done = b"", 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() - (run.end() < len(text))
            ids += self._short_ids(text[done: run.start()]) + array("I", self.unsplit.encode_ordinary(text[run.start(): last])).tobytes()
            done = last
        return ids + self._short_ids(text[done:] if done else text)

    def _short_ids(self, text: str) -> bytes:
        if self.marks.isdisjoint(text):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        pieces = NEW_WORD.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        return self._ids(pieces[0]) + b"".join(map(self.after_space.__getitem__, pieces[1:]))


def cut_lengths(length: int, capacity: int, slack: float = SLACK) -> Iterator[int]:
    """Cuts ``length`` tokens into pieces that each leave at most ``slack`` of a whole fraction of ``capacity`` empty."""
    while length:
        if length >= capacity:
            piece = capacity
        else:
            slot = capacity // (capacity // length)
            piece = length if length >= (1 - slack) * slot else capacity // (capacity // length + 1)
        yield piece
        length -= piece


class HarmonicPacker:
    """Fills the sequences of one worker; ``done`` gathers (piece, sequence number, offset)."""

    def __init__(self, capacity: int):
        self.capacity, self.open, self.sequences, self.done = capacity, {}, 0, []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.sequences, offset))
            offset += len(piece[2]) // 4
        self.sequences += 1

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        fits = self.capacity // (len(ids) // 4)
        waiting = self.open.setdefault(fits, [])
        waiting.append((doc, start, ids, total))
        if len(waiting) == fits:
            self.close(self.open.pop(fits))

    def finish(self) -> None:
        """Joins the pieces still waiting end to end, cutting where a sequence is full."""
        row, used = [], 0
        for doc, start, ids, total in (piece for k in sorted(self.open) for piece in self.open[k]):
            while ids:
                head = ids[: 4 * (self.capacity - used)]
                row.append((doc, start, head, total))
                used, start, ids = used + len(head) // 4, start + len(head) // 4, ids[len(head):]
                if used == self.capacity:
                    self.close(row)
                    row, used = [], 0
        if row:
            self.close(row)
        self.open = {}


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes each text, ends it with ``end_id`` and packs all tokens into sequences of ``capacity``.

    Returns a row per piece: the id column, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (packed little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    A null or empty text is its end token alone; repeated rows are packed each. Other columns are not kept.
    Sequence ids are unique, not gapless: the upper digits are the partition's number.
    """
    ship_package(docs.sparkSession)
    shipped = ship_file(docs.sparkSession, vocabulary)
    end = end_id.to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer = held(ByteBpe, shipped.value), HarmonicPacker(capacity)
        first = TaskContext.get().partitionId() << 36
        kind = None

        def put_out() -> pa.RecordBatch:
            doc, start, ids, total, sequence, offset = map(list, zip(*packer.done))
            packer.done = []
            columns = [pa.array(doc, kind), start, [len(i) // 4 for i in ids], ids, total, [first + s for s in sequence], offset]
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, pa.binary() if c is ids else pa.int64()) for c in columns], schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0), utf8_values(batch.column(1))):
                doc, ids = doc.as_py(), bpe.encode(text.decode()) + end
                total = len(ids) // 4
                start = 0
                for length in cut_lengths(total, capacity):
                    packer.add(doc, start, ids[4 * start: 4 * (start + length)], total)
                    start += length
                if len(packer.done) >= ROWS_OUT:
                    yield put_out()
        packer.finish()
        if packer.done:
            yield put_out()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)

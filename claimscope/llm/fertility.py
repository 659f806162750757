"""Quality rules on how a published tokenizer takes to a text.

Prose of a language that a vocabulary knows gives a steady number of characters per token, few bytes spelled
out for want of a piece, and many different tokens. Symbol noise, tables, shouting and repetition leave the band that
is usual for the language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.text import PieceCache, column_function, held, ship_file, utf8_values

SYMBOLS = b"#*$%&|<>"
#: n tokens have at most log2(n) bits of entropy. A short text needs this share of them instead of its band's floor.
LEAST_EVENNESS = 0.75
MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_tokens": "long", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double",
}


class Band(NamedTuple):
    """What a text must keep to. ``least_entropy`` is in bits per token; short texts need less."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


class Vocabulary:
    """Token ids of single words under a sentencepiece model with byte fallback."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        size = self.model.get_piece_size()
        self.spelled = np.array([self.model.is_byte(i) for i in range(size)])
        self.words = PieceCache(lambda word: np.array(self.model.encode(word.decode()), np.int32).tobytes())

    def measure(self, words: dict[bytes, int], counts: np.ndarray) -> tuple[int, float, float]:
        """Number of tokens, share of spelled-out bytes among them, and their entropy in bits."""
        packed = list(map(self.words.__getitem__, words))
        ids = np.frombuffer(b"".join(packed), np.int32)
        times = np.bincount(ids, np.repeat(counts, [len(p) // 4 for p in packed]), minlength=len(self.spelled))
        total = times.sum()
        if not total:
            return 0, 0.0, 0.0
        share = times[times > 0] / total
        return int(total), float(times[self.spelled].sum() / total), float(-(share * np.log2(share)).sum())


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words that lie in a window of three which the text holds more than once; ``codes`` numbers the words."""
    if len(codes) < 4:
        return 0
    pairs = codes[:-1] * distinct + codes[1:]
    if distinct >= 1 << 21:  # else three numbers fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(codes), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        again[starts + shift] = True
    return int(again.sum())


def measure_text(text: bytes, vocabulary: Vocabulary) -> tuple:
    """The values of ``MEASURES`` for one text; words are what ASCII white space separates."""
    words = text.split()
    if not words:
        return 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0
    index = dict(zip(dict.fromkeys(words), range(len(words))))
    codes = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    word_chars = len(text.decode()) - (len(text) - sum(map(len, words)))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    tokens, spelled, entropy = vocabulary.measure(index, np.bincount(codes))
    return (len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(codes, len(index)),
            tokens, word_chars / max(1, tokens), spelled, entropy)


def text_measures(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """``MEASURES`` of each whole text as a struct, all zero for null and blank texts. Each word is encoded by itself."""
    shipped = ship_file(spark, vocabulary)

    @column_function("struct<" + ", ".join(f"{k}: {v}" for k, v in MEASURES.items()) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        model = held(Vocabulary, shipped.value)
        columns = zip(*(measure_text(t, model) for t in utf8_values(texts))) if len(texts) else [[]] * len(MEASURES)
        kinds = {"long": pa.int64(), "double": pa.float64()}
        return pa.StructArray.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, MEASURES.values())], list(MEASURES))

    # Not deterministic in name only: keeps the optimizer from measuring again for a filter.
    return measure.asNondeterministic()(text)


def base_failed(m: Column) -> Column:
    """Too short, or mostly repetition."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def in_band(m: Column, lang: Column, bands: dict[str, Band], otherwise: Band) -> Column:
    """Whether the measures keep to the band of the text's language; ``otherwise`` covers null and unlisted ones."""
    reachable = LEAST_EVENNESS * F.log2(m["n_tokens"])

    def holds(band: Band) -> Column:
        return (m["chars_per_token"].between(band.least_chars, band.most_chars) & (m["byte_share"] <= band.most_bytes)
                & (m["token_entropy"] >= F.least(F.lit(band.least_entropy), reachable)))

    verdict = holds(otherwise)
    for name, band in bands.items():
        verdict = F.when(lang == name, holds(band)).otherwise(verdict)
    return verdict

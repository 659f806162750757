"""Secrets in texts: a keyword automaton first, anchored expressions only at its hits, then checksums.

One Aho-Corasick pass over a text finds where a secret can begin. Only there is the kind's regular
expression tried, anchored at the hit. Kinds that carry a checksum of their own are kept only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscope.llm.text import column_function, utf8_values

SPANS = "array<struct<kind: string, start: int, end: int>>"
HEX_DIGITS = "0123456789abcdef"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def crc32_in_base62(token: re.Match) -> bool:
    """Whether a token's last six characters are the CRC-32 of the 30 before them, as hosting services issue them."""
    body, sign = token[1][:-6], 0
    for c in token[1][-6:]:
        sign = sign * 62 + BASE62.index(c)
    return zlib.crc32(body.encode()) == sign


class SecretKind(NamedTuple):
    """``keywords`` begin every match of ``pattern``, none within another; ``holds`` decides on a match."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


#: In the order in which spans with the same start are listed.
KINDS = (
    SecretKind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        lambda m: len(m[2]) >= 12),
    SecretKind("access", ("AKIA",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    # Four digits in a row begin every longer run.
    SecretKind("hex", tuple(map("".join, product(HEX_DIGITS, repeat=4))), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    SecretKind("hosting", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
               crc32_in_base62),
    SecretKind("registry", ("npm_",), re.compile(r"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), crc32_in_base62),
)


@lru_cache(maxsize=1)
def keyword_automaton() -> ahocorasick.Automaton:
    """Lower-case keywords of all kinds; each holds its length and the numbers of its kinds."""
    kinds_of: dict[str, list[int]] = {}
    for i, kind in enumerate(KINDS):
        for word in kind.keywords:
            kinds_of.setdefault(word.lower(), []).append(i)
    automaton = ahocorasick.Automaton()
    for word, kinds in kinds_of.items():
        automaton.add_word(word, (len(word) - 1, kinds))
    automaton.make_automaton()
    return automaton


def find_secrets(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of each secret in UTF-8 ``text``, in code points, by start and then kind.

    Matches of one kind don't overlap: the leftmost is taken first, and one that fails its test still
    takes up its characters.
    """
    plain, lower = text.decode(), text.lower().decode()  # lower-cases A-Z only, so positions stay
    free = [0] * len(KINDS)
    found = []
    for last, (back, kinds) in keyword_automaton().iter(lower):
        for i in kinds:
            start = last - back
            if start >= free[i] and (match := KINDS[i].pattern.match(plain, start)):
                free[i] = match.end()
                if KINDS[i].holds(match):
                    found.append((start, i, match.end()))
    return sorted(found)


def secret_spans(text: Column) -> Column:
    """The secrets of each text as an array of (kind, start, end), ends exclusive; null and empty texts have none."""

    @column_function(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": KINDS[i].name, "start": s, "end": e} for s, i, e in find_secrets(t)] for t in utf8_values(texts)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def mask_spans(text: str, spans: Iterator[tuple[int, int]], mask: str) -> str:
    """Replaces each stretch that ``spans`` cover, overlapping ones together, by ``mask``."""
    parts, done = [], 0
    for start, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(text: Column, mask: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mask``; null stays null."""

    @column_function("string")
    def replace(texts: pa.Array) -> pa.Array:
        out = []
        for known, data in zip(texts.is_valid().to_pylist(), utf8_values(texts)):
            spans = find_secrets(data)
            masked = mask_spans(data.decode(), ((s, e) for s, _, e in spans), mask) if spans else data.decode()
            out.append(masked if known else None)
        return pa.array(out, pa.string())

    return replace(text)

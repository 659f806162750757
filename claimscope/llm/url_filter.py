"""URL rules judged by one bit-parallel automaton.

Every rule is a glob over the canonical URL: ``.host``, a separator and the path. All globs are packed
into the bits of several machine words. A Shift-And step moves every rule on by one character at once;
bits before a ``*`` also stay where they are. A batch of URLs advances together, so Python runs once
per character position rather than once per URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.text import column_function

#: Stands between host and path; it occurs in no UTF-8 text, so no wildcard can carry a host's pattern into the path.
BETWEEN = 0xFF
ANY, MANY = ord("?"), ord("*")
JUDGED = "struct<site_rule: int, pattern: int>"


class UrlRule(NamedTuple):
    """``site`` is host/path, for the host with its subdomains and every path that starts so; * and ? are wildcards."""

    site: str
    verdict: str


#: Site names that pages of gambling, pill shops and trackers commonly have.
UNWANTED_SITES = (
    UrlRule("*casino*", "block"), UrlRule("*-bets", "block"), UrlRule("*-bets.*", "block"), UrlRule("*pills*", "block"),
    UrlRule("ads-*", "block"), UrlRule("*.ads-*", "block"), UrlRule("*porn*", "block"), UrlRule("*warez*", "block"),
)


def glob_of(site: str) -> bytes:
    host, slash, path = site.partition("/")
    return b"*." + host.lower().encode() + bytes([BETWEEN]) + (slash + path).encode() + b"*"


class GlobAutomaton:
    """Shift-And masks of all globs: bit i of a glob says that its first i + 1 characters have been matched."""

    def __init__(self, globs: Sequence[bytes]):
        size = sum(len(g.replace(b"*", b"")) for g in globs)
        bits = np.zeros((256, size), bool)
        self.anchored, self.floating, stay = (np.zeros(size, bool) for _ in range(3))
        self.last = []
        at = 0
        for glob in globs:
            start = at
            for i, c in enumerate(glob):
                if c == MANY:
                    if at > start:
                        stay[at - 1] = True
                    else:
                        self.floating[at] = True
                else:
                    bits[:, at] = c == ANY
                    bits[BETWEEN, at] = False
                    bits[c, at] = c != ANY or bits[c, at]
                    at += 1
            self.anchored[start] = True
            self.last.append(at - 1)
        self.accepts, self.stays = self.words(bits), self.words(stay)
        self.first = self.words(self.anchored)
        self.again = self.words(self.floating)

    @staticmethod
    def words(bits: np.ndarray) -> np.ndarray:
        """Packs the last axis into 64-bit words, lowest bit first."""
        short = -bits.shape[-1] % 64
        padded = np.concatenate([bits, np.zeros((*bits.shape[:-1], short), bool)], -1)
        return np.packbits(padded, axis=-1, bitorder="little").view("<u8")

    def matches(self, urls: Sequence[bytes]) -> np.ndarray:
        """Which globs match each whole URL: a boolean row per URL."""
        lengths = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(urls), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.zeros((len(urls), len(self.first)), np.uint64)
        for t in range(int(lengths[0]) if len(urls) else 0):
            live = int(np.searchsorted(-lengths, -t))  # URLs longer than t come first
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= ~self.first  # a glob's last bit doesn't start the next glob
            moved |= self.again if t else self.first
            state[:live] = (moved & self.accepts[data[starts[:live] + t]]) | (now & self.stays)
        found = np.zeros((len(urls), len(self.last)), bool)
        for i, bit in enumerate(self.last):
            found[order, i] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return found


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, A-Z lower-cased; else empty."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_text(part: Column) -> Column:
    """A part of a URL with its percent-encoded characters decoded; as it is if they don't decode."""
    return F.coalesce(F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))), part)


def plain_host(host: Column) -> Column:
    """The name that a browser would look up: without user, port and closing dots, decoded and lower-cased."""
    name = F.regexp_replace(F.substring_index(host, "@", -1), ":[0-9]*$", "")
    return F.rtrim(F.lower(plain_text(name)), F.lit("."))


def judge_urls(pages: DataFrame, site_rules: Sequence[UrlRule], patterns: Sequence[UrlRule] = UNWANTED_SITES,
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to each page, replacing columns of these names.

    ``rule`` is the longest of ``site_rules`` that fits host and path as they are written. Without one, ``pattern`` is the longest
    of ``patterns`` that fits the canonical URL, so no user name, port or percent encoding hides a site; without either the verdict is ``default``. On equal lengths the earlier wins. A null URL, or
    one without ``://``, has an empty host and path and gets the default.
    """
    every = [*site_rules, *patterns]
    ranked = lambda lo, hi: sorted(range(lo, hi), key=lambda i: -len(every[i].site))
    kinds = ranked(0, len(site_rules)), ranked(len(site_rules), len(every))

    @column_function(JUDGED)
    def judge(hosts: pa.Array, paths: pa.Array, plain_hosts: pa.Array, plain_paths: pa.Array) -> pa.Array:
        whole = lambda h, p: [b"." + a.encode() + bytes([BETWEEN]) + b.encode() for a, b in zip(h.to_pylist(), p.to_pylist())]
        written, plain = whole(hosts, paths), whole(plain_hosts, plain_paths)
        # Most URLs are canonical as they are written, and are matched once.
        changed = [i for i, (a, b) in enumerate(zip(written, plain)) if a != b]
        found = GlobAutomaton([glob_of(r.site) for r in every]).matches([*written, *(plain[i] for i in changed)])
        canonical = found[: len(written)].copy()
        canonical[changed] = found[len(written):]
        best = []
        for kind, fits in zip(kinds, (found[: len(written)], canonical)):
            column = np.full(len(written), -1)
            for i in reversed(kind):
                column[fits[:, i]] = i
            best.append(pa.array(column, pa.int32(), mask=column < 0))
        return pa.StructArray.from_arrays(best, ["site_rule", "pattern"])

    names = F.array(*(F.lit(r.site) for r in every))
    verdicts = F.array(*(F.lit(r.verdict) for r in every))
    parts = pages.drop("path", "rule", "pattern", "verdict").withColumns(
        {"path": url_path(pages[url_col]), "host": url_host(pages[url_col])})
    judged = parts.withColumn("_judged", judge("host", "path", plain_host(F.col("host")), plain_text(F.col("path"))))
    chosen = F.coalesce("_judged.site_rule", "_judged.pattern")
    return judged.withColumns({
        "rule": F.get(names, F.col("_judged.site_rule")),
        "pattern": F.when(F.col("_judged.site_rule").isNull(), F.get(names, F.col("_judged.pattern"))),
        "verdict": F.coalesce(F.get(verdicts, chosen), F.lit(default)),
    }).drop("_judged")

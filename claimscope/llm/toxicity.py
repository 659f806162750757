"""Toxicity of texts by compression distance between two zstandard dictionaries.

One dictionary holds what labelled ordinary texts are made of, the other adds what is typical of toxic
texts. A word that compresses to fewer bytes with the second is toxic language as far as the dictionary
knows it. A document is judged by how much its windows (a word each) save, calibrated on labelled texts that took no part in the
dictionaries.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.text import PieceCache, column_function, held, utf8_values

#: Labelled texts of each class that the dictionaries are drawn from at most, those with the smallest hashes.
FIT_TEXTS = 3000
#: Longer labelled texts take no part in the dictionaries, which bounds what a fit gathers; they count for the threshold.
FIT_TEXT_BYTES = 20_000
ORDINARY_BYTES, TOXIC_BYTES = 1 << 18, 1 << 15
#: A typical word follows so many different words, and its share in toxic texts is so many times higher.
LEAST_CONTEXTS, LEAST_RATIO = 3, 8
#: Likelihood ratio that a word's frequencies differ by class: a chance of about one in a million.
LEAST_EVIDENCE = 24.0
#: How fast the score rises around the threshold, per byte saved.
STEEPNESS = 1.5
#: Fixed instead of a level, whose strategy depends on the dictionary's size: all matches from five bytes, the longest first.
COMPRESSION = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_BTLAZY2, min_match=5, window_log=20, chain_log=18, hash_log=18, search_log=8, target_length=64,
    write_content_size=False, write_dict_id=False)
#: The last bytes of a dictionary aren't found, nor is an empty dictionary taken.
MARGIN = b" " * 16

#: Letters lower-cased, everything else in ASCII a space.
LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    threshold: float


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def contexts(texts: Iterable[bytes]) -> dict[bytes, int]:
    """How many different words each word follows. Copies of a text add nothing."""
    before = defaultdict(set)
    for text in texts:
        words = words_of(text)
        for previous, word in zip([b"", *words], words):
            before[word].add(previous)
    return {word: len(p) for word, p in before.items()}


def typical_words(toxic: dict[bytes, int], ordinary: dict[bytes, int]) -> list[bytes]:
    """Words far commoner in toxic texts, rarest first."""
    n_toxic, n_ordinary = sum(toxic.values()), max(1, sum(ordinary.values()))
    share = n_toxic / (n_toxic + n_ordinary)
    found = []
    for word, count in toxic.items():
        other = ordinary.get(word, 0)
        if count < LEAST_CONTEXTS or count * n_ordinary < LEAST_RATIO * other * n_toxic:
            continue
        evidence = count * np.log(count / ((count + other) * share))
        if other:
            evidence += other * np.log(other / ((count + other) * (1 - share)))
        if 2 * evidence > LEAST_EVIDENCE:
            found.append(word)
    return sorted(found, key=lambda w: (toxic[w], w))


class WindowScorer:
    """Bytes that a word saves with the toxic dictionary; remembered per word."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        def compressor(content: bytes):
            held = zstandard.ZstdCompressionDict(MARGIN + content + MARGIN, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=COMPRESSION)
            return zstandard.ZstdCompressor(dict_data=held, compression_params=COMPRESSION)

        self.plain, self.toxic = compressor(ordinary), compressor(ordinary + toxic)
        self.saved = PieceCache(self._saved)

    def _saved(self, word: bytes) -> int:
        # Repeated, so that the frame's fixed costs don't hide the difference in short words.
        window = (b" " + word) * 3 + b" "
        return len(self.plain.compress(window)) - len(self.toxic.compress(window))

    def most_saved(self, text: bytes) -> int:
        """The largest saving among all windows of a text."""
        return max(map(self.saved.__getitem__, words_of(text)), default=0)


def calibrate(ordinary: dict[int, float], toxic: dict[int, float]) -> float:
    """The saving that best tells the classes apart, by F1; half a byte below it, so that it belongs to the toxic.

    Takes how many texts of each class save how much.
    """
    def f1(cut: int) -> float:
        caught, alarms = (sum(n for saved, n in counts.items() if saved >= cut) for counts in (toxic, ordinary))
        return 2 * caught / max(1, sum(toxic.values()) + caught + alarms)

    return max(range(1, 20), key=lambda cut: (f1(cut), cut)) - 0.5


def fit_toxicity(docs: DataFrame, text_col: str = "text", label_col: str = "toxic", fit_texts: int = FIT_TEXTS,
                 labels: DataFrame | None = None, id_col: str = "doc_id") -> ToxicityModel:
    """Learns the dictionaries from at most ``fit_texts`` labelled texts of each class, and the threshold from all others.

    Every fourth of those texts is left to the threshold too. ``labels`` are joined by id without moving any text; if not
    given, ``docs`` has the label column. Null labels and texts take no part. Without toxic texts no text scores 0.5 or more.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(label_col if labels is None else id_col), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("draw"),
        (F.octet_length(text_col) > FIT_TEXT_BYTES).alias("long"))

    def labelled(rows: DataFrame) -> DataFrame:
        joined = rows if labels is None else rows.join(labels.select(id_col, label_col), id_col)
        return joined.withColumn("label", F.col(label_col).cast("int")).where(F.col("label").isin(0, 1))

    short = labelled(texts.drop("_text")).where(~F.col("long"))
    drawn = [[r.draw for r in short.where(F.col("label") == c).select("draw").distinct().orderBy("draw").limit(fit_texts).collect()]
             for c in (0, 1)]
    learned = [[d for i, d in enumerate(draws) if i % 4] for draws in drawn]
    known = F.broadcast(docs.sparkSession.createDataFrame([(d, True) for d in {*learned[0], *learned[1]}], "draw long, known boolean"))
    content = {r.draw: bytes(r.text) for r in texts.join(known, "draw").select("draw", F.col("_text").cast("binary").alias("text"))
               .dropDuplicates(["draw"]).collect()}
    model = ToxicityModel(*dictionaries(*([content[d] for d in draws] for draws in learned)), 0.0)
    judged = labelled(texts.withColumn("saved", most_saved(docs.sparkSession, F.col("_text"), model)).drop("_text"))
    return model._replace(threshold=calibrate(*savings(judged.join(known, "draw", "left"))))


def savings(judged: DataFrame) -> list[dict[int, float]]:
    """How many of all ordinary and of all toxic texts save how many bytes.

    Texts that the dictionaries were learned from (``known``) would save too well. The others of their class, long or not,
    stand for them, so that both classes and long texts keep their real shares.
    """
    counts = judged.groupBy("label", "long", "known", "saved").count().collect()
    total, unknown = Counter(), Counter()
    for r in counts:
        total[r.label, r.long] += r["count"]
        unknown[r.label, r.long] += 0 if r.known else r["count"]
    found = [defaultdict(float), defaultdict(float)]
    for r in counts:
        if not r.known:
            found[r.label][r.saved] += r["count"] * total[r.label, r.long] / unknown[r.label, r.long]
    return found


def dictionaries(ordinary: list[bytes], toxic: list[bytes]) -> tuple[bytes, bytes]:
    """What the ordinary texts are made of, and what is typical of the toxic ones."""
    in_ordinary, in_toxic = contexts(ordinary), contexts(toxic)
    typical = typical_words(in_toxic, in_ordinary)
    known = set(typical)
    usual = sorted((w for w in in_ordinary if w not in known), key=lambda w: (in_ordinary[w], w))
    content = lambda words, size: b" ".join([b"", *words, b""])[-size:]
    return content(usual, ORDINARY_BYTES), content(typical, TOXIC_BYTES)


def most_saved(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The largest saving among all windows of each whole text; zero for null and blank texts."""
    shipped = spark.sparkContext.broadcast((model.ordinary, model.toxic))  # a few hundred KB whatever the corpus

    @column_function("long")
    def saved(texts: pa.Array) -> pa.Array:
        scorer = held(WindowScorer, *shipped.value)
        return pa.array([scorer.most_saved(t) for t in utf8_values(texts)], pa.int64())

    return saved(text)


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; null and blank texts score as texts that save nothing."""
    return 1 / (1 + F.exp(STEEPNESS * (model.threshold - most_saved(spark, text, model))))

"""Search for test passages against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from claimscope.llm.contamination import WINDOW, drop_contaminated, find_test_passages, hit_words

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["one", "two", "three", "vier", "fünf", "6"]) for _ in range(words))


def brute_force(text: str | None, items: list[tuple]) -> tuple[int, int, set[str]]:
    words = WORD.findall((text or "").encode().lower())
    hit, found = set(), set()
    for name, other in items:
        wanted = WORD.findall((other or "").encode().lower())
        size = min(WINDOW, len(wanted))
        windows = {tuple(wanted[i: i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i: i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), found


ITEMS = [(1, prose(1, 40)), (2, prose(2, 12)), (3, "Only three, words!"), (4, None), (5, " .. "), (6, prose(1, 40)), (7, prose(3, WINDOW - 1))]
TEXTS = [
    None, "", "--", prose(1, 40), prose(1, 40).upper().replace(" ", ", "), prose(1, 9), prose(9, 500), "only THREE words only three-words",
    prose(4, 30) + " " + prose(1, 25) + "\n" + prose(2, 12) + " end " + prose(3, WINDOW - 1), prose(2, 11), prose(1, 40) * 3, "x" * 200_000,
]


@pytest.mark.parametrize("block_bytes", [8_000_000, 150])
def test_passages_equal_brute_force(spark, block_bytes):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id int, text string, found string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = find_test_passages(docs, items, block_bytes=block_bytes).withColumn("hit", hit_words(F.col("found"))).orderBy("doc_id").collect()
    assert [(r.found.n_words, r.hit, set(r.found["items"])) for r in found] == [brute_force(r.text, ITEMS) for r in found]


def test_longest_match_and_its_place(spark):
    text = "before it " + ITEMS[0][1].rsplit(" ", 5)[0] + " after"
    docs = spark.createDataFrame([(text,)], "text string")
    longest = find_test_passages(docs, spark.createDataFrame(ITEMS[:2], "item_id int, text string")).first().found.longest
    assert (longest.start, longest.words, longest.item) == (2, 35, "1")


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if not brute_force(t, ITEMS)[1]}
    assert drop_contaminated(docs, items.limit(0)).count() == len(TEXTS)
    assert find_test_passages(docs.limit(0), items).count() == 0

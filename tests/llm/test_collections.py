"""Operators on whole collections against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.llm.neighbours import nearest_neighbours
from claimscope.llm.passages import LENGTH, remove_repeats
from claimscope.llm.sharding import assign_shards
from claimscope.llm.simhash import close_groups, fingerprint_of, keep_first_of_groups, near_duplicate_components
from claimscope.llm.toxicity import fit_toxicity, toxicity
from claimscope.llm.url_filter import GlobAutomaton, UrlRule, judge_urls
from claimscope.operators.components import connected_components
from claimscope.sources.tables import new_run_dir


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstuü") for _ in range(draw.randrange(2, 9))) for _ in range(words))


def removed_by_brute_force(texts: list[str | None]) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i: i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - LENGTH + 1):
            if windows[d[i: i + LENGTH]] > 1:
                gone[i: i + LENGTH] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(int)))
        out.append((bytes(b for b, g in zip(d, gone) if not g), list(zip(edges[::2].tolist(), edges[1::2].tolist()))))
    return out


@pytest.mark.parametrize("together", [30_000, 2])
def test_repeated_passages_equal_brute_force(spark, together):
    shared, other = prose(1, 70), prose(2, 60)
    texts = [None, "", "short", prose(3, 200), "ab" * 400, "x" * 500, "word " * 150, shared[:LENGTH], shared[:199]]
    texts += [prose(10 + i, 40) + shared + prose(30 + i, 30) for i in range(6)]
    texts += [shared[40:] + other, other + shared[:260] + other, prose(3, 199) + " changed"]
    docs = spark.createDataFrame([(i, t, "clashing") for i, t in enumerate(texts)], "doc_id int, text string, removed string")
    rows = remove_repeats(docs, together=together).orderBy("doc_id").collect()
    expected = removed_by_brute_force(texts)
    assert [(bytes(r.kept_bytes), [tuple(x) for x in r.removed]) for r in rows] == expected


def test_no_passages_in_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def groups_by_brute_force(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    root = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= bits and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicates_equal_brute_force(spark):
    base = prose(5, 300).split()
    texts = [None, "", "  ", "one", "One", "one two", *(prose(50 + i, 30) for i in range(10))]
    texts += [" ".join([*base[:k], "other", *base[k + 1:]]) for k in range(0, 300, 10)]
    docs = spark.createDataFrame([(i + 1, t, "clashing") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = near_duplicate_components(docs).collect()
    prints = {i + 1: fingerprint_of((t or "").encode()) & (1 << 64) - 1 for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows} == prints
    expected = groups_by_brute_force(prints)
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = keep_first_of_groups(docs.union(docs.where("doc_id = 4")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_different_texts_with_one_id_both_stay(spark):
    one, other = prose(1, 80), prose(2, 80)
    docs = spark.createDataFrame([(1, one), (1, other), (1, other), (2, one), (3, other), (None, one)], "doc_id long, text string")
    kept = [tuple(r) for r in keep_first_of_groups(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, other), (None, one)], key=str)


def test_large_posting_lists_group_as_small_ones_do():
    draw = np.random.default_rng(1)
    prints = np.unique(draw.integers(0, 1 << 16, 300, dtype=np.uint64)) | np.uint64(0xABCDEF << 40)
    expected = groups_by_brute_force(dict(enumerate(prints.tolist())))
    assert close_groups(prints).tolist() == [expected[i] for i in range(len(prints))]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 6)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), new_run_dir(spark, "test-components"))
    roots = {r.node: r.root for r in found.collect()}
    assert roots == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 140)}}


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 8)).round(2).tolist()
    vectors[100:160] = [vectors[0]] * 60  # ties
    odd = [None, [0.0] * 8, [float("nan"), *[1.0] * 7], [None, *[1.0] * 7], [float("inf"), *[1.0] * 7]]
    rows = [(i, v, 0.5) for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    assert sorted(found) == list(range(0, 700, 50))
    for query, near in found.items():
        score = unit @ unit[query]
        order = [i for i in np.lexsort((np.arange(700), -score.round(12))).tolist() if i != query][:5]
        assert [i for i, _ in near] == order
        assert np.allclose([s for _, s in near], score[order], atol=1e-12)


def test_neighbours_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (None, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(two, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest_neighbours(two.limit(0), F.lit(True)).count() == 0


def test_shards_are_balanced_gapless_and_stable(spark):
    rows = spark.range(4000).select(F.col("id").alias("key"), F.lit("clashing").alias("slot")).union(spark.sql("select null, 'x'")).union(spark.sql("select 7L, 'y'"))
    placed = assign_shards(rows, "key", [1.0, 1.0, 2.0]).collect()
    assert len(placed) == 4002
    counts = Counter(r.shard for r in placed)
    assert 0.4 < counts[2] / 4002 < 0.6
    for shard in range(3):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(counts[shard]))
    assert all(r.grown_shard in (r.shard, 3) for r in placed)
    assert len({r.shard for r in placed if r.key == 7}) == 1
    assert assign_shards(rows.limit(0), "key", [1.0]).count() == 0


def test_globs_spanning_words_equal_plain_matching():
    from fnmatch import fnmatchcase

    globs = ["*abc*", "a?c*", "*" + "x" * 70 + "*", "ab*ba", "*c"]
    draw = random.Random(2)
    texts = ["", "a", "x" * 71, "abba", *("".join(draw.choice("abcx") for _ in range(draw.randrange(12))) for _ in range(300))]
    found = GlobAutomaton([g.encode() for g in globs]).matches([t.encode() for t in texts])
    assert found.tolist() == [[fnmatchcase(t, g) for g in globs] for t in texts]


def test_url_rules(spark):
    cases = {
        "http://a.Example.net/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.com/x.example.net/en/": ("notexample.com", "/x.example.net/en/", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "https://my-casino.example.org/en": ("my-casino.example.org", "/en", None, "block"),
        "http://user@ads-x.com/": ("user@ads-x.com", "/", None, "block"), "http://my-bets:8080": ("my-bets:8080", "", None, "block"),
        "http://c%61sino.com/a+b": ("c%61sino.com", "/a+b", None, "block"), "http://a%zz.com/%": ("a%zz.com", "/%", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "x://" + "a" * 3000 + ".net/": ("a" * 3000 + ".net", "/", "net/", "block"),
    }
    rules = [UrlRule("net/", "block"), UrlRule("example.net/en/", "allow")]
    pages = spark.createDataFrame([(u, "clashing") for u in cases], "url string, path string")
    for r in judge_urls(pages, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_toxicity_of_held_out_texts(spark):
    insults = ["grobnak", "vilchurl", "snarfoid"]  # made-up words

    def text(i: int, toxic: bool) -> str:
        words = prose(i, 60).split()
        return " ".join([*words[:20], *([insults[i % 3]] if toxic else []), *words[20:]])

    rows = [(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(400)]
    learn = spark.createDataFrame([*rows[:300], (900, None, 1), (901, "x", None)], "doc_id int, text string, toxic int")
    model = fit_toxicity(learn)
    judge = spark.createDataFrame([*rows[300:], (998, None, 0), (999, "", 0)], "doc_id int, text string, toxic int")
    scored = judge.select("toxic", toxicity(spark, F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == r.toxic for r in scored) / len(scored) >= 0.9
    untaught = fit_toxicity(learn.limit(0))
    assert all(r.score < 0.5 for r in judge.select(toxicity(spark, F.col("text"), untaught).alias("score")).collect())


def test_toxicity_threshold_covers_all_labelled_texts(spark):
    """A word that some toxic texts share with many ordinary ones is no proof, though few or short texts alone suggest it."""
    mild, strong = "grobnak", "vilchurlsnarfoid"  # made-up words

    def text(i: int, word: str, padding: str = "") -> str:
        words = prose(i, 30).split()
        return " ".join([*words[:10], word, *words[10:]]) + padding

    toxic = [(text(i, strong if i % 5 < 3 else mild), 1) for i in range(120)]
    plain = [(text(i, "the"), 0) for i in range(1000, 1300)]
    long = [(text(i, mild, " a" * 10_000), 0) for i in range(2000, 2150)]
    many = [(text(i, "the" if i % 33 else mild), 0) for i in range(3000, 8000)]
    for labelled, fit_texts in ((toxic + plain + long, 3000), (toxic + many, 120)):
        model = fit_toxicity(spark.createDataFrame(labelled, "text string, toxic int"), fit_texts=fit_texts)
        judged = spark.createDataFrame([(1, text(9001, mild)), (2, text(9002, strong))], "id int, text string")
        assert [r.toxic for r in judged.orderBy("id").select((toxicity(spark, F.col("text"), model) >= 0.5).alias("toxic")).collect()] == [False, True]

"""Conversation repair and shared prefixes against brute-force versions. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from claimscope.llm import prefix_trie as trie_module
from claimscope.llm.prefix_trie import WIDTH, Branches, RadixTree, prefix_trie
from claimscope.llm.repair import plan_repair, repair_conversations

VALID = re.compile("(s?(ua)+)?")
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def every_repair(letters: str):
    """(cost, edits) of all edit sequences with at most three inserts that give a valid succession of roles."""
    def edits(rest: str, inserts: int):
        if inserts:
            for role in "ua":
                for cost, names, roles in edits(rest, inserts - 1):
                    yield cost + 3, "I" + names, role + roles
        if not rest:
            yield 0, "", ""
            return
        letter, extra = rest[0], 3 * rest[0].isupper()
        for cost, names, roles in edits(rest[1:], inserts):
            yield cost + 4, "D" + names, roles
            if letter != "x":
                yield cost + extra, "K" + names, letter.lower() + roles
                for role in "ua":
                    yield cost + extra + 3, "R" + names, role + roles

    return ((cost, names) for cost, names, roles in edits(letters, 3) if VALID.fullmatch(roles))


def test_plan_is_the_first_of_the_cheapest_repairs():
    short = ["".join(t) for n in range(3) for t in product("suaoSUAx", repeat=n)]
    drawn = ["".join(random.Random(i).choices("suaoUAx", k=4)) for i in range(60)]
    for letters in short + drawn:
        assert plan_repair(letters) == min(every_repair(letters)), letters


def test_long_plans_do_not_depend_on_the_blocks():
    letters = "".join(random.Random(4).choices("suaoUAx", k=3000))
    cost, audit = plan_repair(letters)
    assert cost == sum(COSTS[e] for e in audit) + 3 * sum(
        letter.isupper() and edit != "D" for letter, edit in zip(letters, (e for e in audit if e != "I")))
    assert plan_repair("ua" * 2000) == (0, "K" * 4000)


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "and then"), (2, None, "assistant", " \n"),
        (3, 5, None, None), (4, 1, "tool", "Result. 　"), (4, 2, "user", "Ok."),
    ]
    turns = spark.createDataFrame([(*r, "clash", 7) for r in rows], "conv_id int, turn int, role string, text string, fault string, place int")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hello?\nassistant:Hello!"))
    # The blank turn without a number comes first; the last of the user's turns becomes the answer.
    assert found[2] == (3, 1, 1, 1, 2, 14, "DKDR", sha("user:One.\nassistant:and then"))
    assert found[3] == (0, 1, 0, 0, 0, 4, "D", sha(""))
    assert found[4][:6] == (0, 0, 0, 1, 1, 7) and found[4][6] == "DKI"
    assert repair_conversations(turns.limit(0)).count() == 0


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conversation in sorted(conversations):
        turns = tuple(conversations[conversation])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conversation)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in below)
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         sha(",".join(str(c) for c in m if tuple(conversations[c]) == n))) for n, m in members.items())


@pytest.mark.parametrize("tree_bytes", [trie_module.TREE_BYTES, 100])
def test_trie_equals_brute_force(spark, monkeypatch, tree_bytes):
    """Many small trees give the same sums as one."""
    monkeypatch.setattr(trie_module, "TREE_BYTES", tree_bytes)
    draw = random.Random(8)
    conversations = {i: [(draw.choice(["user", "assistant"]), draw.choice(["a", "bé", ""])) for _ in range(draw.randrange(7))] for i in range(120)}
    conversations |= {200: [("user", "long")] * 300, 201: [("user", "long")] * 299, 202: [("", "userlong")], 203: [("user", f"{i}") for i in range(99)]}
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prefix string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = sorted(tuple(-1 if x is None else x for x in r) for r in prefix_trie(turns, turnless=ids).collect())
    assert found == brute_trie(conversations)


def test_trie_without_conversations_is_empty(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_branches_keep_children_in_every_layout():
    branches, order = Branches(), random.Random(2).sample(range(256), 256)
    for n, byte in enumerate(order, 1):
        branches.put(byte, f"child {byte}")
        branches.put(order[0], "replaced")
        assert len(list(branches)) == n
        assert all(branches.get(b) == ("replaced" if b == order[0] else f"child {b}") for b in order[:n])
        assert all(branches.get(b) is None for b in order[n:])


def test_one_node_for_a_path_without_branches():
    tree = RadixTree()
    first = bytes(range(WIDTH)) * 50
    tree.at(first).members += 1
    assert len(list(tree.root.branches)) == 1 and next(iter(tree.root.branches)).path == first
    tree.at(first[: 3 * WIDTH]).members += 1
    assert next(iter(tree.root.branches)).path == first[: 3 * WIDTH]

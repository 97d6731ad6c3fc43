"""The prefix trie against a plain one built in memory."""

from __future__ import annotations

import random
from hashlib import sha256

from stakeledger.llm import prefix_trie as P

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, name int"


def _plain(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv, steps in turns.items():
        for d in range(len(steps) + 1):
            nodes.setdefault(tuple(steps[:d]), []).append(conv)
    rows = set()
    for prefix, members in nodes.items():
        subtree = [p for p in nodes if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in nodes if p}
        ends = ",".join(str(c) for c in sorted(c for c in members if len(turns[c]) == len(prefix)))
        rows.add((
            min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members), sum(p[:-1] == prefix for p in nodes if p),
            sum(p not in inner for p in subtree), sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in subtree if p), sha256(ends.encode()).hexdigest(),
        ))
    return rows


def _check(spark, turns: dict[int, list[tuple[str, str]]]):
    rows = [(c, i, r or None, t or None, "x", 1) for c, steps in turns.items() for i, (r, t) in enumerate(steps)]
    rows.append((None, 0, "user", "belongs to nobody", "x", 1))
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turns] * 2 + [(None,)], "conv_id bigint")
    got = P.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {tuple(r) for r in got} == _plain(turns)


# All turns in these tests are made up.
def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(P, "SHARD_ROWS", 50)
    pick = random.Random(5)
    words = ["", "yes", "no thanks", "tell me more"]
    turns = {c * 37 - 400: [(pick.choice(["user", "assistant", ""]), pick.choice(words)) for _ in range(pick.randrange(7))] for c in range(120)}
    turns |= {100_000 + 4096 * c: [("user", "hi"), ("assistant", "hello there")] for c in range(30)}  # copies
    _check(spark, turns)


def test_empty_tables_and_conversations_without_turns(spark):
    _check(spark, {5: [], 3: []})
    assert P.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_conversation_longer_than_a_stretch_is_cut(spark):
    n = 2 * P.STRETCH + 10
    rows = [(c, i, "user", f"turn {i}" if i < n - c else f"{c} {i}") for c in (1, 2) for i in range(n)]
    got = {(r.conv_id, r.depth): r for r in P.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert len(got) == 1 + (n - 2) + 2 + 2
    assert all(got[1, d].n_leaves == 2 and got[1, d].saved_tokens == 2 * (n - 2 - max(d - 1, 0)) for d in range(n - 1))
    assert got[1, n].n_leaves == got[2, n].n_leaves == 1


def test_a_spilling_queue_returns_items_in_order():
    queue, pick = P.SpillingQueue(most=10), random.Random(1)
    inside, out = [], []
    for _ in range(500):
        if inside and pick.random() < 0.4:
            assert queue.peek() == min(inside)
            out.append(queue.pop())
            inside.remove(out[-1])
        else:
            item = (pick.randrange(50), str(pick.random()))
            inside.append(item)
            queue.push(item)
    assert queue.spilled > 5
    assert [queue.pop() for _ in range(len(inside))] == sorted(inside) and queue.peek() is None

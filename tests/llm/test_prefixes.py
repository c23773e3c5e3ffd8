"""The tree of shared beginnings against one built from whole texts."""

import hashlib
import random
from collections import defaultdict

from tablesync.llm.prefixes import prefix_tree


def plain(conversations: dict) -> list[tuple]:
    """Nodes of conversations given as {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    name = {node: min((c for c in own if c is not None), default=None) for node, own in members.items()}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    joined = lambda node: ",".join(map(str, sorted(c for c in ends[node] if c is not None)))
    return sorted([(len(node), name[node], name[node[:-1]] if node else None, len(own), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(joined(node).encode()).hexdigest())
                   for node, own in members.items()], key=str)


def made_up_conversations(count: int) -> dict:
    random.seed(count)
    said = ["", "yes", "no", "grüß dich", "a longer answer, made up"]
    out = {}
    for conv in random.sample(range(10 * count), count):
        turns = [(random.choice(("user", "assistant", "")), random.choice(said))
                 for _ in range(random.choice((0, 1, 2, 3, 6)))]
        out[conv] = turns if random.random() < 0.6 else [("user", "hello"), ("assistant", "hello"), ("user", "bye")]
    out[10 * count] = [("user", str(i // 50)) for i in range(400)]
    out[10 * count + 1] = [("user", str(i // 50)) for i in range(390)]
    return out


def found(spark, conversations: dict):
    rows = [(conv, turn if turn else None, role or None, text or None, 5)
            for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    return sorted([(r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
                    r.ends_sha256) for r in prefix_tree(turns, ids).collect()], key=str)


def test_tree_in_few_partitions(spark):
    made_up = made_up_conversations(60) | {None: [("user", "hello")]}
    assert found(spark, made_up) == plain(made_up)


def test_beginnings_reach_over_many_partitions(spark):
    old = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for name, value in zip(old, ("41", "false")):
            spark.conf.set(name, value)
        made_up = made_up_conversations(700)
        assert found(spark, made_up) == plain(made_up)
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_odd_turns(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")],
                                  "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_convs, r.n_leaves, r.saved_bytes) for r in prefix_tree(frame).collect()) == [
        (0, 2, 1, 1), (1, 2, 1, 1), (2, 1, 1, 0)]
    assert prefix_tree(frame.limit(0)).count() == 0

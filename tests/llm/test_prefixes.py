"""The prefix tree against a tree built from whole sequences; all conversations are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

from runaudit.llm import prefixes, queries


def tree_by_sequences(conversations):
    """Rows of the tree over {conv_id: [(role, text), ...]}, from sets of members per sequence."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found, stack = [], [node]
        while stack:
            found.append(stack.pop())
            stack += children[found[-1]]
        return found

    out = []
    for node, ids in members.items():
        subtree = below(node)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
                    sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def build(spark, conversations, monkeypatch=None):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = prefixes.turns_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefixes.prefix_tree(turns, ids).collect()), key=str)


def test_tree_matches_sequences(spark):
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é", "long text"]))
    made = {rng.randrange(-50, 10 ** 12): [turn() for _ in range(rng.randrange(6))] for _ in range(300)}
    made[7] = [("user", "a")] * 200  # over several stretches, one ending with a stretch
    made[8] = [("user", "a")] * 128
    made[9] = [("user", "a")] * 130 + [("user", "b")] * 20
    made |= {k: [("user", "same")] for k in range(2_000, 5_000)}  # copies over several shards
    assert build(spark, made) == tree_by_sequences(made)


def test_no_conversations(spark):
    assert build(spark, {}) == []


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (None, 0, "user", "x"), (2, 5, "", "")]
    turns = prefixes.turns_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS a"))
    found = prefixes.prefix_tree(turns, turns.select("conv_id").distinct()).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves) for r in found) == [
        (1, 0, 2, 1, 1), (1, 1, 2, 1, 1), (1, 2, 1, 1, 1), (1, 3, 1, 0, 1)]


def test_conversations_take_over_openings(spark, tmp_path):
    rng = random.Random(6)
    own = {c: [(rng.choice(["user", "assistant"]), f"{c}-{k}") for k in range(rng.randrange(1, 9))]
           for c in [*range(100, 160), *range(205, 260)]}  # the second group lacks its first conversation
    rows = [(c, k, role, text) for c, turns in own.items() for k, (role, text) in enumerate(turns)]
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    found = queries.conversation_prefixes(spark, str(tmp_path))
    assert sorted((tuple(r) for r in found.collect()), key=str) == tree_by_sequences(rebuilt)

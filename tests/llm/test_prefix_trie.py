import hashlib
import os
from collections import defaultdict

import pytest

from starload.llm.prefix_trie import number_turns, prefix_trie

# Made-up turns.
TURNS = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations):
    """The trie of {id: [(role, text), ...]}, node by node."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
        ends[tuple(turns)].append(str(key))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1]) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n, m in members.items())


def found(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, r.ends_sha256) for r in trie.collect())


def by_conversation(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        out[r.conv_id].append((r.role or "", r.text or ""))
    return dict(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_against_a_trie_built_node_by_node(spark, folder):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "conversations.parquet"))
    assert found(prefix_trie(number_turns(df))) == expected(by_conversation(df))


@pytest.mark.parametrize("band", [2, 3, 8])
def test_long_conversations_cross_many_bands(spark, band):
    rows = [(c, t, "user", "ab"[t % 2] if t < 20 * c else f"own {c}", "clash") for c in range(1, 5) for t in range(45)]
    rows += [(7, t, "user", str(t % 3), "clash") for t in range(1500)] + [(8, t, "user", str(t % 3), "clash") for t in range(1400)]
    df = spark.createDataFrame(rows, TURNS)
    assert found(prefix_trie(number_turns(df), band=band)) == expected(by_conversation(df))


def test_nulls_repeats_and_conversations_without_turns(spark):
    df = spark.createDataFrame([(1, None, None, "hi", ""), (1, 0, "user", None, ""), (2, None, "", "hi", ""), (2, 0, "user", "", ""),
                                (2, 0, "user", "", ""), (None, 0, "user", "lost", "")], TURNS)
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    conversations = {1: [("", "hi"), ("user", "")], 2: [("", "hi"), ("user", ""), ("user", "")], 3: []}
    assert found(prefix_trie(number_turns(df), ids)) == expected(conversations)
    assert prefix_trie(number_turns(df.limit(0))).count() == 0
    assert found(prefix_trie(number_turns(df.limit(0)), ids)) == expected({1: [], 2: [], 3: []})


def test_many_equal_conversations_share_one_digest(spark):
    df = spark.range(5000).selectExpr("id * 7 as conv_id", "1 as turn", "'user' as role", "'same' as text")
    assert found(prefix_trie(number_turns(df))) == expected({i * 7: [("user", "same")] for i in range(5000)})

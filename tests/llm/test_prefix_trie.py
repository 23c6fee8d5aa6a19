import hashlib
import random
import re

import pytest

from gridmart.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, depth int"


def _tables(conversations):
    """The expected node rows of made-up conversations, from a plain dictionary of prefixes."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * words
    rows = set()
    for node, ids in members.items():
        ended = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if node in ends else None
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], ended))
    return rows


def _found(turns, partitions):
    trie = prefix_trie.prefix_trie(turns, partitions)
    ends = prefix_trie.ended_conversations(turns)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ids_sha256")
    rows = [tuple(row) for row in trie.join(ends, "path", "left").select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed, partitions, most", [(1, None, 4), (2, 7, 4), (3, 40, 3), (4, 25, 12)])
def test_trie_equals_a_dictionary_of_prefixes(spark, seed, partitions, most):
    rng = random.Random(seed)
    # Made-up turns; few different ones, so that beginnings repeat, end inside others and branch.
    texts = ["yes", "no way", "a  b\tc", "", "é ü"]
    conversations = {i: tuple((rng.choice("ua"), rng.choice(texts[: 2 + i % 4])) for _ in range(rng.randrange(most))) for i in range(150)}
    conversations |= {1000 + i: (("u", "yes"),) * 40 for i in range(30)}
    conversations |= {2000 + i: (("u", "yes"),) * (41 + i) for i in range(3)}
    rows = [(i, turn, *said, "x", 1) for i, turns in conversations.items() for turn, said in enumerate(turns)]
    conversations = {i: turns for i, turns in conversations.items() if turns}
    rng.shuffle(rows)
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert _found(turns, partitions) == _tables(conversations)


def test_odd_conversations(spark):
    # Made-up turns: missing numbers, roles and texts, repeated rows, no id.
    rows = [(1, None, None, "first"), (1, 0, "u", None), (1, 0, "u", None), (2, 5, "", "first"), (None, 1, "u", "lost"), (3, 1, "a", "b"), (4, 1, "", "ab")]
    turns = prefix_trie.conversation_turns(spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA))
    expected = {1: (("", "first"), ("u", ""), ("u", "")), 2: (("", "first"),), 3: (("a", "b"),), 4: (("", "ab"),)}
    assert _found(turns, None) == _tables(expected)


def test_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(7, []), (5, [])], "conv_id bigint, turns array<string>")
    assert _found(turns, None) == _tables({7: (), 5: ()})
    empty = spark.createDataFrame([], SCHEMA)
    assert _found(prefix_trie.conversation_turns(empty), None) == set()


def test_a_very_long_conversation(spark):
    rows = [(conv_id, turn, "u", str(turn if turn < 2900 else turn + conv_id), None, None) for conv_id in (1, 2) for turn in range(3000)]
    found = _found(prefix_trie.conversation_turns(spark.createDataFrame(rows, SCHEMA)), 2)
    assert len(found) == 2901 + 2 * 100 and max(row[6] for row in found) == 2900

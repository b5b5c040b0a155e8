"""The conversation trie against one that plain Python builds from the same rows."""

import re

import pytest

from complaintlake.llm.conversation_trie import conversation_trie, numbered

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _expected(conversations):
    """``{opening: (smallest conversation, members, children, leaves, saved)}``"""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for opening, own in members.items():
        below = [other for other in members if other[: len(opening)] == opening]
        children = lambda node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
        words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        found[opening] = (min(own), len(own), len(children(opening)), sum(not children(node) for node in below), sum((len(members[node]) - 1) * words(node) for node in below))
    return found


# Made-up chats; letters stand for turns.
CHATS = {
    "short ones": {1: "ab", 2: "abc", 3: "b", 4: "ab", 9: ""},
    "as long as a block": {1: "abcdefgh", 2: "abcdefgh", 3: "abcdefghi", 4: "abcdefgx"},
    "over many blocks": {5: "ab" * 40, 6: "ab" * 40, 7: "ab" * 40 + "c", 8: "ab" * 12 + "zz", 2: "ab" * 12},
}


@pytest.mark.parametrize("name", CHATS)
def test_equals_plain_trie(spark, name):
    chats = {conv_id: [("user" if i % 2 else "", f"{sign} says  {'more ' * (ord(sign) % 5)}") for i, sign in enumerate(signs)] for conv_id, signs in CHATS[name].items()}
    rows = [(conv_id, i, role or None, text, "x") for conv_id, turns in chats.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(conv_id,) for conv_id in chats], "conv_id long")
    trie = conversation_trie(spark, spark.createDataFrame(rows, SCHEMA), ids)
    nodes = {r["node"]: r for r in trie.nodes.collect()}
    expected = _expected(chats)
    assert len(nodes) == len(expected)
    ends = {r["conv_id"]: nodes[r["node"]] for r in trie.ends.collect()}
    for conv_id, turns in chats.items():
        node = ends[conv_id]
        for depth in range(len(turns), -1, -1):
            own = (node["conv_id"], node["n_convs"], node["n_children"], node["n_leaves"], node["saved_tokens"])
            assert node["depth"] == depth and own == expected[tuple(turns[:depth])]
            assert node["parent_conv_id"] == (nodes[node["parent"]]["conv_id"] if depth else None)
            node = nodes.get(node["parent"])


def test_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, None, "", "", ""), (1, 3, "user", "x" * 300_000, ""), (None, 1, "user", "lost", ""), (2, 3, "", None, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in conversation_trie(spark, frame).nodes.collect())
    assert found == [(0, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 1)]
    assert conversation_trie(spark, frame.limit(0)).nodes.count() == 0


def test_numbers_go_on_over_partitions(spark):
    rows = spark.range(1000).selectExpr("id % 2 * (id % 3) AS key", "1000 - id AS place")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = numbered(spark, rows, "key", ["place"]).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for key in range(3):
        own = sorted((r["place"], r["ordinal"]) for r in found if r["key"] == key)
        assert [ordinal for _, ordinal in own] == list(range(1, len(own) + 1))

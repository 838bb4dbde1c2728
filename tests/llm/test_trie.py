"""Tests for the prefix trie against brute-force prefix enumeration, using synthetic chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from forewatch.llm.trie import prefix_trie
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
)
from tests.support import override_chunk_size, setting

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations):
    """Return the expected trie nodes for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].add(node)

    rows = set()
    for node, ids in ids_by_prefix.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children[descendant]
        terminal_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(node)
        )
        words_saved = sum(
            (len(ids_by_prefix[n]) - 1) * len(split_words(n[-1][1]))
            for n in subtree
            if n
        )
        stats = (
            len(ids),
            len(children[node]),
            sum(not children[n] for n in subtree),
            words_saved,
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.add(
            (
                ids[0],
                len(node),
                parent_id,
                *stats,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


def assert_trie_matches(trie_df, conversations):
    rows = trie_df.collect()
    assert len(set(rows)) == len(rows)
    assert set(map(tuple, rows)) == reference_trie(conversations)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))


@pytest.fixture(scope="module")
def bushy():
    """Return conversations with many shared prefixes and duplicates; some are prefixes of others."""
    rng = random.Random(1)
    choices = [
        ("user", "hi there"),
        ("user", "Hi there"),
        ("bot", "hi there"),
        ("bot", "a b\tc"),
    ]
    ids = rng.sample(range(-50, 10**12, 10**9 + 7), 330)
    conversations = {
        n: rng.choices(choices, [8, 3, 1, 1], k=rng.randint(1, 7)) for n in ids[:250]
    }
    return conversations | dict.fromkeys(ids[250:], choices[:2])


@pytest.mark.parametrize("batch_rows", [None, 1, 7])
def test_trie_matches_reference_for_any_arrow_batch_size(spark, bushy, batch_rows):
    turns_df = create_turns_df(spark, bushy)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        assert_trie_matches(prefix_trie(turns_df), bushy)


def test_trie_matches_reference_when_long_conversations_and_hot_keys_are_split(
    spark, bushy
):
    with override_chunk_size(spark, 1):
        assert_trie_matches(
            prefix_trie(create_turns_df(spark, bushy), band_turns=3), bushy
        )


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "good morning to you")
    yes = ("bot", "yes please")
    no = ("bot", "no")
    conversations = {9: [hello, yes], 10: [hello, yes], 3: [hello, no], 7: [hello]}
    nodes = {
        row[:2]: row[2:]
        for row in prefix_trie(create_turns_df(spark, conversations)).collect()
    }
    assert {node: counts[:-1] for node, counts in nodes.items()} == {
        (3, 0): (None, 4, 1, 2, 14),
        (3, 1): (3, 4, 2, 2, 14),
        (3, 2): (3, 1, 0, 1, 0),
        (9, 2): (3, 2, 0, 1, 2),
    }
    assert nodes[9, 2][-1] == hashlib.sha256(b"9,10").hexdigest()


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT, f"{LONG_TEXT}."]
    long_conversation = [("user", f"step {n}") for n in range(300)]
    rows = [(100 + n, 0, "user", text) for n, text in enumerate(texts)]
    rows += [(1, 5, "b", "late"), (1, None, None, None), (2, 0, "", ""), (2, 0, "", "")]
    rows += [(3, 1, "b", "x"), (3, 1, "a", "y"), (4, 0, "a", "y"), (5, 0, "ay", "")]
    rows += [
        (None, 0, "user", "nobody's"),
        *((6, n, *turn) for n, turn in enumerate(long_conversation)),
    ]
    expected = {100 + n: [("user", text or "")] for n, text in enumerate(texts)}
    expected |= {
        1: [("", ""), ("b", "late")],
        2: [("", "")] * 2,
        3: [("a", "y"), ("b", "x")],
    }
    expected |= {4: [("a", "y")], 5: [("ay", "")], 6: long_conversation, 0: [], 50: []}
    conv_ids_df = create_local_df(
        spark, [(0,), (50,), (50,), (1,), (None,)], "conv_id long"
    )
    assert_trie_matches(
        prefix_trie(create_local_df(spark, rows, TURNS_SCHEMA), conv_ids_df), expected
    )


@pytest.mark.parametrize("ids", [[], [4, 2]])
def test_empty_turns_produce_at_most_a_root_node(spark, ids):
    conv_ids_df = create_local_df(spark, zip(ids), "conv_id long")
    assert_trie_matches(
        prefix_trie(create_local_df(spark, [], TURNS_SCHEMA), conv_ids_df),
        dict.fromkeys(ids, []),
    )

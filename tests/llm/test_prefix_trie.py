"""The prefix trie against a plain one. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import size, split

from cabledger import workspace
from cabledger.llm.digests import hash_group_members
from cabledger.llm.prefix_trie import build_trie
from cabledger.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.corpora import with_conflicting_columns
from tests.rows import count_values, settings, count_shuffled_rows

NODE_COLUMNS = "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def flatten_conversations(conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def collect_trie_nodes(trie):
    conv_ids_by_end_node = defaultdict(list)
    for row in sorted(trie.ends.collect()):
        conv_ids_by_end_node[bytes(row.node)].append(row.conv_id)
    nodes = trie.nodes.collect()
    assert len({(row.conv_id, row.depth) for row in nodes}) == len(nodes)
    return {
        (row.conv_id, row.depth): (
            *(row[name] for name in NODE_COLUMNS),
            conv_ids_by_end_node[bytes(row.node)],
        )
        for row in nodes
    }


@pytest.mark.parametrize(("longest", "steps_per_row"), [(15, 256), (13, 2), (600, 256)])
def test_branching_conversations_match_reference_trie(spark, longest, steps_per_row):
    rng = random.Random(longest)

    def generate_turns(count):
        return [
            (rng.choice("ua"), rng.choice(["hi", "ok!", "é😀"])) for _ in range(count)
        ]

    conversations = {500: generate_turns(longest)}
    for conv_id in rng.sample(range(-50, 400), 90):
        base_turns = rng.choice(list(conversations.values()))
        prefix = base_turns[
            : rng.choice([len(base_turns), rng.randint(0, len(base_turns))])
        ]
        conversations[conv_id] = (prefix + generate_turns(rng.randrange(4)))[:longest]
    conversations |= {
        n: [("u", "the same"), ("a", "for many")] for n in range(1_000, 1_100)
    }
    conversations[999] = []
    conv_ids_df = create_local_df(spark, zip(conversations), "conv_id long")
    turns = make_turns_df(spark, flatten_conversations(conversations))
    trie = build_trie(turns, conv_ids_df, steps_per_row=steps_per_row)
    assert collect_trie_nodes(trie) == plain.build_trie_nodes(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "ab", "c"),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 7, "a", "bc"),
        (3, 0, "u", long_text + "a"),
        (3, 0, "u", long_text + "a"),
        (4, 0, "u", long_text + "a"),
        (5, 0, "u", long_text + "b"),
        (None, 0, "u", "nobody"),
    ]
    turns = with_conflicting_columns(
        make_turns_df(spark, rows), "depth", "size", "digest", "node", "_range"
    )
    trie = build_trie(turns)
    assert collect_trie_nodes(trie) == plain.build_trie_nodes(
        {
            1: [("", ""), ("ab", "c")],
            2: [("", ""), ("a", "bc")],
            3: [("u", long_text + "a")] * 2,
            4: [("u", long_text + "a")],
            5: [("u", long_text + "b")],
        }
    )
    assert count_values(
        trie.with_turns(turns).filter("conv_id = 1"), "depth", "role", "text"
    ) == {
        (0, None, None): 1,
        (1, "", ""): 1,
        (2, "ab", "c"): 1,
    }


def test_orders_tied_turns_deterministically_and_accepts_custom_token_count(spark):
    rows = [(1, 0, "u", "a b"), (1, 0, "u", "c"), (2, 0, "u", "c"), (2, 0, "u", "a b")]
    trie = build_trie(make_turns_df(spark, rows), size=size(split("text", " ")))
    assert count_values(trie.nodes, "n_convs") == {2: 3}
    assert count_values(trie.nodes.filter("depth = 0"), "saved_tokens") == {3: 1}


def test_children_of_hot_first_turn_are_not_shuffled_by_parent(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    conversations = {
        n: [("s", "Be kind."), ("u", f"q{n}"), ("a", "yes")] for n in range(1_500)
    }
    trie = build_trie(make_turns_df(spark, flatten_conversations(conversations)))
    assert collect_trie_nodes(trie) == plain.build_trie_nodes(conversations)
    assert count_shuffled_rows(trie.nodes, "depth") == trie.nodes.count() - 1_500


def test_empty_input_produces_no_nodes(spark):
    assert collect_trie_nodes(build_trie(make_turns_df(spark, []))) == {}


def test_group_digest_is_independent_of_partitioning_and_batch_size(spark):
    groups = {b"hot": [*range(-20, 3_000), 5], b"pair": [10, 9], b"one": [2**40]}
    rows = [
        (name, member)
        for name, members in groups.items()
        for member in [*members, None]
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_batch_conf):
        digest_rows = hash_group_members(
            create_local_df(spark, rows, "g binary, m long"), "g", "m"
        ).collect()
    assert {bytes(name): digest for name, digest in digest_rows} == {
        name: hashlib.sha256(",".join(map(str, sorted(members))).encode()).hexdigest()
        for name, members in groups.items()
    }

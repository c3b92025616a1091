"""Test the prefix trie against a turn-by-turn Python reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.prefix_trie import build_prefix_trie
from tallyloom.llm.queries import read_corpus_table, trie_report
from tests.support.compare import assert_rows, rows
from tests.support.work import simulate_executor_loss

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_conversations(records: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    normalized = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in records
        if conv_id is not None
    ]
    conversations = defaultdict(list)
    for conv_id, _, *message in sorted(
        normalized, key=lambda row: (row[1] is not None, row[1], row[2], sha256(row[3]))
    ):
        conversations[conv_id].append(tuple(message))
    return conversations


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children, terminal_ids = defaultdict(list), []
        for conv_id in conv_ids:
            turns = conversations[conv_id]
            (children[turns[depth]] if depth < len(turns) else terminal_ids).append(
                conv_id
            )
        subtree_stats = [
            visit(child_ids, depth + 1, conv_ids[0], child_text)
            for (_, child_text), child_ids in children.items()
        ]
        n_leaves = sum(child_leaves for child_leaves, _ in subtree_stats) or 1
        saved_tokens = sum(child_saved for _, child_saved in subtree_stats) + (
            len(conv_ids) - 1
        ) * len(text.encode())
        digest = sha256(",".join(map(str, terminal_ids)))
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
        return n_leaves, saved_tokens

    if conversations:
        visit(sorted(conversations), 0, None, "")
    return nodes


def generate_shared_prefix_turns(seed: int) -> list[tuple]:
    """Sample from a few distinct turns, so conversations share long prefixes and end or diverge anywhere in a block."""
    rng = random.Random(seed)
    messages = [("user", "é😀")] * 6 + [("user", "no"), ("assistant", "no")]
    conv_ids = rng.sample(range(-20_000, 20_000), 120)
    return [
        (conv_id, 3 * turn, *rng.choice(messages))
        for conv_id in conv_ids
        for turn in range(rng.randrange(12))
    ]


def test_sample_matches_reference(spark, sample):
    turns_df = read_corpus_table(spark, sample.folder, "conversations")
    report_df = trie_report(turns_df)
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert_rows(report_df, brute_force(group_conversations(rows(turns_df))))


@pytest.mark.parametrize("block_turns", [1, 4, 100])
def test_trie_is_independent_of_block_size(table, block_turns):
    records = generate_shared_prefix_turns(block_turns)
    trie = build_prefix_trie(table(TURNS_SCHEMA, records), block_turns=block_turns)
    assert_rows(
        trie.with_ending_digests().drop("node"),
        brute_force(group_conversations(records)),
    )


def test_edge_case_rows_and_empty_conversations_after_executor_loss(
    spark, table, with_clashes
):
    records = [
        *[(1, None, None, None), (1, 0, "user", "x" * 300_000)],
        *[
            (2, -5, "", ""),
            (2, 7, "user", "x" * 300_000),
            (2, 7, "user", "tied"),
            (2, 7, "assistant", "tied"),
        ],
        *[(2**63 - 1, 0, "user", "again")] * 3,
        *[
            (-(2**63), 0, "user", "again"),
            (3, 0, "us", "eragain"),
            (None, 0, "user", "again"),
        ],
        *[
            (4, 0, "user", "a"),
            (4, 1, "user", "b"),
            (5, 0, "user", "b"),
            (5, 1, "user", "a"),
        ],
    ]
    report_df = trie_report(
        with_clashes(table(TURNS_SCHEMA, records)),
        table("conv_id int", [(1,), (10,), (9,), (9,), (None,)]),
    )
    simulate_executor_loss(spark)
    assert_rows(report_df, brute_force(group_conversations(records) | {9: [], 10: []}))


def test_segmented_sum_of_large_conversation_matches_reference(as_if_huge, table):
    lengths = {1: 300, 2: 9, 3: 2}
    records = [
        (conv_id, turn, "user", str(turn % 3))
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    assert_rows(
        trie_report(table(TURNS_SCHEMA, records)),
        brute_force(group_conversations(records)),
    )


def test_endings_join_to_nodes_with_custom_token_counter(table):
    turns_df = table(
        TURNS_SCHEMA,
        [(1, 0, "user", "é é"), (2, 0, "user", "é é"), (2, 1, "assistant", "b")],
    )
    trie = build_prefix_trie(turns_df, count_tokens=F.length)
    endings_df = trie.endings.join(
        trie.nodes.select("node", "depth", "saved_tokens"), "node"
    ).drop("node")
    assert rows(endings_df) == [(1, 1, 3), (2, 2, 0)]


def test_empty_input(table):
    assert rows(trie_report(table(TURNS_SCHEMA, []))) == []

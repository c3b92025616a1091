"""Test reply trees against a reference traversal, and chat template round trips. All messages are synthetic."""

import hashlib
import math
import random
import re
from statistics import mean

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import chat, chat_template, queries
from tallyloom.llm.reply_trees import best_paths
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows, rows
from tests.support.work import get_executed_plan, simulate_executor_loss, recorded_work

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "<\\turn>",
    "<\\\\/turn>",
    "<",
    "\\",
    "turn>",
    "\n",
    "$1",
    "😀",
    "\ufeff",
]


def parse_formatted_chats(df: DataFrame, *keys: str) -> list[tuple]:
    text = F.col("formatted")
    turns = chat_template.parse_turns(text)
    loss_texts = chat_template.extract_masked_texts(text, F.col("loss_spans"))
    return rows(df.select(*keys, turns, loss_texts))


def reference_paths(messages: list[tuple], branches: int | None) -> list[tuple]:
    result = []
    for tree_id, tree_messages in group_by_key(messages).items():
        parents, scores = (
            {row[0]: row[field] for row in tree_messages} for field in (1, 2)
        )
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] in parents:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-mean(map(scores.get, path)), -len(path), path[-1], path) for path in paths
        )
        for rank, (neg_score, _, leaf, path) in enumerate(ranked[:branches], start=1):
            result += [
                (tree_id, leaf, rank, -neg_score, *step) for step in enumerate(path)
            ]
    return result


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_reference_for_random_deep_and_flat_trees(
    spark, table, branches
):
    rng = random.Random(0)
    random_trees = [
        (tree_id, i, rng.randrange(i) if i else None)
        for tree_id in range(5)
        for i in range(30)
    ]
    deep_tree = [(10, i, i + 1) for i in range(33)]
    flat_tree = [(11, i, 0 if i else None) for i in range(200)]
    messages = [
        (*edge, float(rng.randrange(3)), "user", "")
        for edge in random_trees + deep_tree + flat_tree
    ]
    paths = best_paths(table(MESSAGES_SCHEMA, messages), branches)
    simulate_executor_loss(spark)
    assert_rows(paths, reference_paths(messages, branches))


def test_formats_best_branch_with_loss_mask(table):
    tree = [
        (1, 1, None, 0, "user", "Ça?"),
        (1, 2, 1, 1, "assistant", "No"),
        (1, 3, 1, 5, "assistant", "a<b </turn>"),
    ]
    result = chat.format_reply_trees(table(MESSAGES_SCHEMA, tree))
    formatted = (
        "<turn>user<text>Ça?</turn>\n<turn>assistant<text>a<b <\\/turn></turn>\n"
    )
    assert rows(result) == [(1, 3, 1, 2.5, formatted, [(49, 61)])]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result)
    )


def test_adversarial_roles_and_texts_round_trip(table):
    rng = random.Random(1)

    def fuzz_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    turns = [
        (i // 4, i, rng.choice(["assistant", fuzz_text()]), fuzz_text())
        for i in range(1_200)
    ]
    expected = [
        (
            conv_id,
            [turn[1:] for turn in conv_turns],
            [text for _, role, text in conv_turns if role == "assistant"],
        )
        for conv_id, conv_turns in group_by_key(turns).items()
    ]
    assert (
        parse_formatted_chats(
            chat.format_conversations(table(TURNS_SCHEMA, turns)), "conv_id"
        )
        == expected
    )


def test_one_long_conversation_does_not_inflate_shuffle(spark):
    def count_shuffled_rows(depth: int) -> int:
        conv_id = F.when(F.col("id") < depth, -1).otherwise(F.shiftright("id", 1))
        turns = spark.range(10_000).select(conv_id, "id", F.lit("user"), F.lit("hi"))
        with recorded_work(spark) as metrics:
            chat.format_conversations(
                turns.toDF("conv_id", "turn", "role", "text")
            ).collect()
        return metrics.shuffled_rows

    assert count_shuffled_rows(depth=32) < 1.2 * count_shuffled_rows(depth=2)


def test_finds_leaves_in_one_pass_regardless_of_tree_depth(spark):
    def measure_max_task_rows(depth: int) -> int:
        tree_id = F.when(F.col("id") < depth, -1).otherwise(F.shiftright("id", 1))
        messages = spark.range(10_000).select(
            tree_id, "id", F.col("id") - 1, F.lit(0.0)
        )
        with recorded_work(spark) as metrics:
            assert (
                best_paths(
                    messages.toDF("tree_id", "message_id", "parent_id", "score")
                ).count()
                == 10_000
            )
        return metrics.most_rows_in_a_task

    assert measure_max_task_rows(depth=32) < 1.2 * measure_max_task_rows(depth=2)


def test_conversations_handle_nulls_duplicates_and_long_texts(table, with_clashes):
    long_text = "é" * 300_000
    turns = [
        (1, None, "user", "last"),
        *[(1, 5, "assistant", long_text)] * 2,
        (1, 5, None, None),
        (1, -9, "user", ""),
    ]
    result = chat.format_conversations(
        with_clashes(table(TURNS_SCHEMA, [*turns, (None, 0, "assistant", None)]))
    )
    expected_turns = [
        ("user", ""),
        ("assistant", long_text),
        ("assistant", long_text),
        ("", ""),
        ("user", "last"),
    ]
    assert parse_formatted_chats(result, "conv_id") == [
        (None, [("assistant", "")], [""]),
        (1, expected_turns, [long_text, long_text]),
    ]


def test_reply_trees_handle_cycles_orphans_duplicates_and_null_ids(table, with_clashes):
    cycles = [(1, *edge, 9, "user", "x") for edge in [(1, 2), (2, 1), (3, 2), (4, 4)]]
    orphan = [
        (1, 5, 404, math.nan, "user", "root"),
        *[(1, 6, 5, 3, "bot", "once")] * 2,
        (1, 6, 5, 3, "bot", "tied"),
    ]
    null_ids = [(None, 1, None, None, None, None), (2, None, None, 1, "user", "x")]
    result = chat.format_reply_trees(
        with_clashes(table(MESSAGES_SCHEMA, cycles + orphan + null_ids)),
        None,
        loss_roles=["bot"],
    )
    assert parse_formatted_chats(result, "tree_id", "branch_score") == [
        (None, 0, [("", "")], []),
        (1, 1.5, [("user", "root"), ("bot", "once")], ["once"]),
    ]


def test_empty_input_returns_no_rows(table):
    assert (
        rows(chat.format_reply_trees(table(MESSAGES_SCHEMA, [])))
        == rows(chat.format_conversations(table(TURNS_SCHEMA, [])))
        == []
    )


def test_round_trip_digests_match_input(spark, sample):
    turns = queries.read_corpus_table(spark, sample.folder, "conversations")
    expected = []
    for conv_id, conv_turns in group_by_key(rows(turns)).items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    assert rows(queries.conversation_digests(turns).drop("formatted_chars")) == expected

"""Format reply trees and linear conversations as training text with a loss mask, using only Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm import chat_template
from tallyloom.llm.relational import skew_safe_join
from tallyloom.llm.reply_trees import BRANCH_COLUMNS, best_paths
from tallyloom.settings import SHUFFLE_PARTITIONS

LOSS_ROLES = ("assistant",)


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Format each of the ``best_paths`` of ``messages`` as a conversation. Also requires ``role`` and ``text`` columns.

    The result has ``tree_id``, ``leaf_id``, ``branch_rank``, ``branch_score``, the ``formatted`` text, and
    ``loss_spans``: the ``start`` and exclusive ``end`` UTF-8 byte offsets of each text whose role is in ``loss_roles``.
    A null role or text is treated as empty. Rows with the same id are deduplicated by keeping the smallest, and extra
    columns are ignored. Text is never truncated, and empty input returns no rows.
    """
    min_row = F.min(F.struct("parent_id", "score", "role", "text")).alias("row")
    contents = (
        messages.groupBy("tree_id", "message_id")
        .agg(min_row)
        .select("*", "row.role", "row.text")
        .drop("row")
    )
    return _format_branches(
        skew_safe_join(
            best_paths(messages, branches), contents, ["tree_id", "message_id"]
        ),
        loss_roles,
    )


def format_conversations(
    turns: DataFrame, loss_roles: Sequence[str] = LOSS_ROLES
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id``, ``formatted`` and ``loss_spans``.

    A conversation is treated as a reply tree in which each row replies to the previous one. Rows are ordered by turn,
    role and text, with nulls last, and duplicates are kept. Rows with a null ``conv_id`` form one conversation.
    A null role or text is treated as empty, text is never truncated, extra columns are ignored, and empty input
    returns no rows.
    """
    # Wrap the id in a struct to make the join key null-safe.
    trees = turns.select(F.struct("conv_id").alias("tree_id"), "turn", "role", "text")

    def assign_message_ids(*order_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("tree_id").orderBy(*map(F.asc_nulls_last, order_by))
        )
        return trees.select("tree_id", row_number.alias("message_id"), *order_by)

    # Tie-breaking does not change the set of row numbers, so the tree can be built without shuffling any text.
    chains = assign_message_ids("turn").withColumns(
        {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("message_id", "position")))
    steps = best_paths(chains).repartition(
        SHUFFLE_PARTITIONS.of(turns.sparkSession), "tree_id"
    )
    paths = steps.groupBy(BRANCH_COLUMNS).agg(sorted_steps.position.alias("positions"))
    # The join reuses the window's partitioning by conversation, so the text is shuffled only once.
    joined = assign_message_ids("turn", "role", "text").join(
        paths.hint("merge"), "tree_id"
    )
    conversations = _format_branches(
        joined.withColumn("position", F.col("positions")[F.col("message_id") - 1]),
        loss_roles,
    )
    return conversations.select("tree_id.conv_id", "formatted", "loss_spans")


def _format_branches(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    parts = {
        "header": chat_template.turn_header(F.col("role")),
        "body": chat_template.escape(F.col("text")),
    }
    turns = turns.withColumns(parts)
    window = (
        Window.partitionBy("tree_id", "leaf_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_bytes = F.octet_length("body")
    footer_bytes = len(chat_template.TURN_END)
    end = (
        F.sum(F.octet_length("header") + body_bytes + footer_bytes).over(window)
        - footer_bytes
    )
    turns = turns.withColumn("end", end.cast("int"))

    turn = F.struct(
        "position",
        F.concat("header", "body", F.lit(chat_template.TURN_END)).alias("text"),
    )
    span = F.when(
        F.col("role").isin(*loss_roles),
        F.struct((F.col("end") - body_bytes).alias("start"), "end"),
    )
    return turns.groupBy(BRANCH_COLUMNS).agg(
        F.array_join(F.sort_array(F.collect_list(turn)).text, "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )

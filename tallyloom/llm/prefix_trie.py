"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by reusing them.

Each conversation is split into blocks with a fixed number of turns, and each block is keyed by a hash of all turns up
to its end. Conversations are first grouped by these hashes. A block that shares its first node with no sibling is a
linear chain of nodes with the same members. Only sibling blocks that share a prefix and then diverge are regrouped
turn by turn.

Texts are hashed at read time and never shuffled. The number of stages is independent of the trie's depth, and no task
holds an entire conversation or all members of a node.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import int_div
from tallyloom.llm.relational import skew_safe_join, materialize
from tallyloom.operators.ordering import (
    position,
    scan_in_order,
    sum_before,
    sum_over_sequence,
)

TURNS_PER_BLOCK = 4

# Fields stored for each turn in a block.
_TURN_FIELDS = ("node", "parent", "depth", "tokens")

# IDs of conversations ending at a node are concatenated in parts of at most 2**_ID_BITS_PER_PART IDs.
_ID_BITS_PER_PART = 12
_DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    Each ``node`` has a ``depth``, its minimum member ID (``conv_id``), its parent's minimum member ID
    (``parent_conv_id``), a member count (``n_convs``) and ``n_children``. ``n_leaves`` and ``saved_tokens`` are
    aggregated over its subtree, including the node itself. Each node saves the tokens of its last turn once for every
    member after the first.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-separated IDs ending at each node.

        IDs are concatenated in parallel, in parts of bounded size. The parts must then be hashed sequentially.
        """
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        parts = self.endings.groupBy(
            "node", F.shiftright("conv_id", _ID_BITS_PER_PART).alias("part")
        ).agg(ids)
        sorted_parts = (
            parts.repartition("node")
            .sortWithinPartitions("node", "part")
            .select("node", "ids")
        )
        digests = sorted_parts.mapInArrow(
            _digest_parts, "node string, ends_sha256 string"
        )
        return skew_safe_join(self.nodes, digests, ["node"], "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = TURNS_PER_BLOCK,
    count_tokens: Callable[[Column], Column] = F.octet_length,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The root represents the empty prefix. Its members are all conversations plus every ``conv_id`` in ``conv_ids``,
    which may include conversations with no turns. Token counts default to the UTF-8 byte length. Prefixes are compared
    by a 96-bit hash.

    A null role or text is treated as empty, and long texts are not truncated. Null turn numbers sort first, and ties
    are broken by role and then by the SHA-256 of the text. Duplicate rows count as separate turns. Rows with a null
    ``conv_id`` and extra columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be positive")
    memberships = materialize(
        _group_into_blocks(_hash_turns(turns, conv_ids, count_tokens), block_turns),
        "conversation-blocks",
    )
    agg_exprs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    distinct_blocks = (
        memberships.groupBy("block", "turns")
        .agg(*agg_exprs)
        .withColumn("entry", F.col("turns")[0].node)
    )
    divergence_flags = distinct_blocks.groupBy("entry").agg(
        (F.count("*") > 1).alias("diverges")
    )
    blocks = materialize(
        skew_safe_join(distinct_blocks, divergence_flags, ["entry"]).drop("entry"),
        "trie-blocks",
    )
    nodes = materialize(
        _join_parents_and_children(_expand_blocks_to_nodes(blocks, "n_convs")),
        "trie-nodes",
    )

    # Attribute each node's metrics to its minimum conv_id. Summing over a node's members then gives its subtree total,
    # plus whatever its own minimum conv_id accumulated from ancestor nodes, which is subtracted below.
    saved_tokens = (F.col("n_convs") - 1) * F.col("tokens")
    conv_totals = nodes.groupBy("conv_id").agg(
        F.count_if(F.col("n_children") == 0), F.sum(saved_tokens)
    )
    sum_cols = ["n_leaves", "saved_tokens"]
    block_totals = (
        skew_safe_join(memberships, conv_totals.toDF("conv_id", *sum_cols), ["conv_id"])
        .groupBy("block")
        .sum(*sum_cols)
    )
    node_totals = _expand_blocks_to_nodes(
        skew_safe_join(blocks, block_totals.toDF("block", *sum_cols), ["block"]),
        *sum_cols,
    ).select("node", *sum_cols)
    nodes = skew_safe_join(
        scan_in_order(
            nodes, ["conv_id"], ["depth"], {"above": sum_before(saved_tokens)}
        ),
        node_totals,
        ["node"],
    )
    nodes = nodes.withColumn("saved_tokens", F.col("saved_tokens") - F.col("above"))
    return PrefixTrie(
        nodes.select(
            "node",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *sum_cols,
        ),
        memberships.filter("is_last").select(F.col("block").alias("node"), "conv_id"),
    )


def _hash_turns(
    turns: DataFrame,
    conv_ids: DataFrame | None,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Replace each turn's text with its digest and add one root row per conversation."""
    conv_id = F.col("conv_id").cast("bigint")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content_cols = {
        "role": role,
        "digest": F.unhex(F.sha2(text, 256)),
        "tokens": count_tokens(text).cast("bigint"),
    }
    hashed_turns = turns.select(
        conv_id, "turn", *(value.alias(name) for name, value in content_cols.items())
    )
    all_conv_ids = (
        turns.select(conv_id)
        if conv_ids is None
        else turns.select(conv_id).union(conv_ids.select(conv_id))
    )
    roots = all_conv_ids.distinct().withColumn("tokens", F.lit(0))
    rows = hashed_turns.unionByName(roots, allowMissingColumns=True).dropna(
        subset="conv_id"
    )
    return materialize(
        rows.withColumn("row_no", F.monotonically_increasing_id()), "turn-digests"
    )


def _group_into_blocks(hashed_turns: DataFrame, block_turns: int) -> DataFrame:
    """Group each conversation into blocks, returning the ``block`` hash, its ``turns`` and an ``is_last`` flag.

    A prefix hash is the sum of the hashes of each turn and its depth, so very long conversations can be summed in
    segments. The root, whose null role sorts first, forms its own block.
    """
    hash_cols = ("depth", "role", "digest")
    turn_hash = F.xxhash64(*hash_cols).cast("decimal(19, 0)") * F.lit(1 << 32).cast(
        "decimal(10, 0)"
    ) + F.hash(*hash_cols)
    stages = {"depth": position(), "n_nodes": sum_over_sequence(F.lit(1))}, {
        "parent": sum_before(turn_hash)
    }
    indexed_turns = scan_in_order(
        hashed_turns, ["conv_id"], ["turn", "role", "digest", "row_no"], *stages
    )
    parent = F.col("parent")
    nodes = indexed_turns.withColumns(
        {"node": (parent + turn_hash).cast("string"), "parent": parent.cast("string")}
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", "node", "parent", "tokens"))
    ).alias("turns")
    is_last = F.bool_or(F.col("depth") == F.col("n_nodes") - 1).alias("is_last")
    blocks = nodes.groupBy(
        "conv_id", int_div(F.col("depth") + block_turns - 1, block_turns)
    ).agg(sorted_turns, is_last)
    return blocks.select(
        "conv_id", F.element_at("turns", -1).node.alias("block"), "turns", "is_last"
    )


def _expand_blocks_to_nodes(blocks: DataFrame, *sum_cols: str) -> DataFrame:
    """Explode distinct blocks into nodes, taking the minimum ``conv_id`` and summing ``sum_cols`` for each node."""
    nodes = blocks.select(F.inline("turns"), "conv_id", *sum_cols, "diverges")
    agg_exprs = F.min("conv_id").alias("conv_id"), *(
        F.sum(name).alias(name) for name in sum_cols
    )
    chain_nodes = nodes.filter(~F.col("diverges")).drop("diverges")
    return chain_nodes.unionByName(
        nodes.filter("diverges").groupBy(*_TURN_FIELDS).agg(*agg_exprs)
    )


def _join_parents_and_children(nodes: DataFrame) -> DataFrame:
    parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
    child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
    return skew_safe_join(
        skew_safe_join(nodes, parents, ["parent"], "left"),
        child_counts,
        ["node"],
        "left",
    ).fillna({"n_children": 0})


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(parts: Iterator[tuple[str, str]]) -> str:
        hasher = hashlib.sha256(next(parts)[1].encode())
        for _, ids in parts:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        {"node": node, "ends_sha256": compute_digest(parts)}
        for node, parts in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk)

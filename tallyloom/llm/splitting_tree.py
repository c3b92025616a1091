"""Distribute exact per-source quotas across shards, as if all blocks had been globally shuffled.

The root of a binary tree holds every source's quota. Each node assigns a multivariate hypergeometric sample of its
counts to the left half of its shards and the remainder to the right half. Only counts are shuffled, and everything
runs in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import int_div
from tallyloom.llm.relational import indices, let, uniform
from tallyloom.settings import SHUFFLE_PARTITIONS

# By Hoeffding's bound, the probability of deviating from the mean by more than this many times sqrt(n) is below 1e-21.
_MAX_STDDEVS = 5

# Number of tree levels to expand between repartitions.
_LEVELS_PER_SHUFFLE = 4

# A prime larger than any quota, so multiplication modulo the quota is a permutation.
_PRIME = 1_609_587_929_392_839_161


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each ``block`` in ``[0, quota)`` of every ``source`` to a ``shard`` in ``[0, shards)``.

    Block counts differ by at most one between shards. ``quotas`` has one row per source, and each tree node holds one
    count per source.
    """
    collected_quotas = quotas.agg(
        F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("quotas")
    )
    offsets = F.transform("quotas", lambda _: F.lit(0).cast("bigint"))
    root = _node(F.lit(0), F.lit(shards), offsets, F.col("quotas.quota"))
    nodes = collected_quotas.select("quotas", F.inline(F.array(root)))
    height = (shards - 1).bit_length()
    n_partitions = SHUFFLE_PARTITIONS.of(quotas.sparkSession)
    for level in range(1, height + 1):
        nodes = nodes.select("quotas", F.inline(_split_node(seed)))
        if (height - level) % _LEVELS_PER_SHUFFLE == 0:
            # Nodes are small but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
            nodes = nodes.repartition(min(n_partitions, 2**level), "shard")

    allocations = nodes.select(
        "shard", F.inline(F.arrays_zip("quotas", "firsts", "counts"))
    )
    draws = allocations.select(
        "shard", "quotas.*", "firsts", F.explode(indices(F.col("counts"))).alias("draw")
    )
    position = (
        F.col("firsts")
        + F.col("draw")
        + F.pmod(F.xxhash64(F.lit(seed), "source"), "quota")
    )
    block = (
        position.cast("decimal(18, 0)")
        * F.lit(_PRIME).cast("decimal(19, 0)")
        % F.col("quota")
    )
    return draws.select("source", block.cast("bigint").alias("block"), "shard")


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many ``successes`` appear in ``draws`` items taken without replacement from ``total``.

    The result is deterministic for a given ``key``. Each outcome's log odds are computed from the previous outcome's,
    and the Gumbel-max trick selects one in a single pass.
    """
    mean = draws * (successes / F.greatest(total, F.lit(1)))
    max_deviation = _MAX_STDDEVS * F.sqrt(F.least(draws, successes))
    lower_bound = F.greatest(
        F.floor(mean - max_deviation), draws + successes - total, F.lit(0)
    )
    upper_bound = F.least(F.ceil(mean + max_deviation), draws, successes)

    def make_state(log_odds: Column, best_score: Column, outcome: Column) -> Column:
        return F.struct(
            log_odds.alias("log_odds"),
            best_score.alias("best"),
            outcome.alias("outcome"),
        )

    def step(acc: Column, outcome: Column) -> Column:
        gumbel_score = acc.log_odds - F.log(-F.log(uniform(key, outcome)))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        best_outcome = F.when(gumbel_score > acc.best, outcome).otherwise(acc.outcome)
        return make_state(
            acc.log_odds + F.zeroifnull(F.log(pmf_ratio)),
            F.greatest(gumbel_score, acc.best),
            best_outcome,
        )

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound),
        step,
    ).outcome


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, key: Column
) -> Column:
    """Sample per-category counts for ``draws`` items from ``counts``, conditioning each category on the earlier ones."""

    def make_state(
        sampled_counts: Column, remaining_total: Column, remaining_draws: Column
    ) -> Column:
        return F.struct(
            sampled_counts.alias("taken"),
            remaining_total.alias("left"),
            remaining_draws.alias("to_draw"),
        )

    def step(acc: Column, count: Column) -> Column:
        n_sampled = sample_hypergeometric(
            acc.left, count, acc.to_draw, F.xxhash64(key, F.size(acc.taken))
        )
        return let(
            n_sampled,
            lambda n: make_state(
                F.array_append(acc.taken, n), acc.left - count, acc.to_draw - n
            ),
        )

    return F.aggregate(
        counts,
        make_state(F.array().cast("array<bigint>"), _array_sum(counts), draws),
        step,
    ).taken


def _node(shard: Column, width: Column, firsts: Column, counts: Column) -> Column:
    """Build a node for ``width`` shards from ``shard``, with per-source draw ``counts`` and start offsets ``firsts``."""
    shard_range = shard.cast("bigint").alias("shard"), width.cast("bigint").alias(
        "width"
    )
    return F.struct(*shard_range, firsts.alias("firsts"), counts.alias("counts"))


def _split_node(seed: int) -> Column:
    """Split a node into its two children, or return the node itself if it covers a single shard."""
    shard, width, offsets, counts = map(F.col, ("shard", "width", "firsts", "counts"))
    left_width = F.shiftright(width, 1)

    def build_children(left_counts: Column) -> Column:
        right_offsets = F.zip_with(offsets, left_counts, lambda offset, n: offset + n)
        right_counts = F.zip_with(counts, left_counts, lambda count, n: count - n)
        return F.array(
            _node(shard, left_width, offsets, left_counts),
            _node(shard + left_width, width - left_width, right_offsets, right_counts),
        )

    left_sample = sample_multivariate_hypergeometric(
        counts,
        int_div(_array_sum(counts) * left_width, width),
        F.xxhash64(F.lit(seed), shard, width),
    )
    return F.filter(let(left_sample, build_children), lambda child: child.width > 0)


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )

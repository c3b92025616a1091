"""Anagram grouping and lookup as joins on letter signatures. Word tables have a ``word`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.functions.letters import phrase_signature, signature, subtract_letters
from tallyloom.operators.skew import Measured, KeySalter, lookup_join
from tallyloom.settings import SHUFFLE_PARTITIONS
from tallyloom.storage.scratch import checkpoint

# Number of a word's rarest letters used as its join key. A phrase joins to the word only if it contains them all.
_KEY_LETTERS = 3

# Number of most frequent letters in the bitmask. Each has one bit for "at least once" and one for "at least twice".
_MASKED_LETTERS = 32


def group_anagrams(words: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Group by ``signature``, returning ``words`` sorted by the ``order`` columns then by word, and ``n_words``.

    Each group becomes one row, so it must fit in a task's memory. Use ``anagram_join`` for lookups without that limit.
    """
    members = F.sort_array(F.collect_list(F.struct(*order, "word")))
    return words.groupBy(signature(F.col("word")).alias("signature")).agg(
        members["word"].alias("words"), F.count("*").alias("n_words")
    )


def anagram_join(probes: DataFrame, probe_column: str, words: DataFrame) -> DataFrame:
    """Join the distinct ``probes`` to every row of ``words`` with the same letters, including exact matches."""
    keyed_probes = with_columns_no_pushdown(
        probes, _letters=signature(F.col(probe_column))
    )
    dictionary = Measured.of(words.withColumn("_letters", signature(F.col("word"))))
    if dictionary.is_small:
        joined = keyed_probes.join(dictionary.for_join(), "_letters")
    else:
        joined = KeySalter(dictionary.rows, ["_letters"]).join(
            dictionary.rows, keyed_probes
        )
    return joined.select(*probes.columns, *words.columns)


def lookup_anagram_groups(
    probes: DataFrame, probe_column: str, groups: DataFrame
) -> DataFrame:
    """Add each probe's ``words`` and ``n_words`` from ``group_anagrams`` output, or an empty array and 0 if unmatched."""
    keyed_probes = with_columns_no_pushdown(
        probes, signature=signature(F.col(probe_column))
    )
    joined = lookup_join(
        keyed_probes,
        Measured.of(groups.select("signature", "words")),
        ["signature"],
        "left",
    )
    words = F.coalesce("words", F.array())
    return joined.select(
        *probes.columns,
        words.alias("words"),
        F.size(words).cast("bigint").alias("n_words"),
    )


def find_spellable_words(
    phrases: DataFrame, phrase_column: str, words: DataFrame
) -> DataFrame:
    """Pair each distinct phrase with every distinct ``word`` its letters can spell and the ``leftover`` letters."""
    return _ContainmentIndex(words).spellable(phrases, phrase_column)


def find_two_word_anagrams(
    phrases: DataFrame, phrase_column: str, words: DataFrame
) -> DataFrame:
    """Return every ordered ``first_word``, ``second_word`` pair that uses exactly the letters of each distinct phrase."""
    index = _ContainmentIndex(words)
    # One of the two words must contain the phrase's rarest letter, so only those words are candidates for the first.
    first_words = index.spellable(
        phrases, phrase_column, with_rarest_letter=True
    ).withColumnRenamed("word", "_first")
    second_words = index.entries.rows.select(
        F.col("_letters").alias("leftover"), F.col("word").alias("_second")
    )
    pairs = lookup_join(
        first_words, index.entries.reduced_to(second_words), ["leftover"]
    )
    both_orders = F.stack(F.lit(2), "_first", "_second", "_second", "_first").alias(
        "first_word", "second_word"
    )
    return pairs.select(phrase_column, both_orders).distinct()


class _ContainmentIndex:
    """An index of distinct non-empty words for a containment join with prefix filtering.

    Enumerating a phrase's sub-multisets would take time exponential in its length. Instead each word is keyed by
    its rarest letters, and a phrase expands only to existing keys whose letters it contains. Each phrase-word pair
    is generated at most once, regardless of phrase length.
    """

    def __init__(self, words: DataFrame):
        distinct_words = words.select("word").filter(F.col("word") != "").distinct()
        with_signatures = checkpoint(
            distinct_words.withColumn("_letters", signature(F.col("word")))
        )
        letters = with_signatures.select(
            F.explode(F.array_distinct(F.split("_letters", ""))).alias("letter")
        )
        counts = dict(letters.groupBy("letter").count().collect())
        self._commonest_first = "".join(
            sorted(counts, key=lambda letter: (-counts[letter], letter))
        )

        # If a word has too few distinct letters, pad its key by repeating the last one.
        ranked = self._with_ranks(with_signatures, "_letters", "_word_mask")
        key_exprs = [
            F.col("_ranks")[F.least(F.lit(i), F.size("_ranks") - 1)]
            for i in range(_KEY_LETTERS)
        ]
        self._key = [f"_key{i}" for i in range(_KEY_LETTERS)]
        self.entries = Measured.of(
            ranked.withColumns(dict(zip(self._key, key_exprs))).drop("_ranks")
        )

    def spellable(
        self, phrases: DataFrame, phrase_column: str, with_rarest_letter: bool = False
    ) -> DataFrame:
        # Phrase rows are tiny but expensive to process, so Spark must not coalesce their partitions by size.
        n_partitions = SHUFFLE_PARTITIONS.of(phrases.sparkSession)
        distinct_phrases = (
            phrases.select(phrase_column)
            .distinct()
            .repartition(n_partitions, F.xxhash64(phrase_column))
        )
        with_signatures = with_columns_no_pushdown(
            distinct_phrases, _available=phrase_signature(F.col(phrase_column))
        )
        first_letters = (
            F.slice("_ranks", 1, 1) if with_rarest_letter else F.col("_ranks")
        )
        paths = self._with_ranks(with_signatures, "_available", "_mask").withColumn(
            self._key[0], F.explode(first_letters)
        )
        for depth in range(1, _KEY_LETTERS):
            key_prefixes = self.entries.rows.select(self._key[: depth + 1]).distinct()
            paths = lookup_join(
                paths, self.entries.reduced_to(key_prefixes), self._key[:depth]
            )
            paths = paths.filter(F.array_contains("_ranks", F.col(self._key[depth])))

        candidates = lookup_join(paths.drop("_ranks"), self.entries, self._key)
        prefiltered = candidates.filter(
            F.col("_word_mask").bitwiseAND(F.bitwise_not("_mask")) == 0
        )
        with_leftover = with_columns_no_pushdown(
            prefiltered,
            leftover=subtract_letters(F.col("_available"), F.col("_letters")),
        )
        return with_leftover.filter(F.col("leftover").isNotNull()).select(
            phrase_column, "word", "leftover"
        )

    def _with_ranks(
        self, df: DataFrame, letters_column: str, mask_column: str
    ) -> DataFrame:
        """Add ``_ranks``, the frequency ranks of the known letters with the rarest first, and a letter bitmask."""

        def add_letter(mask: Column, rank: Column) -> Column:
            once_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), rank - 1)
            twice_bit = F.shiftleft(mask.bitwiseAND(once_bit), _MASKED_LETTERS)
            return F.when(
                rank <= _MASKED_LETTERS, mask.bitwiseOR(once_bit).bitwiseOR(twice_bit)
            ).otherwise(mask)

        ranks = F.transform(
            F.split(letters_column, ""),
            lambda letter: F.instr(F.lit(self._commonest_first), letter),
        )
        new_columns = {
            "_ranks": F.sort_array(F.array_distinct("_all_ranks"), asc=False),
            mask_column: F.aggregate("_all_ranks", F.lit(0).cast("bigint"), add_letter),
        }
        return with_columns_no_pushdown(
            df.withColumn("_all_ranks", F.array_remove(ranks, 0)), **new_columns
        ).drop("_all_ranks")

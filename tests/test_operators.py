"""Operator tests covering small edge cases and parameters that the named queries do not vary."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.kernels.lloyd import Progress, StopRule
from tallyloom.operators import (
    anagrams,
    diaries,
    graph,
    keyed,
    kmeans,
    palette_seeds,
    palettes,
    ranking,
    raster,
    sampling,
    sequences,
    sets,
    signals,
    spatial,
    stats,
    terms,
)
from tallyloom.operators.coding import HuffmanCode
from tallyloom.operators.question_clusters import QuestionSpace
from tallyloom.operators.records import Records
from tallyloom.operators.wide import Header, pack
from tallyloom.session import configured
from tallyloom.settings import BROADCAST_BYTES, COLOURS_PER_TASK
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows, rows
from tests.support.work import recorded_work

POSTS_SCHEMA = "seq bigint, post_text string, retweets int"
POINTS_SCHEMA = "x double, y double, weight double, xspeed double, yspeed double"


class TestTerms:
    def test_rankings_break_ties_by_vocabulary_order(self, table):
        documents = table("text string", [("b a a",), ("c b",), ("a",), (None,)])
        expected = [("b", 2, 1), ("a", 2, 2), ("c", 1, 3)]
        assert_rows(terms.rank_terms(documents, "text", "zcba"), expected)
        assert_rows(
            terms.rank_terms(documents, "text", "zcba", keep_unmentioned=True),
            [*expected, ("z", 0, 4)],
        )

    def test_search_without_exclusions(self, table):
        index = table(
            "term string, doc int", [("a", 1), ("b", 1), ("a", 2), ("c", 3), ("b", 3)]
        )
        assert rows(terms.search(index, [["a", "c"], ["b"]])) == [(1,), (3,)]

    def test_frequent_tokens_error_bound_holds_when_batches_prune_counts(self, spark):
        # In every partition except the first, "edge" is just rare enough to be pruned.
        edge_token = F.when((F.col("id") < 45) | (F.col("id") % 200 == 199), "edge")
        documents = spark.range(0, 8000, 1, 8).select(
            F.concat_ws(" ", F.lit("all"), "id", edge_token).alias("text")
        )
        assert rows(terms.frequent_tokens(documents, "text")) == [
            ("all", 8000),
            ("edge", 50),
        ]


class TestCoding:
    def test_empty_corpus_produces_empty_code_table(self, table):
        assert (
            HuffmanCode.learn(table("text string", [(None,), ("",)]), "text")
            .to_table()
            .count()
            == 0
        )

    def test_coded_length_raises_on_unknown_character(self, table):
        code = HuffmanCode.learn(table("text string", [("ab",)]), "text")
        with pytest.raises(PythonException, match="KeyError"):
            table("text string", [("a1",)]).select(
                code.coded_length(F.col("text"))
            ).collect()

    def test_encode_reports_unknown_character_without_affecting_other_rows(self, table):
        code = HuffmanCode.learn(table("text string", [("ab",)]), "text")
        texts = table(
            "text string", [("",), ("a😀1",), ("abb",), ("1",), ("b",)]
        ).coalesce(1)
        assert_rows(
            texts.withColumn("bits", code.encode(F.col("text"))).select("bits.*"),
            [
                (0, b"", None),
                (None, None, "😀"),
                (3, b"\x60", None),
                (None, None, "1"),
                (1, b"\x80", None),
            ],
        )


class TestAnagrams:
    def test_letters_outside_bitmask_and_triple_letters_are_counted_exactly(
        self, table
    ):
        alphabet = "".join(map(chr, range(0x4E00, 0x4E40)))
        rare_letter = alphabet[-1]
        words = table(
            "word string",
            [(alphabet,), (alphabet[:-1],), (rare_letter * 2,), ("aaa",), ("aa",)],
        )
        phrases = table(
            "phrase string", [(alphabet,), ("aa" + rare_letter * 3,), (None,)]
        )
        assert_rows(
            anagrams.find_spellable_words(phrases, "phrase", words).drop("phrase"),
            [
                (alphabet, ""),
                (alphabet[:-1], rare_letter),
                ("aa", rare_letter * 3),
                (rare_letter * 2, "aa" + rare_letter),
            ],
        )

    def test_empty_dictionary_produces_no_anagrams(self, table):
        assert (
            anagrams.find_two_word_anagrams(
                table("p string", [("ab",)]), "p", table("word string", [])
            ).count()
            == 0
        )


class TestKeyedSets:
    def test_dedup_keeps_first_row_and_union_prefers_later_input(self, table):
        left = table(
            POSTS_SCHEMA, [(1, "both", 1), (2, "both", 5), (3, "left", 2), (4, None, 3)]
        )
        right = table(POSTS_SCHEMA, [(9, "both", 7), (8, "both", None)])
        assert rows(keyed.first_per_key(left, "post_text", ["seq"])) == [
            (1, "both", 1),
            (3, "left", 2),
        ]
        assert rows(keyed.union_by_key([left, right], "post_text", ["seq"])) == [
            (3, "left", 2),
            (8, "both", None),
        ]
        assert rows(keyed.union_by_key([right, left], "post_text", ["seq"])) == [
            (1, "both", 1),
            (3, "left", 2),
        ]

    def test_top_row_breaks_ties_by_text_and_handles_empty_input(self, table):
        posts = table(POSTS_SCHEMA, [(1, "b", 20), (2, "a", 20), (3, "", None)])
        assert rows(ranking.top_row(posts, "retweets", "post_text")) == [(2, "a", 20)]
        assert (
            rows(ranking.top_row(table(POSTS_SCHEMA, []), "retweets", "post_text"))
            == []
        )

    def test_quantifiers_on_empty_input(self, table):
        is_positive = F.col("value") > 0
        assert rows(
            table("value int", []).agg(
                sets.for_all(is_positive), sets.exists(is_positive)
            )
        ) == [(True, False)]

    def test_bottom_k_returns_smallest_values_across_tables(self, table):
        tables = [
            table("key int, value int", [(0, v) for v in values])
            for values in ([5, 1, 1, None], [3, 1, 3])
        ]
        assert rows(ranking.bottom_k(tables, "key", "value", 4)) == [
            (0, 1, 1),
            (0, 2, 1),
            (0, 3, 1),
            (0, 4, 3),
        ]


class TestStats:
    def test_medians_truncate_toward_zero_without_overflow(
        self, either_strategy, table
    ):
        int_max = 2**31 - 1
        cases = {
            2: [1, 2, 9],
            1: [1, 2],
            -1: [-2, -1],
            int_max - 1: [int_max, int_max - 1],
            499: range(1000),
            7: [7, 7, 7, 9],
        }
        values = table(
            "expected int, value int",
            [(median, v) for median, group in cases.items() for v in group],
        )
        expected = [(median, len(group), median) for median, group in cases.items()]
        assert_rows(stats.group_median(values, ["expected"], "value"), expected)

    def test_medians_deduplicate_rows_with_nulls_and_extreme_values(
        self, either_strategy, table
    ):
        int_max = 2**31 - 1
        schema = "key int, id bigint, value int"
        cases = {
            None: [-2, -1],
            1: [int_max, int_max - 1],
            2: [7, 7, None, 9],
            3: [None],
            4: [-int_max - 1],
            5: range(1000),
        }
        records = [
            (key, row_id, value)
            for key, group in cases.items()
            for row_id, value in enumerate(group)
        ]
        records += [(6, None, 1), (6, None, 4), (6, 1, 4), (6, 1, 0)]
        medians = stats.group_median(
            table(schema, records * 2 + records[:1]), ["key"], "value", drop_copies=True
        )
        assert medians.dtypes == [("key", "int"), ("n", "bigint"), ("median", "int")]
        assert_rows(
            medians,
            [
                (None, 2, -1),
                (1, 2, int_max - 1),
                (2, 3, 7),
                (4, 1, -int_max - 1),
                (5, 1000, 499),
                (6, 4, 2),
            ],
        )
        assert (
            rows(
                stats.group_median(
                    table(schema, []), ["key"], "value", drop_copies=True
                )
            )
            == []
        )

    def test_medians_deduplicate_with_weights_or_without_keys(self, table):
        values = table(
            "key int, value int, weight int",
            [(0, 1, 1), (0, 1, 1), (0, 2, 1), (0, 9, 3)],
        )
        assert rows(
            stats.group_median(values, ["key"], "value", "weight", drop_copies=True)
        ) == [(0, 5, 9)]
        assert rows(stats.group_median(values, [], "value", drop_copies=True)) == [
            (3, 2)
        ]

    def test_approx_distinct_is_accurate_for_large_group(self, spark):
        values = spark.range(600_000).select(
            F.lit(1).alias("key"), (F.col("id") % 200_000).cast("string").alias("v")
        )
        assert rows(stats.approx_distinct(values, ["key"], "v")) == [
            (1, 600_000, pytest.approx(200_000, rel=0.03))
        ]


class TestDiaries:
    def test_activity_code_maps_to_first_category_with_matching_prefix(self):
        header = Header(
            ["t01_id", "t180101", "t180501", "t181201", "t500101", "t170101", "t010101"]
        )
        assert header.family_members(diaries.ACTIVITY_CATEGORIES) == {
            "primary_needs": [0, 5],
            "work": [1],
            "other": [2],
        }

    def test_irregular_header_names_become_columns_and_empty_category_sums_to_zero(
        self, table
    ):
        packed = table(
            "line_no bigint, case_id string, field_values array<double>",
            [(1, "007", [1.0, 2.0, 3.0, 4.0])],
        )
        header = Header(["line_no", "a.b", "A.B", "", "x`y"])
        unpacked = header.unpack(packed)
        assert unpacked.columns == ["line_no", "line_no_", "a.b", "A.B_", "_", "x`y"]
        assert not any(field.nullable for field in unpacked.schema[1:])
        assert rows(pack(unpacked, keep=["line_no"])) == rows(packed)
        assert rows(
            packed.select(
                *header.family_sums({"a": ["a", "x"], "none": ["q"]}).values()
            )
        ) == [(5.0, 0.0)]

    def test_dataframe_sql_and_typed_means_round_half_away_from_zero(self, table):
        records = [
            ("w", "s", "a", a / 60, b / 60, c / 60)
            for a, b, c in [(1, -1, 10), (41, -17, 11)]
        ]
        summary = table(
            "working string, sex string, age string, primary_needs double, work double, other double",
            records,
        )
        expected = ("w", "s", "a", 0.4, -0.2, 0.2)
        assert (
            rows(diaries.grouped_means(summary))
            == rows(diaries.query_summary(summary))
            == [expected]
        )
        assert list(
            diaries.typed_grouped_means(Records(summary, diaries.DiarySummary))
        ) == [diaries.DiarySummary(*expected)]

    def test_means_fall_back_to_double_on_decimal_overflow(self, table):
        # By column: a value that overflows the decimal type, two values whose sum overflows it, and a rounding tie.
        records = [
            ("w", "s", "a", 1e30, 1e27, 1 / 60),
            ("w", "s", "a", 0.0, 1e27, 41 / 60),
        ]
        summary = table(
            "working string, sex string, age string, primary_needs double, work double, other double",
            records,
        )
        implementations = (
            diaries.grouped_means,
            diaries.query_summary,
            lambda df: diaries.typed_grouped_means(
                Records(df, diaries.DiarySummary)
            ).df,
        )
        for compute_means in implementations:
            assert_rows(compute_means(summary), [("w", "s", "a", 5e29, 1e27, 0.4)])

    @pytest.mark.parametrize("schema", ["hours string", "minutes double"])
    def test_records_reject_mismatched_schema(self, table, schema):
        @dataclass
        class Shift:
            hours: float

        with pytest.raises(AnalysisException):
            Records(table(schema, []), Shift)


class TestSequences:
    def test_line_of_sight(self, table):
        profile = table(
            "at int, height double", enumerate([7.0, 1.0, math.nan, 8.0, 9.0])
        )
        result = sequences.line_of_sight(profile, [], ["at"], "height")
        assert rows(result, "pos", "max_ratio") == [
            (0, 0.0),
            (1, 1.0),
            (2, 4.0),
            (3, 4.0),
        ]

    @pytest.mark.parametrize("keys", [[], ["key"]])
    def test_line_of_sight_spans_batches_and_segments_and_drops_duplicates(
        self, as_if_huge, spark, table, keys
    ):
        heights = np.random.default_rng(0).normal(size=900) * np.arange(900) ** 1.5
        records = [
            (idx, [None, 1, 1][idx % 3], height)
            for idx, height in enumerate(heights.tolist())
        ]
        profile = table("at int, key int, height double", records + records[::2] * 3)
        expected = []
        for group in group_by_key(
            (key if keys else 0, idx, height) for idx, key, height in records
        ).values():
            ratios = accumulate(
                (height / pos if pos else 0 for pos, (_, height) in enumerate(group)),
                max,
            )
            expected += [
                (idx, pos, ratio)
                for pos, ((idx, _), ratio) in enumerate(zip(group, ratios))
            ]
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
            assert_rows(
                sequences.line_of_sight(profile, keys, ["at"], "height").drop(
                    "key", "height"
                ),
                expected,
            )

    @pytest.mark.parametrize("keys", [[], ["key"]])
    def test_distinct_rows_with_equal_sort_keys_are_kept_by_both_strategies(
        self, either_strategy, table, keys
    ):
        tied_values = [(1.0, None), (1.0, [math.nan]), (30.0, None), (30.0, [0.0])]
        records = [
            (idx, 1, height * idx, note)
            for idx in range(1, 11)
            for height, note in tied_values
        ]
        ratios = accumulate(
            (record[2] / pos if pos else 0 for pos, record in enumerate(records)), max
        )
        expected = [
            (*record, pos, ratio)
            for pos, (record, ratio) in enumerate(zip(records, ratios))
        ]
        profile = table(
            "at int, key int, height double, note array<double>", records[::-1] * 2
        )
        assert_rows(sequences.line_of_sight(profile, keys, ["at"], "height"), expected)

    @pytest.mark.parametrize(
        "lines, expected",
        [
            ([], (0, 0, 0, 0, True)),
            (["((", ".", ")", ")"], (2, 2, 0, 0, True)),
            (["(", "))", "("], (2, 2, 0, -1, False)),
        ],
    )
    def test_bracket_depth_accumulates_across_lines(
        self, as_if_huge, table, lines, expected
    ):
        lines_df = table("line_no int, line string", enumerate(lines))
        assert rows(
            sequences.corpus_bracket_balance(lines_df, ["line_no"], "line")
        ) == [expected]


class TestSignals:
    def test_quadratic_roots_are_numerically_stable_and_null_on_overflow(self, table):
        cases = [
            ((1e-17, 1, -1), [-1e17, 1]),
            ((1, 1e8, 1), [-1e8, -1e-8]),
            ((1, -1e8, 1), [1e-8, 1e8]),
            ((2, 0, -8), [-2, 2]),
            ((1, 3, 0), [-3, 0]),
            ((1, 2, 1), [-1]),
            ((1, 0, 0), [0]),
            ((1, 0, 1), []),
            ((0, 1, 1), None),
            ((1, None, 1), None),
            ((1, 1e200, 1), None),
        ]
        records = [(idx, *coefficients) for idx, (coefficients, _) in enumerate(cases)]
        actual = rows(
            table("no int, a double, b double, c double", records).select(
                "no", signals.quadratic_roots()
            )
        )
        assert actual == [
            (idx, roots and pytest.approx(roots, rel=1e-12, abs=0))
            for idx, (_, roots) in enumerate(cases)
        ]


class TestSampling:
    @pytest.mark.parametrize(
        "draw",
        [
            lambda df, seed: sampling.sample_without_replacement(df, "id", 5, seed),
            lambda df, seed: sampling.sample_with_replacement(df, "id", 5, seed),
            lambda df, seed: sampling.sample_stratified(
                df.withColumn("odd", df.id % 2), "odd", [0, 1], "id", 3, seed
            ),
        ],
    )
    def test_sample_depends_on_seed_but_not_on_partitioning(self, spark, draw):
        ids = spark.range(500)
        assert (
            rows(draw(ids, 1))
            == rows(draw(ids.repartition(5), 1))
            != rows(draw(ids, 2))
        )

    def test_sampling_with_replacement_is_uniform(self, spark):
        counts = dict(
            rows(
                sampling.sample_with_replacement(spark.range(4), "id", 4000)
                .groupBy("id")
                .count()
            )
        )
        assert counts == pytest.approx(dict.fromkeys(range(4), 1000), rel=0.1)

    def test_input_smaller_than_sample_size(self, spark):
        assert rows(
            sampling.sample_without_replacement(spark.range(2), "id", 3), "id"
        ) == [(0,), (1,)]
        assert rows(sampling.strided(spark.range(5, 7), "id", 3), "draw_no", "id") == [
            (0, 5),
            (1, 5),
            (2, 5),
        ]
        assert sampling.sample_with_replacement(spark.range(0), "id", 3).count() == 0

    def test_strided_sample_is_exact_for_skewed_ids(self, table):
        ids = sorted(
            {
                -(2**63),
                2**63 - 1,
                *range(-2000, 2000),
                *(sign * 3**e for e in range(39) for sign in (1, -1)),
            }
        )
        sampled = sampling.strided(table("id bigint", zip(ids)), "id", 7)
        assert rows(sampled) == [
            (ids[draw_no * (len(ids) // 7)], draw_no) for draw_no in range(7)
        ]

    def test_seed_selection_reports_languages_with_too_few_questions(self, table):
        vectors = table(
            "question_id bigint, lang_x int, best_score int",
            [(1, 0, 0), (2, 0, 0), (3, 500, 0)],
        )
        space = QuestionSpace(500, ["Ada", "Basic", "Cobol"])
        for select_seeds in (space.random_seeds, space.strided_seeds):
            with pytest.raises(InputError, match="but Basic has 1, Cobol has 0"):
                select_seeds(vectors, 6)
        with pytest.raises(InputError, match="there are 3"):
            QuestionSpace(10).random_seeds(vectors, 6)
        with pytest.raises(ValueError, match="multiple of 3"):
            space.random_seeds(vectors, 4)


class TestKMeans:
    def test_shift_equal_to_threshold_converges_and_empty_cluster_keeps_its_centroid(
        self, table
    ):
        points = table(
            "features array<double>",
            [([0, 0, 1],), ([0, 0, -1],), ([0, 1, 0],), ([0, 10, 0],)],
        )
        seeds = np.array([[0.0, -1, 0], [0, 2, 0], [99, 0, 0]])
        state, totals = kmeans.fit(points, Progress(seeds), StopRule(every_shift=12.25))
        assert state.centres.tolist() == [[0, 0, 0], [0, 5.5, 0], [99, 0, 0]]
        assert (state.rounds, state.converged, totals.weight.tolist()) == (
            1,
            True,
            [3, 1, 0],
        )

    @pytest.mark.parametrize(
        "partitions, k",
        [(1, 2), (8, 13_000)],
        ids=["blocks dealt out", "sums merged by Spark"],
    )
    def test_large_fit_counts_each_point_once_and_unpersists_its_cache(
        self, spark, partitions, k
    ):
        n = 182_000
        cached_before = spark._jsc.getPersistentRDDs().size()
        points = spark.range(0, n, 1, partitions).select(
            F.array(F.col("id") % k * 1.0).alias("features")
        )
        state, totals = kmeans.fit(points, Progress(np.arange(k)[:, None] + 0.05))
        assert state.centres.ravel().tolist() == list(range(k)) and set(
            totals.weight
        ) == {n / k}
        assert spark._jsc.getPersistentRDDs().size() == cached_before

    def test_fit_on_sample_finds_single_outlier(self, spark):
        coordinate = F.when(F.col("id") == 777, 1e6).otherwise(F.col("id") % 10)
        points = spark.range(50_000).select("id", F.array(coordinate).alias("features"))
        centroids = kmeans.fit_on_sample(points, "id", 1, 2)
        assert sorted(centroids.ravel()) == pytest.approx([4.5, 1e6], abs=0.5)
        assert np.array_equal(
            centroids, kmeans.fit_on_sample(points.repartition(3), "id", 1, 2)
        )

    def test_sample_size_is_bounded_when_all_points_are_far_from_origin(
        self, spark, monkeypatch
    ):
        sample_sizes = []

        def fake_spread_seeds(points, weights, k, generator):
            sample_sizes.append(len(points))
            return points[:k]

        monkeypatch.setattr(kmeans, "spread_seeds", fake_spread_seeds)
        points = spark.range(50_000).select(
            "id", F.array(1_234_567_890.0 + F.col("id") % 10).alias("features")
        )
        kmeans.fit_on_sample(points, "id", 1, 2, rows_per_centre=100, restarts=1)
        assert 150 < sample_sizes[0] < 500


class TestPictures:
    @pytest.mark.parametrize("tile", [1, 2, 128])
    @pytest.mark.parametrize(
        "radius, expected",
        [
            (0, [[0, 1, 2, 9], [3, 4, 5, 10], [6, 7, 8, 11]]),
            (1, [[2, 2, 5, 6], [3, 4, 6, 7], [5, 5, 7, 8]]),
            (2, [[4, 5, 5, 6]] * 3),
        ],
    )
    def test_blur_is_independent_of_tile_size(self, table, tile, radius, expected):
        def to_pixel_rows(grid):
            return [
                (1, x, y, v, v, v, v)
                for y, row in enumerate(grid)
                for x, v in enumerate(row)
            ]

        schema = "image_id bigint, x int, y int, r int, g int, b int, a int"
        pixels = table(
            schema, to_pixel_rows([[0, 1, 2, 9], [3, 4, 5, 10], [6, 7, 8, 11]])
        )
        assert_rows(raster.box_blur(pixels, radius, tile), to_pixel_rows(expected))

    def test_images_are_split_by_size_and_share_jobs_in_each_iteration(self, spark):
        # Twenty images of 60 colours each, so that none holds an eighth of the rows, plus ten small images.
        image_id = (
            F.when(F.col("id") < 1200, F.col("id") % 20)
            .otherwise(20 + F.col("id") % 10)
            .alias("image_id")
        )
        pixels = raster.unpack_channels(
            spark.range(1300).select("id", image_id, F.hash("id").alias("argb"))
        )
        seeds = pixels.filter("id < 60 OR id >= 1270").withColumn(
            "seed_no", F.col("id")
        )
        expected = rows(palettes.fit_palettes(pixels, seeds, palettes.UNTIL_STILL))
        with configured(spark, {COLOURS_PER_TASK.name: 25}), recorded_work(
            spark
        ) as metrics:
            assert_rows(
                palettes.fit_palettes(pixels, seeds, palettes.UNTIL_STILL), expected
            )
        iterations = [row[5] + 1 for row in expected if row[0] < 20 and row[1] == 0]
        assert max(iterations) < metrics.jobs < sum(iterations)

    def test_lattice_colours(self):
        assert palette_seeds.lattice_colours(1) == [(0, 0, 0)]
        assert palette_seeds.lattice_colours(8) == [
            (r, g, b) for r in (0, 128) for g in (0, 128) for b in (0, 128)
        ]
        assert len(set(palette_seeds.lattice_colours(27))) == 27


class TestSpatial:
    def test_grid_bin_assigns_boundaries_to_higher_cell_and_maximum_to_last_cell(
        self, table
    ):
        points = table("x double, y double", [(1, 1), (13, 1), (25, 47), (97, 97)])
        assert rows(spatial.grid_bin(points), "cell_x", "cell_y") == [
            (0, 0),
            (1, 0),
            (2, 3),
            (7, 7),
        ]

    def test_coincident_points_share_one_cell_and_are_not_outliers(self, table):
        points = table(POINTS_SCHEMA, [(0.1, 0.7, 3, 1, 1)] * 3)
        assert_rows(
            spatial.quadtree_rollup(points, 1),
            [(zoom, 0, 0, 3, 9.0, 0.1, 0.7) for zoom in (0, 1)],
        )
        assert spatial.find_outliers(points).count() == 0

    def test_centre_of_mass_falls_back_to_midpoint_for_zero_weight(self, table):
        points = table(POINTS_SCHEMA, [(0, 0, 0, -1, 0), (8, 4, None, 1, 0)])
        expected_cells = [
            (0, 0, 0, 2, 0.0, 4.0, 4.0),
            (1, 0, 0, 1, 0.0, 2.0, 2.0),
            (1, 1, 1, 1, 0.0, 6.0, 6.0),
        ]
        assert_rows(spatial.quadtree_rollup(points, 1), expected_cells)
        assert rows(spatial.find_outliers(points), "x", "distance", "moving_away") == [
            (0, math.sqrt(32), True)
        ]

    def test_only_fast_outward_moving_outliers_are_flagged_as_escaping(self, table):
        outliers = [(8, 0, 0, speed, 0) for speed in (10.5, 10, -99, None)]
        flagged = spatial.flag_escaping_outliers(
            table(POINTS_SCHEMA, [(0, 0, 1, 0, 0), *outliers])
        )
        expected = [(None, 5, False), (-99, 5, False), (10, 5, False), (10.5, 5, True)]
        assert rows(flagged, "outward_speed", "escape_speed", "escaping") == expected


class TestGraph:
    def test_long_cycle_is_fully_traversed(self, table):
        cycle_edges = table(
            "src bigint, dst bigint, label string",
            [(n, (n + 1) % 30, f"from {n}") for n in range(30)],
        )
        starts = table("node_id bigint", [(0,)])
        goals = table("node_id bigint", [(0,), (29,), (99,)])
        assert rows(graph.hop_counts(cycle_edges, starts)) == [
            (n, n) for n in range(30)
        ]
        longest_path = (29, 29, list(range(30)), [f"from {n}" for n in range(29)])
        assert rows(graph.shortest_paths(cycle_edges, starts, goals)) == [
            (0, 0, [0], []),
            longest_path,
        ]

    def test_small_frontiers_do_not_reshuffle_large_graph(self, spark, table):
        def count_shuffled_rows(chain_length: int) -> int:
            star_edges = spark.range(1, 20_001).select(
                F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst")
            )
            edges = star_edges.union(
                spark.range(20_000, 20_000 + chain_length).select("id", F.col("id") + 1)
            )
            with configured(spark, {BROADCAST_BYTES.name: 100_000}), recorded_work(
                spark
            ) as metrics:
                assert (
                    len(rows(graph.hop_counts(edges, table("node_id bigint", [(0,)]))))
                    == 20_001 + chain_length
                )
            return metrics.shuffled_rows

        assert (
            count_shuffled_rows(chain_length=12) - count_shuffled_rows(chain_length=2)
            < 100
        )

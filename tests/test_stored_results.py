"""Tests for jobs that read a previous run's output without access to that run's source data.

All data is synthetic.
"""

import math
from pathlib import Path

import numpy as np
import pytest

from tallyloom import cli
from tallyloom.errors import InputError
from tallyloom.jobs.article_index import LatestPagesIndex, write_index
from tallyloom.jobs.text_coding import archive_posts, write_code_table
from tallyloom.operators.anagrams import group_anagrams
from tallyloom.operators.coding import HuffmanCode
from tallyloom.sources.tables import SCHEMAS
from tallyloom.storage.tables import write_table
from tests.support.compare import rows
from tests.support.work import get_executed_plan, recorded_work

ARTICLES_SCHEMA = "line_no bigint, title string, article_text string"


@pytest.fixture
def earlier(tmp_path) -> str:
    """Return the output directory of the previous run."""
    return str(tmp_path / "earlier")


@pytest.fixture
def new_input(table, tmp_path):
    """Return a function that writes records to the named input table and returns its path."""

    def write_input(table_name: str, records: list[tuple]) -> str:
        write_table(table(SCHEMAS[table_name], records), str(tmp_path), table_name)
        return str(tmp_path / table_name)

    return write_input


@pytest.fixture
def run_twice(spark, earlier, output):
    """Return a function that runs a CLI command twice and asserts that the previous run's files are unmodified."""

    def run(job: str, source: str, *options: str) -> None:
        original_mtimes = {
            path: path.stat().st_mtime_ns for path in Path(earlier).rglob("*")
        }
        for _ in range(2):
            cli.main([job, source, output, "--show", "0", *options])
        assert {
            path: path.stat().st_mtime_ns for path in Path(earlier).rglob("*")
        } == original_mtimes

    return run


def test_searches_stored_index(table, earlier, run_twice, stored):
    entries = [
        ("C#", 1, "One"),
        ("Java", 1, "One"),
        ("Java", 2, "Two"),
        ("PHP", 2, "Two"),
        ("Zig", 3, "Two"),
    ]
    write_index(table("term string, line_no bigint, title string", entries), earlier)
    run_twice(
        "search-index", earlier, "--searches", "Java|Zig !PHP", "Ruby", "Java PHP"
    )
    assert stored("hits", "search_no", "line_no", "title") == [
        (1, 1, "One"),
        (1, 3, "Two"),
        (3, 2, "Two"),
    ]
    assert stored("rankings") == [
        (1, "C#", 2, 1, 2),
        (1, "Java", 2, 1, 1),
        (1, "Zig", 2, 1, 3),
        (3, "Java", 1, 1, 1),
        (3, "PHP", 1, 1, 2),
    ]


def test_looks_up_anagrams_in_stored_index(
    either_strategy, table, earlier, new_input, run_twice, stored
):
    write_table(
        group_anagrams(table("word string", [("eat",), ("tea",)])),
        earlier,
        "anagram_index",
    )
    posts_path = new_input(
        "posts", [(1, "a", "Ate  tea,", 0), (2, "a", None, 0), (3, "b", "Ate", 0)]
    )
    run_twice("look-up-anagrams", posts_path, "--index", earlier)
    assert stored("lookups") == [("Ate", ["eat", "tea"], 2), ("tea,", [], 0)]


def test_posts_round_trip_with_stored_huffman_code(
    spark, table, earlier, new_input, run_twice, stored, output
):
    write_code_table(
        HuffmanCode.learn(table("text string", [("ab",)]), "text"), earlier
    )
    posts_path = new_input(
        "posts",
        [(seq, "a", text, 0) for seq, text in enumerate(["ba", "", None, "abc"])],
    )
    run_twice("archive-posts", posts_path, "--code", earlier)
    assert stored("archive", "seq", "n_bits", "coded") == [(0, 2, b"\x80"), (1, 0, b"")]
    assert stored("quarantine") == [
        (2, "no text", None),
        (3, "no code for the character c", b"abc"),
    ]

    cli.main(["restore-archive", output, output, "--text", "post_text", "--show", "0"])
    assert stored("restored", "seq", "post_text") == [(0, "ba"), (1, "")]
    with pytest.raises(InputError, match="must differ"):
        archive_posts(spark, posts_path, earlier, earlier)


def test_every_point_is_retained_removed_or_quarantined(new_input, run_twice, stored):
    outlier_candidates = [
        (point_id, 8, 0, None, 0, speed, 0)
        for point_id, speed in enumerate([10.5, 10, None], start=2)
    ]
    points_path = new_input(
        "points",
        [(0, 0, 0, 0, 1, 500, 0), (1, None, 0, 0, 1, 0, 0), *outlier_candidates],
    )
    run_twice("remove-outliers", points_path)
    assert stored("points") == [(0, 0, 0, 0, 1, 500, 0), *outlier_candidates[1:]]
    assert stored("counts") == [(3, 1, 1)] and stored("quarantine", "record_id") == [
        (1,)
    ]
    run_twice("remove-outliers", points_path, "--gravity", "1")
    assert stored("counts") == [(2, 2, 1)]


def test_index_merge_is_incremental_and_term_filter_prunes_partitions(
    spark, table, output
):
    index = LatestPagesIndex(spark, output)
    index.merge(
        spark.range(20_000).selectExpr(
            "id AS line_no", "string(id) AS title", "'Java PHP' AS article_text"
        )
    )
    with recorded_work(spark) as metrics:
        index.merge(
            table(ARTICLES_SCHEMA, [(20_000, "7", "PHP Ruby"), (3, "8", "Perl")])
        )
    assert metrics.shuffled_rows < 50 and metrics.written_rows == 4
    assert rows(index.entries().filter("title = '7'")) == [
        ("PHP", "7", 20_000),
        ("Ruby", "7", 20_000),
    ]
    assert "= Ruby)], PushedFilters" in get_executed_plan(
        index.entries().filter("term = 'Ruby'")
    )


def test_uncommitted_index_merge_is_not_visible(spark, table, output):
    index = LatestPagesIndex(spark, output)
    index.merge(table(ARTICLES_SCHEMA, [(1, "A", "Java")]))
    index.merge(table(ARTICLES_SCHEMA, [(2, "A", "Perl")]))
    Path(output, "pages/upserts/version=1/_SUCCESS").unlink()
    assert rows(index.entries()) == [("Java", "A", 1)]
    index.merge(table(ARTICLES_SCHEMA, [(3, "A", "Ruby")]))
    assert rows(index.entries()) == [("Ruby", "A", 3)]

"""Tests that readers preserve all valid input regardless of file name, size or nesting depth. All data is synthetic."""

import gzip
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.jobs.language_ranking import rank_languages
from tallyloom.kernels.feed_json import parse_elements
from tallyloom.plans.articles_sql import LANGUAGE_RANKING
from tallyloom.sources.feeds import flawed_pages, parse_feeds, read_feeds
from tallyloom.sources.images import read_images
from tallyloom.sources.raw_files import read_text_lines, read_whole_files
from tallyloom.sources.tables import SCHEMAS, load, table_path
from tests.support import png_files
from tests.support.compare import assert_matches_sql, assert_rows, rows
from tests.support.work import get_executed_plan, recorded_work

# Well-formed JSON values that Spark's built-in parser rejects.
PARSER_LIMIT_CASES = {
    "repeated name": '{"id": 1, "id": 2}',
    "long string": json.dumps("x" * 21_000_000),
    "long number": "9" * 5_000,
    "deep nesting": '[{"]": ' * 20_000 + "0" + "}]" * 20_000,
}


def make_page_with_unused_field(field_json: str) -> str:
    return f'[{{"text": "ipad", "retweets": 1}}, {{"text": "b", "retweets": 2.5, "user": {field_json}}}]'


@pytest.mark.parametrize("kind", PARSER_LIMIT_CASES)
def test_field_exceeding_parser_limits_drops_no_posts(table, kind):
    pages = table(
        SCHEMAS["feed_pages"],
        [(1, "a", make_page_with_unused_field(PARSER_LIMIT_CASES[kind]))],
    )
    assert rows(parse_feeds(pages).accepted) == [
        (1, 0, "a", "ipad", 1),
        (1, 1, "a", "b", 2),
    ]
    assert flawed_pages(pages).count() == 0


def test_rejects_invalid_content_in_pages_exceeding_parser_limits(table):
    malformed_pages = [
        make_page_with_unused_field("[" * 2_000 + fragment + "]" * 2_000)
        for fragment in ("1 2", "NaN", "{", '"')
    ]
    partly_valid_page = '[{"text": "a", "text": "b", "retweets": 1}, {"text": "c", "retweets": 1e999}, 7]'
    parsed = parse_feeds(
        table(
            SCHEMAS["feed_pages"],
            [
                (page_id, "a", page)
                for page_id, page in enumerate([*malformed_pages, partly_valid_page])
            ],
        )
    )
    assert rows(parsed.accepted, "page_id", "post_text") == [(4, "b")]
    expected = [
        *enumerate(map(str.encode, malformed_pages)),
        (4, b'{"text": "c", "retweets": 1e999}'),
        (4, b"7"),
    ]
    assert_rows(parsed.rejected.drop("reason"), expected)


def test_deeply_nested_invalid_element_is_quarantined_verbatim(table):
    invalid_elements = [
        "[" * 1_100 + '"é😀"' + "]" * 1_100,
        f'{{"a": {PARSER_LIMIT_CASES["deep nesting"]} , "b": [1]}}',
        "7",
    ]
    page = f'[{invalid_elements[0]}, {{"text": "a", "retweets": 1}},\n{invalid_elements[1]}, {invalid_elements[2]}]'
    parsed = parse_feeds(table(SCHEMAS["feed_pages"], [(1, "ann", page)]))
    assert rows(parsed.accepted) == [(1, 1, "ann", "a", 1)]
    assert [
        raw.decode() for _, raw in rows(parsed.rejected, "reason", "raw_content")
    ] == invalid_elements


def test_only_pages_exceeding_parser_limits_fall_back_to_python_udf(table):
    regular_pages = [
        (1, "a", make_page_with_unused_field("0")),
        (2, "a", make_page_with_unused_field("0")[:-1]),
        (3, "a", None),
        (4, "a", "[7]"),
    ]
    assert "Python" not in get_executed_plan(
        parse_feeds(table(SCHEMAS["feed_pages"], regular_pages)).records
    )
    pages = table(
        SCHEMAS["feed_pages"],
        [
            *regular_pages,
            (5, "a", make_page_with_unused_field(PARSER_LIMIT_CASES["repeated name"])),
        ],
    )
    parsed = parse_feeds(pages, where=F.col("post_text") == "b")
    assert "Filter" in get_executed_plan(parsed.records).partition("ArrowEvalPython")[2]
    assert (
        rows(parsed.accepted, "page_id") == [(1,), (5,)]
        and parsed.rejected.count() == 3
    )


def test_spark_and_python_parsers_match_on_regular_pages(spark, dataset):
    pages = dataset.rows(
        "SELECT page_id, payload FROM feed_pages WHERE payload IS NOT NULL"
    )
    elements = [
        (page_id, pos, *fields[:2])
        for page_id, page in pages
        for pos, fields in enumerate(parse_elements(page) or [])
    ]
    parsed = parse_feeds(load(spark, dataset.folder, "feed_pages")).accepted
    assert_rows(
        parsed.drop("account"), [element for element in elements if None not in element]
    )


def test_reads_hidden_files_but_skips_metadata_files(either_strategy, spark, source):
    data_files = {
        ".b c%.png": b"1",
        "_DSC0001.png": b"2",
        "_k=v/a": b"3",
        "_x/empty": b"",
        "z.png": b"4",
    }
    metadata_files = dict.fromkeys(
        ["_SUCCESS", ".gone.png.crc", "_temporary/0/part", "y.png._COPYING_"], b"no"
    )
    expected = [
        (file_no, *file) for file_no, file in enumerate(data_files.items(), start=1)
    ]
    assert (
        rows(read_whole_files(spark, source(data_files | metadata_files))) == expected
    )


def test_directory_with_only_metadata_files_raises_input_error(spark, source):
    with pytest.raises(InputError, match="no input found"):
        read_whole_files(spark, source({"_SUCCESS": b""}))


def test_reads_hidden_feed_and_image_files(spark, source):
    png_bytes = png_files.encode(np.full((1, 2, 3), 9))
    input_dir = source(
        {
            "feeds/_alice.json": make_page_with_unused_field("0"),
            "photos/_DSC0001.png": png_bytes,
        }
    )
    assert rows(
        read_feeds(spark, f"{input_dir}/feeds").accepted, "account", "retweets"
    ) == [("_alice", 1), ("_alice", 2)]
    assert rows(
        read_images(spark, f"{input_dir}/photos/_DSC0001.png").accepted, "x", "r"
    ) == [(0, 9), (1, 9)]


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_lines_of_hidden_text_files_are_numbered_in_path_order(spark, source, pattern):
    files = {
        "A+.txt": "1\n",
        "_b.txt": "\ufeff2\r\n\n4",
        "_c.gz": gzip.compress(b"5\n"),
        "_d/e": "6",
        "f": "7",
    }
    with recorded_work(spark) as metrics:
        lines = rows(read_text_lines(spark, source(files) + pattern))
    assert lines == list(enumerate(["1", "2", "", "4", "5", "6", "7"], start=1))
    assert metrics.written_rows == 0


def test_detects_parquet_by_content_not_extension(spark, awkward, source, output):
    parquet_bytes = Path(table_path(awkward.folder, "article_lines")).read_bytes()
    input_dir = source(
        {"table/000000_0": parquet_bytes, "text/lines.parquet": "PAR1 is not a table"}
    )
    assert_matches_sql(
        rank_languages(spark, f"{input_dir}/table", output),
        awkward.sql(LANGUAGE_RANKING),
    )
    assert {
        n
        for (n,) in rows(
            rank_languages(spark, f"{input_dir}/text", output), "n_articles"
        )
    } == {0}

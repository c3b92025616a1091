"""End-to-end job tests on raw files, covering outputs, failure modes, reruns and resumption.

All inputs are synthetic, including the deliberately malformed ones.
"""

import gzip
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom import cli
from tallyloom.errors import ConsistencyCheckError, InputError
from tallyloom.jobs import ingest
from tallyloom.jobs.anagram_index import index_anagrams
from tallyloom.jobs.article_index import LatestPagesIndex
from tallyloom.jobs.checks import reconcile_reports
from tallyloom.jobs.input_audit import audit_inputs
from tallyloom.jobs.language_ranking import rank_languages
from tallyloom.jobs.pictures import blur_pictures, reduce_palettes
from tallyloom.jobs.point_clustering import cluster_points
from tallyloom.jobs.post_feeds import merge_feeds, rank_trending_posts
from tallyloom.jobs.question_clustering import cluster_questions
from tallyloom.jobs.survey_means import average_diaries
from tallyloom.jobs.text_coding import (
    archive_articles,
    restore_articles,
    verify_archive,
)
from tallyloom.kernels.lloyd import StopRule
from tallyloom.session import configured
from tallyloom.sinks.cluster_report import HEADER_LINES, write_cluster_report
from tallyloom.sinks.json_lines import write_posts
from tallyloom.sources.raw_files import read_text_lines, read_whole_files
from tallyloom.sources.tables import table_path
from tallyloom.storage.scratch import checkpoint
from tallyloom.storage.tables import write_table
from tests.support import png_files
from tests.support.awkward_tables import article_line
from tests.support.compare import assert_rows, rows

DUMP = "\n".join(
    [article_line("One", "Ada Basic Ada"), "junk", article_line("Two", "Basic 😀")]
)


def read_report_lines(folder: str) -> list[str]:
    (report,) = Path(folder, "report").glob("part-*")
    return report.read_text().splitlines()


def test_line_numbers_span_files_and_are_stable_across_split_sizes(
    either_strategy, spark, source
):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 901)]
    texts = [
        "".join(f"{line}\n" for line in lines[start : start + 300])
        for start in (0, 300, 600)
    ]
    folder = source(
        {
            "a.txt": texts[0],
            "b/c.txt": texts[1],
            "d.txt": "",
            "e.txt.gz": gzip.compress(texts[2].encode()),
        }
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_text_lines(spark, folder)
    assert rows(lines_df) == list(enumerate(lines, start=1))
    assert rows(lines_df.filter(F.col("raw_line") == "line 500")) == [(500, "line 500")]


def test_read_whole_files_includes_empty_files_and_preserves_names(
    either_strategy, spark, source
):
    folder = source(
        {"b 50%+.png": b"2", "a/z.png": b"1", "c.png": b"", "_SUCCESS": b""}
    )
    assert rows(read_whole_files(spark, folder)) == [
        (1, "a/z.png", b"1"),
        (2, "b 50%+.png", b"2"),
        (3, "c.png", b""),
    ]


@pytest.mark.parametrize(
    "job",
    [
        rank_languages,
        index_anagrams,
        cluster_questions,
        cluster_points,
        blur_pictures,
        rank_trending_posts,
    ],
)
def test_missing_input_fails_before_writing_output(spark, tmp_path, output, job):
    with pytest.raises(InputError, match="no input found"):
        job(spark, str(tmp_path / "missing"), output)
    assert not Path(output).exists()


def test_rank_languages_writes_outputs_and_overwrites_on_rerun(
    spark, source, output, stored
):
    dump_path = source({"pages.dat": DUMP})
    rank_languages(spark, dump_path, output, ["Ada", "Basic", "Cobol"])
    assert stored("ranking") == [("Ada", 1, 2), ("Basic", 2, 1), ("Cobol", 0, 3)]
    assert stored("index/term=Basic") == [(1, "One"), (3, "Two")]
    assert stored("quarantine", "record_id", "raw_content") == [(2, b"junk")]

    rank_languages(spark, dump_path, output, ["Cobol"])
    assert stored("ranking") == [("Cobol", 0, 1)]
    assert not Path(output, "index", "term=Basic").exists()


def test_reconcile_reports_raises_on_mismatch(table):
    with pytest.raises(
        ConsistencyCheckError,
        match=r"first gives \[\(1,\)\] where second gives \[\(2,\)\]",
    ):
        reconcile_reports(
            first=table("n int", [(0,), (1,)]), second=table("n int", [(2,), (0,)])
        )


def test_replaying_old_batch_does_not_restore_stale_entries(spark, table, output):
    schema = "line_no bigint, title string, article_text string"
    old_df = table(schema, [(1, "", "Java PHP"), (2, "B", "Java")])
    new_df = table(schema, [(3, "", "PHP"), (4, "B", "")])
    index = LatestPagesIndex(spark, output)
    for batch_df in (old_df, new_df, new_df, old_df):
        index.merge(batch_df)
    assert rows(index.entries()) == [("PHP", "", 3)]


def test_diary_means_from_files(spark, source, output, stored):
    header = "id,telfs,tesex,teage,t010101,t050101\n"
    folder = source(
        {
            "1.csv": header + "01,3,1,22,600,30\n02,5,1,22,0,0\n",
            "2.csv": header + "03,1,1,15,480,0\n04,1",
        }
    )
    average_diaries(spark, folder, output)
    assert stored("means") == [("working", "male", "young", 9.0, 0.3, 0.0, 1)]
    assert stored("quarantine", "record_id", "reason") == [
        (4, "repeated header"),
        (6, "not 6 fields"),
    ]

    assert ingest.ingest_diaries(spark, folder, output).columns == [
        "line_no",
        *header.strip().split(","),
    ]
    assert stored("diaries", "id", "t010101") == [
        ("01", 600.0),
        ("02", 0.0),
        ("03", 480.0),
    ]


def test_average_diaries_raises_without_valid_header(spark, source, output):
    with pytest.raises(InputError, match="no header"):
        average_diaries(spark, source({"1.csv": "id,telfs,tesex\n01,3,1"}), output)


def test_trending_posts_from_per_account_files(spark, source, output, stored):
    def build_page(*posts):
        return json.dumps(
            [{"text": text, "retweets": count} for text, count in posts], indent=2
        )

    files = {
        "ann.json": build_page(("tea", 9), ("milk", 5), ("water", 7), ("tea?", "x")),
        "cy.json": "",
    }
    files |= {
        "bo/1.json": build_page(("tea", 2.9)),
        "bo/2.json": build_page(("tea", 8)),
    }
    rank_trending_posts(spark, source(files), output, ["tea"], ["milk"])
    assert stored("trending") == [("milk", "ann", 5, 1), ("tea", "bo", 2, 2)]
    assert stored("quarantine", "record_id", "raw_content") == [
        (1, b'{"retweets":"x","text":"tea?"}'),
        (4, b""),
    ]


def test_merge_feeds_is_idempotent(spark, awkward, output):
    args = (
        spark,
        table_path(awkward.folder, "feed_pages"),
        output,
        table_path(awkward.folder, "posts"),
    )
    first_run = rows(merge_feeds(*args))
    second_run = rows(merge_feeds(*args))
    assert [row[:3] for row in first_run] == [row[:3] for row in second_run]
    assert {row[3] for row in first_run} - {row[3] for row in second_run} == {
        "inserted"
    }


def test_write_posts_formats_counts_with_trailing_decimal_zero(table, output):
    posts_df = table(
        "account string, post_text string, retweets int",
        [("a", "x\ny", 2_000_000_000), ("b", None, None)],
    )
    lines = [
        line
        for part in Path(write_posts(posts_df, output)).glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(lines) == [
        '{"user":"a","text":"x\\ny","retweets":2000000000.0}',
        '{"user":"b"}',
    ]


def test_cluster_report_is_fixed_width_and_sorted_by_median(table, output):
    schema = "cluster_id int, language string, percent double, n_questions bigint, median_score int"
    clusters = [
        (0, "Objective-C", 100.0, 12_345_678, 9),
        (1, None, None, 0, None),
        (2, "C#", 56.25, 16, 1),
    ]
    write_cluster_report(table(schema, clusters), output)
    assert read_report_lines(output) == [
        *HEADER_LINES,
        "      1  C#                (56.3 %)           16",
        "      9  Objective-C       (100.0%)      12345678",
    ]


def test_cluster_questions_writes_report_and_validates_vector_count(
    spark, awkward, source, output, stored
):
    lines = [
        line
        for (line,) in awkward.rows(
            "SELECT raw_line FROM posting_lines ORDER BY line_no"
        )
    ]
    export_path = source({"export.csv": "\n".join(lines)})
    cluster_sizes = rows(
        cluster_questions(spark, export_path, output, clusters=15), "n_questions"
    )
    assert len(read_report_lines(output)) == len(HEADER_LINES) + 15
    assert ("answer without a parent id", b"2,-6,,,4,") in stored(
        "quarantine", "reason", "raw_content"
    )
    with pytest.raises(ConsistencyCheckError, match=f"found {np.sum(cluster_sizes)}"):
        cluster_questions(spark, export_path, output, expected_vectors=1)


def test_image_jobs_from_files(spark, source, output, stored):
    striped_png = png_files.encode(
        np.array([[[0] * 3, [10] * 3, [200] * 3, [220] * 3]])
    )
    folder = source({"a.txt": striped_png, "b.png": b"", "c.png": striped_png[:-5]})
    blur_pictures(spark, folder, output, radius=1)
    assert stored("blurred", "x", "r", "a") == [
        (0, 5, 255),
        (1, 70, 255),
        (2, 143, 255),
        (3, 210, 255),
    ]
    assert stored("quarantine", "record_id", "reason") == [
        (2, "empty file"),
        (3, "the file is cut off"),
    ]

    for seeding, stop_rule, iterations in [
        ("strided", StopRule(snr=5), 1),
        ("lattice", StopRule(max_rounds=3), 3),
    ]:
        reduce_palettes(spark, folder, output, 2, seeding, stop_rule)
        assert stored("recoloured", "x", "g", "rounds") == [
            (x, g, iterations) for x, g in enumerate([5, 5, 210, 210])
        ]


def test_images_without_initial_centroids_are_quarantined(
    spark, awkward, output, stored
):
    recoloured_ids = rows(
        reduce_palettes(spark, table_path(awkward.folder, "image_files"), output),
        "image_id",
    )
    assert sum("seed" in reason for (reason,) in stored("quarantine", "reason")) == 1
    assert_rows(
        [*set(recoloured_ids), *stored("quarantine", "record_id")],
        awkward.rows("SELECT image_id FROM image_files"),
    )


def test_anagram_index_preserves_file_order_and_duplicates(
    spark, source, output, stored
):
    index_anagrams(
        spark, source({"words.txt": "tea\n\nEat\ntea\n"}) + "/words.txt", output
    )
    assert stored("anagram_index") == [("", [""], 1), ("aet", ["tea", "Eat", "tea"], 3)]


def test_archive_round_trips_and_detects_corruption(spark, source, output):
    archive_df = checkpoint(
        archive_articles(spark, source({"pages.dat": DUMP}), output)
    )
    restored = rows(restore_articles(spark, output), "title", "article_text")
    assert restored == [("One", "Ada Basic Ada"), ("Two", "Basic 😀")]

    write_table(
        archive_df.withColumn("coded", F.substring("coded", 2, 99)), output, "archive"
    )
    with pytest.raises(ConsistencyCheckError, match="2 articles"):
        verify_archive(spark, output)


def test_strict_audit_raises_after_writing_results(spark, source, output, stored):
    folder = source({"dump/pages.dat": DUMP, "export.csv": "1,1,,,5,Java"})
    paths = {"article_lines": f"{folder}/dump", "posting_lines": f"{folder}/*.csv"}
    with pytest.raises(ConsistencyCheckError, match="rejected 1 of article_lines$"):
        audit_inputs(spark, paths, output, strict=True)
    assert stored("counts") == [("article_lines", 3, 2, 1), ("posting_lines", 1, 1, 0)]
    assert stored("quarantine", "source", "raw_content") == [("article_lines", b"junk")]


def test_cli_runs_job_and_exits_with_message_on_failure(spark, source, output, stored):
    cli.main(
        [
            "rank-languages",
            source({"pages.dat": DUMP}),
            output,
            "--terms",
            "Ada",
            "--show",
            "0",
        ]
    )
    assert stored("ranking") == [("Ada", 1, 1)]
    with pytest.raises(SystemExit, match="index-anagrams: no input found"):
        cli.main(["index-anagrams", f"{output}/missing", output])


def test_cli_parses_job_options():
    options = cli.build_parser().parse_args(
        ["reduce-palettes", "in", "out", "--stop", "snr=40"]
    )
    assert (options.job, options.stop, options.colours) == (
        reduce_palettes,
        StopRule(snr=40),
        32,
    )


def test_cli_streaming_run_matches_batch_query(spark, awkward, source, output, stored):
    input_path = source(
        {"first.parquet": Path(table_path(awkward.folder, "postings")).read_bytes()}
    )
    cli.main(
        [
            "catch-up",
            input_path,
            output,
            "--stream",
            "best-answer-scores",
            "--show",
            "0",
        ]
    )
    cli.main(
        [
            "run-query",
            awkward.folder,
            output,
            "--query",
            "best_child_score",
            "--show",
            "0",
        ]
    )
    assert (
        stored("scores/upserts/version=0", "question_id", "tag", "best_score")
        == stored("best_child_score")
        != []
    )

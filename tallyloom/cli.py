"""Command-line interface: ``python -m tallyloom JOB SOURCE OUTPUT [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyloom.errors import TallyloomError
from tallyloom.jobs import ingest
from tallyloom.jobs.anagram_index import index_anagrams, look_up_anagrams
from tallyloom.jobs.article_index import search_index
from tallyloom.jobs.catch_up import STREAMS, catch_up
from tallyloom.jobs.input_audit import audit_folder
from tallyloom.jobs.language_ranking import rank_languages
from tallyloom.jobs.outlier_removal import remove_outliers
from tallyloom.jobs.pictures import (
    blur_pictures,
    choose_seed_colours,
    export_pictures,
    reduce_palettes,
    share_palette,
)
from tallyloom.jobs.point_clustering import cluster_points, label_points
from tallyloom.jobs.post_feeds import merge_feeds, rank_trending_posts
from tallyloom.jobs.question_clustering import cluster_questions
from tallyloom.jobs.sectors import store_by_sector
from tallyloom.jobs.survey_means import average_diaries
from tallyloom.jobs.text_coding import archive_articles, archive_posts, restore_archive
from tallyloom.kernels.lloyd import StopRule
from tallyloom.operators.palette_seeds import SEEDING_STRATEGIES
from tallyloom.operators.terms import BooleanQuery
from tallyloom.plans.catalog import named_queries, run_query
from tallyloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    name = options.pop("name")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    try:
        result = job(build_session(f"tallyloom {name}"), **options)
    except TallyloomError as error:
        raise SystemExit(f"{name}: {error}") from error
    if rows_to_show:
        result.show(rows_to_show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)

    def add_job(name: str, job: Callable[..., DataFrame]) -> Callable[..., None]:
        """Register a subcommand and return a function that exposes a job parameter as an option, with its default."""
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source",
            help="raw files, a Parquet table, or the output folder of an earlier job",
        )
        subparser.add_argument("output", help="the folder for the job's tables")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.set_defaults(job=job)

        def add_option(parameter: str, help_text: str, **kwargs) -> None:
            default = inspect.signature(job).parameters[parameter].default
            flag = "--" + parameter.replace("_", "-")
            if default is inspect.Parameter.empty:
                subparser.add_argument(flag, required=True, help=help_text, **kwargs)
            else:
                subparser.add_argument(
                    flag,
                    default=default,
                    help=f"{help_text} (default: %(default)s)",
                    **kwargs,
                )

        return add_option

    option = add_job("rank-languages", rank_languages)
    option("terms", "the terms to rank", nargs="+")

    option = add_job("search-index", search_index)
    option(
        "searches",
        "searches such as 'Java|Python C# !PHP': either, and, and not",
        nargs="+",
        type=search,
    )
    option("terms", "the order in which tied terms rank", nargs="+")

    option = add_job("cluster-questions", cluster_questions)
    option("spread", "the distance between neighbouring languages", type=int)
    option("clusters", "the number of clusters", type=int)
    option("threshold", "stop once the squared shifts sum below this", type=float)
    option("max_rounds", "stop after this many rounds", type=int)
    option("seed", "the random seed", type=int)
    option(
        "expected_vectors",
        "fail unless there are exactly this many question vectors",
        type=int,
    )

    add_job("average-diaries", average_diaries)

    option = add_job("trending-posts", rank_trending_posts)
    option("first_keywords", "the first keyword list", nargs="+")
    option("second_keywords", "the second keyword list", nargs="+")

    option = add_job("merge-feeds", merge_feeds)
    option("initial_posts", "the table of posts that a new store starts from")

    option = add_job("cluster-points", cluster_points)
    option("clusters", "the number of clusters", type=int)
    option("threshold", "stop once no squared shift exceeds this", type=float)
    option("max_rounds", "stop after this many rounds", type=int)
    option("seed", "the random seed", type=int)

    option = add_job("label-points", label_points)
    option("model", "the output folder of cluster-points")

    option = add_job("remove-outliers", remove_outliers)
    option("gravity", "the strength of attraction", type=float)
    option(
        "threshold",
        "how many box sizes from the centre of mass an outlier lies",
        type=float,
    )

    option = add_job("store-by-sector", store_by_sector)
    option("sectors", "the number of sectors along each side", type=int)

    option = add_job("reduce-palettes", reduce_palettes)
    option("colours", "the number of colours per picture", type=int)
    option("seeding", "how the first colours are chosen", choices=SEEDING_STRATEGIES)
    option(
        "stop", "the stop rule: shift=LIMIT, snr=TARGET or rounds=COUNT", type=stop_rule
    )

    option = add_job("share-palette", share_palette)
    option("colours", "the number of colours", type=int)
    option(
        "stop", "the stop rule: shift=LIMIT, snr=TARGET or rounds=COUNT", type=stop_rule
    )

    option = add_job("seed-colours", choose_seed_colours)
    option("colours", "the number of colours per picture", type=int)

    option = add_job("blur-pictures", blur_pictures)
    option("radius", "how far the box reaches from its middle", type=int)

    option = add_job("export-pictures", export_pictures)
    option(
        "max_area", "set aside pictures whose width times height exceeds this", type=int
    )

    add_job("index-anagrams", index_anagrams)

    option = add_job("look-up-anagrams", look_up_anagrams)
    option("index", "the output folder of index-anagrams")

    add_job("archive-articles", archive_articles)

    option = add_job("archive-posts", archive_posts)
    option("code", "the output folder of archive-articles")

    option = add_job("restore-archive", restore_archive)
    option("text", "the name of the column for the texts")

    option = add_job("audit-inputs", audit_folder)
    option("strict", "fail if any record is rejected", action="store_true")

    option = add_job("catch-up", catch_up)
    option("stream", "the streaming job", choices=STREAMS)
    option("batch_gb", "the gigabytes of input per batch", type=float)

    option = add_job("run-query", run_query)
    option("query", "one of: %(choices)s", choices=named_queries(), metavar="NAME")

    add_job("ingest-articles", ingest.ingest_articles)
    add_job("ingest-postings", ingest.ingest_postings)
    add_job("ingest-diaries", ingest.ingest_diaries)
    add_job("ingest-feeds", ingest.ingest_feeds)
    add_job("ingest-images", ingest.ingest_images)
    add_job("ingest-words", ingest.ingest_words)
    return parser


def search(text: str) -> BooleanQuery:
    """Parse a boolean query such as ``Java|Python C# !PHP``."""
    required_clauses = [
        token.split("|") for token in text.split() if not token.startswith("!")
    ]
    if not required_clauses:
        raise ValueError("a search must ask for some term")
    return BooleanQuery(
        required_clauses, [token[1:] for token in text.split() if token.startswith("!")]
    )


def stop_rule(text: str) -> StopRule:
    """Parse a stop rule such as ``shift=0.001``, ``snr=40`` or ``rounds=5``."""
    match text.split("="):
        case ["shift", limit]:
            return StopRule(every_shift=float(limit))
        case ["snr", target]:
            return StopRule(snr=float(target))
        case ["rounds", count]:
            return StopRule(max_rounds=int(count))
    raise ValueError(f"unknown stop rule {text!r}")

"""Validate raw inputs before a run and list every record that the readers would reject."""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import ConsistencyCheckError
from tallyloom.frames import create_small_df, union_all
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.feeds import flawed_pages, read_pages
from tallyloom.sources.images import read_image_files, undecodable_files
from tallyloom.sources.postings import parse_postings
from tallyloom.sources.quarantine import write_quarantine
from tallyloom.sources.raw_files import read_lines
from tallyloom.sources.tables import table_path
from tallyloom.sources.wide_csv import parse_wide_csv
from tallyloom.storage.tables import write_table

_COUNTS_SCHEMA = "source string, n_read bigint, n_accepted bigint, n_rejected bigint"


class _Reader(NamedTuple):
    records: Callable[[SparkSession, str], DataFrame]
    rejects: Callable[[DataFrame], DataFrame]


_READERS = {
    "article_lines": _Reader(
        partial(read_lines, kind="article_lines"),
        lambda raw: parse_articles(raw).rejected,
    ),
    "posting_lines": _Reader(
        partial(read_lines, kind="posting_lines"),
        lambda raw: parse_postings(raw).rejected,
    ),
    "survey_lines": _Reader(
        partial(read_lines, kind="survey_lines"),
        lambda raw: parse_wide_csv(raw)[1].rejected,
    ),
    "feed_pages": _Reader(read_pages, flawed_pages),
    "image_files": _Reader(read_image_files, undecodable_files),
}


def audit_folder(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Validate the five raw tables in a data folder and list the rejected records."""
    return audit_inputs(
        spark, {kind: table_path(source, kind) for kind in _READERS}, output, strict
    )


def audit_inputs(
    spark: SparkSession, paths: Mapping[str, str], output: str, strict: bool = False
) -> DataFrame:
    """Validate tables or raw files, one path per input kind, and return the rejected records with their ``source``.

    Writes ``quarantine`` with the raw content and ``counts`` of read, accepted and rejected records per source.
    In ``strict`` mode any rejected record fails the job, after both tables are written.
    """
    records = {
        kind: _READERS[kind].records(spark, path) for kind, path in paths.items()
    }
    rejected_by_source = {
        kind: _READERS[kind].rejects(raw) for kind, raw in records.items()
    }
    rejected = write_quarantine(_union_with_source(rejected_by_source), output)

    n_read = _count_by_source(
        _union_with_source({kind: raw.select() for kind, raw in records.items()})
    )
    n_rejected = _count_by_source(rejected)
    counts = [
        (kind, n_read[kind], n_read[kind] - n_rejected[kind], n_rejected[kind])
        for kind in paths
    ]
    write_table(
        create_small_df(spark, counts, _COUNTS_SCHEMA).coalesce(1), output, "counts"
    )
    if strict and n_rejected:
        raise ConsistencyCheckError(
            "rejected "
            + ", ".join(f"{n} of {kind}" for kind, n in sorted(n_rejected.items()))
        )
    return rejected


def _union_with_source(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(kind).alias("source"), "*")
        for kind, df in dfs_by_source.items()
    )


def _count_by_source(records: DataFrame) -> Counter:
    return Counter(dict(records.groupBy("source").count().collect()))

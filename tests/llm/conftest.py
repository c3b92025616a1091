"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.queries import read_corpus_table
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture
def with_clashes():
    """Return a helper that adds columns colliding with the operators' internal names, and a non-orderable map."""

    def add_colliding_columns(df: DataFrame) -> DataFrame:
        extra_columns = {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
        return df.withColumns(
            extra_columns | {"a.map": F.create_map(F.lit(1), F.lit(2))}
        )

    return add_colliding_columns


@pytest.fixture
def odd_docs(table, with_clashes) -> DataFrame:
    return with_clashes(table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(table) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_docs(spark, sample) -> DataFrame:
    return read_corpus_table(spark, sample.folder)


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return dict(sample.rows("SELECT doc_id, text FROM documents ORDER BY doc_id"))

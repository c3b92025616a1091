"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but the
last return ``DOCUMENT_COLUMNS`` and drop any other columns. Empty input produces empty output at every stage. Texts are
never truncated, and ties and duplicate rows are handled as documented by each stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.llm import language_id, mixing, packing, secret_scan, simhash
from tallyloom.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tallyloom.session import build_session
from tallyloom.storage.files import join_path, exists
from tallyloom.storage.scratch import new_scratch_path
from tallyloom.storage.tables import write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Keep a document only if one language is at least twice as likely as all the others combined.
MIN_LANGUAGE_SCORE = 2 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a known language, and set ``lang`` to the detected language.

    Drops gibberish, scripts unseen in training, and texts that are null or contain no letters. Uses the data folder's
    ``language_model`` table if it exists, and otherwise fits a model on the documents' own ``lang`` labels.
    Raises ``InputError`` if there are non-null texts but the model has no languages.
    """
    has_model = exists(spark, join_path(sf_dir, language_id.MODEL_TABLE))
    model = (
        language_id.read_language_model(spark, sf_dir)
        if has_model
        else language_id.fit_language_model(docs)
    )
    if not model.languages and not docs.dropna(subset="text").isEmpty():
        raise InputError(
            f"no document has a language to learn from, and {sf_dir} has no {language_id.MODEL_TABLE}"
        )
    return language_id.filter_by_language(
        docs.select(DOCUMENT_COLUMNS), model, MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates, the one with the smallest id. Documents with a null id are dropped."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    redacted = secret_scan.redact_secrets(docs.select(DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the target source weights, one row per draw. Null counts as its own source."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixing.mix_sources(
        docs, mixing.cyclic_source_weights(docs, SOURCE_WEIGHTS)
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates. Returns one row per segment, with its token ``ids`` and their checksum."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, writing each result to ``output`` or a shared scratch folder."""
    docs = read_corpus_table(spark, sf_dir)
    output_dir = output or new_scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for one table per stage")
    arguments = parser.parse_args()
    run(build_session("tallyloom corpus pipeline"), arguments.source, arguments.output)

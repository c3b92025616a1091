"""Huffman archive jobs: build a code from a page dump, encode new texts with it, and restore archived texts.

An archive folder contains the ``code`` table and the ``archive`` table of encoded texts. Each row stores a checksum of
its original text, so an archive can be verified at any time without the source data and without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import ConsistencyCheckError, InputError
from tallyloom.operators.coding import CODE_SCHEMA, HuffmanCode
from tallyloom.sources.articles import read_articles
from tallyloom.sources.quarantine import rejects, write_quarantine
from tallyloom.sources.tables import read_table
from tallyloom.storage.files import absolute_uri
from tallyloom.storage.scratch import checkpoint
from tallyloom.storage.tables import open_table, write_table

_CODE, _ARCHIVE = "code", "archive"
_ENCODED_COLUMNS = ("n_chars", "text_sha256", "n_bits", "coded")


def archive_articles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Encode every article and verify that the written archive decodes to the original texts.

    The dump is parsed only once. Writes ``quarantine``, the ``code`` table and the ``archive``.
    """
    articles = (
        read_articles(spark, source)
        .sifted(["line_no", "title", "article_text"])
        .quarantine_in(output)
    )
    code = HuffmanCode.learn(articles, "article_text")
    return _write_archive(
        _encode_texts(articles, "article_text", code).select(
            "line_no", "title", *_ENCODED_COLUMNS
        ),
        code,
        output,
    )


def archive_posts(
    spark: SparkSession, source: str, output: str, code: str
) -> DataFrame:
    """Encode a table of posts with the Huffman code saved in another folder, without rebuilding or extending it.

    Writes the verified ``archive`` and a copy of its ``code``. Null texts and texts with a character missing from
    the code go to ``quarantine``. Returns one row per non-null text, with any such character in ``unknown_symbol``.
    """
    if absolute_uri(spark, code) == absolute_uri(spark, output):
        raise InputError("the output folder must differ from that of the stored code")
    stored_code = _read_code_table(spark, code)
    posts = _encode_texts(read_table(spark, source, "posts"), "post_text", stored_code)
    unencodable_text = F.when(F.col("unknown_symbol").isNotNull(), F.col("post_text"))
    posts = checkpoint(
        posts.select(
            "seq", *_ENCODED_COLUMNS, "unknown_symbol", unencodable_text.alias("raw")
        )
    )

    has_text = F.col("n_chars").isNotNull()
    reject_reason = F.when(~has_text, "no text").otherwise(
        F.concat(F.lit("no code for the character "), "unknown_symbol")
    )
    write_quarantine(rejects(posts, "seq", reject_reason, F.col("raw")), output)
    _write_archive(
        posts.filter(reject_reason.isNull()).select("seq", *_ENCODED_COLUMNS),
        stored_code,
        output,
    )
    return posts.filter(has_text).drop("raw")


def restore_archive(
    spark: SparkSession, source: str, output: str, text: str = "article_text"
) -> DataFrame:
    """Decode the archive in the source folder using only its code table and encoded data.

    Writes ``restored``, with the decoded texts in the column named by ``text``, and fails on any checksum mismatch.
    """
    restored_df = write_table(
        restore_articles(spark, source, text).drop("coded"), output, "restored"
    )
    _verify_checksums(restored_df, text)
    return restored_df


def write_code_table(code: HuffmanCode, folder: str) -> None:
    write_table(code.to_table().coalesce(1), folder, _CODE)


def restore_articles(
    spark: SparkSession, folder: str, text: str = "article_text"
) -> DataFrame:
    """Read the archive in ``folder`` and decode its texts using only the data stored there."""
    code = _read_code_table(spark, folder)
    return open_table(spark, folder, _ARCHIVE).withColumn(
        text, code.decode(F.col("coded"), F.col("n_chars"))
    )


def verify_archive(spark: SparkSession, folder: str) -> None:
    """Raise ``ConsistencyCheckError`` if any archived row does not decode to its original text."""
    _verify_checksums(restore_articles(spark, folder, "text"), "text")


def _read_code_table(spark: SparkSession, folder: str) -> HuffmanCode:
    return HuffmanCode.from_table(open_table(spark, folder, _CODE, CODE_SCHEMA))


def _encode_texts(df: DataFrame, text: str, code: HuffmanCode) -> DataFrame:
    derived_columns = {
        "n_chars": F.length(text).cast("bigint"),
        "text_sha256": _sha256(text),
        "bits": code.encode(F.col(text)),
    }
    return df.withColumns(derived_columns).select("*", "bits.*")


def _write_archive(encoded_df: DataFrame, code: HuffmanCode, folder: str) -> DataFrame:
    write_code_table(code, folder)
    archive_df = write_table(encoded_df, folder, _ARCHIVE)
    verify_archive(encoded_df.sparkSession, folder)
    return archive_df


def _verify_checksums(restored_df: DataFrame, text: str) -> None:
    if n_mismatches := restored_df.filter(
        ~_sha256(text).eqNullSafe(F.col("text_sha256"))
    ).count():
        raise ConsistencyCheckError(
            f"{n_mismatches} articles or posts do not decode to their original text"
        )


def _sha256(text: str) -> Column:
    return F.unhex(F.sha2(text, 256))

"""Reader for feed pages: JSON arrays of short posts in either of two layouts."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.frames import arrow_schema, with_columns_no_pushdown
from tallyloom.functions.numeric import PLAIN_DECIMAL
from tallyloom.kernels import feed_json
from tallyloom.sources.quarantine import Parsed, build_reject_columns
from tallyloom.sources.raw_files import read_whole_files
from tallyloom.sources.tables import is_table, read_table
from tallyloom.storage.scratch import checkpoint_and_aggregate

POST_COLUMNS = ("page_id", "element_no", "account", "post_text", "retweets")

# An element's text and retweet count (null if invalid), plus its JSON when either is invalid.
_ELEMENT_SCHEMA = "post_text string, retweets int, invalid_json string"

_NOT_AN_ARRAY_REASON = "not a well-formed JSON array"


def read_feeds(spark: SparkSession, path: str, where: Column | None = None) -> Parsed:
    """Read feed pages with ``read_pages`` and parse them into posts."""
    return parse_feeds(read_pages(spark, path), where)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read feed pages from a table, or from a folder of ``<account>.json`` or ``<account>/<page>.json`` files."""
    if is_table(spark, path):
        return read_table(spark, path, "feed_pages")
    return read_whole_files(spark, path).select(
        F.col("file_no").alias("page_id"),
        F.regexp_replace("file_name", r"/.*|\.json\z", "").alias("account"),
        F.col("content").cast("string").alias("payload"),
    )


def parse_feeds(pages: DataFrame, where: Column | None = None) -> Parsed:
    """Return the ``POST_COLUMNS`` of each valid element, optionally filtered by ``where``. Pages are parsed once.

    A valid element has a string ``text`` and a retweet count (a number or a plain decimal string) that fits in 32 bits
    after truncation. The account always comes from the page, not the JSON. Malformed pages and individual invalid
    elements are rejected with their full content.
    """

    def explode_and_filter(parsed: DataFrame) -> DataFrame:
        records = _explode_elements(parsed)
        return (
            records
            if where is None
            else records.filter(F.col("reason").isNotNull() | where)
        )

    return _parse_and_validate(pages, explode_and_filter)


def flawed_pages(pages: DataFrame) -> DataFrame:
    """Return one reject, with the full payload, for each page that is malformed or has an invalid element."""
    return _parse_and_validate(pages, _get_page_rejects).rejected


def _parse_and_validate(
    pages: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> Parsed:
    """Parse each page into ``elements``, apply ``validate`` and checkpoint the resulting records.

    Pages that are enclosed in brackets but fail in Spark's parser fall back to Python's, which does not share its
    limits. All other pages stay in the JVM, and the plan has no Python stage unless a page needs the fallback.
    """
    payload = F.col("raw_content").cast("string")
    trimmed = F.btrim(payload, F.lit(" \t\r\n"))
    needs_fallback = (
        (F.col("reason") == _NOT_AN_ARRAY_REASON)
        & trimmed.startswith("[")
        & trimmed.endswith("]")
    ).eqNullSafe(True)
    records, n_fallback = checkpoint_and_aggregate(
        validate(_with_elements(pages)), F.count_if(needs_fallback)
    )
    if not n_fallback:
        return Parsed(records)
    fallback_pages = (
        records.filter(needs_fallback)
        .select("record_id", "account", payload)
        .toDF("page_id", "account", "payload")
    )
    reparsed = validate(
        with_columns_no_pushdown(
            fallback_pages, elements=_parse_with_fallback(F.col("payload"))
        )
    )
    return Parsed(records.filter(~needs_fallback).unionByName(reparsed))


def _explode_elements(parsed: DataFrame) -> DataFrame:
    # The outer explode must emit a row for a malformed page (null elements) but not for an empty one.
    arrays = parsed.filter(~F.array_size("elements").eqNullSafe(0))
    arrays = arrays.withColumn(
        "broken_page", F.when(F.col("elements").isNull(), F.col("payload"))
    )
    exploded = arrays.select(
        "*", F.posexplode_outer("elements").alias("element_no", "element")
    )
    reason = (
        F.when(F.col("element_no").isNull(), _NOT_AN_ARRAY_REASON)
        .when(
            F.col("post_text").isNull(),
            F.format_string("element %d has no text", "element_no"),
        )
        .when(
            F.col("retweets").isNull(),
            F.format_string("element %d has no usable count", "element_no"),
        )
    )
    reject_cols = build_reject_columns(
        "page_id", reason, F.coalesce("broken_page", "invalid_json")
    )
    return exploded.select("*", "element.*").select(*POST_COLUMNS, *reject_cols)


def _get_page_rejects(parsed: DataFrame) -> DataFrame:
    n_invalid = F.size(
        F.filter("elements", lambda element: element.invalid_json.isNotNull())
    )
    reason = F.when(F.col("elements").isNull(), _NOT_AN_ARRAY_REASON).when(
        F.col("n_invalid") > 0,
        F.format_string("%d of %d elements invalid", "n_invalid", F.size("elements")),
    )
    with_counts = with_columns_no_pushdown(parsed, n_invalid=n_invalid)
    return with_counts.select(
        "account", *build_reject_columns("page_id", reason, F.col("payload"))
    ).dropna(subset="reason")


def _with_elements(pages: DataFrame) -> DataFrame:
    """Add ``elements``, which is null unless the payload is exactly one JSON array that Spark's parser accepts.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the payload is wrapped
    in a two-element array whose second element is the payload's own hash, a sentinel that no payload can forge.
    """
    sentinel = F.xxhash64("payload")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("wrapped", "$[1]", "bigint") == sentinel
    variants = F.when(
        is_single_value, F.try_variant_get("wrapped", "$[0]", "array<variant>")
    )
    return with_columns_no_pushdown(
        with_columns_no_pushdown(pages, wrapped=wrapped),
        elements=_parse_variants(variants),
    )


def _parse_variants(variants: Column) -> Column:
    def extract_fields(variant: Column) -> Column:
        return F.struct(
            _extract_text(variant).alias("text"),
            _extract_retweet_count(variant).alias("number"),
            variant.alias("variant"),
        )

    def validate_fields(fields: Column) -> Column:
        invalid_json = F.when(
            fields.text.isNull() | fields.number.isNull(), F.to_json(fields.variant)
        )
        return F.struct(
            fields.text.alias("post_text"),
            fields.number.alias("retweets"),
            invalid_json.alias("invalid_json"),
        )

    return F.transform(F.transform(variants, extract_fields), validate_fields)


def _parse_with_fallback(payload: Column) -> Column:
    elements_type = pa.list_(pa.struct(arrow_schema(_ELEMENT_SCHEMA)))

    def parse_page(page: bytes | None) -> list[tuple] | None:
        elements = (
            feed_json.parse_elements(page.decode(errors="replace")) if page else None
        )
        return elements and [
            (text, count, raw_json if None in (text, count) else None)
            for text, count, raw_json in elements
        ]

    @F.arrow_udf(f"array<struct<{_ELEMENT_SCHEMA}>>")
    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(parse_page, pages.to_pylist()), elements_type)

    return parse_batch(payload.cast("binary"))


def _get_field(element: Column, name: str) -> Column:
    field = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(~F.is_variant_null(field), field)


def _extract_text(element: Column) -> Column:
    field = F.try_variant_get(element, "$.text", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def _extract_retweet_count(element: Column) -> Column:
    field = F.coalesce(
        *(_get_field(element, name) for name in feed_json.RETWEET_COUNT_KEYS)
    )
    count_str = field.cast("string")
    return F.when(
        count_str.rlike(rf"^{PLAIN_DECIMAL}\z"),
        F.substring_index(count_str, ".", 1).try_cast("int"),
    ).when(
        F.schema_of_variant(field).rlike("^(DOUBLE|DECIMAL)"),
        count_str.try_cast("double").try_cast("int"),
    )

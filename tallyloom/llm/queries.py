"""Queries that run the corpus operators on the full tables in a data directory, and audit reports on their results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.llm import (
    chat,
    chat_template,
    embedding_dedup,
    importance,
    language_id,
    mixing,
    packing,
    prefix_trie,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    token_shards,
)
from tallyloom.llm.relational import split_words
from tallyloom.sources.tables import repartition_small_input, table_path
from tallyloom.storage.scratch import new_scratch_path

GOOD_QUALITY_SCORE = 0.3

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    return (
        repartition_small_input(table, path, "doc_id") if name == "documents" else table
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group, with recall measured against brute-force search."""
    groups = embedding_dedup.group_near_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return groups.rows.withColumn(
        "measured_recall", F.lit(groups.recall).cast("double")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _fold_id(4) == 2)
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mix that exactly meets each source's word target."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(
        docs,
        mixing.cyclic_source_weights(docs, SOURCE_WEIGHTS),
        mixing.MixSettings(whole_documents=False),
    )
    samples_by_doc = plan.groupBy("row_no", "doc_id", "size", "source_size", "target")
    return samples_by_doc.agg(
        F.sum("words").alias("taken"), F.min("shard").alias("first_shard")
    ).drop("row_no")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the labels are held out of training."""
    held_out = _fold_id(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(read_corpus_table(spark, data_dir), labels)
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards to the shared scratch directory and return each sequence's assigned slot."""
    return token_shards.write_token_shards(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "token-shards")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token IDs."""
    chunks = packing.pack_documents(read_corpus_table(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters = simhash.cluster_by_simhash(read_corpus_table(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches.

    A base rule's span covers the full match, so an assignment's span includes the key name.
    """
    scanned = secret_scan.find_secrets(read_corpus_table(spark, data_dir))
    ordered_kinds = F.lit([*secret_scan.BASE_KINDS, secret_scan.CREDENTIAL_KIND])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_full_match_span(span: Column) -> Column:
        rule_index = F.array_position(ordered_kinds, span.kind).alias("rule_no")
        return F.struct(
            span.match_start.alias("start"),
            rule_index,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    def format_spans(spans: Column | str) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_full_match_span))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the number removed as duplicates of earlier documents, and a digest of the rest."""
    deduplicated = substring_dedup.remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    n_words = F.size("kept") + F.col("n_removed")
    digest = F.sha2(F.array_join("kept", " "), 256)
    tokenized = with_columns_no_pushdown(deduplicated, kept=split_words("text"))
    return tokenized.select(
        "doc_id", n_words.alias("n_words"), "n_removed", digest.alias("kept_sha256")
    )


def benchmark_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts and rank the 10% sampled by that score."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance.rank_by_importance(docs, target)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Return per-conversation digests of the turns parsed from the formatted text and of the text in the loss mask."""
    formatted = F.col("formatted")
    parsed = with_columns_no_pushdown(
        chat.format_conversations(turns),
        turns=chat_template.parse_turns(formatted),
        loss=F.array_join(
            chat_template.extract_masked_texts(formatted, F.col("loss_spans")), ""
        ),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversation prefix trie, with a digest of the conversation IDs that end at it."""
    return (
        prefix_trie.build_prefix_trie(turns, conv_ids)
        .with_ending_digests()
        .drop("node")
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds

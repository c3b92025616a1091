"""Language identification with unigram models, marginalised over segmentations.

Each language has its own distribution over the pieces of a shared public vocabulary. A text's likelihood is the sum
over all of its segmentations. Pieces never span whitespace, so the sum factorises over words, and the forward
algorithm runs once per distinct word in a batch. Scoring takes a single scan and no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyloom.errors import InputError
from tallyloom.frames import create_small_df
from tallyloom.llm import vocabularies
from tallyloom.llm.piece_lattice import Lattice, PieceTrie
from tallyloom.llm.relational import quoted_col, uniform
from tallyloom.llm.text_batches import Units, iter_batch_slices
from tallyloom.storage.scratch import checkpoint
from tallyloom.storage.tables import open_table, write_table

UNDETERMINED = "und"

# Reject a text if its negative log likelihood per character exceeds this multiple of the language's median.
MAX_SURPRISE = 2.5

MODEL_TABLE = "language_model"
_MODEL_SCHEMA = "language string, log_prior double, usual_cost double, log_probabilities array<double>"
_PREDICTION_COLUMNS = ("lang_pred", "score", "surprise")

# SentencePiece word-start marker.
_WORD_START = "\u2581"

# Additive smoothing for expected counts, so that no piece has zero probability in any language.
_SMOOTHING = 0.05

# Lattice memory scales with characters times languages, so lattices are built in batches of this many cells.
_MAX_LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors, and log probabilities of pieces (rows) in each language (columns).

    ``usual_costs`` holds each language's median negative log likelihood per character.
    """

    languages: list[str]
    log_priors: np.ndarray
    usual_costs: np.ndarray
    trie: PieceTrie
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its posterior, and the text's cost relative to ``usual_costs``."""
        labels, (scores, surprises) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        for chunk in iter_batch_slices(texts) if self.languages else ():
            log_likelihoods, n_characters = self._log_likelihoods(
                Units.words(texts[chunk])
            )
            log_joint = log_likelihoods + self.log_priors[:, None]
            best = log_joint.argmax(axis=0)
            has_letter = n_characters > 0
            labels[chunk] = np.where(
                has_letter, np.array(self.languages, object)[best], UNDETERMINED
            )
            scores[chunk] = has_letter / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
            surprises[chunk] = (
                -log_likelihoods[best, np.arange(len(best))]
                / n_characters.clip(1)
                / self.usual_costs[best]
            )
        columns = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(surprises, mask=scores == 0),
        ]
        return pa.StructArray.from_arrays(columns, _PREDICTION_COLUMNS)

    def _log_likelihoods(self, words: Units) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log likelihood in each language (rows) and its number of scored characters."""
        word_indices, normalized = _normalize_words(words.distinct)
        word_scores = np.zeros((len(self.languages), len(words.distinct)))
        for chunk in iter_batch_slices(
            normalized, 1 + _MAX_LATTICE_CELLS // len(self.languages)
        ):
            lattice = Lattice(self.trie, normalized[chunk].to_pylist())
            word_scores[:, word_indices[chunk]] = lattice.log_likelihoods(
                self.log_probabilities
            ).T
        lengths = np.bincount(
            word_indices, pc.utf8_length(normalized), len(words.distinct)
        )
        return np.array([words.total(scores) for scores in word_scores]), words.total(
            lengths
        )


def fit_language_model(
    labelled_docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    vocabulary: str | None = None,
    docs_per_language: int = 2_000,
    em_steps: int = 3,
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation, running one Spark job over word counts per step.

    ``vocabulary`` is a SentencePiece model. Priors are estimated from all rows. The other parameters are fitted on a
    deduplicated sample of about ``docs_per_language`` full texts, selected by content hash. Rows with a null language
    or text are ignored; if no rows remain, the model has no languages.
    """
    valid_docs = (
        labelled_docs.select(F.col(language_column).cast("string"), text_column)
        .toDF("language", "text")
        .dropna()
    )
    docs_by_language = dict(sorted(valid_docs.groupBy("language").count().collect()))
    doc_counts = np.array(list(docs_by_language.values()), np.float64)
    trie = _load_piece_trie(vocabulary)
    uniform_log_probs = np.full((trie.size, len(doc_counts)), -np.log(trie.size))
    model = LanguageModel(
        list(docs_by_language),
        np.log(doc_counts / max(1, doc_counts.sum())),
        np.ones_like(doc_counts),
        trie,
        uniform_log_probs,
    )
    if not model.languages:
        return model

    language_index = (
        F.array_position(F.lit(model.languages), F.col("language")) - 1
    ).cast("int")
    is_sampled = (
        uniform("text")
        < F.lit((docs_per_language / doc_counts).tolist())[language_index]
    )
    sample = checkpoint(
        valid_docs.filter(is_sampled)
        .select(language_index.alias("language"), "text")
        .distinct()
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language int, word string, n bigint"
    )
    word_counts = checkpoint(
        partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )
    for _ in range(em_steps):
        model = _run_em_step(model, word_counts)
    median_costs = dict(
        sample.groupBy("language")
        .agg(F.median(_make_predictor(model)("text").surprise))
        .collect()
    )
    return replace(
        model,
        usual_costs=np.array(
            [median_costs.get(i) or 1.0 for i in range(len(doc_counts))]
        ),
    )


def write_language_model(
    spark: SparkSession, model: LanguageModel, folder: str
) -> None:
    """Write a model to the ``language_model`` table in ``folder``, for reuse on unlabelled corpora."""
    parameters = (
        values.tolist()
        for values in (model.log_priors, model.usual_costs, model.log_probabilities.T)
    )
    write_table(
        create_small_df(
            spark, zip(model.languages, *parameters), _MODEL_SCHEMA
        ).coalesce(1),
        folder,
        MODEL_TABLE,
    )


def read_language_model(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> LanguageModel:
    """Read a model saved by ``write_language_model``. ``vocabulary`` must match the one used for fitting."""
    table = open_table(spark, folder, MODEL_TABLE, _MODEL_SCHEMA).toArrow()
    trie = _load_piece_trie(vocabulary)
    languages, log_priors, median_costs, log_probs_by_language = (
        table.sort_by("language").to_pydict().values()
    )
    if any(len(log_probs) != trie.size for log_probs in log_probs_by_language):
        raise InputError(
            f"the language model in {folder} was fitted with another vocabulary"
        )
    log_probabilities = np.reshape(log_probs_by_language, (-1, trie.size)).T.copy()
    return LanguageModel(
        languages, np.array(log_priors), np.array(median_costs), trie, log_probabilities
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, its posterior ``score`` and ``surprise``, computed from the text column only.

    The score is relative to the model's languages and is close to 1 for any long text. The surprise is about 1 for
    typical text in the predicted language, and much higher for gibberish or a script not seen in training.

    Texts that are null or contain no letters get ``und``, 0 and null, as do all texts if the model has no languages.
    Ties are broken by language name. Long texts are not truncated. Duplicate rows are scored individually, and empty
    input returns no rows.
    """
    prediction = _make_predictor(model)(text_column)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_COLUMNS})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
    max_surprise: float = MAX_SURPRISE,
    language_column: str = "lang",
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: any) and write the prediction to ``language_column``.

    Rows need a score of at least ``min_score`` and a surprise of at most ``max_surprise``, so null and empty texts are
    dropped. Long texts are not truncated, duplicate rows are kept or dropped together, other columns are preserved,
    and empty input returns no rows.
    """
    # Mark the UDF nondeterministic, or Spark would inline it into the filter and evaluate it twice.
    predicted = docs.select(
        F.struct("*").alias("row"),
        _make_predictor(model).asNondeterministic()(quoted_col(text_column)),
    )
    prediction = F.col("found")
    allowed_languages = model.languages if languages is None else list(languages)
    is_match = (
        prediction.lang_pred.isin(allowed_languages)
        & (prediction.score >= min_score)
        & (prediction.surprise <= max_surprise)
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        language_column: prediction.lang_pred
    }
    return (
        predicted.toDF("row", "found")
        .filter(is_match)
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def _make_predictor(model: LanguageModel) -> Callable[[str], Column]:
    @F.arrow_udf("lang_pred string, score double, surprise double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict


def _load_piece_trie(vocabulary: str | None) -> PieceTrie:
    """Load the pieces that can occur in a normalised word: lowercase letters after an optional word-start marker."""
    processor = SentencePieceProcessor(
        model_file=str(vocabularies.locate(vocabulary, vocabularies.SENTENCEPIECE_BPE))
    )
    pieces = pc.utf8_lower(pa.array(processor.id_to_piece(list(range(len(processor))))))
    is_usable = pc.match_substring_regex(pieces, rf"^{_WORD_START}?[\pL\pM]*$")
    return PieceTrie(pieces.filter(is_usable).to_pylist())


def _normalize_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of words containing a letter, and their normalised forms.

    Words are lowercased, and each run of letters is prefixed with the word-start marker.
    """
    word_indices = np.flatnonzero(pc.match_substring_regex(words, r"\pL"))
    letter_runs = pc.replace_substring_regex(
        pc.utf8_lower(words.take(word_indices)), r"[^\pL\pM]+", _WORD_START
    )
    return word_indices, pc.utf8_replace_slice(
        pc.utf8_trim(letter_runs, _WORD_START), 0, 0, _WORD_START
    )


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.int32, pa.RecordBatch]]:
    languages = np.asarray(batch["language"])
    return (
        (language, batch.filter(languages == language))
        for language in np.unique(languages)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for chunk in iter_batch_slices(rows["text"]):
                words = Units.words(rows["text"][chunk])
                counts = np.bincount(words.codes)
                yield pa.record_batch(
                    {
                        "language": np.full(len(counts), language),
                        "word": words.distinct,
                        "n": counts,
                    }
                )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one expectation maximisation step, collecting at most one value per piece and language to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros_like(model.log_probabilities)
        for batch in batches:
            for language, rows in _split_by_language(batch):
                word_indices, normalized = _normalize_words(rows["word"])
                weights = np.asarray(rows["n"])[word_indices]
                for chunk in iter_batch_slices(normalized, _MAX_LATTICE_CELLS):
                    lattice = Lattice(model.trie, normalized[chunk].to_pylist())
                    expected_counts[:, language] += lattice.expected_counts(
                        model.log_probabilities[:, language], weights[chunk]
                    )
        nonzero_cells = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": expected_counts.flat[nonzero_cells]}
        )

    totals = (
        word_counts.mapInArrow(compute_expected_counts, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.full(model.log_probabilities.shape, _SMOOTHING)
    counts.flat[np.asarray(totals[0])] += np.asarray(totals[1])
    return replace(model, log_probabilities=np.log(counts / counts.sum(axis=0)))

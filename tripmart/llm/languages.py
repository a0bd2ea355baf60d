"""Language identification by minimum cross-entropy, using one character model per language."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    length,
    map_from_arrays,
    percentile,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from tripmart.llm.arrays import as_lists, lengths_to_offsets, to_python_strings
from tripmart.llm.expressions import array_literal
from tripmart.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    Ngrams,
    compute_cross_entropies,
)
from tripmart.llm.workers import Arrays, add_columns, map_groups
from tripmart.operators.parallelism import ensure_min_partitions

UNDETERMINED = "und"

# Minimum fraction of each language's texts held out from training for calibration.
HOLDOUT_FRACTION = 0.2

# Score of a text at its language's median cross-entropy. The score at the rejection threshold is 0.5.
TYPICAL_SCORE = 0.99

# About three standard deviations of per-character surprisal. A text's rejection threshold is raised by
# NOISE_BITS / sqrt(length), so short texts aren't rejected because of sampling noise alone.
NOISE_BITS = 5.0

_TABLE_TYPES = dict(zip(CharacterModel._fields, ("<u8", "<f4", "<u8", "<f4")))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their median bits per character (`typical`) and rejection thresholds (`limit`)."""

    languages: list[str]
    models: Broadcast[list[CharacterModel]]
    order: int
    typical: np.ndarray
    limit: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its full `text` alone, without a shuffle. Adds or replaces:

        - `lang_pred`: the language with the lowest cross-entropy, with ties broken by name.
        - `cross_entropy`: that cross-entropy, in bits per character.
        - `score`: how typical the text is of that language, from 0 to 1.
        - `rejected`: whether the score is below 0.5, meaning the text is probably not in a known language.

        Texts that are null or have no letters are labelled 'und', scored 0 and rejected, as are all texts
        if no models were trained. All rows are returned, including duplicates.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        models = self.models
        order = self.order
        medians, thresholds = self.typical, self.limit

        def predict_batch(batch: pa.Array) -> Arrays:
            texts = to_python_strings(batch)
            is_scorable = np.array(
                [len(labels) > 1 and any(map(str.isalpha, text)) for text in texts],
                bool,
            )
            best_model = np.full(len(texts), -1)
            bits = np.zeros(len(texts))
            score = np.zeros(len(texts))
            if is_scorable.any():
                entropies = compute_cross_entropies(texts, models.value, order)[
                    is_scorable
                ]
                best_model[is_scorable], bits[is_scorable] = entropies.argmin(
                    axis=1
                ), entropies.min(axis=1)
                tolerance = NOISE_BITS / np.sqrt([len(text) + 1 for text in texts])
                margin = (thresholds[best_model] + tolerance - bits) / (
                    thresholds[best_model] + tolerance - medians[best_model]
                )
                score[is_scorable] = 0.5 + 0.5 * np.tanh(
                    margin[is_scorable] * math.atanh(2 * TYPICAL_SCORE - 1)
                )
            return {
                "lang_pred": labels[best_model],
                "cross_entropy": pa.array(bits, mask=~is_scorable),
                "score": score,
                "rejected": score < 0.5,
            }

        schema = (
            "lang_pred string, cross_entropy double, score double, rejected boolean"
        )
        return add_columns(ensure_min_partitions(docs), predict_batch, schema, "text")


def train_language_identifier(
    docs: DataFrame,
    order: int = 5,
    sample_chars: int = 4_000_000,
    error_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train a language identifier on rows with a non-null `lang` and at least one letter in `text`.

    The models are fitted on a deterministic sample of distinct, complete texts. The sample is capped at
    `sample_chars` characters, split equally across languages, plus one extra text per language. This bounds
    the broadcast models at 24 x `order` bytes per sampled character; natural text needs far less.

    The remaining labelled rows calibrate the rejection thresholds. Each language's threshold targets a
    false positive rate of `error_rate` on other languages, capped at the midpoint between its median
    cross-entropy and that of random characters. It is then raised if needed so that the false negative
    rate does not exceed `error_rate`.
    """
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    labelled_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled_docs = labelled_docs.select(
        col("lang").cast("string"), "text", sample_key.alias("draw")
    )
    model_rows = _fit(labelled_docs, order, sample_chars)
    languages = [row["lang"] for row in model_rows]
    tables = [
        [np.frombuffer(row[name], dtype) for name, dtype in _TABLE_TYPES.items()]
        for row in model_rows
    ]
    models = docs.sparkSession.sparkContext.broadcast(
        [CharacterModel(*model_tables) for model_tables in tables]
    )

    label_index = (
        array_position(array_literal(languages, "string"), col("lang")) - 1
    ).cast("int")
    train_cutoff = get(
        array_literal([row["last_draw"] for row in model_rows], "double"), label_index
    )
    holdout_docs = labelled_docs.filter(col("draw") > train_cutoff).select(
        "text", label_index.alias("own_model")
    )
    return LanguageIdentifier(
        languages, models, order, *_calibrate(holdout_docs, models, order, error_rate)
    )


def _fit(labelled_docs: DataFrame, order: int, sample_chars: int) -> list[dict]:
    """Fit one model per language and return the results sorted by language.

    Each result holds the model's tables and `last_draw`, the largest sample key used in training.
    """
    lang_stats = (
        labelled_docs.groupBy("lang")
        .agg(F.sum(length("text")).alias("chars"), F.min("draw").alias("first"))
        .collect()
    )
    chars_per_lang = max(1, sample_chars // max(1, len(lang_stats)))
    cutoffs = [
        max(row.first, min(1 - HOLDOUT_FRACTION, 1.5 * chars_per_lang / row.chars))
        for row in lang_stats
    ]
    cutoff_by_lang = map_from_arrays(
        array_literal([row.lang for row in lang_stats], "string"),
        array_literal(cutoffs, "double"),
    )

    def fit_language(sample: pa.Table) -> Arrays:
        sample = sample.sort_by("draw")
        texts = to_python_strings(sample["text"])
        n_train = np.searchsorted(
            lengths_to_offsets([len(text) for text in texts])[:-1], chars_per_lang
        )
        model = CharacterModel.fit(Ngrams.of(texts[:n_train], order))
        tables = {name: [table.tobytes()] for name, table in model._asdict().items()}
        return {
            "lang": sample["lang"][:1],
            "last_draw": sample["draw"][n_train - 1 : n_train],
            **tables,
        }

    sampled_docs = labelled_docs.filter(
        col("draw") <= cutoff_by_lang[col("lang")]
    ).distinct()
    schema = ", ".join(
        [
            "lang string",
            "last_draw double",
            *(f"{name} binary" for name in _TABLE_TYPES),
        ]
    )
    return (
        map_groups(sampled_docs, "lang", fit_language, schema)
        .toArrow()
        .sort_by("lang")
        .to_pylist()
    )


def _calibrate(
    holdout_docs: DataFrame,
    models: Broadcast[list[CharacterModel]],
    order: int,
    error_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each model's median cross-entropy and rejection threshold from exact quantiles over 0.01-bit bins."""
    n_models = len(models.value)

    def score_batch(texts: pa.Array) -> Arrays:
        entropies = compute_cross_entropies(
            to_python_strings(texts), models.value, order
        )
        return {
            "entropies": as_lists(
                entropies.ravel(), np.arange(len(texts) + 1) * n_models
            )
        }

    quantiles = (
        add_columns(
            ensure_min_partitions(holdout_docs),
            score_batch,
            "entropies array<double>",
            "text",
        )
        .select("own_model", posexplode("entropies").alias("model", "bits"))
        .groupBy(
            "model",
            (col("model") == col("own_model")).alias("own"),
            F.round("bits", 2).alias("bits"),
        )
        .count()
        .groupBy("model", "own")
        .agg(percentile("bits", [error_rate, 0.5, 1 - error_rate], col("count")))
    )
    quantile_lookup = {
        (model_index, is_same_lang): values
        for model_index, is_same_lang, values in quantiles.collect()
    }
    medians = np.zeros(n_models)
    thresholds = np.zeros(n_models)
    for model_index in range(n_models):
        _, medians[model_index], same_lang_upper = quantile_lookup.get(
            (model_index, True), (0.0, 0.0, 0.0)
        )
        other_lang_lower, *_ = quantile_lookup.get((model_index, False), [math.inf])
        noise_midpoint = (medians[model_index] + math.log2(ALPHABET_SIZE)) / 2
        thresholds[model_index] = max(
            min(other_lang_lower, noise_midpoint), same_lang_upper + 0.01
        )
    return medians, thresholds

"""Identify document languages with logistic regression on character n-grams.

Document frequencies are computed over all labelled documents. The classifier is trained on a bounded sample of them,
and its temperature is calibrated on a held-out part of that sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import as_matrix
from tellerhouse.llm.ftrl import FtrlLearner, FtrlSettings, fit_temperature, softmax
from tellerhouse.llm.ngrams import (
    NUM_FEATURES,
    SparseVector,
    has_letter,
    ngram_counts,
    to_normalized_code_points,
    tf_idf,
)
from tellerhouse.llm.runtime import (
    release_unused_memory,
    ship_library,
    uniform_hash,
    sanitized_text,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 200
_CALIBRATE_EVERY = 6
_STRATIFIED_FRACTION = 0.3
_MIN_STEPS = 6000
_MAX_EPOCHS = 10
_EXCERPT_CHARACTERS = (12, 50)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

Example = tuple[SparseVector, int]


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with one weight per feature and language, IDF values and a calibrated temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability. Ties go to the first entry in ``languages``."""
        if not (self.languages and has_letter(text)):
            return UNDETERMINED, 0.0
        features, values = tf_idf(to_normalized_code_points(text), self.idf)
        probabilities = softmax(
            (values @ self.weights.take(features, axis=0)).astype(np.float64)
            / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def _inverse_document_frequencies(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[
                    ngram_counts(to_normalized_code_points(text.as_py())).features
                ] += 1
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "documents": counts[features]})

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Sample up to ``size`` rows in a deterministic pseudorandom order, reserving a fraction for each language."""
    total = sum(counts.values())
    weights = {
        lang: (1 - _STRATIFIED_FRACTION) / total
        + _STRATIFIED_FRACTION / len(counts) / count
        for lang, count in counts.items()
    }
    weight = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))[
        F.col("lang")
    ]
    candidates = labelled.withColumn("draw", F.col("draw") / weight).filter(
        F.col("draw") < 2 * size
    )
    return candidates.orderBy("draw", "lang").limit(size).select("text", "lang")


def _generate_examples(
    text: str, label: int, idf: np.ndarray, rng: np.random.Generator
) -> Iterator[Example]:
    """Yield examples for the full text and short random excerpts, so the model also handles short documents."""
    code_points = to_normalized_code_points(text)
    yield tf_idf(code_points, idf), label
    for length in _EXCERPT_CHARACTERS:
        if length < len(code_points):
            start = rng.integers(len(code_points) - length)
            yield tf_idf(code_points[start : start + length], idf), label


def _fit(
    rows: Iterator[dict],
    languages: Sequence[str],
    idf: np.ndarray,
    settings: FtrlSettings,
) -> tuple[np.ndarray, float]:
    rng = np.random.default_rng(0)
    lang_counts = dict.fromkeys(languages, 0)
    training: list[Example] = []
    calibration: list[Example] = []
    for row in rows:
        lang_counts[row["lang"]] += 1
        examples = _generate_examples(
            row["text"], languages.index(row["lang"]), idf, rng
        )
        (
            training if lang_counts[row["lang"]] % _CALIBRATE_EVERY else calibration
        ).extend(examples)

    learner = FtrlLearner(NUM_FEATURES, len(languages), settings)
    for _ in range(min(1 + _MIN_STEPS // (len(training) + 1), _MAX_EPOCHS)):
        for index in rng.permutation(len(training)):
            learner.learn(*training[index])
    weights = learner.weights()
    logits = np.array(
        [values @ weights[features] for (features, values), _ in calibration]
    )
    return weights, fit_temperature(
        logits, np.array([label for _, label in calibration])
    )


def train_language_model(
    docs: DataFrame, sample_size: int = 5000, settings: FtrlSettings = FtrlSettings()
) -> LanguageModel:
    """Train a classifier on the rows that have a ``lang`` label and at least one letter in ``text``.

    Training uses at most ``sample_size`` documents, sampled by a hash of ``doc_id`` and text, so the model does
    not depend on partitioning. Only the :data:`MAX_LANGUAGES` most frequent labels are used. Rows are not
    deduplicated. If there is no training data, the returned model has no languages.
    """
    ship_library(docs.sparkSession)
    sample_hash = uniform_hash("doc_id", "text")
    labelled = docs.select(
        sanitized_text().alias("text"),
        F.col("lang").cast("string"),
        sample_hash.alias("draw"),
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES)
    )
    languages = tuple(sorted(counts))
    weights = np.zeros((NUM_FEATURES, len(counts)), np.float32)
    if not languages:
        return LanguageModel(languages, np.ones(NUM_FEATURES, np.float32), weights, 1.0)
    labelled = labelled.filter(F.col("lang").isin(*languages))
    idf = _inverse_document_frequencies(labelled, sum(counts.values()))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted_weights, temperature = _fit(
            (row for batch in batches for row in batch.to_pylist()),
            languages,
            idf,
            settings,
        )
        release_unused_memory()
        nonzero = np.flatnonzero(fitted_weights.any(axis=1))
        rows = pa.ListArray.from_arrays(
            np.arange(len(nonzero) + 1) * len(languages),
            fitted_weights[nonzero].ravel(),
        )
        yield pa.record_batch(
            {
                "feature": nonzero,
                "weights": rows,
                "temperature": np.full(len(nonzero), temperature),
            }
        )

    sample = _stratified_sample(labelled, counts, sample_size).coalesce(1)
    fit_result = sample.mapInArrow(
        fit_partition, "feature long, weights array<float>, temperature double"
    ).toArrow()
    weights[fit_result["feature"].to_numpy()] = as_matrix(
        fit_result["weights"], len(languages)
    )
    return LanguageModel(
        languages,
        idf,
        weights,
        fit_result["temperature"][0].as_py() if len(fit_result) else 1.0,
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    ship_library(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text.as_py()) for text in texts], _PREDICTION_TYPE
        )

    return predict_language(sanitized_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using the full ``text`` as the only input.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. All rows
    and other columns are preserved; existing ``lang_pred`` and ``score`` columns are overwritten. No shuffle is
    needed, and the model sent to the executors takes 1 MB per language.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, model), ["lang_pred", "score"]
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows whose predicted language is in ``wanted`` with probability at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. If the model has none, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model)
    return docs.filter(
        prediction["lang_pred"].isin(*(wanted or model.languages))
        & (prediction["score"] >= min_score)
    )

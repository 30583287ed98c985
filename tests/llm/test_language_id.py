import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerhouse.llm import ngrams, queries
from tellerhouse.llm.ftrl import FtrlLearner, FtrlSettings, fit_temperature, softmax
from tellerhouse.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tellerhouse.llm.tables import read_corpus
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "el": "\u03b1\u03b2\u03b3\u03b4"}


def generate_text(lang, word_count, seed=0):
    return " ".join(
        generate_random_words(random.Random(seed), word_count, ALPHABETS[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 600 + ["bb"] * 100 + ["el"] * 3
    rows = [(n, generate_text(lang, 30, n), lang) for n, lang in enumerate(languages)]
    rows += [
        rows[0],
        (None, "abc", "aa"),
        (-1, None, "xx"),
        (-2, "123", "xx"),
        (-3, "unlabelled", None),
    ]
    return train_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_DOCS_SCHEMA, rows)),
        sample_size=100,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = dict(
        collect_sorted_rows(read_corpus(spark, data_dir, "documents"), "doc_id", "lang")
    )
    rows = collect_sorted_rows(queries.language_id(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    ]
    is_correct, scores = zip(
        *[
            (lang == labels[doc_id], score)
            for doc_id, held_out, lang, score in rows
            if held_out
        ]
    )
    assert np.mean(is_correct) >= 0.98
    assert np.mean(scores) == pytest.approx(np.mean(is_correct), abs=0.02)


def test_predictions_are_independent_of_held_out_labels_source_and_partitioning(
    spark, sample_dir, tmp_path
):
    lang = F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx").otherwise(
        F.col("lang")
    )
    modified_df = read_corpus(spark, sample_dir, "documents").withColumns(
        {"lang": lang, "source": F.lit("other")}
    )
    modified_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.language_id(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.language_id(spark, sample_dir))


def test_training_sample_includes_rare_language(model):
    assert model.languages == ("aa", "bb", "el")
    assert [
        model.predict(generate_text(lang, 20, -1).upper())[0] for lang in ALPHABETS
    ] == list(ALPHABETS)


def test_long_text_is_classified_without_truncation(model, monkeypatch):
    text = f"{generate_text('aa', 30)} {generate_text('bb', 100_000)}"
    assert model.predict(text)[0] == "bb"
    chunked_counts = ngrams.ngram_counts(ngrams.to_normalized_code_points(text))
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", 2 * len(text))
    assert np.array_equal(
        chunked_counts, ngrams.ngram_counts(ngrams.to_normalized_code_points(text))
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 \u0301",
        generate_text("aa", 20),
        generate_text("bb", 20),
        generate_text("bb", 20),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    predictions = collect_sorted_rows(
        identify_languages(docs_df, model), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(texts)
    for text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in ALPHABETS and 1 / 3 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    filtered_df = filter_by_language(docs_df, model, wanted=["bb"], min_score=0.9)
    expected = [
        (text, "extra")
        for text, lang, score in predictions
        if lang == "bb" and score >= 0.9
    ]
    assert (
        collect_sorted_rows(filtered_df, "text", "score") == expected
        and expected.count((texts[-1], "extra")) == 2
    )


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled", None)]])
def test_model_without_training_data_predicts_undetermined(spark, rows):
    docs_df = make_df(spark, LABELLED_DOCS_SCHEMA, rows)
    model = train_language_model(docs_df)
    assert collect_sorted_rows(identify_languages(docs_df, model)) == [
        (*row, "und", 0) for row in rows
    ]
    assert collect_sorted_rows(filter_by_language(docs_df, model)) == rows


def test_single_language_model_always_predicts_that_language(spark):
    assert train_language_model(
        make_df(spark, LABELLED_DOCS_SCHEMA, [(1, "abc", "aa")])
    ).predict("xyz") == ("aa", 1)


def test_l1_penalty_zeroes_weak_feature_weights():
    learner = FtrlLearner(features=4, classes=2, settings=FtrlSettings(l1=0.5))
    for step in range(100):
        learner.learn(
            ngrams.SparseVector(
                np.array([step % 2, 2]), np.array([1, 0.01], np.float32)
            ),
            step % 2,
        )
    assert np.sign(learner.weights()).tolist() == [[1, -1], [-1, 1], [0, 0], [0, 0]]


def test_calibration_recovers_temperature():
    rng = np.random.default_rng(0)
    logits = 6 * rng.standard_normal((5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits / 3)]
    )
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from kerfwise.llm import queries
from kerfwise.llm.language import LanguageModel, TrainingSettings, fit_language_model
from tests.llm.support import (
    make_documents_df,
    collect_sorted,
    make_edge_case_rows,
    load_sample_documents,
)

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na"],
    "bb": ["str", "ung", "na", "ü"],
    "cc": ["刀", "具", "崩", "na"],
}


def random_text(rng: Random, language: str, length: int = 12) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(length)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Fit a language identification model on data with 20% label noise."""
    rng, rows = Random(1), []
    for doc_id, language in enumerate([*SYLLABLES] * 1500):
        label = (
            language
            if rng.random() < 0.8
            else rng.choice(sorted(SYLLABLES.keys() - {language}))
        )
        rows.append((doc_id, random_text(rng, language), label))
    rows += [rows[0]] * 2000 + [
        (9000, None, "dd"),
        (9001, "12 !", "dd"),
        *make_edge_case_rows(9100),
    ]
    return fit_language_model(
        make_documents_df(spark, rows), TrainingSettings(examples_per_language=1000)
    )


def test_scores_are_calibrated_and_weights_sparse(spark, model):
    rng = Random(2)
    labels = [*SYLLABLES] * 100
    rows = model.predict(
        make_documents_df(
            spark,
            [(n, random_text(rng, language)) for n, language in enumerate(labels)],
        )
    ).collect()
    assert (
        model.languages == ["aa", "bb", "cc"]
        and [row.lang_pred for row in rows] == labels
    )
    assert np.mean([row.score for row in rows]) == pytest.approx(0.8, abs=0.06)
    assert np.count_nonzero(model.weights) < 0.01 * model.weights.size


def test_predict_handles_edge_cases_and_uses_full_text(spark, model):
    rng = Random(3)
    long_text = (
        random_text(rng, "aa", 2)
        + " 1" * 200_000
        + " "
        + random_text(rng, "bb", 50_000)
    )
    rows = [(1, long_text), *make_edge_case_rows(10)]
    predictions = model.predict(make_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in rows
    ] and predictions[0].lang_pred == "bb"
    for row, (_, text) in zip(predictions, rows):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 - 1e-9 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_logits_are_independent_of_batching(model):
    texts = ["kalo", "", "ü", "刀具 na"]
    unbatched_logits = np.concatenate(
        [model.logits(pa.array([text])) for text in texts]
    )
    assert model.logits(pa.array(texts)) == pytest.approx(unbatched_logits)


def test_filter_keeps_requested_languages_and_all_columns(spark, model, tmp_path):
    rng = Random(4)
    docs_df = make_documents_df(
        spark,
        [
            (1, random_text(rng, "aa")),
            (2, random_text(rng, "bb")),
            (3, "404"),
            (4, None),
        ],
    )
    model.save(spark, f"{tmp_path}/model.npy")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model.npy")
    assert collect_sorted(loaded_model.keep_identified(docs_df)) == collect_sorted(
        docs_df.where("doc_id < 3")
    )
    assert collect_sorted(
        loaded_model.keep_identified(docs_df, wanted=["bb"])
    ) == collect_sorted(docs_df.where("doc_id = 2"))
    assert loaded_model.predict(make_documents_df(spark, [])).isEmpty()


def test_predict_with_no_languages_one_language_or_tied_scores(spark):
    docs_df = make_documents_df(spark, [(1, "kalo", "bb"), (2, "kalo", "aa")])
    assert fit_language_model(make_documents_df(spark, [])).predict(docs_df).first()[
        1:
    ] == ("und", 0)
    assert fit_language_model(docs_df.limit(1)).predict(docs_df).first()[1:] == (
        "bb",
        1,
    )
    zero_weight_model = fit_language_model(docs_df, TrainingSettings(l1=100, epochs=1))
    assert zero_weight_model.predict(docs_df).first()[1:] == ("aa", pytest.approx(0.5))


def test_filter_keeps_all_rows_of_unlabelled_corpus(spark):
    docs_df = make_documents_df(spark, [(1, "kalo"), (2, None)])
    assert collect_sorted(
        fit_language_model(docs_df).keep_identified(docs_df)
    ) == collect_sorted(docs_df)


def test_classifies_300_languages(spark):
    def make_text(language: int) -> str:
        return "".join(chr(0x4E00 + 3 * language + rng.randrange(3)) for _ in range(20))

    rng = Random(5)
    rows = [
        (None, make_text(language), str(language)) for language in [*range(300)] * 6
    ]
    fitted_model = fit_language_model(
        make_documents_df(spark, rows), TrainingSettings(epochs=1)
    )
    predictions = fitted_model.predict(
        make_documents_df(
            spark, [(language, make_text(language)) for language in range(300)]
        )
    ).collect()
    assert np.mean([row.lang_pred == str(row.doc_id) for row in predictions]) > 0.98


def test_model_matches_reference_tf_idf_ftrl_and_temperature_scaling(spark):
    def count_ngrams(text: str) -> Counter:
        return Counter(
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        )

    def compute_tf_idf(rows: list) -> np.ndarray:
        tf = np.array(
            [
                [counts[ngram] for ngram in doc_freq]
                for counts in (count_ngrams(row.text) for row in rows)
            ]
        )
        tf_idf = (
            (tf > 0)
            * (1 + np.log(tf.clip(1)))
            * (np.log(61 / (1 + np.array([*doc_freq.values()]))) + 1)
        )
        return tf_idf / np.linalg.norm(tf_idf, axis=1, keepdims=True)

    def predict_proba(rows: list, temperature: float = 1) -> np.ndarray:
        exp_logits = np.exp(compute_tf_idf(rows) @ weights / temperature)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def one_hot_encode(rows: list) -> np.ndarray:
        return np.array(
            [[row.lang == language for language in SYLLABLES] for row in rows]
        )

    rng = Random(6)
    settings = TrainingSettings(feature_bits=20, weight_bits=22, epochs=2)
    docs_df = make_documents_df(
        spark,
        [
            (n, random_text(rng, language, 3), language)
            for n, language in enumerate([*SYLLABLES] * 20)
        ],
    )
    shuffled_rows = docs_df.orderBy(xxhash64(lit(settings.seed), "text")).collect()
    calibration_rows = [
        row
        for language in SYLLABLES
        for row in [row for row in shuffled_rows if row.lang == language][4::5]
    ]
    train_rows = [row for row in shuffled_rows if row not in calibration_rows]
    doc_freq = Counter(
        ngram for doc in shuffled_rows for ngram in count_ngrams(doc.text)
    )
    z, n, weights = np.zeros((3, len(doc_freq), 3))
    for batch in [
        train_rows[offset : offset + 8] for offset in range(0, len(train_rows), 8)
    ] * settings.epochs:
        gradient = compute_tf_idf(batch).T @ (
            predict_proba(batch) - one_hot_encode(batch)
        )
        z += (
            gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / settings.learning_rate * weights
        )
        n += gradient**2
        denominator = (
            settings.smoothing + np.sqrt(n)
        ) / settings.learning_rate + settings.l2
        weights = np.where(
            np.abs(z) > settings.l1, (np.sign(z) * settings.l1 - z) / denominator, 0
        )
    smoothed_labels = (
        len(calibration_rows) * one_hot_encode(calibration_rows) + 1 / 3
    ) / (len(calibration_rows) + 1)
    best_temperature = min(
        np.linspace(0.1, 3, 300),
        key=lambda t: -(
            smoothed_labels * np.log(predict_proba(calibration_rows, t))
        ).sum(),
    )

    fitted_model = fit_language_model(docs_df, settings)
    assert fitted_model.temperature == pytest.approx(best_temperature, rel=0.04)
    expected = predict_proba(docs_df.collect(), fitted_model.temperature).max(axis=1)
    assert [
        row.score for row in fitted_model.predict(docs_df).collect()
    ] == pytest.approx(expected, abs=1e-4)


def test_query_is_accurate_on_held_out_documents(spark, tables):
    predictions = (
        queries.predicted_languages(spark, tables)
        .toPandas()
        .merge(load_sample_documents(tables), on="doc_id")
    )
    assert list(predictions.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and (held_out.lang == held_out.lang_pred).mean() > 0.98
    )

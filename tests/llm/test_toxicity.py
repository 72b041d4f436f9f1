import math
import re
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kerfwise.llm import queries, toxicity
from kerfwise.llm.toxicity import (
    NgramFeaturizer,
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity_model,
)
from tests.llm.support import (
    make_documents_df,
    collect_sorted,
    make_edge_case_rows,
    get_physical_plan,
    random_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic toxic phrases: a unigram, a bigram of individually benign words, and a skip-gram with any middle word.
TOXIC_PHRASES = ["Grommet!", "rusty, spindle", "bent {} chuck"]
BENIGN_PHRASES = ["spindle rusty", "bent chuck", "rusty {} spindle", "", ""]


def make_text_with_phrase(rng: Random, phrase: str, num_words: int = 30) -> str:
    words = random_words(rng, num_words, vocabulary=300)
    words.insert(rng.randrange(num_words), phrase.format(words[0]))
    return " ".join(words)


def examples(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    labels = [int(rng.random() < 0.3) for _ in range(count)]
    return [
        (
            n,
            make_text_with_phrase(
                rng, rng.choice(TOXIC_PHRASES if label else BENIGN_PHRASES)
            ),
            label,
        )
        for n, label in enumerate(labels)
    ]


def fit(
    spark, rows: list[tuple], settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    labels_df = make_documents_df(spark, [row[::2] for row in rows], LABEL_SCHEMA)
    return fit_toxicity_model(docs_df, labels_df, settings)


def extract_ngrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {
        (),
        *zip(words),
        *zip(words, words[1:]),
        *zip(words, "_" * len(words), words[2:]),
    }


def reference_ftrl_weights(
    rows: list[tuple], settings: ToxicitySettings
) -> dict[tuple, float]:
    """Compute weights with the published FTRL algorithm, one n-gram at a time and without feature hashing."""
    doc_freq = Counter(ngram for text, _ in rows for ngram in extract_ngrams(text))
    vocabulary = {
        ngram for ngram, count in doc_freq.items() if count >= settings.min_holders
    }
    z, n, l1 = Counter(), Counter(), Counter()

    def compute_weight(ngram: tuple) -> float:
        denominator = (
            settings.smoothing + math.sqrt(n[ngram])
        ) / settings.learning_rate + settings.l2
        return -math.copysign(max(abs(z[ngram]) - l1[ngram], 0), z[ngram]) / denominator

    for _ in range(settings.epochs):
        for ngram in vocabulary - {()}:
            l1[ngram] += (
                settings.l1
                * math.sqrt(len(rows))
                / (1 + abs(compute_weight(ngram)) / settings.easing)
            )
        for text, label in rows:
            weights = {
                ngram: compute_weight(ngram)
                for ngram in extract_ngrams(text) & vocabulary
            }
            gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
            for ngram in weights:
                sigma = (
                    math.sqrt(n[ngram] + gradient**2) - math.sqrt(n[ngram])
                ) / settings.learning_rate
                z[ngram] += gradient - sigma * weights[ngram]
                n[ngram] += gradient**2
    return {
        ngram: compute_weight(ngram) for ngram in vocabulary if compute_weight(ngram)
    }


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model on five shards, including a mislabelled text that occurs more often than any toxic phrase."""
    rows = [*examples(1, 2000), *((n, "w1 w2 w3", 1) for n in range(3000, 4000))]
    rows += [(*row, 0) for row in make_edge_case_rows(5000)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "SHARD_TEXTS", 450)
        return fit(spark, [*rows, (6000, "unlabelled", None)])


def test_single_shard_fit_matches_reference_ftrl(spark):
    rows = examples(2, 150)
    settings = ToxicitySettings(features=NgramFeaturizer(bits=40), epochs=3, l1=0.05)
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    labels_df = make_documents_df(spark, [row[::2] for row in rows], LABEL_SCHEMA)
    ordered_rows = (
        toxicity._sample_training_examples(docs_df, labels_df, settings)
        .orderBy("draw")
        .select("text", "label")
        .collect()
    )
    expected = reference_ftrl_weights(ordered_rows, settings)
    fitted_model = fit_toxicity_model(docs_df, labels_df, settings)
    assert (
        sorted(fitted_model.weights)
        == pytest.approx(sorted(expected.values()), abs=1e-5)
        and len(expected) > 20
    )
    texts = [text for _, text, _ in examples(3, 40)]
    expected_logits = [
        sum(expected.get(ngram, 0) for ngram in extract_ngrams(text)) for text in texts
    ]
    assert fitted_model.logits(pa.array(texts)) == pytest.approx(
        expected_logits, abs=1e-4
    )


def test_learns_sparse_weights_for_unigrams_bigrams_and_skip_grams(spark, model):
    test_rows = examples(4, 300)
    scores_df = model.score(make_documents_df(spark, [row[:2] for row in test_rows]))
    assert [int(row.score >= 0.7) for row in scores_df.collect()] == [
        label for *_, label in test_rows
    ]
    assert len(model.weights) < 30 and "Exchange" not in get_physical_plan(scores_df)


def test_learns_rare_toxic_words_across_shards(spark, monkeypatch):
    # Additional synthetic toxic words, each occurring in 1 of every 200 texts.
    rng = Random(6)
    rare_words = [f"grommet{letter}" for letter in "abcdefghijklmnopqrst"]
    rows = [
        (
            n,
            make_text_with_phrase(rng, "" if n % 10 else rare_words[n // 10 % 20], 8),
            int(n % 10 == 0),
        )
        for n in range(20_000)
    ]
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 800)
    test_df = make_documents_df(
        spark,
        list(
            enumerate(
                make_text_with_phrase(rng, phrase, 8)
                for phrase in rare_words + [""] * 20
            )
        ),
    )
    assert [row.score >= 0.7 for row in fit(spark, rows).score(test_df).collect()] == [
        True
    ] * 20 + [False] * 20


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    filler = "harmless filler " * 200_000
    rows = [
        (1, f"{filler} GROMMET"),
        (2, filler),
        (3, "w1 w2 w3"),
        (4, "rusty"),
        (5, "spindle"),
        *make_edge_case_rows(10),
    ]
    scored_rows = model.score(make_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert scored_rows[0].score > 0.7 and all(
        0 < row.score < 0.5 for row in scored_rows[1:]
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_reloaded_model_filters_toxic_documents_and_preserves_columns(
    spark, model, tmp_path
):
    docs_df = make_documents_df(
        spark, [(1, "you grommet"), (2, "good morning"), (3, None)]
    )
    model.save(spark, f"{tmp_path}/model.json")
    clean_df = ToxicityModel.load(spark, f"{tmp_path}/model.json").keep_clean(
        docs_df, 0.7
    )
    assert collect_sorted(clean_df) == collect_sorted(docs_df.where("doc_id > 1"))


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rows = examples(5, 400)
    settings = ToxicitySettings(
        max_examples=120, epochs=1, features=NgramFeaturizer(((0,),), 16)
    )
    docs_df = make_documents_df(spark, [row[:2] for row in rows * 2])
    labels_df = make_documents_df(spark, [row[::2] for row in rows], LABEL_SCHEMA)
    assert (
        toxicity._sample_training_examples(docs_df, labels_df, settings).count() == 120
    )
    assert np.array_equal(
        fit(spark, rows, settings).weights, fit(spark, rows[::-1], settings).weights
    )


def test_empty_training_set_or_conflicting_labels_give_neutral_score(spark):
    docs_df = make_documents_df(spark, [(1, "anything")])
    settings = ToxicitySettings(epochs=1)
    assert fit(spark, [], settings).score(docs_df).first().score == 0.5
    assert (
        fit(spark, [(1, None, 0), (1, None, 1)], settings).score(docs_df).first().score
        == 0.5
    )


def test_query_flags_toxic_held_out_documents_with_few_false_positives(spark, tables):
    scores_pdf = queries.toxicity_scores(spark, tables).toPandas()
    assert list(scores_pdf.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all() and len(
        scores_pdf
    ) == 1000
    test_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{tables}/labels.parquet"), on="doc_id"
    )
    # The recall threshold is low because many toxic labels in the sample data are noise that no model could predict.
    assert (
        test_pdf.predicted[test_pdf.toxic == 0].mean() < 0.02
        and test_pdf.predicted[test_pdf.toxic == 1].mean() > 0.4
    )

from collections import Counter
from itertools import pairwise
from math import log10
from random import Random
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from kerfwise.llm import exchange, queries, scoring
from kerfwise.llm.backoff import Smoothing
from kerfwise.llm.scoring import score_documents
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    random_words,
    load_sample_documents,
    words,
)

END_TOKEN = " "


def reference_scores(rows: list[tuple], is_train, order: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [END_TOKEN, *words(text), END_TOKEN]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if is_train(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    unigram_denominator = (
        len(train_ngrams) + len({ngram[-1] for ngram in train_ngrams}) + 1
    )
    smoothing = Smoothing()

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        backoff_prob = compute_probability(ngram[1:])
        smoothed_prob = (counts[ngram] + smoothing.prior * backoff_prob) / (
            context_counts[ngram[:-1]] + smoothing.prior
        )
        return smoothing.trust * smoothed_prob + (1 - smoothing.trust) * backoff_prob

    def score_document(doc_id: int | None, ngrams: list[tuple]) -> tuple:
        in_vocab_count = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(log10(compute_probability(ngram[-1:])) for ngram in ngrams)
        return (
            doc_id,
            not is_train(doc_id),
            len(ngrams),
            in_vocab_count,
            len(train_ngrams),
            base_score,
            sum(log10(compute_probability(ngram)) for ngram in ngrams),
        )

    return [score_document(doc_id, extract_ngrams(text)) for doc_id, text in rows]


def assert_same_scores(actual: list, expected: list[tuple]) -> None:
    for left, right in zip(
        *(sorted(rows, key=lambda row: repr(row[:5])) for rows in (actual, expected)),
        strict=True,
    ):
        assert left[:5] == right[:5] and left[5:7] == pytest.approx(right[5:], rel=1e-9)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (2, 2), (4, 256)])
def test_automaton_matches_reference_interpolated_probabilities(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(scoring, "SHARD_NGRAMS", 7000)
    rng = Random(1)
    texts = [
        " ".join(random_words(rng, rng.randrange(40), vocabulary=12))
        for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, " ".join(random_words(rng, 30_000, vocabulary=200))], 1),
        *make_edge_case_rows(1001),
    ]
    actual = score_documents(
        make_documents_df(spark, rows), col("doc_id") % 3 > 0, order
    ).collect()
    assert_same_scores(
        actual,
        reference_scores(rows, lambda doc_id: bool(doc_id and doc_id % 3), order),
    )


@pytest.mark.parametrize(
    ("shards", "hops"), [(1, 1), (256, 1), (257, 2), (6400, 2), (10_000_000, 3)]
)
def test_shuffle_stages_respect_max_fan_out(shards, hops):
    stages = exchange.plan_shuffle_stages(shards)
    band_counts = [1, *(stage.bands for stage in stages)]
    assert len(stages) == hops and stages[-1].groups == 1
    assert all(
        current % previous == 0 and current <= previous * exchange.MAX_FAN_OUT
        for previous, current in pairwise(band_counts)
    )
    assert all(
        shards <= stage.bands * stage.groups <= 1.01 * shards for stage in stages
    )


def test_probabilities_of_all_short_texts_sum_to_just_under_one(spark):
    vocabulary = ["a", "b", "unknown"]
    texts = [[]]
    for text in texts:
        texts += [[*text, word] for word in vocabulary if len(text) < 7]
    rows = [
        *((-1, text) for text in ["a b", "a", "", "b", "", ""] * 20),
        *enumerate(map(" ".join, texts)),
    ]
    scores_df = score_documents(
        make_documents_df(spark, rows), col("doc_id") < 0
    ).filter("held_out")
    assert 0.99 < scores_df.selectExpr("sum(pow(10, score))").first()[0] < 1


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "a b"), (2, None)]
    actual = score_documents(make_documents_df(spark, rows), lit(False)).collect()
    assert_same_scores(
        actual, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    )
    assert score_documents(make_documents_df(spark, []), lit(True)).isEmpty()


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, tables
):
    docs = load_sample_documents(tables)
    actual = queries.trigram_scores(spark, tables).collect()
    rows = list(zip(docs.doc_id, docs.text))
    assert_same_scores(
        actual,
        reference_scores(
            rows, lambda doc_id: crc32(str(doc_id).encode()) % 7 != 2, order=3
        ),
    )
    beats_baseline = [row.score > row.base_score for row in actual if row.held_out]
    assert sum(beats_baseline) > 0.5 * len(beats_baseline)

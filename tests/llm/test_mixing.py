from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import pytest

from kerfwise.llm import queries
from kerfwise.llm.mixing import MixSettings, apportion, mix_documents, plan_mix
from kerfwise.operators.layout import create_local_dataframe
from tests.llm.support import (
    assert_native_plan,
    make_documents_df,
    collect_sorted,
    make_edge_case_rows,
    load_sample_documents,
    words,
)

MIXING_CONFIG = MixSettings(weights=(5, 2, 1), volume=1.5, shard_documents=100)


def make_corpus() -> list[tuple]:
    rng = Random(1)
    sources = (
        ["hot"] * 600
        + ["Z"] * 30
        + ["a"] * 200
        + ["é"] * 300
        + [""] * 20
        + [None] * 150
    )
    rows = [
        (doc_id, "w " * rng.randrange(60), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(2000, "long " * 30_000, None, "é"), (2001, "", None, "void")]
    return [*rows, *((*row, None, "a") for row in make_edge_case_rows(3000))]


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes.keys() - capped)
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return allocations | capped
        capped |= newly_capped


def assert_mix_matches_target(plan: list, texts: list[tuple]) -> None:
    sizes, allocated = Counter(), Counter()
    for text, source in texts:
        sizes[source] += len(words(text))
    expected = targets(sizes)
    for row in plan:
        allocated[row.source] += row.taken
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(row.copies * row.size - row.taken) <= row.size / 2
        )
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(expected[row.source]),
        )
    assert allocated == pytest.approx(expected, rel=0.01)


@pytest.fixture(scope="module")
def plan(spark) -> list:
    plan_df = plan_mix(make_documents_df(spark, make_corpus()), MIXING_CONFIG)
    assert_native_plan(plan_df)
    return plan_df.collect()


def test_apportion_matches_sainte_lague_method(spark):
    rng, rows, expected = Random(2), [], []
    for group_id in range(40):
        votes = [
            rng.choice([0, 1, 3, 3, 9, rng.randrange(10_000)])
            for _ in range(rng.randint(1, 12))
        ] + [1]
        seats, allocated = rng.choice([0, 1, 2, rng.randrange(400)]), Counter()
        for _ in range(seats):
            allocated[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
                )
            ] += 1
        rows += [(group_id, party, count, seats) for party, count in enumerate(votes)]
        expected += [
            (group_id, party, allocated[party])
            for party, count in enumerate(votes)
            if count
        ]
    votes_df = create_local_dataframe(
        spark, rows, "house int, party int, votes bigint, seats bigint"
    )
    assert collect_sorted(apportion(votes_df)) == collect_sorted(expected)


def test_each_source_meets_target_with_few_partial_documents(plan):
    assert collect_sorted(row[:2] for row in plan) == collect_sorted(
        (row[0], len(words(row[1]))) for row in make_corpus()
    )
    assert_mix_matches_target(plan, [row[1::2] for row in make_corpus()])
    num_shards = sum(
        -(-count // MIXING_CONFIG.shard_documents)
        for count in Counter(row.source for row in plan).values()
    )
    assert sum(row.taken % row.size > 0 for row in plan if row.size) <= 2 * num_shards


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, plan):
    docs_df = make_documents_df(spark, reversed(make_corpus())).repartition(5)
    mixed_df = mix_documents(docs_df, MIXING_CONFIG)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_sorted(mixed_df.select("doc_id")) == collect_sorted(
        row[:1] for row in plan for _ in range(row.copies)
    )


def test_targets_are_capped_at_max_epochs_with_named_weights(spark):
    plan_df = plan_mix(
        make_documents_df(spark, make_corpus()),
        replace(MIXING_CONFIG, weights={"Z": 1, None: 0.5}, volume=10, max_epochs=3),
    )
    for source, size, target, allocated in (
        plan_df.groupBy("source", "source_size", "target").sum("taken").collect()
    ):
        assert (
            0.99 * target <= allocated <= target == 3 * size * (source in ("Z", None))
        )


def test_single_word_source_does_not_reduce_block_size_of_other_sources(spark):
    rows = [(n, "w " * 90, None, "ab"[n % 2]) for n in range(100)] + [
        (100, "word", None, "c")
    ]
    plan_df = plan_mix(
        make_documents_df(spark, rows), MixSettings(weights=(2, 1, 1), block_tokens=64)
    )
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == {
        "a": 94 * 64,
        "b": 47 * 64,
        "c": 0,
    }


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents_df(spark, []), MIXING_CONFIG).isEmpty()


def test_query_meets_source_targets(spark, tables):
    docs = load_sample_documents(tables)
    assert_mix_matches_target(
        queries.source_mix(spark, tables).collect(), list(zip(docs.text, docs.source))
    )

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from kerfwise.llm import queries
from kerfwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from kerfwise.llm.queries_sql import EXACT_COPIES_SQL
from tests.llm.support import (
    make_documents_df,
    collect_sorted,
    lower,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, run_sql


def make_corpus() -> list[tuple]:
    texts = (
        ["Hot"] * 150
        + ["hOT"] * 150
        + ["warm"] * 120
        + [f"text {n % 400}" for n in range(480)]
    )
    texts += [
        "É",
        "é",
        "ÉA",
        "Éa",
        "LONG é " * 300_000,
        "long é " * 300_000,
        "long é " * 300_000 + "!",
    ]
    Random(1).shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(5000),
        (None, "hot"),
        (6000, "warm"),
        (6000, "warm"),
    ]


def groups() -> dict[str, tuple[int | None, int]]:
    ids_by_text = defaultdict(list)
    for doc_id, text in make_corpus():
        ids_by_text[lower(text)].append(doc_id)
    return {
        text: (max(set(doc_ids) - {None}, default=None), len(doc_ids))
        for text, doc_ids in ids_by_text.items()
    }


@pytest.mark.parametrize("counters", [1, 10, 4096])
def test_result_is_independent_of_detected_heavy_hitters(spark, counters):
    by_text = groups()
    expected = [
        (
            doc_id,
            *by_text[lower(text)],
            doc_id == by_text[lower(text)][0],
            sha256(lower(text).encode()).hexdigest(),
        )
        for doc_id, text in make_corpus()
    ]
    assert collect_sorted(
        find_exact_duplicates(make_documents_df(spark, make_corpus()), counters)
    ) == collect_sorted(expected)


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, make_corpus())
    deduplicated_df = drop_exact_duplicates(docs_df, counters=10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(keep_id, text) for text, (keep_id, _) in groups().items()]
    assert collect_sorted(
        (row.doc_id, lower(row.text)) for row in deduplicated_df.collect()
    ) == collect_sorted(expected)


def test_finds_heavy_hitters_and_exact_max_ids_with_few_counters(spark):
    digest_expr = "cast(string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN -2 ELSE id END) AS binary) AS digest"
    result_df = find_heavy_hitters(
        spark.range(0, 63_000, 1, 2).selectExpr("id AS doc_id", digest_expr),
        counters=12,
    )
    assert collect_sorted(result_df) == [(b"-1", 62_997, 21_000), (b"-2", 62_993, 6000)]


def test_empty_input_returns_empty_results(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
        and drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.exact_copies(spark, tables), run_sql(tables, EXACT_COPIES_SQL)
    )

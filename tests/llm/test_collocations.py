import re
from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from kerfwise.llm import collocations, queries, queries_sql
from kerfwise.llm.collocations import (
    MiningSettings,
    find_collocations,
    find_frequent_phrases,
)
from kerfwise.operators.layout import create_local_dataframe
from tests.llm.support import (
    make_documents_df,
    collect_sorted,
    lower,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, run_sql

MINING_CONFIG = MiningSettings(min_count=4, longest=4)


def make_corpus() -> list[tuple]:
    """Build a corpus with skewed word frequencies, fixed phrases, and a phrase repeated in only one long document."""
    rng = Random(1)
    words = [
        *(f"w{n}" for n in range(400)),
        "New York City",
        "new\tyork",
        "刀具 崩刃",
        "😀 é",
        "￿ é",
        "a b c",
    ]
    weights = [*(1 / (n + 1) for n in range(400)), *[0.05] * 6]
    separators = [*[" "] * 20, "  ", ". ", ",", "\n", "\v", "?!", ":", ";"]

    def make_text(length: int) -> str:
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, weights, k=length)
        )

    rows = [
        (n, make_text(rng.randrange(60)), rng.choice(["aa", "aa", "bb", None, "und"]))
        for n in range(400)
    ]
    rows += [
        (500, make_text(20_000) + "only here at all. " * 5, "aa"),
        (501, "ha " * 12, "cc"),
    ]
    return [*rows, *((*row, "dd") for row in make_edge_case_rows(600) * 2)]


def reference_ngram_counts(rows: list[tuple], max_length: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_length, len(words)) + 1):
                    counts[lang or "und", tuple(words[start:end])] += 1
    return counts


def reference_collocations(
    rows: list[tuple], settings: MiningSettings, top_k: int
) -> list[tuple]:
    counts = reference_ngram_counts(rows, settings.longest)
    expected = []
    for lang in {lang for lang, _ in counts}:
        candidates = {
            " ".join(ngram): count
            for (ngram_lang, ngram), count in counts.items()
            if ngram_lang == lang and ngram[1:] and count >= settings.min_count
        }
        scored = []
        for phrase, count in candidates.items():
            if not any(
                f" {phrase} " in f" {other} "
                and other != phrase
                and 2 * other_count >= count
                for other, other_count in candidates.items()
            ):
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[lang, words[:split]], counts[lang, words[split:]])
                    for split in range(1, len(words))
                ]
                score, _, left, right = min(
                    (10**6 * count * count // (x * y), split, x, y)
                    for split, (x, y) in enumerate(split_counts)
                )
                scored.append((phrase, count, left, right, counts[lang, ()], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return expected


@pytest.mark.parametrize(
    ("share", "leniency", "passes"), [(1.0, 1.0, 1), (0.4, 2.0, 4), (0.0, 1.0, None)]
)
def test_sampling_affects_number_of_passes_but_not_counts(
    spark, share, leniency, passes
):
    result_df = find_frequent_phrases(
        make_documents_df(spark, make_corpus()),
        replace(MINING_CONFIG, sample_share=share, leniency=leniency),
    )
    counts = reference_ngram_counts(make_corpus(), MINING_CONFIG.longest)
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in counts.items()
        if count >= MINING_CONFIG.min_count
    ]
    assert collect_sorted(result_df.drop("full_pass")) == collect_sorted(expected)
    assert passes in (None, result_df.agg({"full_pass": "max"}).first()[0])


def test_pass_counts_candidates_and_negative_border_with_few_false_positives(spark):
    counts = reference_ngram_counts(make_corpus(), 3)
    candidates = {phrase for phrase, count in counts.items() if count >= 6}
    candidates_df = create_local_dataframe(
        spark,
        ((lang, " ".join(words)) for lang, words in candidates),
        "lang string, phrase string",
    )
    texts_df = make_documents_df(spark, make_corpus()).selectExpr(
        "nvl(lang, 'und') AS lang", "nvl(text, '') AS text"
    )
    candidate_filter = collocations._Proposals.nothing(len(candidates)).plus(
        candidates_df
    )
    rows = collocations._count_candidate_phrases(
        texts_df, 3, 1, candidate_filter
    ).collect()
    actual = {
        (lang, tuple(re.findall("[^ ]+", phrase))): count
        for lang, phrase, count in rows
    }
    required = {
        (lang, ngram)
        for lang, ngram in counts
        if not ngram[1:] or {(lang, ngram[1:]), (lang, ngram[:-1])} <= candidates
    }
    assert actual.items() <= counts.items() and required <= actual.keys()
    assert len(actual) < 1.1 * len(required) < 0.7 * len(counts)


def test_scores_subsumed_phrases_and_ties_match_reference(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MAX_RANKED", 1)
    result_df = find_collocations(
        make_documents_df(spark, make_corpus()), 60, MINING_CONFIG
    )
    assert collect_sorted(result_df) == collect_sorted(
        reference_collocations(make_corpus(), MINING_CONFIG, 60)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count, left, right = 10**13 - 1, 10**13, 10**13
    rows = [("aa", "x y", count), ("aa", "x", left), ("aa", "y", right)]
    frequent_df = create_local_dataframe(
        spark, rows, "lang string, phrase string, occurrences bigint"
    )
    candidates_df = frequent_df.limit(1).selectExpr(
        "lang", "phrase", "occurrences AS a", "array('x', 'y') AS words"
    )
    assert (
        collocations._find_weakest_splits(candidates_df, frequent_df).first().score
        == 10**6 * count * count // (left * right)
        == 999_999
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " .\n")]])
def test_input_without_rows_or_words_returns_no_collocations(spark, rows):
    assert (
        find_collocations(
            make_documents_df(spark, rows), 10, MiningSettings(min_count=1, longest=2)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.top_collocations(spark, tables),
        run_sql(tables, queries_sql.COLLOCATIONS_SQL),
    )

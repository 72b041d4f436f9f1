from collections import Counter

import pytest

import corpus_pipeline
from kerfwise.llm.tables import store
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    load_sample_documents,
)


def test_each_stage_processes_previous_stage_output(spark, tables):
    sample = load_sample_documents(tables)
    rows = list(zip(sample.doc_id, sample.text, sample.lang, sample.source))
    unique_text = " ".join(
        sample[sample.lang == "en"].text.str.cat(sep=" ").split()[:3000:7]
    )
    duplicate_rows = [
        (5000, unique_text, "en", "a"),
        (5001, unique_text.upper(), "en", "a"),
        (5002, f"{unique_text} again", None, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            *duplicate_rows,
            (5003, "$$$ 404 $$$", "en", "a"),
            *make_edge_case_rows(6000),
        ],
    )
    expected_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, tables))
        assert docs_df.dtypes == expected_dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    language_filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage

    assert [
        id_counts.keys() & range(5000, 5004) for id_counts in id_counts_by_stage[:3]
    ] == [{5000, 5001, 5002}, {5001, 5002}, {5001}]
    assert language_filtered.keys() >= set(
        sample.doc_id
    ) and not language_filtered.keys() & {6000, 6001, 6002}
    assert (
        language_filtered > exact_deduped > near_deduped
        and len(near_deduped) > 0.8 * len(sample)
        and set(exact_deduped.values()) == {1}
    )
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) == {1, 2}
    segments_df = corpus_pipeline.pack_sequences(spark, docs_df, tables)
    assert (
        Counter(
            row.doc_id
            for row in segments_df.filter("start = 0").select("doc_id").collect()
        )
        == mixed
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="empty"),
        pytest.param(
            [(1, "only one text", "en", None), (2, None, None, None)], id="one text"
        ),
        pytest.param(
            [(1, " ".join(map("Line {}.".format, range(60_000))), None, None)],
            id="long and unlabelled",
        ),
    ],
)
def test_tiny_corpora_pass_through_all_stages(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {row[0] for row in rows[:1]}

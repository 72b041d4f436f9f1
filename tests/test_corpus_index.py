import pytest
from pyspark.errors import PySparkException
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.plans.corpus_index import CorpusIndex
from kerfwise.session import scratch_space


def make_texts_df(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts, start=1), "id bigint, text string"
    )


def test_rebuild_replaces_index_atomically(spark, tmp_path):
    def get_top_document_ids(index: CorpusIndex) -> list[int]:
        return [
            hit.document
            for hit in index.search(make_texts_df(spark, ["dull edge"]), 1).collect()
        ]

    index_dir = str(tmp_path)
    with scratch_space(spark):
        original_index = CorpusIndex.build(
            make_texts_df(spark, ["hot spindle", "dull edge"]), index_dir
        )
    with pytest.raises(PySparkException, match="unreadable"):
        CorpusIndex.build(
            spark.range(1).selectExpr(
                "id", "string(raise_error('unreadable')) AS text"
            ),
            index_dir,
        )
    assert get_top_document_ids(CorpusIndex.load(spark, index_dir)) == [2]
    CorpusIndex.build(make_texts_df(spark, []), index_dir)
    assert (
        get_top_document_ids(original_index),
        get_top_document_ids(CorpusIndex.load(spark, index_dir)),
    ) == ([2], [])
    with pytest.raises(ValueError, match="built with sketches"):
        original_index.search(make_texts_df(spark, []), 1, approximate=True)
    with pytest.raises(ValueError, match="at least one"):
        original_index.search(make_texts_df(spark, []), 0)

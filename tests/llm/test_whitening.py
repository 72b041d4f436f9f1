import numpy as np
import pandas as pd
import pytest

from kerfwise.llm import queries
from kerfwise.llm.whitening import (
    Whitening,
    fit_whitening,
    orthogonalise_columns,
    pivoted_cholesky,
)
from tests.llm.support import make_documents_df, get_physical_plan

VECTOR_SCHEMA = (
    "vec_id bigint, embedding array<double>, whitened string, vector string, n int"
)
INVALID_VECTORS = [None, [1.0, None], [np.nan, 1.0], [1.0, np.inf], [-np.inf]]


def vectors(spark, values):
    rows = (
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in enumerate(values)
    )
    return make_documents_df(spark, rows, VECTOR_SCHEMA)


def make_correlated_vectors(num_rows: int, width: int, rank: int) -> np.ndarray:
    rng = np.random.default_rng(width)
    return rng.normal(size=(num_rows, rank)) @ rng.normal(size=(rank, width))


@pytest.mark.parametrize(
    ("width", "rank"), [(1, 1), (2, 2), (9, 4), (40, 40), (65, 30)]
)
def test_cholesky_factor_is_triangular_and_orthogonalises_to_eigenvectors(width, rank):
    values = make_correlated_vectors(200, width, rank)
    gram_matrix = values.T @ values
    factor = pivoted_cholesky(gram_matrix)
    assert factor.shape == (width, rank) and list((factor == 0).sum(axis=0)) == list(
        range(rank)
    )
    assert factor @ factor.T == pytest.approx(gram_matrix)
    columns = orthogonalise_columns(factor)
    eigenvalues = (columns**2).sum(axis=0)
    assert np.sort(eigenvalues) == pytest.approx(
        np.linalg.eigvalsh(gram_matrix)[-rank:], rel=1e-9
    )
    assert gram_matrix @ columns == pytest.approx(columns * eigenvalues, abs=1e-6)


def test_fit_matches_numpy_eigendecomposition_with_large_mean(spark, tmp_path):
    values = make_correlated_vectors(500, 7, 7) + 1e7
    vectors_df = vectors(spark, [*values, *INVALID_VECTORS])
    fit_whitening(vectors_df).save(spark, f"{tmp_path}/whitening.npy")
    model = Whitening.load(spark, f"{tmp_path}/whitening.npy")
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(values.T, bias=True))
    )
    assert model.count == 500 and model.variances == pytest.approx(
        eigenvalues, rel=1e-7
    )
    assert np.abs(model.components @ eigenvectors) == pytest.approx(np.eye(7), abs=1e-6)
    whitened_df = model.whiten(vectors_df)
    assert (
        whitened_df.columns == vectors_df.columns
        and "Exchange" not in get_physical_plan(whitened_df)
    )
    actual = [row.whitened for row in whitened_df.collect()]
    assert np.cov(np.array(actual[:500]).T, bias=True) == pytest.approx(
        np.eye(7), abs=1e-7
    )
    assert actual[500:] == [None] * len(INVALID_VECTORS)
    assert model.identity_error(vectors_df) < 1e-7 and model.identity_error(
        vectors(spark, values * 2)
    ) == pytest.approx(3)


def test_whitens_dimensions_with_widely_different_scales(spark):
    vectors_df = vectors(
        spark, make_correlated_vectors(300, 5, 5) * [1e-4, 1e4, 1, 1e2, 1e-2]
    )
    model = fit_whitening(vectors_df)
    assert (
        len(model.variances) == 5
        and model.explained[-1] < 1e-17
        and model.identity_error(vectors_df) < 1e-6
    )


def test_handles_rank_deficiency_repeated_eigenvalues_and_short_vectors(spark):
    values = [
        [1.0, 0.0, 0.0, 1.0],
        [-1.0, 0.0, 0.0, -1.0],
        [0.0, 2**0.5],
        [0.0, -(2**0.5)],
        [],
    ]
    model = fit_whitening(vectors(spark, values))
    assert model.variances == pytest.approx(
        [0.8, 0.8]
    ) and model.explained == pytest.approx([0.5, 0.5])
    assert model.identity_error(vectors(spark, values)) < 1e-12


@pytest.mark.parametrize("values", [[], INVALID_VECTORS, [[]], [[1.0, 2.0]] * 3])
def test_input_without_variance_has_no_components(spark, tmp_path, values):
    vectors(spark, values).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def assert_whitening_matches_reference(spark, tables_dir: str, components: int) -> None:
    input_pdf = (
        pd.read_parquet(f"{tables_dir}/embeddings.parquet")
        .dropna(subset="embedding")
        .sort_values("vec_id")
    )
    input_pdf = input_pdf[[np.isfinite(vector).all() for vector in input_pdf.embedding]]
    quantised = np.floor(256 * np.stack(input_pdf.embedding).astype(float)).astype(
        np.int64
    )
    unique_vectors = np.unique(quantised, axis=0)
    n = len(unique_vectors)
    covariance = np.cov(unique_vectors.T, bias=True)
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :components] for array in np.linalg.eigh(covariance)
    )
    expected = (
        (quantised - unique_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )
    deviations = [
        sum(int(term) ** 2 for term in terms)
        for terms in n * quantised - unique_vectors.sum(axis=0)
    ]

    result_pdf = (
        queries.whitened_embeddings(spark, tables_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = result_pdf.whitened.to_numpy().reshape(-1, components)
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-8
    )
    assert list(result_pdf.deviation[::components]) == deviations and set(
        result_pdf.n
    ) == {n}
    assert list(result_pdf.explained[:components]) == pytest.approx(
        eigenvalues / covariance.trace(), rel=1e-9
    )
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error.max() < 1e-9
    )


def test_query_matches_reference(spark, tables):
    assert_whitening_matches_reference(spark, tables, components=4)


def test_query_fits_on_deduplicated_vectors_and_drops_invalid_rows(spark, tmp_path):
    values = [
        *make_correlated_vectors(40, 3, 3) + 5000,
        *[[5000.001, 5000.0, 4999.0]] * 60,
        [5000.002, 5000.0, 4999.0],
    ]
    vectors(spark, [*values, *INVALID_VECTORS]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_whitening_matches_reference(spark, str(tmp_path), components=3)


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    vectors(spark, [[-1e12], [], [1e12, 0.0]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())
    assert [row.deviation for row in rows] == [None, 0, None]
    assert [row.whitened**2 for row in rows] == pytest.approx([1.5, 0, 1.5])

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kerfwise.llm.fingerprints import (
    NUM_HASHES,
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.support import (
    assert_native_plan,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)

PAIR_SCHEMA = "old string, new string"


def digests(text: str | None) -> set[int]:
    hashes = [
        xxh64_intdigest(paragraph.encode(), 42)
        for paragraph in re.findall("[^\r\n]+", text or "")
    ]
    return set(np.array(hashes, np.uint64).view(np.int64).tolist())


def make_version_pair(
    rng: Random, num_shared: int, num_removed: int, num_added: int
) -> tuple[str, str]:
    paragraphs = [
        f"paragraph {rng.random()}" for _ in range(num_removed + num_shared + num_added)
    ]
    return "\n".join(paragraphs[: num_removed + num_shared]), "\r\n\r\n".join(
        reversed(paragraphs[num_removed:])
    )


def test_recovers_exact_diff_of_any_size(spark):
    rng = Random(1)
    sizes = [
        (rng.randrange(50), rng.randrange(40), rng.randrange(40)) for _ in range(150)
    ]
    pairs = [
        make_version_pair(rng, *size)
        for size in [*sizes, (20_000, 2, 1), (100, 3000, 2000)]
    ]
    pairs += [
        (None, None),
        (None, ""),
        ("", "a"),
        ("a\na\n\nb", "b\na"),
        ("é\n😀", None),
        ("a", "a"),
        ("a", "a"),
    ]
    result_df = compare_versions(
        make_documents_df(spark, pairs, PAIR_SCHEMA), "old", "new"
    )
    assert_native_plan(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(pairs) and {row.digest for row in rows} == {"clash"}
    for row in rows:
        old = digests(row.old)
        new = digests(row.new)
        diff = row.difference
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (diff.old_fingerprint == diff.new_fingerprint) == (old == new)
        assert diff.old_fingerprint.count("|") <= NUM_HASHES * DEFAULT_WIDTH
        assert diff.retries > 0 or len(old ^ new) <= NUM_HASHES * DEFAULT_WIDTH
        assert diff.retries == 0 or len(old ^ new) > 3


def test_recovers_small_diffs_from_stored_fingerprints_alone(spark):
    rng = Random(2)
    pairs_df = make_documents_df(
        spark,
        [
            make_version_pair(rng, 500, 3, 2),
            make_version_pair(rng, 5, 60, 60),
            (None, ""),
        ],
        PAIR_SCHEMA,
    )
    fingerprints_df = compare_versions(pairs_df, "old", "new").select("difference.*")
    small, large, empty = compare_fingerprints(
        fingerprints_df, "old_fingerprint", "new_fingerprint"
    ).collect()
    assert (
        tuple(small.difference) == (small.removed, small.added)
        and len(small.removed) == 3
    )
    assert large.difference is None
    assert tuple(empty.difference) == ([], [])
    incompatible_df = compare_fingerprints(
        make_documents_df(spark, [("16", "64"), (None, "16")], PAIR_SCHEMA),
        "old",
        "new",
    )
    assert [row.difference for row in incompatible_df.collect()] == [None, None]


def test_every_row_gets_a_fingerprint(spark):
    rows = fingerprint_documents(
        make_documents_df(spark, make_edge_case_rows(10))
    ).collect()
    assert [row[:2] for row in rows] == [
        (doc_id, len(digests(text))) for doc_id, text in make_edge_case_rows(10)
    ]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[3].fingerprint
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
    assert compare_versions(
        make_documents_df(spark, [], PAIR_SCHEMA), "old", "new"
    ).isEmpty()

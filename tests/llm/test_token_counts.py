import json
from random import Random
from string import ascii_lowercase

import pytest
from tokenizers import Tokenizer

from kerfwise.llm import queries, token_counts
from kerfwise.llm.merges import MergeTables, build_byte_alphabet
from kerfwise.llm.state_maps import prefix_scan
from kerfwise.llm.token_counts import CHUNK_BYTES, count_batch_tokens, count_tokens
from kerfwise.llm.transducer import Transducer, shared_transducer
from kerfwise.llm.vocabulary import read_tokenizer
from tests.llm.support import (
    make_documents_df,
    collect_sorted,
    make_edge_case_rows,
    get_physical_plan,
    load_sample_documents,
)

TEXT_FRAGMENTS = [
    *"aaeilrstvdm'''.!-<|>/w09² \n\t\u00a0\u3000\u0085\x1c\x00İΣẞÉé\u0301\u0338刀😀\u200d\u1100\u1161\u212b",
    *[
        "'re",
        "'LL",
        "'s",
        "the",
        "ing",
        "tion",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        ".....",
    ],
]


def reference_token_counts(tokenizer_json: str, texts: list[str]) -> list[int]:
    return [
        len(encoding)
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def with_merges(tokenizer_json: str, merges: list[tuple[str, str]]) -> str:
    """Return the tokenizer JSON with the given synthetic BPE merges and a matching vocabulary."""
    spec = json.loads(tokenizer_json)
    tokens = [
        char + suffix for suffix in ("", "</w>") for char in build_byte_alphabet()
    ] + list(map("".join, merges))
    model = {
        "vocab": {
            token: token_id for token_id, token in enumerate(dict.fromkeys(tokens))
        },
        "merges": merges,
    }
    return json.dumps(
        spec
        | {"model": spec["model"] | model, "added_tokens": [], "post_processor": None}
    )


@pytest.mark.parametrize("chunk_bytes", [1, 3, 7, 2048])
def test_counts_match_reference_regardless_of_chunk_boundaries(tokenizer, chunk_bytes):
    rng = Random(chunk_bytes)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += [
        unit * count
        for unit in ("a", "ha", "!", "😂", "'")
        for count in (*range(40), 501)
    ]
    assert count_batch_tokens(
        texts, shared_transducer(tokenizer), chunk_bytes
    ) == reference_token_counts(tokenizer, texts)


def test_counts_match_reference_for_concatenated_tokens_and_unicode(tokenizer):
    rng = Random(1)
    tokens = sorted(
        token.removesuffix("</w>")
        for token in Tokenizer.from_str(tokenizer).get_vocab()
    )
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 3))) for _ in range(8000)]
    texts += [
        f"a{chr(code_point)}{chr(code_point)}\u0323'd"
        for code_point in range(0, 0x32000, 11)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert count_batch_tokens(
        texts, Transducer(tokenizer), 2048
    ) == reference_token_counts(tokenizer, texts)


def test_skips_merge_preempted_by_higher_priority_merge(tokenizer):
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("a", "bc"),
        ("ab", "c"),
        ("abc", "abc"),
        ("a", "a"),
        ("aa", "a"),
        ("c", "a</w>"),
    ]
    tokenizer_json = with_merges(tokenizer, merges)
    rng = Random(3)
    texts = [
        "".join(rng.choices(["a", "b", "c", "abc"], k=rng.randrange(12)))
        for _ in range(2000)
    ]
    assert count_batch_tokens(
        texts, Transducer(tokenizer_json), 5
    ) == reference_token_counts(tokenizer_json, texts)


@pytest.mark.parametrize(
    "units",
    [
        ascii_lowercase,
        list(map(chr, range(0x4E00, 0x5E00))),
        "a",
        "!",
        "😂",
        ["ha"],
        "—",
    ],
    ids=["latin", "chinese", "letter", "mark", "emoji", "syllable", "dash"],
)
def test_chunk_processing_is_vectorized_for_text_without_whitespace(
    tokenizer, monkeypatch, units
):
    batch_sizes = []
    original_extend = MergeTables.extend

    def spy_extend(merge_tables, last, positions):
        batch_sizes.append(len(positions))
        original_extend(merge_tables, last, positions)

    monkeypatch.setattr(MergeTables, "extend", spy_extend)
    texts = ["x7q" + "".join(Random(4).choices(units, k=200_000))]
    assert count_batch_tokens(
        texts, shared_transducer(tokenizer), CHUNK_BYTES
    ) == reference_token_counts(tokenizer, texts)
    assert len(batch_sizes) < 10 * CHUNK_BYTES
    assert sum(batch_sizes) < 1.5 * len(texts[0].encode())


def test_prefix_scan_matches_sequential_composition():
    rng = Random(2)
    for length in range(1, 20):
        state_maps = [
            {state: (rng.randrange(3), rng.randrange(9)) for state in range(3)}
            for _ in range(length)
        ]
        state, total = 1, 0
        for state_map, prefix in zip(state_maps, prefix_scan(state_maps), strict=True):
            state, total = state_map[state][0], total + state_map[state][1]
            assert prefix[1] == (state, total)


def test_counts_edge_case_rows_without_shuffle(spark, tokenizer):
    rows = [
        *make_edge_case_rows(10),
        (1, "It's a long text. " * 40_000),
        (2, "刀具崩刃" * 5000),
    ]
    texts = [text or "" for _, text in rows]
    counts_df = count_tokens(make_documents_df(spark, rows), tokenizer)
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = zip(
        (row[0] for row in rows),
        (len(text.encode()) for text in texts),
        reference_token_counts(tokenizer, texts),
    )
    assert collect_sorted(counts_df) == collect_sorted(expected)
    assert count_tokens(make_documents_df(spark, []), tokenizer).isEmpty()


def assert_counts_match_reference(
    spark, rows: list[tuple], tokenizer_json: str, **size_options: int
) -> None:
    texts = [text or "" for _, text in rows]
    expected = zip(
        (row[0] for row in rows),
        (len(text.encode()) for text in texts),
        reference_token_counts(tokenizer_json, texts),
    )
    assert collect_sorted(
        count_tokens(make_documents_df(spark, rows), tokenizer_json, **size_options)
    ) == collect_sorted(expected)


@pytest.fixture
def stored_tables(monkeypatch) -> list:
    stored_dfs = []
    original_store = token_counts.store

    def spy_store(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(token_counts, "store", spy_store)
    return stored_dfs


def test_counts_match_reference_regardless_of_span_boundaries(spark, tokenizer):
    rng = Random(5)
    rows = [
        (index % 50 or None, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))))
        for index in range(120)
    ]
    assert_counts_match_reference(
        spark,
        [*rows, *rows[:5], (7, None)],
        tokenizer,
        chunk_bytes=16,
        span_characters=11,
    )


def test_long_text_is_split_across_tasks_and_mapped_once(
    spark, tokenizer, stored_tables
):
    text = (
        "".join(Random(6).choices(ascii_lowercase, k=150_001))
        + "!" * 150_003
        + " It's a long text." * 9000
    )
    assert_counts_match_reference(spark, [(1, text)], tokenizer, span_characters=30_001)
    _, state_maps_df = stored_tables
    assert len(state_maps_df.inputFiles()) > 1
    assert state_maps_df.select("span").distinct().count() == 16


def test_spans_are_recomputed_when_start_states_are_mispredicted(
    spark, tokenizer, stored_tables, monkeypatch
):
    original_count = token_counts._count_across_spans

    def count_with_short_lookback(spans_df, *args):
        return original_count(
            spans_df.selectExpr("* EXCEPT (before)", "right(before, 3) AS before"),
            *args,
        )

    monkeypatch.setattr(token_counts, "_count_across_spans", count_with_short_lookback)
    assert_counts_match_reference(
        spark, [(1, "!" * 700), (2, "We'll see. " * 60)], tokenizer, span_characters=201
    )
    assert len(stored_tables) > 2


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(
            make_documents_df(spark, []), read_tokenizer(spark, "byte_bpe_50k.json")
        )


def test_query_matches_reference_tokenizer(spark, tables, tokenizer):
    docs = load_sample_documents(tables)
    counts = reference_token_counts(tokenizer, docs.text.tolist())
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(docs.doc_id, docs.text, counts)
    ]
    assert collect_sorted(queries.document_tokens(spark, tables)) == collect_sorted(
        expected
    )

from collections import Counter
from itertools import groupby, pairwise
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerfwise.llm import packing, queries
from kerfwise.llm.batches import Words
from kerfwise.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from kerfwise.llm.vocabulary import Encoder, read_tokenizer
from tests.llm.support import (
    make_documents_df,
    collect_sorted,
    make_edge_case_rows,
    get_physical_plan,
    load_sample_documents,
)

PACKING_CONFIG = PackingSettings(window=100, end_id=2, shard_bytes=20_000)


def make_corpus(tables: str) -> list[tuple]:
    texts = [
        *load_sample_documents(tables).text[:40],
        "no sentence ends " * 3000,
        "a<|endoftext|>b it's E\u0301 \u3000.",
    ]
    return [*enumerate(texts), *make_edge_case_rows(100), (3, texts[3])]


def test_the_queue_finds_the_cheapest_cuts():
    random = Random(1)
    for _ in range(300):
        positions = np.cumsum(
            [0, *random.choices(range(1, 21), k=random.randint(1, 40))]
        ).tolist()
        penalties = dict(zip(positions, random.choices([0, 3, 50], k=len(positions))))
        cheapest = {0: 0}
        for end in positions[1:]:
            within_reach = (start for start in cheapest if end - start <= 20)
            cheapest[end] = penalties[end] + min(
                cheapest[start] + 20 - (end - start) for start in within_reach
            )
        cuts = find_optimal_cuts(positions, list(penalties.values()), 20)
        assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 20
        assert (
            sum(penalties[end] + 20 - (end - start) for start, end in pairwise(cuts))
            == cheapest[positions[-1]]
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_the_sequences_spell_out_all_documents_in_order(spark, tables, name):
    definition = read_tokenizer(spark, name)
    rows = make_corpus(tables)
    seen = Counter()
    laid_out = []
    library = Tokenizer.from_str(definition)
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        laid_out.append((seen[doc_id], doc_id is not None, doc_id, ids))
        seen[doc_id] += 1
    expected = [
        (doc_id, copy, *item, len(ids))
        for copy, _, doc_id, ids in sorted(laid_out)
        for item in enumerate(ids)
    ]

    pieces = (
        pack_documents(make_documents_df(spark, rows), definition, PACKING_CONFIG)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    found = [
        (piece.doc_id, piece.copy, *item, piece.doc_tokens)
        for piece in pieces
        for item in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ]
    assert found == expected and len({piece.sequence_id >> 32 for piece in pieces}) > 3
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths, totals = zip(
            *((piece.offset, piece.length, piece.sequence_tokens) for piece in sequence)
        )
        assert [*offsets, *set(totals)] == [0, *np.cumsum(lengths)] and totals[
            0
        ] <= PACKING_CONFIG.window


def test_cuts_prefer_document_ends_and_then_sentence_ends(spark, tokenizer):
    sentence = "one two three four. "
    rows = [(1, sentence), (2, sentence * 2), (3, sentence * 5)]
    pieces = pack_documents(
        make_documents_df(spark, rows), tokenizer, PackingSettings(window=16, end_id=2)
    )
    assert collect_sorted(pieces.select("sequence_id", "doc_id", "length")) == [
        (0, 1, 6),
        (1, 2, 11),
        (2, 3, 15),
        (3, 3, 11),
    ]


def test_the_layout_of_the_rows_does_not_matter(spark, tables, tokenizer):
    first = make_documents_df(spark, make_corpus(tables))
    second = make_documents_df(spark, make_corpus(tables)[::-1]).repartition(5)
    assert collect_sorted(
        pack_documents(first, tokenizer, PACKING_CONFIG)
    ) == collect_sorted(pack_documents(second, tokenizer, PACKING_CONFIG))


def test_a_task_may_hold_many_shards_and_batches(spark, tokenizer, monkeypatch):
    docs = spark.range(-11_000, 11_000).selectExpr(
        "id * 400000000000000 AS doc_id", "'text ' || id AS text"
    )
    expected = collect_sorted(pack_documents(docs, tokenizer, PACKING_CONFIG))
    monkeypatch.setattr(packing, "MAX_TASKS", 2)
    pieces = pack_documents(docs, tokenizer, PACKING_CONFIG)
    assert get_physical_plan(pieces).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(pieces)
    assert collect_sorted(pieces) == expected


def test_every_copy_of_a_much_repeated_row_is_packed(spark, tokenizer):
    docs = make_documents_df(spark, [(7, "once more " * 20)] * 500 + [(8, "twice")] * 2)
    pieces = (
        pack_documents(docs, tokenizer, PACKING_CONFIG)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [(piece.copy, piece.doc_id) for piece in pieces] == sorted(
        [*((n, 7) for n in range(500)), (0, 8), (1, 8)]
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, tokenizer):
    rows = [(1, "a " * 3), (2, "a " * 3), (3, "a " * 6)]
    pieces = pack_documents(
        make_documents_df(spark, rows), tokenizer, PackingSettings(window=10, end_id=2)
    )
    sequences = (
        assemble_sequences(pieces, window=10, pad_id=9).orderBy("sequence_id").collect()
    )
    (a,) = Tokenizer.from_str(tokenizer).encode("a").ids
    found = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets, row.padding)
        for row in sequences
    ]
    assert found == [([a, a, a, 2] * 2, [0, 4], 0), ([a] * 6 + [2, 9, 9, 9], [0], 3)]


def test_tables_without_rows_or_words(spark, tokenizer):
    assert pack_documents(
        make_documents_df(spark, []), tokenizer, PACKING_CONFIG
    ).isEmpty()
    assert collect_sorted(
        pack_documents(
            make_documents_df(spark, [(1, None)]), tokenizer, PACKING_CONFIG
        ).select("ids")
    ) == [(b"\2\0\0\0",)]


def test_the_query_checksums_the_library_ids_and_pads_little(spark, tables, tokenizer):
    docs = load_sample_documents(tables)
    pieces = queries.packed_pieces(spark, tables).collect()
    encoded = Tokenizer.from_str(tokenizer).encode_batch(
        docs.text.tolist(), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs.doc_id, encoded)
    }
    assert all(
        piece.ids_crc32 == crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    tokens = sum(piece.length for piece in pieces)
    assert (
        tokens
        == sum(map(len, ids.values()))
        > 0.97 * 4096 * len({piece.sequence_id for piece in pieces})
    )


def test_words_are_encoded_alike_when_their_cache_overflows(tokenizer, monkeypatch):
    monkeypatch.setattr("kerfwise.llm.vocabulary.MAX_CACHED_WORDS", 30)
    random = Random(7)
    encoder = Encoder(tokenizer)
    library = Tokenizer.from_str(tokenizer)
    for count in (20, 20, 50, 0, 20, 20):
        text = " ".join(f"w{random.randrange(80)}" for _ in range(count))
        assert (
            encoder.encode(pa.array([text])).ids.tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_texts_are_encoded_alike_in_slices_and_from_many_lots_of_words(
    spark, monkeypatch, name
):
    random = Random(7)
    definition = read_tokenizer(spark, name)
    texts = [
        " ".join(
            f"w{random.randrange(300)}{random.choice(',.')}" for _ in range(n % 17)
        )
        for n in range(90)
    ]
    expected = Encoder(definition).encode(pa.array(texts))
    for setting, value in {
        "SLICE_BYTES": 100,
        "LOT_WORDS": 20,
        "MAX_CACHED_WORDS": 150,
    }.items():
        monkeypatch.setattr(f"kerfwise.llm.vocabulary.{setting}", value)
    found = Encoder(definition).encode(
        pa.chunked_array([texts[:1], texts[1:40], [], texts[40:]])
    )
    assert all(map(np.array_equal, found, expected))


def test_a_large_shard_is_split_into_words_a_few_megabytes_at_a_time(
    tokenizer, monkeypatch
):
    texts = pa.array(["one two three four. " * 100] * 8000)
    sizes = []
    split = Words.of
    monkeypatch.setattr(
        Words, "of", lambda some: sizes.append(some.nbytes) or split(some)
    )
    encoded = Encoder(tokenizer).encode(texts)
    assert (
        np.array_equal(encoded.offsets, 500 * np.arange(8001)) and max(sizes) < 4 << 20
    )

"""Test that packing preserves all tokens, respects capacity, and is close to optimal."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.corpus import tokenizer_file
from blotter.llm.packing import assemble_sequences, best_fit, pack_pieces, packed_pieces
from blotter.llm.tokenizing import (
    Encoder,
    WordEncoder,
    load_tokenizer,
    tokenize_and_split,
)
from blotter.session import create_small_df
from tests.llm.made_up import make_corpus_df, make_edge_case_documents, read_sample_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aZ éÉßΣİ7'.,!<\t\n\x1c\xa0\u0301路😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return load_tokenizer(vocabulary)


def encode_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length or 0
    return list(lengths.values())


def pack_lengths(spark, rows, **options):
    pieces_df = create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")
    conflicting_df = pieces_df.selectExpr(
        "*", "'extra' AS size", "'extra' AS bin", "'extra' AS offset"
    )
    packed_rows = pack_pieces(conflicting_df, capacity=100, **options).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*row, "extra", "extra") for row in rows]
    )
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths, default=0) <= 100
    return lengths


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_word_encoder_matches_full_text_encoder(tokenizer, texts):
    texts = pa.array(["skipped", *texts])[1:]
    assert WordEncoder(tokenizer).encode(texts) == Encoder(tokenizer).encode(texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(load_tokenizer(tokenizer_file("byte_bpe_50k.json")))


def test_best_fit_selects_fullest_bin_with_capacity():
    assert best_fit([7, 4, 4, 2, 3], 10) == ([0, 1, 1, 1, 0], [0, 0, 4, 8, 7])
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([11], 10)


def test_merges_underfilled_bins_hierarchically(spark):
    rng = random.Random(2)
    lengths = pack_lengths(
        spark, [(n, 0, rng.randint(1, 6)) for n in range(800)], group_items=8
    )
    assert len(lengths) <= 1.15 * sum(lengths) / 100


def test_terminates_on_unmergeable_bins_and_preserves_duplicates(spark):
    rows = [(1, 0, 60)] * 50 + [(None, None, None)]
    assert pack_lengths(spark, rows, group_items=8) == [60] * 50


def test_handles_empty_input(spark):
    assert pack_lengths(spark, []) == []


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    rows = make_edge_case_documents()
    pieces_df = tokenize_and_split(
        make_corpus_df(spark, rows), vocabulary, 1, 512, by_word=True
    )
    unpacked, expected = [], []
    for row in assemble_sequences(pack_pieces(pieces_df, 512)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        unpacked += zip(row.doc_ids, (part.tolist() for part in parts))
    for doc_id, text, *_ in rows:
        ids = encode_token_ids(tokenizer, text)
        expected += [
            (doc_id, ids[start : start + 512]) for start in range(0, len(ids), 512)
        ]
    assert_same_rows(unpacked, expected)


def test_packs_sample_corpus_losslessly_and_near_optimally(
    spark, sample_dir, tokenizer
):
    expected = []
    for row in read_sample_rows(sample_dir):
        ids = np.array(encode_token_ids(tokenizer, row["text"]), "<u4")
        for piece, part in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (row["doc_id"], piece, 4096 * piece, len(part), zlib.crc32(part))
            )
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1

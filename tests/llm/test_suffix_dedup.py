"""Test suffix array deduplication against a brute-force sliding-window reference."""

import hashlib
import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import suffix_dedup, suffix_runs
from blotter.llm.suffix_dedup import remove_duplicate_spans, repeated_passage_removal
from tests.llm.made_up import (
    make_corpus_df,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def brute_force_dedup(texts, width=50):
    """Yield (removed spans, remaining bytes) per text, removing windows seen in earlier texts."""
    seen = set()
    for data in (text.encode() for text in texts):
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removed = np.zeros(len(data), bool)
        for i in (i for i, window in enumerate(windows) if window in seen):
            removed[i : i + width] = True
        seen.update(windows)
        boundaries = np.flatnonzero(np.diff(np.r_[False, removed, False])).reshape(
            -1, 2
        )
        yield list(map(tuple, boundaries.tolist())), bytes(
            itertools.compress(data, ~removed)
        )


def assert_matches_brute_force(spark, texts, width=50, **options):
    rows = remove_duplicate_spans(documents(spark, texts), width, **options).collect()
    actual = [(list(map(tuple, row.spans)), bytes(row.kept)) for row in sorted(rows)]
    assert actual == list(brute_force_dedup(texts, width))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", min_size=12, max_size=60), min_size=1, max_size=8),
    st.data(),
)
def test_radix_sort_finds_duplicate_windows(texts, data):
    width = data.draw(st.integers(1, 12))
    chunk = [(doc_id, 0, text.encode()) for doc_id, text in enumerate(texts)]
    runs = suffix_runs.split_into_runs(
        chunk, width, data.draw(st.integers(1, width)), buckets=3
    )
    removed = set()
    for _, *block in suffix_runs.serialize_runs(runs, suffix_runs.TAG_BITS):
        for spans in suffix_runs.find_duplicate_windows(
            suffix_runs.deserialize_runs([block]), width
        ):
            removed |= {
                (doc, pos) for doc, *span in zip(*spans) for pos in range(*span)
            }
    expected = enumerate(spans for spans, _ in brute_force_dedup(texts, width))
    assert removed == {
        (doc, pos) for doc, spans in expected for a, b in spans for pos in range(a, b)
    }


def test_window_is_exactly_50_bytes_and_never_crosses_documents(spark):
    passage = "".join(map(chr, range(33, 127)))
    texts = [
        passage[:30],
        passage[30:60],
        passage[:60],
        f"é{passage[:49]}é",
        f"é{passage[1:51]}é",
    ]
    assert_matches_brute_force(
        spark, [*texts, passage[40:] * 2, passage, "x" * 300, "x" * 49, "xy" + "x" * 50]
    )


def test_skewed_buckets_are_split_in_later_rounds_without_data_loss(spark, monkeypatch):
    original_sort = suffix_dedup._sort_suffixes
    sort_calls = []
    monkeypatch.setattr(
        suffix_dedup,
        "_sort_suffixes",
        lambda *args: sort_calls.append(args) or original_sort(*args),
    )
    monkeypatch.setattr(suffix_dedup, "FAN_OUT_BITS", 3)
    monkeypatch.setattr(suffix_runs, "CHUNK_BYTES", 1500)
    phrase = " Licensed under the usual terms "
    texts = [
        generate_text(n % 400, 6) + phrase + generate_text(n % 500, 6, "south")
        for n in range(900)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, generate_text(1, 900), generate_text(2, 9) + generate_text(1, 900)],
        bucket_suffixes=1500,
    )
    assert len(sort_calls) > 1


def test_handles_edge_case_rows(spark):
    split_character_docs = [
        make_document(8, "é" * 24 + "aè"),
        make_document(9, "!" + "é" * 24 + "aé!"),
    ]
    rows = remove_duplicate_spans(
        make_corpus_df(spark, make_edge_case_documents() + split_character_docs)
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert sorted(row.doc_id for row in rows) == [1, 2, 3, 4, 5, 5, 6, 7, 8, 9]
    assert (by_id[1].n_bytes, by_id[1].text, by_id[5].spans, by_id[4].spans) == (
        0,
        "",
        [],
        [],
    )
    assert (by_id[9].kept, by_id[9].text) == (b"!\xa9!", "!!")
    assert (by_id[7].lang, by_id[7].bucket) == ("south", "extra")


def test_handles_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    ]
    actual = sorted(repeated_passage_removal(spark, sample_dir).collect())
    for row, text, (spans, remaining_bytes) in zip(
        actual, texts, brute_force_dedup(texts), strict=True
    ):
        size = len(text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert row[1:] == (size, size - len(remaining_bytes), len(spans), digest)


def test_rejects_zero_window_width(spark):
    with pytest.raises(ValueError, match="width"):
        remove_duplicate_spans(documents(spark, []), width=0)

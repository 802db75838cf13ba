"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.simhash import (
    block_masks,
    link_similar_fingerprints,
    group_near_duplicates,
    simhash_components,
)
from blotter.session import create_small_df
from tests.llm.made_up import (
    make_corpus_df,
    make_document,
    documents,
    make_edge_case_documents,
    read_sample_rows,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(adjacency):
    """Label each node of an adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def build_hamming_adjacency(fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4


@settings(max_examples=60, deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 2**30))
def test_similar_fingerprints_match_under_at_least_one_mask(differing_bits, num_cells):
    difference = sum(1 << bit for bit in differing_bits)
    assert any(difference & mask == 0 for mask in block_masks(4, num_cells))


@pytest.mark.parametrize(("tile_size", "cell_size"), [(2048, 16_384), (16, 200)])
def test_tiled_comparison_matches_brute_force_components(spark, tile_size, cell_size):
    rng = np.random.default_rng(1)
    fingerprints = [0, 2**64 - 1, *rng.integers(0, 2**64, 30, np.uint64).tolist()]
    for _ in range(1200):
        parent = (
            fingerprints[2]
            if rng.random() < 0.4
            else fingerprints[rng.integers(len(fingerprints))]
        )
        fingerprints.append(
            parent ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(2, 7), False))
        )
    fingerprints = sorted(set(fingerprints))
    node_index = {
        value: i
        for i, value in enumerate(np.array(fingerprints, "u8").view("i8").tolist())
    }

    distinct_df = create_small_df(spark, zip(node_index), "fingerprint bigint")
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    for a, b in link_similar_fingerprints(
        distinct_df, len(fingerprints), 4, tile_size, cell_size
    ).collect():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = True
    assert reference_connected_components(adjacency) == reference_connected_components(
        build_hamming_adjacency(fingerprints)
    )


def test_handles_edge_case_rows(spark):
    case_variants = [
        make_document(8, "Été A\vb"),
        make_document(9, " Été a B\r\n"),
        make_document(10, "été a\xa0b"),
    ]
    rows = make_edge_case_documents() + case_variants
    groups = sorted(group_near_duplicates(make_corpus_df(spark, rows)).collect())
    assert [row.fingerprint % 2**64 for row in groups] == [
        plain_simhash(r[1]) for r in rows[1:]
    ]
    assert [row.component_id for row in groups] == [1, 1, 1, 4, 5, 5, 6, 7, 8, 8, 10]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample_dir):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir))
    )
    fingerprints = list(map(plain_simhash, texts))
    components = (
        ids[i]
        for i in reference_connected_components(build_hamming_adjacency(fingerprints))
    )
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert sorted(simhash_components(spark, sample_dir).collect()) == list(expected)

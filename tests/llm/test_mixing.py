"""Test that source mixing meets its targets with equal-sized, evenly interleaved blocks."""

from collections import Counter, defaultdict

import pytest

from blotter.llm.mixing import (
    mix_with_cyclic_weights,
    mix_sources,
    mixed_words,
    compute_source_targets,
)
from blotter.session import create_small_df
from tests.llm.made_up import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    read_sample_rows,
)

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_allocation(sizes, weights):
    """Compute targets by iteratively capping at 3x source size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * rate > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_caps_small_sources_and_redistributes_excess(spark):
    sizes = {
        "tiny": 10,
        "small": 600,
        "empty": 0,
        "large": 5000,
        None: 900,
        "unweighted": 50,
    }
    weights = {"tiny": 5.0, "small": 2.0, "empty": 1.0, "large": 1.0, None: 1.0}
    targets_df = compute_source_targets(
        create_small_df(spark, [(0, *row) for row in sizes.items()], SIZES_SCHEMA),
        create_small_df(
            spark, [*weights.items(), ("absent", 9.0)], "source string, weight double"
        ),
    )
    expected = reference_allocation(sizes, weights) | {"unweighted": 0}
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )
    assert expected["small"] == 1800


def test_blocks_are_equal_sized_and_every_prefix_matches_weights(spark):
    rows = [(n, "ab"[n % 2] if n % 5 else None, n % 37) for n in range(600)]
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size
    targets = {"a": 1000, "b": 5000, None: 3 * source_sizes[None]}
    targets_df = create_small_df(
        spark,
        [
            (source, source_sizes[source], float(target))
            for source, target in targets.items()
        ],
        "source string, source_size bigint, target double",
    )
    mixed_rows = mix_sources(
        create_small_df(spark, rows, SIZES_SCHEMA), targets_df, block_tokens=16
    ).collect()
    rerun_df = mix_sources(
        create_small_df(spark, rows[::-1], SIZES_SCHEMA).repartition(5), targets_df, 16
    )
    assert set(rerun_df.collect()) == set(mixed_rows)

    block_sizes = defaultdict(int)
    tokens_by_source = Counter()
    tokens_by_doc = Counter()
    for part in sorted(mixed_rows, key=lambda part: (part.slot, part.offset)):
        assert part.offset == block_sizes[part.slot, part.source]
        assert (
            part.epoch * rows[part.doc_id][2] + part.start == tokens_by_doc[part.doc_id]
        )
        block_sizes[part.slot, part.source] += part.length
        tokens_by_doc[part.doc_id] += part.length
        tokens_by_source[part.source] += part.length
        expected_tokens = (
            tokens_by_source.total() * targets[part.source] / sum(targets.values())
        )
        assert abs(tokens_by_source[part.source] - expected_tokens) <= 5 * 16
    assert tokens_by_source == targets
    assert sum(tokens != 16 for tokens in block_sizes.values()) <= len(targets)
    assert len(block_sizes) == len({slot for slot, _ in block_sizes})


def test_handles_edge_case_rows(spark):
    rows = sorted(
        mix_with_cyclic_weights(
            make_corpus_df(spark, make_edge_case_documents())
        ).collect()
    )
    assert [(row.doc_id, row.size, row.taken) for row in rows] == [
        *((doc_id, 0, 0) for doc_id in (1, 2, 3)),
        (4, 60_000, 61_020 - 3060),
        (5, 60, 180),
        (6, 60, 180),
        (7, 900, 2700),
    ]


def test_handles_empty_input(spark):
    assert mix_with_cyclic_weights(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_sample_rows(sample_dir)}
    rows = mixed_words(spark, sample_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {
        n: len(d["text"].split()) for n, d in docs.items()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[docs[row.doc_id]["source"]] += row.size
        sampled_sizes[docs[row.doc_id]["source"]] += row.taken
    targets = reference_allocation(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes))}
    )
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[source], targets[source])
        )
        assert row.taken <= 3 * row.size

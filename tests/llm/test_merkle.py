"""Tests for Merkle fingerprints: root hashes detect changes and subtrees locate them."""

import hashlib

import pytest
from pyspark.sql import functions as F

from blotter.llm.merkle import (
    fingerprint_documents,
    text_similarity,
    locate_edits,
    merkle_tree,
    tree_summary,
)
from blotter.session import create_small_df
from tests.llm.made_up import (
    make_corpus_df,
    make_document,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_merkle_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", line)[:32])
        if not line or leaf[0] in "01":
            sections.append("")
    return hash_node(
        "root",
        "".join(hash_node("section", leaves)[:32] for leaves in sections if leaves),
    )


def test_root_hashes_match_reference(spark):
    rows = make_edge_case_documents() + [
        make_document(8, text) for text in ("a\nb", "a\nb\n", "a\n\nb", "b\na")
    ]
    fingerprints_df = fingerprint_documents(make_corpus_df(spark, rows))
    assert "Python" not in get_physical_plan(fingerprints_df)
    actual = fingerprints_df.select("doc_id", "fingerprint").collect()
    assert_same_rows(
        actual, [(doc_id, reference_merkle_root(text)) for doc_id, text, *_ in rows]
    )
    assert len({root for _, root in actual}) == len(
        {text or "" for _, text, *_ in rows}
    )


def test_similarity_weights_shared_sentences_by_length(spark):
    cases = [
        ("same\ntext", "same\ntext", 1),
        (None, "", 1),
        ("", "other", 0),
        ("x" * 89 + "\n" + "a" * 10, "b" * 10 + "\n" + "x" * 89, 0.89),
        ("ab\ncd", "cd\nab", 0.8),
        ("Stays as is. Before", "Stays as is. After!", 0.65),
        ("x" * 256 + "a" * 63, "x" * 256 + "b" * 63, 0.8),
    ]
    pairs_df = create_small_df(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    summaries = (tree_summary(merkle_tree(F.col(name))) for name in "ab")
    actual = pairs_df.select(text_similarity(*summaries)).collect()
    assert [value for (value,) in actual] == pytest.approx([case[2] for case in cases])


def test_locates_edits_and_preserves_unchanged_section_digests(spark):
    lines = [f"line {n}" for n in range(200)]
    edited = ["new first line", *lines[:120], "changed", *lines[121:]]
    old_df = fingerprint_documents(documents(spark, ["\n".join(lines), "unchanged"]))
    new_df = fingerprint_documents(
        documents(spark, ["\n".join(edited), "unchanged", "new"])
    )
    assert_same_rows(
        locate_edits(old_df, new_df).collect(),
        [
            (0, "added", 0, 14),
            (0, "removed", 120, 8),
            (0, "added", 121, 7),
            (2, "added", 0, 3),
        ],
    )
    before, after = (
        df.where("doc_id = 0").first().tree.sections for df in (old_df, new_df)
    )
    assert (
        len({s.digest for s in before} - {s.digest for s in after})
        <= 3
        < len(before) / 4
    )


def test_sentence_lengths_sum_to_paragraph_length(spark):
    texts = [
        "",
        "a. b",
        "a.b",
        ". a!? ",
        "路。路",
        "😀" * 300,
        "a\rb",
        "x" * 256 + "." * 900,
    ]
    for row in fingerprint_documents(documents(spark, texts)).collect():
        (paragraph,) = row.tree.sections[0].paragraphs
        assert sum(sentence % 512 for sentence in paragraph.sentences) == len(
            texts[row.doc_id]
        )


def test_locates_sentence_level_edits_within_paragraph(spark):
    old_df = fingerprint_documents(documents(spark, ["Title\nOne. Two. Three."]))
    new_df = fingerprint_documents(
        documents(spark, ["Title\nZero! One. Second. Three."])
    )
    assert_same_rows(
        locate_edits(old_df, new_df, by_sentence=True).collect(),
        [(0, "added", 1, 0, 6), (0, "removed", 1, 1, 5), (0, "added", 1, 2, 8)],
    )


def test_handles_empty_input(spark):
    fingerprints_df = fingerprint_documents(documents(spark, []))
    assert (
        fingerprints_df.count()
        == locate_edits(fingerprints_df, fingerprints_df).count()
        == 0
    )

"""Test base quality metrics against a reference, and filtering decisions against labels."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm.quality import (
    document_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from blotter.session import create_small_df
from tests.llm.made_up import (
    make_corpus_df,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def reference_quality_metrics(text):
    text = (text or "").encode()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall(b"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_jensen_shannon_distance_between_histograms(spark):
    cases = [
        ([1, 3], [2, 6], 0),
        ([5, 0], [0, 1], 1),
        ([1, 1], [1], 0.5579),
        ([0], [1], None),
    ]
    pairs_df = create_small_df(
        spark, [case[:2] for case in cases], "a array<int>, b array<int>"
    )
    actual = pairs_df.select(jensen_shannon_distance(F.col("a"), F.col("b"))).collect()
    assert [value for (value,) in actual] == pytest.approx(
        [case[2] for case in cases], abs=1e-4
    )


def test_handles_edge_case_rows_and_rejects_language_outliers(spark):
    # Synthetic low-quality texts.
    outliers = [
        generate_text(10, 200).upper(),
        generate_text(11, 200).replace(" ", "$$$ "),
        generate_text(12, 200, "south"),
    ]
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\n😀\xa0<b>",
        f"{generate_text(1, 9)} b {generate_text(1, 9)}",
    ]
    rows = make_edge_case_documents() + [
        make_document(10 + n, text)
        for n, text in enumerate(outliers + repetitive_texts)
    ]
    actual = evaluate_quality(make_corpus_df(spark, rows)).collect()

    assert_same_rows(
        [row[:7] for row in actual],
        [(r[0], *reference_quality_metrics(r[1])) for r in rows],
    )
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(
        [None, 4, 5, 5, 6, 7]
    )
    by_id = {row.doc_id: row for row in actual}
    assert by_id[12].word_distance > 0.4 and not by_id[12].base_failed
    assert (
        by_id[6].word_distance
        is by_id[7].word_distance
        is by_id[13].character_distance
        is None
    )
    assert by_id[6].character_distance < 0.1


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_and_labels(spark, sample_dir):
    actual = document_quality(spark, sample_dir).collect()
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in read_sample_rows(sample_dir)
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(row.kept and row.base_failed for row in actual)

    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]

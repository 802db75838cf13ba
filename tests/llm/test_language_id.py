"""Tests for language identification: held-out accuracy and rejection of ambiguous texts."""

import zlib

import pytest

from blotter.llm.language_id import (
    identify_languages,
    predicted_languages,
    train_dictionaries,
)
from tests.llm.made_up import (
    SYLLABLES,
    make_corpus_df,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

LABELLED_DOCS = [
    make_document(n, generate_text(-n, 100, lang), lang)
    for lang in SYLLABLES
    for n in range(1, 40)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(make_corpus_df(spark, LABELLED_DOCS))


def get_predictions(docs_df, dictionaries):
    rows = identify_languages(docs_df, dictionaries).orderBy("doc_id").collect()
    assert all(0 <= row.score <= 1 for row in rows)
    return [(row.lang_pred, row.rejected) for row in rows]


def test_training_ignores_order_duplicates_ids_and_invalid_rows(spark, dictionaries):
    invalid_docs = [
        make_document(1, "words", None),
        make_document(2, None, "west"),
        make_document(3, "12", "west"),
    ]
    duplicated_docs = [
        make_document(None, text, lang) for _, text, lang, *_ in reversed(LABELLED_DOCS)
    ] * 2
    assert (
        train_dictionaries(make_corpus_df(spark, duplicated_docs + invalid_docs))
        == dictionaries
    )


def test_training_enforces_example_and_language_limits(spark):
    labelled_df = make_corpus_df(spark, LABELLED_DOCS)
    assert len(train_dictionaries(labelled_df, examples_per_language=2)["north"]) < 1100
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(labelled_df, max_languages=2)


def test_ties_are_rejected_and_broken_alphabetically(spark, dictionaries):
    tied_dictionaries = dictionaries | {"also north": dictionaries["north"]}
    docs_df = documents(
        spark,
        [generate_text(0, 80), generate_text(0, 80, "east").upper(), "12 + 34 = 46"],
    )
    assert get_predictions(docs_df, tied_dictionaries) == [
        ("also north", True),
        ("east", False),
        ("und", True),
    ]


def test_handles_edge_case_rows(spark, dictionaries):
    north, unknown = ("north", False), ("und", True)
    expected = [
        north,
        unknown,
        unknown,
        unknown,
        north,
        north,
        north,
        north,
        ("south", False),
    ]
    assert (
        get_predictions(make_corpus_df(spark, make_edge_case_documents()), dictionaries)
        == expected
    )


def test_handles_single_language_empty_model_and_empty_input(spark, dictionaries):
    docs_df = documents(spark, [generate_text(0, 80), generate_text(0, 80, "east")])
    assert get_predictions(docs_df, {"north": dictionaries["north"]}) == [
        ("north", False),
        ("north", True),
    ]
    assert (
        get_predictions(docs_df, train_dictionaries(documents(spark, [])))
        == [("und", True)] * 2
    )
    assert get_predictions(documents(spark, []), dictionaries) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    rows = predicted_languages(spark, sample_dir).collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)

"""Test that each pipeline stage applies its changes and leaves clean documents intact."""

from collections import Counter

import pytest

import corpus_pipeline
from blotter.llm.corpus import CORPUS_SCHEMAS
from blotter.session import create_small_df
from blotter.workspace import materialize
from tests.llm.made_up import (
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
)

PASSAGE = generate_text("shared", 60)
CLEAN_DOCS = [
    make_document(100 + n, generate_text(100 + n, 150, lang), lang, source)
    for n, (lang, source) in enumerate([("north", "books"), ("south", "web")] * 15)
]
DIRTY_DOCS = [
    make_document(200, CLEAN_DOCS[0][1].upper()),
    make_document(201, f"{generate_text(201, 150)}\n{PASSAGE}"),
    make_document(202, f"{PASSAGE}#{generate_text(202, 150)}"),
    make_document(203, PASSAGE),
]


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the output rows by stage. Each stage's input includes conflicting column names."""
    rows = make_edge_case_documents() + CLEAN_DOCS + DIRTY_DOCS
    rows_by_stage = {}
    expected_dtypes = create_small_df(spark, [], CORPUS_SCHEMAS["documents"]).dtypes
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, make_corpus_df(spark, rows), ""))
        assert result_df.dtypes == expected_dtypes or name == "best_fit_packing"
        rows = rows_by_stage[name] = result_df.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row[0] for row in rows)


def test_language_id_drops_unidentified_texts_and_fills_missing_labels(outputs):
    assert ids(outputs["language_id"]) == ids(CLEAN_DOCS + DIRTY_DOCS) + Counter(
        [None, 4, 5, 5, 6, 7]
    )
    assert {row.lang for row in outputs["language_id"] if row.doc_id == 6} == {"north"}


def test_near_dedup_keeps_one_document_per_group(outputs):
    assert ids(outputs["simhash_near_dedup"]) == ids(CLEAN_DOCS) + Counter(
        [4, 5, 6, 7, 201, 202, 203]
    )


def test_suffix_dedup_keeps_passage_only_in_first_document(outputs):
    by_id = {row.doc_id: row for row in outputs["suffix_array_dedup"]}
    assert [by_id[row[0]] for row in [*CLEAN_DOCS, DIRTY_DOCS[1]]] == [
        *CLEAN_DOCS,
        DIRTY_DOCS[1],
    ]
    assert (
        by_id[202] == make_document(202, "#" + generate_text(202, 150))
        and 203 not in by_id
    )


def test_mixing_upsamples_small_sources_and_packing_keeps_all_rows(outputs):
    mixed = outputs["source_mixing"]
    assert set(mixed) == set(outputs["suffix_array_dedup"])
    assert (ids(mixed)[4], ids(mixed)[100]) == (1, 3)
    assert ids(row for row in outputs["best_fit_packing"] if row.piece == 0) == ids(
        mixed
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_near_duplicates, {1, 4, 5, 6, 7}),
        (corpus_pipeline.cut_repeated_passages, {1, 2, 3, 4, 5, 6, 7}),
        (corpus_pipeline.mix_to_weights, {4, 5, 6, 7}),
        (corpus_pipeline.pack_sequences, {None, 1, 2, 3, 4, 5, 6, 7}),
    ],
)
def test_downstream_stages_handle_edge_case_rows(spark, stage, kept):
    assert (
        set(
            ids(
                stage(
                    spark, make_corpus_df(spark, make_edge_case_documents()), ""
                ).collect()
            )
        )
        == kept
    )


def test_handles_empty_input(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blotter.llm.corpus import CORPUS_SCHEMAS
from blotter.session import create_small_df

SYLLABLES = {
    "north": "th er on an re ing st wh".split(),
    "south": "ci ón ado que ll ñ as mi".split(),
    "east": "ка ро ми ну сь ще да ло".split(),
}
# Column and field names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "_place bin bucket common copies count data digest fingerprint group item keep kept key "
    "lang_pred layout offset original payload rejected row score segment sequence_id size spans "
    "start tree weight words row.size"
).split()


def generate_text(seed, num_words, lang="north"):
    """Generate deterministic text in a synthetic language, with a few sentences per line."""
    rng = random.Random(f"{lang} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 3, 5])))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def make_corpus_df(spark, rows, table_name="documents"):
    """Build a multi-partition corpus DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, CORPUS_SCHEMAS[table_name]).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def make_document(doc_id, text, lang="north", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, texts):
    """Build a documents DataFrame from the given texts, with IDs starting at 0."""
    return make_corpus_df(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty and very long texts, and duplicates."""
    duplicate_doc = make_document(5, generate_text(5, 60))
    return [
        make_document(None, generate_text(0, 60)),
        (1, None, None, None, None),
        make_document(2, ""),
        make_document(3, " \n\t"),
        make_document(4, generate_text(4, 60_000), source=None),
        duplicate_doc,
        duplicate_doc,
        make_document(6, generate_text(6, 60), lang=None),
        make_document(7, generate_text(7, 900, "south"), "south"),
    ]


def read_sample_rows(sample_dir, table_name="documents"):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()

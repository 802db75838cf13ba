"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Every stage accepts empty input. Each stage's
output is written to the shared folder before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_doc_id, read_corpus
from blotter.llm.language_id import identify_languages, train_dictionaries
from blotter.llm.mixing import mix_with_cyclic_weights
from blotter.llm.packing import tokenize_documents, pack_pieces
from blotter.llm.simhash import group_near_duplicates
from blotter.llm.suffix_dedup import remove_duplicate_spans
from blotter.workspace import create_temp_folder, temporary_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled rows, set ``lang`` to the predicted language, and drop rejected rows.

    Rows whose text is null or has no letters are dropped. Other nulls and duplicate rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    accepted = identify_languages(docs, train_dictionaries(docs)).where(
        ~F.col("rejected")
    )
    return accepted.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster.

    Null and blank texts form one cluster. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    clusters = group_near_duplicates(docs, shingle_words=4, radius=4)
    canonical_ids = clusters.where("doc_id = component_id").select("doc_id")
    return deduplicate_by_doc_id(docs.select(*DOCUMENT_COLUMNS)).join(
        canonical_ids, "doc_id", "left_semi"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more bytes found in an earlier document and recompute ``n_chars``.

    Documents that lose all their text are dropped, as are rows with a null id. Null text becomes an
    empty string and is kept. Duplicate rows have the same spans removed.
    """
    deduplicated = remove_duplicate_spans(docs.select(*DOCUMENT_COLUMNS), width=50)
    retained = deduplicated.where((F.col("text") != "") | (F.col("n_bytes") == 0))
    return retained.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, returning zero to three copies of each.

    The document that straddles a source's target is rounded to whole copies. Documents with no
    words or a null id are dropped, and rows are deduplicated by id. Null is a separate source.
    """
    allocations = mix_with_cyclic_weights(docs).where("taken > 0")
    copy_counts = allocations.select(
        "doc_id", F.expr("int(round(taken / size))").alias("copies")
    )
    sampled = deduplicate_by_doc_id(docs.select(*DOCUMENT_COLUMNS)).join(
        copy_counts, "doc_id"
    )
    replicated = sampled.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return replicated.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4096-token sequences. Null text counts as empty.

    Returns the pieces with their token ``ids``, which ``assemble_sequences`` joins into sequences.
    """
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder and return the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    folder = create_temp_folder(spark)
    for name, stage in STAGES:
        # Delete each stage's intermediate data as soon as its output is written.
        with temporary_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Table schemas and shared helpers for text corpus operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.spreading import repartition_if_small

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_INPUT_BYTES_PER_CORE = 3 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    df = spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df, bytes_per_core=_SMALL_INPUT_BYTES_PER_CORE)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def null_to_empty(column: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def select_document_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded text as ``data``, dropping rows with a null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").cast("binary").alias("data"),
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``: the first in descending order of the other columns."""
    sort_columns = [F.desc(name) for name in docs.columns if name != "doc_id"]
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*sort_columns)
    )
    ranked = docs.where(F.col("doc_id").isNotNull()).withColumn("_place", row_number)
    return ranked.where("_place = 1").drop("_place")

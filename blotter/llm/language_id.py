"""Compression-based language identification.

Each language is modelled as a zstandard raw-content dictionary of example text. The input is
compressed with every dictionary, and the smallest output determines the predicted language.
Low-margin predictions are rejected.
"""

import itertools
from collections.abc import Mapping

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import cache_per_worker
from blotter.llm.corpus import read_corpus

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 512
DICTIONARY_BYTES = 112 * 1024
MAX_LANGUAGES = 256
MIN_MARGIN = 0.02

_EXAMPLE_CHARS = 512
_COMPRESSION_LEVEL = 6
# Compress long texts in chunks, or matches within the text would outweigh dictionary matches.
_CHUNK_BYTES = 2048
# Without padding, very short texts would be stored uncompressed regardless of the dictionary.
_PADDING = bytes(32)
_LETTER_PATTERN = regex.compile(r"\p{L}")
_WHITESPACE = b"\t\n\v\f\r"
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_IGNORED_BYTES = bytes(
    b for b in range(128) if not (bytes([b]).isalpha() or bytes([b]).isspace())
)


def train_dictionaries(
    labelled_docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from the middle of up to ``examples_per_language`` texts.

    Examples are sampled by a hash of ``text``, so sampling is deterministic and duplicates count
    once. Rows with a null label or no letters are ignored. To bound the model size, raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    excerpt_start = (
        F.greatest((F.length("text") - _EXAMPLE_CHARS) / 2, F.lit(0)).cast("int") + 1
    )
    text_hash = F.xxhash64("text")
    example = F.struct(
        text_hash, F.substring("text", excerpt_start, _EXAMPLE_CHARS).alias("text")
    )
    # Sample one text per hash bucket with an aggregate, so no task processes an entire language.
    sampled = (
        labelled_docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            F.pmod(text_hash, examples_per_language).alias("place"),
            example.alias("example"),
        )
        .groupBy("lang", "place")
        .agg(F.min("example")["text"])
    )
    rows = sorted(sampled.take(max_languages * examples_per_language + 1))
    if len({lang for lang, _, _ in rows}) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {
        lang: _normalize_text(" ".join(text for _, _, text in lang_rows))[
            :dictionary_bytes
        ]
        for lang, lang_rows in itertools.groupby(rows, lambda row: row.lang)
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Classify each row's full ``text``, adding ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the fraction of bytes the best dictionary saves over the second best, or over no
    dictionary if there is only one language. Rows scoring below ``min_margin`` are marked rejected
    but keep their prediction. Ties are broken by language name. Text that is null or has no letters
    is labelled ``und`` with score 0 and rejected, as is all text if there are no dictionaries.

    Rows are classified independently, so duplicates and null ids have no effect. Existing columns
    with the three output names are replaced and all others are preserved. Empty input returns no
    rows.
    """
    get_classifier = cache_per_worker(
        docs.sparkSession, _Classifier, dict(dictionaries)
    )

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(get_classifier().classify, texts), columns=["lang_pred", "score"]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    classified = docs.withColumn("lang_pred", classify.asNondeterministic()("text"))
    language = F.col("lang_pred.lang_pred")
    score = F.col("lang_pred.score")
    return classified.withColumns(
        {
            "lang_pred": F.coalesce(language, F.lit(UNDETERMINED)),
            "score": score,
            "rejected": language.isNull() | (score < min_margin),
        }
    )


class _Classifier:
    """Language classifier backed by one prebuilt compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._unaided = _build_compressor(b"")

    def classify(self, text: str | None) -> tuple[str | None, float]:
        if not (text and self._compressors and _LETTER_PATTERN.search(text)):
            return None, 0.0
        data = _normalize_text(text)
        chunks = [
            data[i : i + _CHUNK_BYTES] + _PADDING
            for i in range(0, len(data), _CHUNK_BYTES)
        ]
        (best_size, lang), *others = sorted(
            (_compressed_size(chunks, compressor), lang)
            for lang, compressor in self._compressors.items()
        )
        baseline_size = (
            others[0][0] if others else _compressed_size(chunks, self._unaided)
        )
        return lang, max(0.0, 1 - best_size / baseline_size)


def _normalize_text(text: str) -> bytes:
    """Lowercase and encode text, dropping ASCII digits and punctuation as weak language signals."""
    return f" {text.lower()} ".encode().translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(chunks: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
    return sum(map(len, map(compressor.compress, chunks)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    dictionaries = train_dictionaries(docs.where(~F.col("held_out")))
    predictions = identify_languages(docs, dictionaries)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")

"""Filters documents by how far their character and word distributions deviate from their language's.

Each document has two histograms: one over character classes, and one over the language's most
common words. Each is compared with the mean histogram for the language by Jensen-Shannon distance.
Before that, two base rules reject very short or highly repetitive documents.

All logic uses native Spark expressions, and document text is never shuffled.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.corpus import WORD_PATTERN, null_to_empty, read_corpus
from blotter.llm.expressions import array_sum, let
from blotter.operators.joins import lookup
from blotter.workspace import materialize

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
# In order: non-uppercase letters; whitespace; uppercase letters; digits and prose punctuation.
# An extra histogram bin counts all remaining characters.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\s\p{Z}]",
    r"\p{L}",
    r"""[\p{N}.,;:'"()\p{Pd}\p{Pi}\p{Pf}]""",
)
# Common words are short, so longer ones need not be counted.
_SHORT_WORD_PATTERN = r"(?<!\p{L})\p{L}{1,6}+(?!\p{L})"
_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityThresholds(NamedTuple):
    """Quality filter thresholds. A histogram below its minimum count is not checked."""

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 32
    max_character_distance: float = 0.15
    max_word_distance: float = 0.22
    min_histogram_chars: int = 100
    min_histogram_words: int = 50
    min_reference_words: int = 2000


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Score each row's full ``text`` against the reference for its ``lang`` and flag rows to keep.

    Returns ``doc_id``, the metrics from :func:`compute_base_metrics`, ``base_failed``, ``kept``,
    ``character_distance`` and ``word_distance``. Distances range from 0 to 1 and are null when the
    text or the reference has too little data. Short texts get extra tolerance for sampling noise.

    References are built from all documents that pass the base rules. A null or rare language is
    compared only with the corpus-wide character histogram. A null text has no words and fails.
    Every row is returned and counted, including duplicates and rows with a null id. Other columns
    are ignored, and empty input returns no rows.
    """
    with_references = _with_reference_histograms(
        _compute_metrics(docs, thresholds), thresholds
    )
    distances = with_references.withColumns(
        {
            "character_distance": _distance_to_reference(
                "characters", thresholds.min_histogram_chars
            ),
            "word_distance": _distance_to_reference(
                "words", thresholds.min_histogram_words
            ),
        }
    )
    # Characters within a word are highly correlated, so each word counts as only two samples.
    passes_filters = (
        ~F.col("base_failed")
        & _is_within_tolerance(
            "character_distance", thresholds.max_character_distance, "characters", 2
        )
        & _is_within_tolerance(
            "word_distance", thresholds.max_word_distance, "words", 1
        )
    )
    return distances.withColumn("kept", passes_filters).select(
        "doc_id",
        *_BASE_METRICS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def compute_base_metrics(text: Column) -> Column:
    """Return a struct of basic text statistics.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and
    ``n_repeat_words``, the words covered by word 8-grams that occur more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            F.when(
                F.size(words) > REPEAT_WINDOW,
                let(_word_ngrams(words), _count_repeated_words),
            ).otherwise(0),
        )
        return F.struct(
            *(v.cast("bigint").alias(n) for n, v in zip(_BASE_METRICS, values))
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most ``common`` short words per ``lang``, breaking ties alphabetically."""
    words = texts.where(F.col("lang").isNotNull()).select(
        "lang", F.explode(_short_words(F.col("text"))).alias("word")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = words.groupBy("lang", "word").count().withColumn("place", rank)
    top_words = ranked.where(F.col("place") <= top_n)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def jensen_shannon_distance(counts: Column, other: Column) -> Column:
    """Return the distance between histograms: 0 if proportional, 1 if disjoint, null if either is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(totals: Column) -> Column:
        def bin_divergence(a: Column, b: Column) -> Column:
            p = F.coalesce(a, F.lit(0)) / totals[0]
            q = F.coalesce(b, F.lit(0)) / totals[1]
            return (kl_term(p, q) + kl_term(q, p)) / 2

        divergence = array_sum(F.zip_with(counts, other, bin_divergence), "double")
        return F.when(
            (totals[0] > 0) & (totals[1] > 0),
            F.sqrt(F.greatest(divergence, F.lit(0.0))),
        )

    return let(
        F.array(array_sum(counts, "double"), array_sum(other, "double")),
        compute_distance,
    )


def _compute_metrics(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return materialized base metrics, ``base_failed``, and ``characters`` and ``words`` histograms."""
    texts = docs.select("doc_id", "lang", null_to_empty("text").alias("text"))
    metrics = lookup(
        texts, common_words(texts, thresholds.common_words), ["lang"], "doc_id"
    ).select(
        "doc_id",
        "lang",
        compute_base_metrics(F.col("text")).alias("base"),
        _character_counts(F.col("text")).alias("characters"),
        _word_counts(F.col("text"), F.col("common")).alias("words"),
    )
    n_words = F.col("base.n_words")
    too_repetitive = (
        100 * F.col("base.n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    other_words = F.greatest(n_words - array_sum(F.col("words")), F.lit(0))
    return materialize(metrics).select(
        "doc_id",
        "lang",
        "base.*",
        ((n_words < thresholds.min_words) | too_repetitive).alias("base_failed"),
        "characters",
        F.concat(F.array(other_words), "words").alias("words"),
    )


def _with_reference_histograms(
    metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Add the per-language reference histograms ``usual_characters`` and ``usual_words``."""
    valid_docs = metrics.where(~F.col("base_failed"))
    has_enough_words = F.sum("n_words") >= thresholds.min_reference_words
    characters = F.when(
        has_enough_words, _hellinger_mean("characters", len(CHARACTER_CLASSES) + 1)
    )
    words = F.when(
        has_enough_words, _hellinger_mean("words", thresholds.common_words + 1)
    )
    references = valid_docs.groupBy("lang").agg(
        characters.alias("usual_characters"), words.alias("usual_words")
    )
    corpus_reference = F.lit(valid_docs.agg(characters).first()[0]).cast(
        "array<double>"
    )
    return lookup(metrics, references, ["lang"], "doc_id").withColumn(
        "usual_characters", F.coalesce("usual_characters", corpus_reference)
    )


def _hellinger_mean(histogram_col: str, num_bins: int) -> Column:
    """Aggregate histograms into their size-weighted, unnormalized Hellinger mean.

    This averages the square roots of the bin proportions, since a plain sum would let a few junk
    documents skew the reference. Roots are rounded to make the result independent of row order.
    """
    total = array_sum(F.col(histogram_col))
    roots = (F.round(F.sqrt(F.get(histogram_col, i) * total)) for i in range(num_bins))
    return F.array(*(F.zeroifnull(F.sum(root.cast("bigint"))) ** 2 for root in roots))


def _distance_to_reference(histogram_col: str, min_count: int) -> Column:
    counts = F.col(histogram_col)
    reference = F.col(f"usual_{histogram_col}")
    return F.when(
        array_sum(counts) >= min_count, jensen_shannon_distance(counts, reference)
    )


def _is_within_tolerance(
    distance_col: str, threshold: float, histogram_col: str, samples_per_word: int
) -> Column:
    """Check the distance threshold, allowing twice the divergence expected from sampling noise."""
    sample_size = F.col("n_words") * samples_per_word
    sampling_noise = F.try_divide(
        F.size(histogram_col) - 1, 8 * math.log(2) * sample_size
    )
    return F.isnull(distance_col) | (
        F.col(distance_col) ** 2 <= threshold**2 + 2 * sampling_noise
    )


def _word_ngrams(words: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, non_overlapping_length))

    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    duplicate_starts = let(F.sort_array(indexed), find_duplicate_starts)
    return F.when(all_distinct, 0).otherwise(let(duplicate_starts, count_covered_words))


def _character_counts(
    text: Column, classes: tuple[str, ...] = CHARACTER_CLASSES
) -> Column:
    """Count characters per class, stripping each class in turn so later patterns scan less text."""
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"{classes[0]}+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)),
            _character_counts(rest, classes[1:]),
        ),
    )


def _short_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_SHORT_WORD_PATTERN), 0)


def _word_counts(text: Column, vocabulary: Column) -> Column:
    def count_occurrences(words: Column) -> Column:
        return F.transform(
            vocabulary, lambda word: F.size(words) - F.size(F.array_remove(words, word))
        )

    return let(_short_words(text), count_occurrences)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, distances from its language reference, and ``kept`` flag."""
    return evaluate_quality(read_corpus(spark, data_dir))

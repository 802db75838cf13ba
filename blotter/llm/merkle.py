"""Document fingerprinting with Merkle trees over paragraphs and sections.

Equal root digests mean equal texts. When roots differ, the mismatched branches locate the edits.
Each line is a paragraph. A section ends at an empty line or at a paragraph whose digest is below a
threshold (about one in eight). With this content-defined chunking, an insertion only affects its
own section. Each paragraph also stores short sentence hashes to measure how much an edit preserved.

Implemented entirely with native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import null_to_empty
from blotter.llm.expressions import array_sum, let

# Non-root SHA-256 digests are truncated to this many hex digits.
BRANCH_DIGEST_LENGTH = 32
_SECTION_BOUNDARY_THRESHOLD = "2"
# Matches cover a paragraph without gaps. Text with no terminator is split every 256 characters.
SENTENCE_PATTERN = r"[^.!?。]{1,256}[.!?。 ]{0,255}|[.!?。 ]{1,256}"
# A sentence's length is packed into these bits of its hash, because Spark intersects numeric arrays
# with a hash set but compares struct arrays pairwise.
_LENGTH_MASK = 511


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (root digest) and ``tree`` for each row's full ``text``.

    Null text is treated as empty. Rows are processed independently, so duplicates and null ids are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    trees = docs.select("doc_id", merkle_tree(F.col("text")).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def merkle_tree(text: Column) -> Column:
    """Build a struct of a text's ``root`` digest and ``sections``, treating null as empty.

    Each section has a ``digest``, the zero-based index of its ``first`` paragraph, and its
    ``paragraphs``, each with a ``digest``, ``n_chars`` and the hashes of its ``sentences``.
    """
    paragraphs = F.transform(F.split(null_to_empty(text), "\n"), _build_paragraph_node)
    return let(
        let(paragraphs, _build_sections),
        lambda sections: F.struct(
            _digest("root", F.array_join(sections["digest"], "")).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_summary(tree: Column) -> Column:
    """Reduce a tree to the ``root`` and distinct ``sentences`` used by :func:`text_similarity`."""

    def summarize(node: Column) -> Column:
        sentences = F.flatten(F.flatten(node["sections"]["paragraphs"])["sentences"])
        return F.struct(
            node["root"].alias("root"), F.array_distinct(sentences).alias("sentences")
        )

    return let(tree, summarize)


def text_similarity(left_summary: Column, right_summary: Column) -> Column:
    """Return the fraction of two texts' characters that are in shared sentences, from 0 to 1.

    Duplicate sentences count once. Each root counts as one character, so only equal texts score 1.
    """

    def dice_similarity(left: Column, right: Column) -> Column:
        return (
            2
            * _total_chars(F.array_intersect(left, right))
            / (_total_chars(left) + _total_chars(right) + 2)
        )

    def compare_summaries(pair: Column) -> Column:
        similarity = dice_similarity(pair[0]["sentences"], pair[1]["sentences"])
        return F.when(pair[0]["root"] == pair[1]["root"], 1.0).otherwise(similarity)

    return let(F.array(left_summary, right_summary), compare_summaries)


def locate_edits(
    old: DataFrame, new: DataFrame, by_sentence: bool = False
) -> DataFrame:
    """Compute a paragraph-level diff between two outputs of :func:`fingerprint_documents`.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), the ``paragraph`` index in the
    version that contains it, and its ``n_chars``. Documents and sections with matching digests are
    skipped, and moved paragraphs are not reported. If a document is missing from one side or has a
    null id, all of its paragraphs are reported.

    With ``by_sentence``, returns one row per changed ``sentence`` instead, indexed within its
    paragraph.
    """

    def anti_join_sides(sides: list[DataFrame]) -> list[DataFrame]:
        join_keys = ["doc_id", "digest"]
        return [
            left.join(right.select(*join_keys), join_keys, "anti")
            for left, right in (sides, sides[::-1])
        ]

    roots = [
        side.selectExpr("doc_id", "tree.root AS digest", "tree") for side in (old, new)
    ]
    sections = [
        side.select("doc_id", F.inline("tree.sections"))
        for side in anti_join_sides(roots)
    ]
    paragraphs = [
        side.select("doc_id", "first", F.posexplode("paragraphs")).selectExpr(
            "doc_id", "first + pos AS paragraph", "col.*"
        )
        for side in anti_join_sides(sections)
    ]
    diffs, position_cols = anti_join_sides(paragraphs), ["paragraph"]
    if by_sentence:
        sentences = [
            side.select(
                "doc_id",
                "paragraph",
                F.posexplode("sentences").alias("sentence", "digest"),
            ).withColumn("n_chars", _sentence_length(F.col("digest")).cast("int"))
            for side in diffs
        ]
        diffs, position_cols = anti_join_sides(sentences), ["paragraph", "sentence"]
    removed, added = (
        side.select("doc_id", F.lit(change).alias("change"), *position_cols, "n_chars")
        for change, side in zip(("removed", "added"), diffs)
    )
    return removed.union(added)


def _build_paragraph_node(line: Column) -> Column:
    sentences = F.transform(
        F.regexp_extract_all(line, F.lit(SENTENCE_PATTERN), 0),
        lambda sentence: F.xxhash64(sentence).bitwiseAND(~_LENGTH_MASK)
        + F.length(sentence),
    )
    n_chars = F.length(line).alias("n_chars")
    return F.struct(
        _branch_digest("paragraph", line), n_chars, sentences.alias("sentences")
    )


def _build_sections(paragraphs: Column) -> Column:
    last_index = F.size(paragraphs) - 1

    def is_section_end(index: Column) -> Column:
        paragraph = paragraphs[index]
        is_hash_boundary = paragraph["digest"] < _SECTION_BOUNDARY_THRESHOLD
        return (index == last_index) | (paragraph["n_chars"] == 0) | is_hash_boundary

    def build_section(start: Column, end: Column) -> Column:
        # ``slice`` would copy all paragraphs for every section.
        section_paragraphs = F.transform(
            F.sequence(start, end), lambda index: paragraphs[index]
        )
        return let(
            section_paragraphs,
            lambda nodes: F.struct(
                _branch_digest("section", F.array_join(nodes["digest"], "")),
                start.alias("first"),
                nodes.alias("paragraphs"),
            ),
        )

    def split_at_boundaries(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, i: build_section(
                F.when(i > 0, ends[i - 1] + 1).otherwise(0), end
            ),
        )

    return let(
        F.filter(F.sequence(F.lit(0), last_index), is_section_end), split_at_boundaries
    )


def _digest(level: str, content: Column) -> Column:
    """Hash content with a tree-level prefix, so raw text cannot collide with a list of digests."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _branch_digest(level: str, content: Column) -> Column:
    return F.substring(_digest(level, content), 1, BRANCH_DIGEST_LENGTH).alias("digest")


def _sentence_length(sentence: Column) -> Column:
    return sentence.bitwiseAND(_LENGTH_MASK)


def _total_chars(sentences: Column) -> Column:
    return array_sum(F.transform(sentences, _sentence_length))

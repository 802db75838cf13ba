"""Extracts the main text of web pages with a site style tree (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree, where each node represents the same layout element
across pages. A node is important if it varies between pages in presentation (the sequence of its
children) or in content. Both are measured by entropy over all pages of the host. Low-importance
subtrees are the site's template and are removed from each page.

Entropy cannot detect boilerplate that varies between pages, such as rotating ads and reader
comments, and gives no signal for single-page hosts. Those cases fall back to the page's own markup.

The tree is a table with one row per node, built by aggregation, so no single task has to process
an entire host.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import arrow_schema, to_record_batch, rows_of, split_batches
from blotter.llm.corpus import null_to_empty, read_corpus
from blotter.llm.page_outline import PageOutline, stable_hash
from blotter.operators.joins import lookup
from blotter.workspace import materialize

MIN_IMPORTANCE = 0.4
# With fewer pages, identical text is not evidence of a template.
MIN_PAGES = 3
# The more styles a node has, the more its own presentation is weighted relative to its children.
ATTENUATION = 0.9

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = (
    "layout bigint, "
    "regions array<struct<node: bigint, parent: int, doubtful: boolean, titled: boolean, "
    "filled: boolean>>, "
    "styles array<struct<node: bigint, style: bigint>>, "
    "contents array<struct<node: bigint, content: bigint, chars: bigint>>"
)
_BLOCKS_SCHEMA = "page_id bigint, url string, layout bigint, blocks array<struct<region: int, text: string>>"


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. ``min_importance`` is relative to the page's most
    informative region, so an article repeated across a host is still kept.

    A page with null HTML or no main text yields an empty string. A page whose URL is null or has no
    host is classified by its markup alone. Null ids pass through, and duplicate rows are returned
    and counted once per occurrence. Other columns are ignored, and empty input yields no rows.
    """
    outlines = materialize(_parse_pages(pages, _to_outline_row, _OUTLINE_SCHEMA))
    tree = build_style_tree(outlines, max(2, min_pages))
    layout_flags = _classify_layouts(outlines, tree, min_importance)
    # Parse the pages again, which is cheaper than storing or shuffling their text.
    classified_pages = lookup(
        _parse_pages(pages, _to_blocks_row, _BLOCKS_SCHEMA),
        layout_flags,
        ["layout"],
        "page_id",
    )
    main_blocks = F.filter("blocks", lambda block: F.col("keep")[block["region"]])
    return classified_pages.select(
        "page_id", "url", F.array_join(main_blocks["text"], "\n\n").alias("text")
    )


def build_style_tree(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Compute two importance scores in [0, 1] for each ``node`` on at least ``min_pages`` pages.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the
    length-weighted mean entropy of its text blocks' distribution across pages. Logarithms use the
    node's page count as their base. ``styles`` is the number of distinct styles, and ``chars`` is
    the mean length of the node's own text per page.
    """
    page_count = F.col("count")
    style_counts = outlines.select(F.inline("styles")).groupBy("node", "style").count()
    style_stats = style_counts.groupBy("node").agg(
        F.sum(page_count).alias("pages"),
        F.count("*").alias("styles"),
        (F.sum(page_count * F.log(page_count)) / F.sum(page_count)).alias(
            "style_spread"
        ),
    )
    content_counts = (
        outlines.select(F.inline("contents"))
        .groupBy("node", "content", "chars")
        .count()
    )
    weight = page_count * F.col("chars")
    content_stats = content_counts.groupBy("node").agg(
        F.sum(weight).alias("all_chars"),
        (F.sum(weight * F.log(page_count)) / F.sum(weight)).alias("content_spread"),
    )
    return (
        style_stats.where(F.col("pages") >= min_pages)
        .join(content_stats, "node", "left")
        .select(
            "node",
            "styles",
            (1 - F.col("style_spread") / F.log("pages")).alias("presentation"),
            F.round(1 - F.col("content_spread") / F.log("pages"), 9).alias("content"),
            (F.col("all_chars") / F.col("pages")).alias("chars"),
        )
    )


def flag_main_regions(regions: list[dict], min_importance: float) -> list[bool]:
    """Flag the regions of a page whose own text is main text. Parents must precede children."""
    weights = [region["chars"] if region["filled"] else 0.0 for region in regions]
    weighted_scores = [
        weight * region["content"] for weight, region in zip(weights, regions)
    ]
    candidates = [
        index for index, region in enumerate(regions) if not region["doubtful"]
    ]
    best_index = max(
        filter(weights.__getitem__, candidates),
        key=weighted_scores.__getitem__,
        default=0,
    )
    threshold = min_importance * regions[best_index]["content"]

    # Bottom-up: a subtree's importance blends its presentation with its contents' weighted mean.
    subtree_scores = [0.0] * len(regions)
    best_path = {best_index}
    for index, region in reversed(list(enumerate(regions))):
        content_weight = math.pow(ATTENUATION, region["styles"])
        mean_score = weighted_scores[index] / weights[index] if weights[index] else 0.0
        subtree_scores[index] = (1 - content_weight) * region[
            "presentation"
        ] + content_weight * mean_score
        if index:
            weights[region["parent"]] += weights[index]
            weighted_scores[region["parent"]] += weights[index] * subtree_scores[index]
        if index in best_path:
            best_path.add(region["parent"])

    # Top-down: prune low-importance subtrees unless they contain the title or the best region.
    pruned = []
    for index, region in enumerate(regions):
        should_prune = subtree_scores[index] < threshold and not (
            index in best_path or region["titled"]
        )
        pruned.append(should_prune or index > 0 and pruned[region["parent"]])
    return [
        not (is_pruned or region["doubtful"] or region["content"] < threshold)
        for is_pruned, region in zip(pruned, regions)
    ]


def _classify_layouts(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Compute ``keep`` flags for each ``layout``. Pages with the same regions share a layout."""
    layout_regions = (
        outlines.select("layout", "regions")
        .distinct()
        .select("layout", F.posexplode("regions"))
        .select("layout", "pos", "col.*")
    )
    default_stats = {"styles": 1, "presentation": 1.0, "content": 1.0, "chars": 1.0}
    scored_regions = lookup(layout_regions, tree, ["node"], "layout").fillna(
        default_stats
    )
    region = F.struct("pos", "parent", "doubtful", "titled", "filled", *default_stats)
    layouts = scored_regions.groupBy("layout").agg(F.sort_array(F.collect_list(region)))
    ddl = "layout bigint, keep array<boolean>"
    schema = arrow_schema(ddl)

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_flags = (
                flag_main_regions(regions.as_py(), min_importance)
                for regions in batch[1]
            )
            yield to_record_batch(zip(batch[0].to_pylist(), keep_flags), schema)

    return layouts.mapInArrow(classify_partition, ddl)


def _parse_pages(pages: DataFrame, to_row: Callable[..., tuple], ddl: str) -> DataFrame:
    schema = arrow_schema(ddl)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            rows = (
                to_row(PageOutline(host, html), page_id, url, host)
                for page_id, url, host, html in rows_of(batch)
            )
            yield to_record_batch(rows, schema)

    return pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.lower(F.regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1)).alias("host"),
        null_to_empty("html").alias("html"),
    ).mapInArrow(parse_partition, ddl)


def _get_layout(page: PageOutline) -> tuple[int, list[tuple]]:
    indices_with_text = {index for index, _ in page.blocks}
    regions = [
        (
            region.node,
            region.parent,
            bool(region.doubtful),
            region.titles > 0,
            index in indices_with_text,
        )
        for index, region in enumerate(page.regions)
    ]
    return stable_hash(repr(regions)), regions


def _to_outline_row(page: PageOutline, page_id: int, url: str, host: str) -> tuple:
    if not host:
        return *_get_layout(page), [], []
    styles = [
        (region.node, stable_hash("/".join(region.style))) for region in page.regions
    ]
    contents = {
        (page.regions[index].node, stable_hash(text), len(text))
        for index, text in page.blocks
    }
    return *_get_layout(page), styles, list(contents)


def _to_blocks_row(page: PageOutline, page_id: int, url: str, host: str) -> tuple:
    return page_id, url, _get_layout(page)[0], page.blocks


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each page as plain text, with its character count."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))

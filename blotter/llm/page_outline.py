"""Parses an HTML page into a tree of layout regions and the text blocks they contain."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_LAYOUT_TAGS = _BOILERPLATE_TAGS | set(
    "article center div form header main section".split()
)
_LIST_AND_TABLE_TAGS = set("dl ol table td ul".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_LAYOUT_TAGS | _LIST_AND_TABLE_TAGS | _HEADING_TAGS) | set(
    "address blockquote caption dd details dt fieldset figcaption figure hgroup hr legend li p "
    "pre summary tbody tfoot th thead tr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate non-article content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Region:
    """A layout element. ``node`` is a hash of its path in the site's tree, stable across pages."""

    def __init__(self, node: int, parent: int, kind: str):
        self.node = node
        self.parent = parent
        self.kind = kind
        self.style, self.children = [], Counter()
        # After parsing, these four counters are rolled up to cover the whole subtree.
        self.chars = self.link_chars = self.links = self.titles = 0
        self.doubtful = False


class _OpenElement(NamedTuple):
    tag: str
    region: int
    block: int
    unread: bool


class PageOutline(HTMLParser):
    """Parse a page into ``regions`` (parents first) and ``blocks`` of ``(region index, text)``.

    A region is flagged ``doubtful`` if the page's markup suggests it is boilerplate: it has a
    boilerplate tag or keyword, consists mostly of links, or is outside the marked-up article.
    """

    def __init__(self, site: str, html: str):
        super().__init__()
        self.regions = [Region(stable_hash(site), -1, "plain")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("", 0, 0, False)]
        self._open_tags = Counter()
        self._pending = []
        self.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self.close()
        self._end_block()
        self._weigh_markup()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[self._open[-1].block].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._open[self._open[-1].block].tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        _, region_index, block_index, skip_text = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        identifiers = (
            " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
            if attr_map
            else ""
        )
        tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(identifiers)]
        skip_text |= tag in _IGNORED_TAGS or "hidden" in attr_map
        skip_text |= "style" in attr_map and bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
        )
        if tag in _BLOCK_TAGS:
            region_index = self._region_for(
                tag, tokens, attr_map.get("role"), region_index
            )
            block_index = len(self._open)
        elif not (self._open_tags["pre"] or self._open_tags["code"]):
            skip_text |= not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        self.regions[region_index].links += tag == "a"
        self.regions[region_index].titles += tag == "h1"
        self._open.append(_OpenElement(tag, region_index, block_index, skip_text))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pending.append(data)
            if self._open_tags["a"]:
                self.regions[self._open[-1].region].link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i)

    def _region_for(
        self, tag: str, tokens: list[str], role: str | None, parent_index: int
    ) -> int:
        """Return the region index for a block element, creating a new region if needed."""
        parent = self.regions[parent_index]
        label = " ".join([tag, *tokens])
        if parent.style[-1:] != [label]:
            parent.style.append(label)

        in_article = self._open_tags["article"] or self._open_tags["main"]
        is_header = (tag == "header" or "header" in tokens) and not in_article
        if tag in _HEADING_TAGS:
            return parent_index
        if tag in _BOILERPLATE_TAGS or is_header and tag == "header":
            kind = "furniture"
        elif "main" in (tag, role):
            kind = "main"
        elif tag == "form" or is_header or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens):
            kind = "suspect"
        elif (
            tag in _LAYOUT_TAGS
            or tokens
            or tag in _LIST_AND_TABLE_TAGS
            and not in_article
        ):
            kind = "article" if tag == "article" else "plain"
        else:
            return parent_index
        parent.children[label] += 1
        node = stable_hash(f"{parent.node} {label} {parent.children[label]}")
        self.regions.append(Region(node, parent_index, kind))
        return len(self.regions) - 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append((self._open[-1].region, text))
            self.regions[self._open[-1].region].chars += len(text)
        self._pending = []

    def _with_parents(self) -> Iterator[tuple[Region, Region]]:
        return ((region, self.regions[region.parent]) for region in self.regions[1:])

    def _weigh_markup(self) -> None:
        main_ancestors = set()
        for region, parent in reversed(list(self._with_parents())):
            parent.chars += region.chars
            parent.link_chars += region.link_chars
            parent.links += region.links
            parent.titles += region.titles
            is_main = (
                region.kind == "main" or region.kind == "article" and region.titles
            )
            if is_main or region in main_ancestors:
                main_ancestors.add(parent)

        for region, parent in self._with_parents():
            # Wrappers such as <div class="has-sidebar"> or a page-wide <form> are not boilerplate.
            has_most_content = (
                region.titles and 2 * region.chars > self.regions[0].chars
            )
            is_link_dense = (
                region.links > 1 and 4 * region.link_chars > 3 * region.chars
            )
            is_suspect = region.kind == "suspect" or is_link_dense and not region.titles
            is_exempt = has_most_content or region in main_ancestors
            is_boilerplate = region.kind == "furniture" or is_suspect and not is_exempt
            region.doubtful = parent.doubtful or is_boilerplate

        article_regions = self._marked_article()
        for region, parent in self._with_parents():
            if parent in article_regions:
                article_regions.add(region)
        for region in self.regions if article_regions else ():
            region.doubtful |= region not in article_regions

    def _marked_article(self) -> set[Region]:
        """Return the regions marked up as main content, or an empty set if none are reliable."""
        content_chars = sum(
            len(text) for index, text in self.blocks if not self.regions[index].doubtful
        )
        candidates = [
            region for region in self.regions if region.chars and not region.doubtful
        ]
        articles = {region for region in candidates if region.kind == "article"}
        if titled_articles := {region for region in articles if region.titles}:
            return titled_articles
        if 2 * sum(region.chars for region in articles) > content_chars:
            return articles
        return {region for region in candidates if region.kind == "main"}


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)

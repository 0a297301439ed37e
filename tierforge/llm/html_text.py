"""Extract the main text of web pages by comparing pages from the same host.

Each host's pages are hash-partitioned into cohorts of a fixed target size, and a wrapper is induced from all pages
in each cohort. Slots with constant text belong to the template. Varying slots are content, with two exceptions
that cover things like ads and reader comments: slots that the markup identifies as boilerplate, and slots outside
the subtree containing most of the varying text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.llm.batches import iter_strings
from tierforge.llm.dom import HEADINGS, Block, Node, Page, parse_page
from tierforge.llm.rows import bundle_duplicates, explode_bundles
from tierforge.llm.wrappers import Slot, align_page, merge_repeated_siblings
from tierforge.operators.skew import join_lookup
from tierforge.sources.scratch import stage

LANDMARKS = frozenset(["article", "h1", "main"])
CONTAINERS = frozenset("article center div form main section table td tr".split())
RECORD_TAGS = frozenset(["article", "div", "li"])

MAIN_BRANCH_SHARE = 0.6
# Weight multipliers for text in repeated records (e.g. comments and teasers) and for text next to the headline.
RECORD_DISCOUNT, HEADLINE_BONUS = 0.1, 4

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 48,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, the extracted ``text`` and its length ``n_chars``.

    The text is the article and its headline: one line per block, in document order, with character references
    decoded and whitespace collapsed. Null or empty HTML produces empty text. A page that is the only one from its
    host, or whose URL is null or has no host, has no constant slots, so extraction relies on markup and text
    volume. Duplicate rows are preserved, and duplicate articles are not mistaken for template text.
    """
    rows = pages.select(
        column(page_id).alias("page_id"),
        column(url).alias("url"),
        column(html).alias("html"),
    )
    with_cohorts = assign_cohorts(rows, cohort_pages)
    passthrough_cols = ["page_id", "url", "first_copy", "last_copy"]

    def extract_cohort_texts(key: tuple, cohort: pa.Table) -> pa.Table:
        cohort = cohort.sort_by(
            [(name, "ascending") for name in ("page_id", "url", "html")]
        )
        parsed = [parse_page(markup) for markup in iter_strings(cohort["html"])]
        sites = [parsed] if key[0].as_py() else [[page] for page in parsed]
        texts = pa.array(
            [text for site in sites for text in extract_site_texts(site)],
            cohort["html"].type,
        )
        return cohort.select(passthrough_cols).append_column("text", texts)

    schema = with_cohorts.select(*passthrough_cols, F.col("html").alias("text")).schema
    texts = with_cohorts.groupBy("host", "cohort").applyInArrow(
        extract_cohort_texts, schema
    )
    return explode_bundles(
        texts.withColumn("n_chars", F.length("text").cast("bigint"))
    ).drop("copy")


def assign_cohorts(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Bundle duplicate (``page_id``, ``url``, ``html``) rows and assign each bundle a ``host`` and a ``cohort``."""
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))
    bundles = bundle_duplicates(pages, ["page_id", "url"]).withColumn("host", host)
    hosts = bundles.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    cohort = F.pmod(F.xxhash64(*bundles.columns), F.coalesce("cohorts", F.lit(1)))
    return (
        join_lookup(bundles, stage(hosts.filter("cohorts > 1")), ["host"])
        .withColumn("cohort", cohort)
        .drop("cohorts")
    )


def extract_site_texts(pages: Sequence[Page]) -> list[str]:
    """Induce a wrapper from one site's pages and use it to extract each page's main text."""
    wrapper = Slot("body")
    alignments = []
    seen_signatures = set()
    for page in pages:
        merge_repeated_siblings(page.root)
        alignments.append(align_page(wrapper, page.root))
        if seen_signatures.isdisjoint(signatures := _article_signatures(page)):
            seen_signatures.update(signatures)
            for node, slot in alignments[-1].items():
                slot.observe(node)
    return [_PageFeatures(page, slots).text() for page, slots in zip(pages, alignments)]


def _article_signatures(page: Page) -> list[tuple]:
    """Return an article's deduplication keys: its body and, for near-duplicates, its titles and longest word."""
    nodes = list(_iter_content_nodes(page.root))
    headlines = tuple(
        block.text for node in nodes if node.tag == "h1" for block in node.blocks
    )
    body = tuple(
        block.text for node in nodes if node.tag != "h1" for block in node.blocks
    )
    words = " ".join(
        block.text for block in max(nodes, key=_count_non_link_chars).blocks
    ).split()
    return [body, (page.title, headlines, max(words, key=len, default=""))]


class _PageFeatures:
    """Content features of a page aligned with its site's wrapper."""

    def __init__(self, page: Page, slots: dict[Node, Slot]):
        self._page, self._slots = page, slots
        self._content = {
            node: slots[node].varying(node.blocks)
            for node in _iter_content_nodes(page.root)
        }
        self._weights, self._headed = {}, set()
        for node in reversed(self._content):
            self._weigh(node)

    def text(self) -> str:
        region = self._main_branch(self._page.root)
        trailing = {
            node
            for subtree in self._trailing_records(region)
            for node in subtree.walk()
        }
        blocks = [
            block
            for node in region.walk()
            if node not in trailing
            for block in self._content.get(node, ())
        ]
        if region not in self._headed:
            blocks += self._headline(region)
        return "\n".join(
            block.text for block in sorted(blocks, key=lambda block: block.position)
        )

    def _weigh(self, node: Node) -> None:
        """Weight a subtree by its slots' varying non-link text, averaged over pages so short articles are found too."""
        slot = self._slots[node]
        children = [child for child in node.children if child in self._content]
        avg_chars = (
            (slot.chars - slot.link_chars) / slot.pages
            if slot.pages
            else _count_non_link_chars(node)
        )
        weight = (avg_chars if self._content[node] else 0) + sum(
            self._weights[child] for child in children
        )
        self._weights[node] = weight * (RECORD_DISCOUNT if self._is_record(node) else 1)
        if (node.tag == "h1" and self._content[node]) or not self._headed.isdisjoint(
            children
        ):
            self._headed.add(node)

    def _main_branch(self, node: Node) -> Node:
        """Descend while one container dominates, stopping at an article or a node with a headline and paragraphs."""
        children = [child for child in node.children if child in self._content]
        tags_with_text = {child.tag for child in children if self._content[child]}
        if node.tag == "article" or tags_with_text >= {"h1", "p"} or not children:
            return node
        scores = self._pulls(children)
        with_headline = [
            child for child in children if child in self._headed
        ] or children
        landmarks = [
            child
            for child in children
            if child.tag == "main"
            or (child.tag == "article" and child in with_headline)
        ]
        best = max(landmarks or children, key=scores.get)
        dominates = best.tag in CONTAINERS and scores[best] > MAIN_BRANCH_SHARE * (
            sum(scores.values()) + self._own(node)
        )
        return (
            self._main_branch(best)
            if landmarks or (dominates and not self._is_part(best, children))
            else node
        )

    def _pulls(self, siblings: list[Node]) -> dict[Node, float]:
        """Score siblings by weight, boosting any that contains the headline or directly follows a standalone one."""
        scores = dict.fromkeys(siblings, 0.0)
        follows_headline = False
        for node in filter(self._weights.get, siblings):
            is_headline = all(
                descendant.tag == "h1"
                for descendant in node.walk()
                if self._content.get(descendant)
            )
            if not is_headline:
                scores[node] = self._weights[node] * (
                    HEADLINE_BONUS if follows_headline or node in self._headed else 1
                )
            follows_headline = is_headline
        return scores

    def _is_record(self, node: Node) -> bool:
        return (
            node.tag in RECORD_TAGS
            and self._slots[node].repeats
            and len(node.children) + bool(node.blocks) > 1
        )

    def _trailing_records(self, region: Node) -> Iterator[Node]:
        """Yield records, such as unmarked comments, from containers after the region's last direct child paragraph.

        A container with most of an article's varying text is treated as its body, regardless of structure.
        """
        paragraph_positions = [
            block.position
            for child in region.children
            if child.tag == "p"
            for block in child.blocks
        ]
        in_article = region.tag == "article"
        total_chars = self._varying_chars(region)
        for child in region.children if paragraph_positions else ():
            start = min(
                (block.position for node in child.walk() for block in node.blocks),
                default=0,
            )
            is_body = in_article and 2 * self._varying_chars(child) > total_chars
            if (
                child.tag in CONTAINERS
                and start > max(paragraph_positions)
                and not is_body
            ):
                # Outside an article, a lower-level heading could just be a comment author's name.
                yield from self._records(
                    child, HEADINGS if in_article else frozenset(["h2"])
                )

    def _records(self, node: Node, headings: frozenset[str]) -> Iterator[Node]:
        """Yield the outermost records under a node and siblings with the same tag and names, skipping text sections."""
        children = [
            child for child in node.children if not self._is_section(child, headings)
        ]
        record_types = {
            (child.tag, child.names) for child in children if self._is_record(child)
        }
        for child in children:
            if (child.tag, child.names) in record_types:
                yield child
            else:
                yield from self._records(child, headings)

    def _is_section(self, node: Node, headings: frozenset[str]) -> bool:
        """Return whether a subtree starts with a non-link heading (unlike a teaser) and has prose, not just a list."""
        blocks = [
            (block, descendant)
            for descendant in node.walk()
            for block in descendant.blocks
        ]
        if not blocks:
            return False
        first_block, first_node = min(blocks, key=lambda pair: pair[0].position)
        has_prose = self._is_record(node) or any(
            child.tag == "p" and self._content.get(child) for child in node.children
        )
        return (
            first_node.tag in headings
            and 2 * first_block.link_chars < len(first_block.text)
            and has_prose
        )

    def _varying_chars(self, subtree: Node) -> int:
        return sum(self._own(node) for node in subtree.walk() if node in self._content)

    def _own(self, node: Node) -> int:
        return sum(len(block.text) - block.link_chars for block in self._content[node])

    def _is_part(self, node: Node, siblings: list[Node]) -> bool:
        """Return whether a container is a section or paragraph of a text that continues in its siblings."""
        others = [
            other
            for other in siblings
            if other is not node and other.tag != "h1" and self._weights[other]
        ]
        same_type = [
            other
            for other in others
            if (other.tag, other.names) == (node.tag, node.names)
        ]
        if same_type and (
            node.names
            or node.tag == "section"
            or not any(sibling.children for sibling in (node, *same_type))
        ):
            return True
        return self._slots[node].repeats and any(
            other.tag not in CONTAINERS for other in others
        )

    def _headline(self, region: Node) -> list[Block]:
        """Find the headline when the article's content has none, e.g. because it is in a header."""

        def is_page_specific(node: Node) -> bool:
            slot = self._slots[node]
            if slot.pages > 1:
                return len(slot.values) > 1
            return node in self._content or self._page.title.startswith(
                node.blocks[0].text
            )

        region_headlines = [
            node for node in region.walk() if node.tag == "h1" and node.blocks
        ]
        if region_headlines and region.tag == "article":
            return region_headlines[0].blocks
        headlines = [
            node
            for node in self._page.root.walk()
            if node.tag == "h1" and node.blocks and is_page_specific(node)
        ]
        return headlines[0].blocks if headlines else []


def _iter_content_nodes(root: Node) -> Iterator[Node]:
    """Yield a page's nodes, parents first, skipping subtrees that the markup identifies as boilerplate.

    A boilerplate hint is ignored if the subtree wraps the main content, as a form or a "sidebar layout" can.
    """

    def collect_undeclared(node: Node) -> list[Node]:
        return (
            []
            if node.declared
            else [
                node,
                *(
                    descendant
                    for child in node.children
                    for descendant in collect_undeclared(child)
                ),
            ]
        )

    def get_subtree_stats(node: Node) -> tuple[list[str], int]:
        nodes = collect_undeclared(node)
        return [
            descendant.tag for descendant in nodes if descendant.tag in LANDMARKS
        ], sum(map(_count_non_link_chars, nodes))

    all_landmarks, total_chars = get_subtree_stats(root)

    def wraps_main_content(node: Node) -> bool:
        landmarks, chars = get_subtree_stats(node)
        if "main" in landmarks or {"article", "h1"} <= set(landmarks):
            return True
        return (
            bool(node.children)
            and landmarks == all_landmarks
            and 2 * chars > total_chars
        )

    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += [
            child
            for child in node.children
            if not child.declared and (not child.hinted or wraps_main_content(child))
        ]


def _count_non_link_chars(node: Node) -> int:
    return sum(len(block.text) - block.link_chars for block in node.blocks)

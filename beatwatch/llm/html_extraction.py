"""Extract the main text of web pages using tag-path ratios (based on Wu et al., CIKM 2013).

1. *Aggregate.* Group blocks by their tag path from the root, and sum their non-link text and punctuation counts.
2. *Fuse.* A path's score is the geometric mean of four ratios: each total per block and per container. An article
   has all its text in one container, while comments and teasers spread theirs over many.
3. *Smooth.* Headings, lists and tables score low by themselves, so paths that differ only in such content markup share
   their maximum score. A block also takes the lower of the best scores before and after it in its container.
4. *Threshold.* Select the blocks that score close to the page's maximum as its main content.

Semantic markup acts as a prior: paths through boilerplate are excluded, and if a page marks up its article, paths
outside it are down-weighted. Pages are independent, so the job runs in a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from beatwatch.llm.html_blocks import HEADINGS, CONTENT_TAGS, Block, Element, parse

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner"
    " nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager masthead"
    " footer foot contentinfo copyright disclaimer imprint"
    " sidebar side aside rail complementary widget related recommended trending share sharing social"
    " cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search"
    " comment comments commentlist reply replies respond responses discussion feedback disqus".split()
)
_HEADER_WORDS = frozenset("header head".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_FEATURE_FLAG = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile("[.,;:!?。，、！？،؟।]")

_OUTSIDE_ARTICLE_PRIOR = 0.01
_MAX_LINK_DENSITY = 0.5


class _TagPath(NamedTuple):
    """A tag path. ``region`` is the id of the path minus trailing content markup, or truncated at its article."""

    number: int
    region: int
    container: Element
    is_furniture: bool
    in_main: bool
    in_article: bool


@dataclass(slots=True)
class _TextStats:
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0
    containers: set[Element] = field(default_factory=set)

    def add(self, block: Block, container: Element) -> None:
        self.containers.add(container)
        self.n_blocks += 1
        self.n_chars += len(block.text)
        self.n_link_chars += block.n_link_chars
        self.n_marks += len(_PUNCTUATION.findall(block.text))

    @property
    def fused(self) -> float:
        text_length = self.n_chars - self.n_link_chars
        n_punctuation = self.n_marks + 1
        ratios = [
            total / count
            for total in (text_length, n_punctuation)
            for count in (self.n_blocks, len(self.containers))
        ]
        return math.prod(ratios) ** (1 / len(ratios))


def extract_main_text(
    pages: DataFrame,
    *,
    threshold: float = 0.6,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add each page's main text as ``output_col``, excluding menus, notices, adverts, forms, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space in
    document order. ``threshold`` is the minimum fraction of the page's best score that a path needs (inclusive).

    Pages are parsed in full regardless of length or depth, and malformed markup never raises. Null, empty or
    content-free pages yield an empty string. Rows are independent, so duplicates get identical results and empty input
    gives empty output. An existing ``output_col`` column is overwritten, and all others are preserved.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", threshold) for page in batch],
            pa.string(),
        )

    return pages.withColumn(output_col, extract(col(html_col).cast("string")))


def extract_page_text(page: str, threshold: float = 0.6) -> str:
    elements, blocks = parse(page)
    tag_paths = _build_tag_paths(elements)
    candidates = [
        (block, tag_paths[block.element])
        for block in blocks
        if not tag_paths[block.element].is_furniture
    ]
    path_stats: dict[int, _TextStats] = defaultdict(_TextStats)
    for block, path in candidates:
        path_stats[path.number].add(block, path.container)
    blocks = [
        block
        for block, path in candidates
        if not _is_link_list(block.element, path, path_stats[path.number])
    ]
    paths = [tag_paths[block.element] for block in blocks]

    region_scores: dict[int, float] = defaultdict(float)
    for path in paths:
        prior = _OUTSIDE_ARTICLE_PRIOR ** (2 - path.in_main - path.in_article)
        region_scores[path.region] = max(
            region_scores[path.region], prior * path_stats[path.number].fused
        )
    min_score = threshold * max(region_scores.values(), default=0)
    selected = [
        i for i, path in enumerate(paths) if region_scores[path.region] >= min_score > 0
    ]
    return " ".join(
        blocks[i].text for i in _include_adjacent_blocks(selected, blocks, paths)
    )


def _build_tag_paths(elements: Sequence[Element]) -> dict[Element, _TagPath]:
    root = elements[0]
    h1_parents = {element.parent for element in elements if element.tag == "h1"}
    path_ids: dict[tuple, int] = {}
    paths = {root: _TagPath(0, 0, root, False, False, False)}
    for element in elements[1:]:
        parent_path = paths[element.parent]
        class_name = element.attributes.get("class", "")
        is_content = _is_content_markup(element, root, h1_parents)
        # Key classless layout elements and lists by identity; otherwise a menu could share the article's path.
        key_by_identity = not class_name and (
            not is_content or element.tag in ("ul", "ol")
        )
        path_key = (
            parent_path.number,
            element.tag,
            element if key_by_identity else class_name,
        )
        path_id = path_ids.setdefault(path_key, len(path_ids) + 1)
        inherits_region = is_content or parent_path.in_article
        is_article = (
            element.tag == "article"
            or element.attributes.get("itemprop") == "articleBody"
        )
        paths[element] = _TagPath(
            path_id,
            parent_path.region if inherits_region else path_id,
            parent_path.container if inherits_region else element,
            parent_path.is_furniture or _is_boilerplate(element, parent_path, root),
            parent_path.in_main
            or element.tag == "main"
            or element.attributes.get("role") == "main",
            parent_path.in_article
            or (is_article and _is_main_article_candidate(element, root)),
        )
    return paths


def _is_content_markup(
    element: Element, root: Element, h1_parents: set[Element]
) -> bool:
    """Return whether the element structures text content rather than the page layout."""
    parent = element.parent
    if element.tag == "td":
        table_fills_page = 5 * (parent.parent or parent).n_chars > 4 * root.n_chars
        return not (element.tags_within or table_fills_page)
    if element.tag == "section":
        return parent is not root and "class" not in element.attributes
    if (
        element.tag == "div"
        and parent is not root
        and element.attributes.keys().isdisjoint(("class", "id"))
    ):
        return not element.tags_within or parent in h1_parents or parent.tag == "main"
    return element.tag in CONTENT_TAGS


def _is_main_article_candidate(article: Element, root: Element) -> bool:
    """Check for an ``h1`` or at least 20% of the page's text, to exclude teasers that are marked up as articles."""
    return "h1" in article.tags_within or 5 * article.n_chars >= root.n_chars


def _is_boilerplate(element: Element, parent_path: _TagPath, root: Element) -> bool:
    if "main" in element.tags_within or element.tag == "main":
        return False
    if element.tag in _BOILERPLATE_TAGS:
        return True
    has_main_content = (
        "article" in (element.tag, *element.tags_within)
        or 2 * element.n_chars > root.n_chars
    )
    if has_main_content and "h1" in element.tags_within and element.tag != "header":
        # A form, or an element whose class describes the page layout, may wrap the whole article.
        return False
    attribute_text = _FEATURE_FLAG.sub(
        "",
        " ".join(element.attributes.get(name, "") for name in ("class", "id", "role")),
    )
    words = {word.lower() for word in _WORD.findall(attribute_text)}
    if (element.tag == "header" or words & _HEADER_WORDS) and not (
        parent_path.in_article or parent_path.in_main
    ):
        return words.isdisjoint(_ARTICLE_WORDS)
    return element.tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)


def _is_link_list(element: Element, path: _TagPath, stats: _TextStats) -> bool:
    is_exempt = element.tag in HEADINGS or (element.tag == "p" and path.in_article)
    return stats.n_link_chars > _MAX_LINK_DENSITY * stats.n_chars and not is_exempt


def _include_adjacent_blocks(
    selected: Sequence[int], blocks: Sequence[Block], paths: Sequence[_TagPath]
) -> list[int]:
    """Expand the selected indices to fill gaps within a region and include headings that precede a selected block."""
    expanded = set(selected)
    for prev_index, next_index in pairwise([-1, *selected]):
        if prev_index >= 0 and paths[prev_index].region == paths[next_index].region:
            expanded.update(range(prev_index, next_index))
        outer_container = paths[next_index].container.parent
        for i in range(next_index - 1, prev_index, -1):
            container = paths[i].container
            is_adjacent = container is outer_container or (
                container.parent is outer_container and outer_container.parent
            )
            if blocks[i].element.tag in HEADINGS and is_adjacent:
                expanded.add(i)
    return sorted(expanded)

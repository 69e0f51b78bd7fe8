"""Classify a page's elements by DOM structure, tags and attributes. The result is one of several block features."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Placement: in boilerplate, outside the main content, unknown (no article container), or in the main content.
IN_FURNITURE, BESIDE_CORE, UNKNOWN, IN_CORE = range(4)

# Minimum fraction of the page's non-link words for a container to count as the main content.
MAIN_CONTENT_SHARE = 0.7

# A title belongs to the innermost container with at least this many additional words.
MIN_TITLED_CONTAINER_WORDS = 20

# Maximum number of words in a comment's byline (author and date).
MAX_BYLINE_WORDS = 10

# Maximum number of blocks by which a title may precede the article container.
MAX_TITLE_DISTANCE = 3

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Style(NamedTuple):
    """The signature shared by elements that have the same role in a page template."""

    name: str
    first_class: str
    depth: int


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element whose tag or attributes may mark it as boilerplate or content."""

    style: Style
    parent: "Element | None"
    called_furniture: bool = False
    called_content: bool = False
    in_article: bool = False
    placement: int = UNKNOWN
    # Aggregated over the element's subtree: non-link word count, block count, and the first and last block.
    words: int = 0
    blocks: int = 0
    first: "Block | None" = None
    last: "Block | None" = None
    holds_title: bool = False
    holds_article: bool = False

    @property
    def name(self) -> str:
        return self.style.name

    @property
    def is_page(self) -> bool:
        return self.parent is None or self.name == "body"

    def is_within(self, other: "Element") -> bool:
        element = self
        while element and element is not other:
            element = element.parent
        return element is other


class Block(NamedTuple):
    """The text between two block-level tags, with its index in document order and its total and link word counts."""

    number: int
    text: str
    words: int
    linked: int
    element: Element

    @property
    def unlinked(self) -> int:
        return self.words - self.linked


def assign_placements(elements: list[Element], blocks: list[Block]) -> None:
    """Set each element's `placement`. `elements` must be in document order, starting with the root."""
    _aggregate_totals(elements, blocks)
    page = elements[0]
    boilerplate = {
        element
        for element in elements
        if element.called_furniture and not _is_wrapper(element, page)
    }
    elements = _exclude_boilerplate(boilerplate, elements, blocks)
    elements = _exclude_boilerplate(
        set(_find_comments_and_teasers(elements, blocks)), elements, blocks
    )
    content = _find_article_element(elements)
    if content.is_page:
        return
    for element in elements:
        is_inside = element is content or (
            element.parent and element.parent.placement == IN_CORE
        )
        element.placement = IN_CORE if is_inside else BESIDE_CORE
    if title := _find_title_above(content, blocks):
        title.placement = IN_CORE


def _exclude_boilerplate(
    boilerplate: set[Element], elements: list[Element], blocks: list[Block]
) -> list[Element]:
    """Mark boilerplate elements and their descendants, and return the remaining elements with recomputed totals."""
    if not boilerplate:
        return elements
    for element in elements[1:]:
        if element in boilerplate or element.parent.placement == IN_FURNITURE:
            element.placement = IN_FURNITURE
    remaining = [element for element in elements if element.placement != IN_FURNITURE]
    _aggregate_totals(remaining, blocks)
    return remaining


def _is_wrapper(element: Element, page: Element) -> bool:
    """Return whether apparent boilerplate, such as a form or a "has-sidebar" element, just wraps the article."""
    has_main_content = element.words >= MAIN_CONTENT_SHARE * page.words and (
        element.holds_title or element.name == "form"
    )
    return element.name in ("div", "section", "form", "article") and (
        element.holds_article or has_main_content
    )


def _find_comments_and_teasers(
    elements: list[Element], blocks: list[Block]
) -> Iterator[Element]:
    """Detect comments and teasers by structure: same-style siblings with author attribution that follow body text.

    Article sections can also start with a short line, so a plain-text byline only counts when the
    siblings have a dedicated parent container. In that case the parent is yielded instead.
    """
    sibling_groups = defaultdict(list)
    for element in elements:
        if (
            element.blocks > 1
            and element.name in ("div", "section", "article", "li")
            and not element.holds_title
        ):
            sibling_groups[
                element.parent, element.style, element.first.element.style
            ].append(element)
    word_counts = [
        block.unlinked * (block.element.placement != IN_FURNITURE) for block in blocks
    ]
    word_offsets = [0, *accumulate(word_counts)]
    title_ends = (
        block.number + 1
        for block in blocks
        if block.element.name == "h1" and word_counts[block.number]
    )
    body_offset = word_offsets[next(title_ends, 0)]
    for (parent, style, _), siblings in sibling_groups.items():
        if (
            len(siblings) < 2
            or word_offsets[siblings[0].first.number] - body_offset
            < MIN_TITLED_CONTAINER_WORDS
        ):
            continue
        has_dedicated_parent = (
            not parent.holds_title
            and parent.words - sum(element.words for element in siblings)
            < MIN_TITLED_CONTAINER_WORDS
        )
        n_attributed = sum(
            _has_author_or_reply_link(element)
            or (has_dedicated_parent and style.name != "li" and _has_byline(element))
            for element in siblings
        )
        if 2 * n_attributed > len(siblings):
            yield from [parent] if has_dedicated_parent else siblings


def _has_byline(element: Element) -> bool:
    first_block = element.first
    return (
        first_block.words <= MAX_BYLINE_WORDS
        and first_block.element.name not in HEADINGS
        and first_block.text[-1] not in ".!?"
    )


def _has_author_or_reply_link(element: Element) -> bool:
    """Return whether the element starts with an author link or ends with a standalone link such as "Reply"."""
    return (element.first.linked > 0 and _has_byline(element)) or (
        not element.last.unlinked and element.last.words <= 2
    )


def _find_article_element(elements: list[Element]) -> Element:
    """Return the most likely article element, based on explicit markup, the title's container or word count."""
    page = elements[0]
    h1_container = _find_title_container(elements, "h1")
    article = _find_largest(
        elements, lambda element: element.name == "article" and element.holds_title
    )
    article = article or _find_largest(
        elements, lambda element: element.name == "article"
    )
    if article:
        # An <article> without the title may be a teaser or a user comment, so it must qualify by word count.
        alternative = h1_container or _find_title_container(elements, "h2") or page
        min_words = (
            alternative.words - article.words
            if article.is_within(alternative)
            else alternative.words / (1 - MAIN_CONTENT_SHARE)
        )
        if article.holds_title or article.words >= min_words:
            return article
    content = (
        _expand_to_sibling_sections(h1_container, elements) if h1_container else page
    )
    if content.is_page:
        content = (
            _find_largest(elements, lambda element: element.called_content) or content
        )
    if (
        not h1_container
        and (h2_container := _find_title_container(elements, "h2"))
        and h2_container.words >= (1 - MAIN_CONTENT_SHARE) * content.words
    ):
        content = (
            h2_container
            if h2_container.is_within(content)
            and _is_standalone(h2_container, content, elements)
            else content
        )
    return content if content.in_article else _narrow_to_main_content(content, elements)


def _find_title_container(elements: list[Element], heading_tag: str) -> Element | None:
    """Return the largest container of a non-link `heading_tag` heading, using the whole page as a last resort."""
    containers, heading_words = [], {}
    for element in reversed(elements):
        if element.name == heading_tag and element.words:
            heading_words[element] = element.words
        if element not in heading_words:
            continue
        n_words = heading_words[element]
        if element.is_page or element.words >= n_words + (
            1 if element.called_content else MIN_TITLED_CONTAINER_WORDS
        ):
            containers.append(element)
        else:
            heading_words[element.parent] = min(
                n_words, heading_words.get(element.parent, n_words)
            )
    return max(
        containers,
        key=lambda element: (not element.is_page, element.words),
        default=None,
    )


def _expand_to_sibling_sections(
    title_container: Element, elements: list[Element]
) -> Element:
    """Return the title container, or an ancestor that holds most of the page in several sections with headings."""
    section_sizes = defaultdict(list)
    for element in elements[1:]:
        if (
            element.blocks > 1
            and element.first.number > title_container.last.number
            and element.first.element.name in ("h1", "h2")
        ):
            section_sizes[element.parent].append(element.words)
    min_words = MAIN_CONTENT_SHARE * (elements[0].words - title_container.words)
    candidates = (
        parent
        for parent, sizes in section_sizes.items()
        if len(sizes) > 2 and sum(sizes) >= min_words
    )
    return next(
        (candidate for candidate in candidates if title_container.is_within(candidate)),
        title_container,
    )


def _is_standalone(
    element: Element, ancestor: Element, elements: list[Element]
) -> bool:
    """Return whether the element is standalone: no sibling is a paragraph or a same-style section with a heading."""
    if element is ancestor or element.is_page:
        return False
    siblings = (
        other
        for other in elements
        if other.parent is element.parent and other is not element and other.words
    )
    return not any(
        sibling.name == "p"
        or (sibling.style == element.style and sibling.first.element.name == "h2")
        for sibling in siblings
    )


def _narrow_to_main_content(content: Element, elements: list[Element]) -> Element:
    """Descend to the innermost container holding most of the page, stopping before one with same-class siblings."""
    style_counts = Counter(
        (element.parent, element.style)
        for element in elements
        if element.style.first_class
    )
    current = content
    for element in elements:
        if (
            element.parent is current
            and element.words >= MAIN_CONTENT_SHARE * elements[0].words
            and element.blocks > 1
        ):
            if style_counts[current, element.style] > 1:
                break
            current = element
            content = element if element.name in ("body", "div", "td") else content
    return content


def _find_title_above(content: Element, blocks: list[Block]) -> Element | None:
    """Return the title just above `content`, unless it has its own title or starts with a heading."""
    if (
        not content.words
        or content.holds_title
        or content.first.element.name in HEADINGS
    ):
        return None
    preceding = blocks[
        max(content.first.number - MAX_TITLE_DISTANCE, 0) : content.first.number
    ]
    return next(
        (
            block.element
            for block in reversed(preceding)
            if block.element.name in ("h1", "h2") and block.unlinked
        ),
        None,
    )


def _find_largest(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> Element | None:
    return max(
        filter(predicate, elements), key=lambda element: element.words, default=None
    )


def _aggregate_totals(elements: list[Element], blocks: list[Block]) -> None:
    for element in elements:
        element.words, element.blocks, element.first, element.last = 0, 0, None, None
        element.holds_title = element.name == "h1"
        element.holds_article = element.name == "main" or (
            element.holds_title and element.in_article
        )
    for block in blocks:
        if block.element.placement != IN_FURNITURE:
            _update_totals(block.element, block.unlinked, 1, block, block)
    for element in reversed(elements[1:]):
        if element.blocks:
            _update_totals(
                element.parent,
                element.words,
                element.blocks,
                element.first,
                element.last,
            )
        element.parent.holds_title |= element.holds_title
        element.parent.holds_article |= element.holds_article


def _update_totals(
    element: Element, n_words: int, n_blocks: int, first: Block, last: Block
) -> None:
    element.words += n_words
    element.blocks += n_blocks
    element.first, element.last = min(element.first or first, first), max(
        element.last or last, last
    )

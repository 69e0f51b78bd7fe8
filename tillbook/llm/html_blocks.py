"""Parse HTML into a flat list of text blocks and compute features from each block and its neighbours."""

import re
from collections import Counter, defaultdict
from html import unescape

from tillbook.llm.html_layout import UNKNOWN, Block, Element, Style, assign_placements

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_prose_tag",
    "is_title",
    "follows_title",
    "style_share",
    "placement",
)

# Tags grouped by their role in text extraction. Any other element is inline and does not end a block.
_RAW_TEXT_TAGS = frozenset("script style title textarea".split())
_SKIPPED_TAGS = _RAW_TEXT_TAGS | frozenset(
    "noscript template select button svg iframe object canvas".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_LIST_TAGS = frozenset("ul ol dl table thead tbody tfoot tr figure hgroup".split())
_CONTAINER_TAGS = frozenset(
    "body div section article main header center details summary address fieldset".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LIST_TAGS | _CONTAINER_TAGS

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id or role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead search
    footer foot contentinfo copyright legal disclaimer sidebar side aside complementary widget rail
    cookie cookies consent gdpr notice alert alertdialog dialog modal popup newsletter subscribe signup login
    comment comments reply replies respond discussion related recommended share sharing social tags""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_HEADING_WORDS = frozenset("head header heading headline title meta".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _SKIPPED_TAGS
}
_CLASS_ID_ROLE_ATTRS = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_FIRST_CLASS = re.compile(r"""(?:^|\s)class\s*=\s*["']?\s*([^\s"']+)""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")

# Thai, Lao, Khmer, kana and Han.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)


def extract_block_features(html: str) -> list[tuple[str, tuple]]:
    """Return the text and `FEATURES` of each block, in document order.

    `style_share` is the word count of the block's element or style, whichever is larger, relative to the dominant
    style with the same placement. It is 1 for prose tags and body text, and small for an embedded widget.
    """
    blocks, elements = _BlockParser().cut(html)
    assign_placements(elements, blocks)
    style_word_counts = defaultdict(Counter)
    for block in blocks:
        style_word_counts[block.element.placement][block.element.style] += block.words
    max_word_counts = {
        placement: max(counts.values())
        for placement, counts in style_word_counts.items()
    }
    text_features = [
        (0, 0.0),
        *((block.words, block.linked / block.words) for block in blocks),
        (0, 0.0),
    ]
    block_features, follows_title = [], False
    for block, previous, current, following in zip(
        blocks, text_features, text_features[1:], text_features[2:]
    ):
        style, placement = block.element.style, block.element.placement
        is_prose = style.name in _PROSE_TAGS
        is_title = style.name == "h1" and placement >= UNKNOWN
        style_share = (
            max(style_word_counts[placement][style], block.element.words)
            / max_word_counts[placement]
        )
        markup_features = (
            is_prose,
            is_title,
            follows_title,
            1.0 if is_prose else min(style_share, 1.0),
            placement,
        )
        block_features.append(
            (block.text, (*current, *previous, *following, *markup_features))
        )
        follows_title = is_title
    return block_features


def count_words(text: str) -> int:
    """Count whitespace-separated tokens. In scripts written without spaces, every two characters count as a word."""
    unspaced_chars = (
        0 if text.isascii() else sum(map(len, _UNSPACED_SCRIPTS.findall(text)))
    )
    return len(text.split()) + unspaced_chars // 2


class _BlockParser:
    """A single-pass HTML parser that tolerates missing and unmatched end tags, as browsers do."""

    def __init__(self):
        self.current = Element(Style("", "", 0), None)
        self.elements = [self.current]
        self.open = Counter()
        self.never_closed = set()
        self.blocks = []
        self.parts = []
        self.linked = 0
        self.in_link = False

    def cut(self, html: str) -> tuple[list[Block], list[Element]]:
        pos, after_break = 0, False
        while tag := _MARKUP.search(html, pos):
            if text := html[pos : tag.start()]:
                self._add_text(text)
                after_break = after_break and text.isspace()
            pos = tag.end()
            closing, name, attributes = tag.groups("")
            name = name.lower()
            if name in _BLOCK_TAGS:
                self._end_block()
                if closing:
                    self._close(name)
                else:
                    self._open(name, attributes)
            elif name == "a":
                self.in_link = not closing and "href" in attributes.lower()
            elif name == "hr" or (name == "br" and after_break):
                self._end_block()
            elif name == "br":
                self.parts.append(" ")
                after_break = True
            elif name in _SKIPPED_TAGS and not closing and not attributes.endswith("/"):
                pos = self._past_content(name, html, pos)
        self._add_text(html[pos:])
        self._end_block()
        return self.blocks, self.elements

    def _past_content(self, name: str, html: str, pos: int) -> int:
        """Return the offset after a skipped element. If unclosed, raw text runs to EOF and other elements are empty."""
        if name not in self.never_closed and (
            end_tag := _END_TAG_PATTERNS[name].search(html, pos)
        ):
            return end_tag.end()
        self.never_closed.add(name)
        return len(html) if name in _RAW_TEXT_TAGS else pos

    def _add_text(self, text: str) -> None:
        self.parts.append(
            unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
        )
        if self.in_link:
            self.linked += count_words(self.parts[-1])

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            word_count = count_words(text)
            self.blocks.append(
                Block(
                    len(self.blocks),
                    text,
                    word_count,
                    min(self.linked, word_count),
                    self.current,
                )
            )
        self.parts, self.linked = [], 0

    def _open(self, name: str, attributes: str) -> None:
        while self.current.name == "p" or self.current.name in _IMPLIED_END_TAGS.get(
            name, ()
        ):
            self._close(self.current.name)
        in_article = self.current.in_article or name in ("article", "main")
        words = {
            word.lower()
            for word in _NAME_WORDS.findall(
                " ".join(_CLASS_ID_ROLE_ATTRS.findall(attributes))
            )
        } | {name}
        is_site_header = (
            "header" in words and not in_article and not words & _CONTENT_WORDS
        )
        is_boilerplate = (
            name in _BOILERPLATE_TAGS
            or is_site_header
            or words & _BOILERPLATE_WORDS
            or _HIDDEN.search(attributes)
        )
        is_content = (
            name in _CONTAINER_TAGS | {"td"}
            and words & _CONTENT_WORDS
            and not words & _HEADING_WORDS
        )
        markup_hints = bool(is_boilerplate) and name not in ("body", "main"), bool(
            is_content
        )
        first_class = _FIRST_CLASS.search(attributes)
        style = Style(
            name, first_class[1] if first_class else "", self.current.style.depth + 1
        )
        self.current = Element(style, self.current, *markup_hints, in_article)
        self.elements.append(self.current)
        self.open[name] += 1

    def _close(self, name: str) -> None:
        closed_tag = None
        while self.open[name] and closed_tag != name:
            closed_tag, self.current = self.current.name, self.current.parent
            self.open[closed_tag] -= 1
        self.in_link = self.in_link and name in _PROSE_TAGS and name != "li"

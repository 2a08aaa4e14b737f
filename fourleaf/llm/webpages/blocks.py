"""Parse an HTML page into leaf blocks: runs of visible text, each with a summary of its DOM path.

Parsing is a single pass over the tags and takes linear time, even for deeply nested, malformed or truncated markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

# HTML tags, grouped by their effect on text flow.
CONTAINER_TAGS = (
    "article aside body dialog div footer form header main nav section td".split()
)
LEAF_TAGS = "address blockquote button dd dt figcaption h1 h2 h3 h4 h5 h6 label li p pre th".split()
GROUPING_TAGS = "caption center details dl fieldset figure html legend menu ol summary table tr ul".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()

# Keywords in class, id and role attributes that hint at an element's purpose.
HINT_WORDS = {
    "content": "article content entry main post story".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar".split(),
    "masthead": "header masthead topbar".split(),
    "colophon": "colophon contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary rail recommended related side sidebar teaser widget".split(),
    "advert": "ad ads advert advertisement adverts banner promo sponsor sponsored".split(),
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup signup subscribe".split(),
    "byline": "byline meta share sharing social tags".split(),
    "comment": "comment comments discussion replies reply respond responses".split(),
}
# Hint words that also match as a prefix or suffix, as in "topnav" or "cookiebar".
COMPOUND_HINT_WORDS = "advert banner comments comment content cookie footer header menu nav sidebar widget".split()

BLOCK_FLAGS = (
    *CONTAINER_TAGS,
    *LEAF_TAGS,
    "figure",
    "table",
    *(f"{hint} hint" for hint in HINT_WORDS),
)
_FLAG_BITS = {flag: 1 << bit for bit, flag in enumerate(BLOCK_FLAGS)}
_HINT_BITS = {
    word: _FLAG_BITS[f"{hint} hint"]
    for hint, words in HINT_WORDS.items()
    for word in words
}

MAIN_CONTENT_MASK = _FLAG_BITS["article"] | _FLAG_BITS["main"]
BOILERPLATE_MASK = sum(
    _FLAG_BITS[tag]
    for tag in ("aside", "button", "dialog", "footer", "form", "header", "label", "nav")
)
BOILERPLATE_MASK |= sum(
    _FLAG_BITS[f"{hint} hint"] for hint in HINT_WORDS if hint != "content"
)
# Inline elements with these hints become separate blocks. An inline "header" is usually part of a headline.
_INLINE_BOILERPLATE_MASK = BOILERPLATE_MASK & ~_FLAG_BITS["masthead hint"]

# Separators between adjacent blocks, in increasing order of precedence.
SEPARATORS = ("", " ", "\n")
_NEWLINE_INDEX = len(SEPARATORS) - 1

_BREAKING_TAGS = frozenset([*CONTAINER_TAGS, *LEAF_TAGS, *GROUPING_TAGS, "br", "hr"])
# The open elements that each start tag closes implicitly, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_COMPOUND_HINT_PATTERN = re.compile(
    "^(?:{0})(?!ary)|(?:{0})$".format("|".join(COMPOUND_HINT_WORDS))
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Path(NamedTuple):
    """Summary of a text node's DOM ancestors.

    `traits` is a bitmask of the `BLOCK_FLAGS` on the path and `leaf` is the innermost block-level tag. `container`,
    `outer` and `side` are the IDs of the nearest container, its parent container, and the nearest boilerplate
    element. `main_in_side` is true if an article or main element was opened inside that boilerplate element.
    `article` is the ID of the outermost article element.
    """

    traits: int = 0
    leaf: str = ""
    depth: int = 0
    container: int = 0
    outer: int = 0
    side: int = 0
    main_in_side: bool = False
    article: int = 0
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """A run of text with character references decoded and whitespace collapsed.

    `linked` is the link density. `gap` is the index in `SEPARATORS` of the separator that precedes the block.
    """

    text: str
    linked: float
    path: Path
    gap: int = _NEWLINE_INDEX


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    hints, hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
        for word in (
            _NAME_WORD_PATTERN.findall(value) if name in ("class", "id", "role") else ()
        ):
            for token in (word.lower(), *_COMPOUND_HINT_PATTERN.findall(word.lower())):
                hints |= _HINT_BITS.get(token, 0)
    return hints, hidden


def _extend_path(
    path: Path, tag: str, attributes: str, element_id: int, in_code: bool
) -> Path:
    hints, hidden = _parse_attributes(attributes) if attributes else (0, False)
    invisible = path.unseen or hidden or tag in NON_RENDERED_TAGS
    if tag not in _BREAKING_TAGS:
        path = path._replace(in_link=path.in_link or tag == "a", unseen=invisible)
        # Inside code blocks, class names like "comment" are only syntax highlighting.
        flags = 0 if in_code else hints & _INLINE_BOILERPLATE_MASK
        return (
            path._replace(
                traits=path.traits | flags, side=element_id, main_in_side=False
            )
            if flags
            else path
        )
    flags = _FLAG_BITS.get(tag, 0) | (0 if tag in ("html", "body") else hints)
    path = path._replace(traits=path.traits | flags, leaf=tag, unseen=invisible)
    if tag == "article" and not path.article:
        path = path._replace(article=element_id)
    if tag in CONTAINER_TAGS:
        path = path._replace(
            depth=path.depth + 1, container=element_id, outer=path.container
        )
    if flags & BOILERPLATE_MASK:
        return path._replace(side=element_id, main_in_side=False)
    return (
        path._replace(main_in_side=True)
        if path.side and flags & MAIN_CONTENT_MASK
        else path
    )


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._tags = [""]
        self._paths = [Path()]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._gap = _NEWLINE_INDEX

    def text(self, raw: str) -> None:
        if not self._paths[-1].unseen:
            # Truncate numeric references: Python rejects integers with thousands of digits, and eight digits
            # are already outside the Unicode range.
            self._pieces.append(
                html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._linked += self._paths[-1].in_link * len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            raw = "".join(self._pieces)
            if text := " ".join(raw.split()):
                link_density = min(self._linked / len(text), 1)
                separator_index = max(self._gap, raw[0].isspace())
                self.blocks.append(
                    Block(text, link_density, self._paths[-1], separator_index)
                )
            self._pieces, self._linked, self._gap = (
                [],
                0,
                max(0 if text else self._gap, raw[-1:].isspace()),
            )

    def end_line(self) -> None:
        self._end_block()
        self._gap = _NEWLINE_INDEX

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block-level element."""
        while self._open[tag] and (
            tag in _BREAKING_TAGS
            or tag in NON_RENDERED_TAGS
            or self._tags[-1] not in _BREAKING_TAGS
        ):
            if self._paths[-1].side != self._paths[-2].side:
                self._end_block()
            self._paths.pop()
            self._open[closed_tag := self._tags.pop()] -= 1
            if closed_tag == tag:
                break

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        if tag in VOID_TAGS or (
            tag not in _BREAKING_TAGS and attributes.endswith("/") and tag != "a"
        ):
            return
        while tag in _BREAKING_TAGS and self._paths[-1].leaf in (
            "p",
            *_IMPLICIT_CLOSE_RULES.get(tag, ()),
        ):
            self.close(self._paths[-1].leaf)
        path = _extend_path(
            self._paths[-1],
            tag,
            attributes,
            element_id,
            bool(self._open.get("pre") or self._open.get("code")),
        )
        if path.side != self._paths[-1].side:
            self._end_block()
        self._paths.append(path)
        self._tags.append(tag)
        self._open[tag] += 1


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return a page's blocks in document order, skipping comments, scripts, styles, the title and hidden elements."""
    parser = _BlockParser()
    position = 0
    page = page.removeprefix("\ufeff")
    for element_id, match in enumerate(_MARKUP_PATTERN.finditer(page), 1):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag:
            if (tag := tag.lower()) in _BREAKING_TAGS:
                parser.end_line()
            if is_end_tag:
                parser.close(tag)
            else:
                parser.open(tag, attributes, element_id)
    parser.text(page[position:])
    parser.end_line()
    return parser.blocks


def joined_text(blocks: Sequence[Block], wanted: Sequence[bool]) -> str:
    """Join the text of the blocks selected by the `wanted` mask, merging the separators around skipped blocks."""
    parts, separator_index = [], 0
    for block, is_selected in zip(blocks, wanted, strict=True):
        separator_index = max(separator_index, block.gap)
        if is_selected:
            parts += SEPARATORS[separator_index], block.text
            separator_index = 0
    return "".join(parts[1:])

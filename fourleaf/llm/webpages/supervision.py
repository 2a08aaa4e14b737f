"""Build labelled training pages from an unlabelled crawl.

Pages with an article or main element are weakly labelled from their markup. However, a crawl may contain few
layouts, and the pages that need a model are those without such elements. The sampled text is therefore also rendered
into random synthetic layouts with known labels, using semantic elements, class names only, or neither.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple, TypeVar

from fourleaf.llm.webpages.blocks import (
    HINT_WORDS,
    MAIN_CONTENT_MASK,
    Block,
    parse_leaf_blocks,
)
from fourleaf.llm.webpages.features import flag_comment_sections

Option = TypeVar("Option")

_MAIN_TEXT_MARKER = "\ue000"
_MIN_TEXTS = 100
_TAGS_BY_ROLE = {
    "content": ("article", "main"),
    "menu": ("nav",),
    "masthead": ("header",),
    "colophon": ("footer",),
    "sidebar": ("aside",),
}
_BRAND_TEMPLATES = ("<h1>{}</h1>", "<h1><a>{}</a></h1>", "<div>{}</div>", "<p>{}</p>")
_COMMENT_TEMPLATES = ("<div>{}</div>", "<li>{}</li>", "{}")
_MISLEADING_COMMENT_TEMPLATES = (
    "<article>{}</article>",
    "<div class='content'>{}</div>",
)
_COMMENT_TITLES = ("Comments", "12 comments", "Replies", "Leave a reply")
_INLINE_TAGS = ("span", "ins", "a", "small")
# Each entry is (item template, wrapper template).
_LINK_LIST_TEMPLATES = (
    ("<li><a>{}</a></li>", "<ul>{}</ul>"),
    ("<a>{}</a> | ", "<div>{}</div>"),
    ("<p><a>{}</a></p>", "{}"),
)
# Each entry is (item template, item count, max words per item, wrapper template).
_ARTICLE_INSERT_TEMPLATES = (
    ("<h2>{}</h2>", 1, 8, "{}"),
    ("<h3>{}</h3>", 1, 8, "{}"),
    ("<h4>{}</h4>", 1, 8, "{}"),
    ("<li>{}</li>", 3, 20, "<ul>{}</ul>"),
    ("<dd>{}</dd>", 2, 20, "<dl>{}</dl>"),
    ("<th>{}</th>", 2, 3, "<table><tr>{}</tr></table>"),
    ("<td>{}</td>", 4, 8, "<table><tr>{}</tr></table>"),
    ("<blockquote>{}</blockquote>", 1, None, "{}"),
    ("<pre>{}</pre>", 1, None, "{}"),
    ("<p>{}</p>", 2, None, "<section>{}</section>"),
    ("<p>{}</p>", 1, None, "<div>{}</div>"),
    ("<figcaption>{}</figcaption>", 1, 12, "<figure>{}</figure>"),
)


class LabelledPage(NamedTuple):
    """A page's blocks, each with a label indicating whether it is main content."""

    blocks: list[Block]
    is_main: list[bool]


def label_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label a page from its semantic markup, or return None if the main content is unmarked or ambiguous.

    It is ambiguous if the headline looks like boilerplate, or if main text is both inside and outside an article element.
    """
    main_mask = [bool(block.path.traits & MAIN_CONTENT_MASK) for block in blocks]
    boilerplate_mask = [
        is_comment or block.path.side > 0
        for is_comment, block in zip(flag_comment_sections(blocks), blocks)
    ]
    is_main = [
        in_main and not is_boilerplate
        for in_main, is_boilerplate in zip(main_mask, boilerplate_mask)
    ]
    is_ambiguous = any(
        in_main and block.path.side and block.path.leaf == "h1"
        for in_main, block in zip(main_mask, blocks)
    )
    article_ids = {block.path.article for block in compress(blocks, is_main)}
    return (
        LabelledPage(blocks, is_main)
        if len(article_ids) == 1 and not is_ambiguous
        else None
    )


class _SyntheticPageBuilder:
    """Build one random page from the given texts, prefixing all main content text with `_MAIN_TEXT_MARKER`."""

    def __init__(self, texts: Sequence[list[str]], seed: int):
        self._texts = texts
        self._random = random.Random(seed)
        markup_style = self._one_of(
            "elements", "elements", "names", "names", "neither", "neither"
        )
        self._has_elements = markup_style == "elements"
        self._has_hints = markup_style != "neither"
        self._boxes = self._one_of(
            ["div"], ["div"], ["div", "section"], ["td"], ["div", "td"]
        )
        self._is_flat = not self._has_hints and self._happens(0.25)

    def _one_of(self, *options: Option) -> Option:
        return self._random.choice(options)

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *parts: str) -> str:
        return "".join(part for part in parts if self._happens(probability))

    def _words(self, template: str = "{}", most: int | None = None) -> str:
        return template.format(
            " ".join(
                self._random.choice(self._texts)[
                    : most and self._random.randint(1, most)
                ]
            )
        )

    def _names(self, role: str) -> str:
        """Return a class name like "sidebar", sometimes with a misleading prefix as in "post-comments"."""
        return self._some(
            0.15, f"{self._one_of(*HINT_WORDS['content'])}-"
        ) + self._one_of(*HINT_WORDS[role])

    def _region(self, role: str, inner_html: str, omit_class: bool = False) -> str:
        if self._is_flat and role in ("content", "menu", "byline"):
            return inner_html
        if self._has_elements and role in _TAGS_BY_ROLE:
            tag = self._one_of(*_TAGS_BY_ROLE[role])
            has_class = self._happens(0.3)
        else:
            tag = self._one_of(*self._boxes)
            has_class = self._has_hints and not omit_class
        inner_html = f"<div>{inner_html}</div>" if self._happens(0.2) else inner_html
        region = f"<{tag} class='{self._names(role) if has_class else ''}'>{inner_html}</{tag}>"
        return f"<table><tr>{region}</tr></table>" if tag == "td" else region

    def _links(self, max_words: int) -> str:
        item_template, wrapper = self._one_of(*_LINK_LIST_TEMPLATES)
        return wrapper.format(
            "".join(
                self._words(item_template, max_words)
                for _ in range(self._random.randint(2, 7))
            )
        )

    def _inline_aside(self) -> str:
        tag = self._one_of(*_INLINE_TAGS)
        role = self._one_of("advert", "advert", "notice", "byline", "comment")
        return self._words(
            f"<{tag} class='{self._names(role)}'>{{}}</{tag}>", self._one_of(8, 80)
        )

    def _aside(self, role: str) -> str:
        if self._has_hints and self._happens(0.15):
            return self._words(f"<p class='{self._names(role)}'>{{}}</p>")
        prose = self._words(
            self._one_of("{}", "<p>{}</p>"), 150 if self._has_hints else 20
        )
        extras = self._some(0.25, self._links(6), self._words("<button>{}</button>", 2))
        return self._region(
            role, self._some(0.3, self._words("<h3>{}</h3>", 3)) + prose + extras
        )

    def _form(self) -> str:
        fields = self._words("<label>{}</label>", 3) + self._words(
            "<button>{}</button>", 2
        )
        intro = self._some(0.5, self._words(self._one_of("{}", "<p>{}</p>"), 30))
        return f"<form>{intro}{fields}</form>"

    def _comments(self, inside: bool) -> str:
        """Build a comment section. Without a class name, it is identifiable by its heading or by following the article."""
        template = self._one_of(
            *_COMMENT_TEMPLATES, *_MISLEADING_COMMENT_TEMPLATES * self._has_hints
        )
        author_template = self._one_of("<div>{}</div>", "<h4>{}</h4>", "", "")
        count = self._random.randint(1, 7)
        entries = "".join(
            template.format(self._words(author_template, 3) + self._words("<p>{}</p>"))
            for _ in range(count)
        )
        omit_class = self._happens(0.5)
        heading_template = self._one_of("<h2>{}</h2>", "<h3>{}</h3>")
        if (omit_class and inside) or self._happens(0.3):
            return self._region(
                "comment",
                heading_template.format(self._one_of(*_COMMENT_TITLES)) + entries,
                omit_class,
            )
        return self._region(
            "comment",
            self._some(0.6, self._words(heading_template, 2)) + entries,
            omit_class,
        )

    def _main(self, template: str, most: int | None = None) -> str:
        parts = [
            _MAIN_TEXT_MARKER
            + self._words(most=most)
            + self._some(0.15, self._words(" <a>{}</a>", 4))
        ]
        if self._has_hints and self._happens(0.06):
            parts += self._inline_aside(), self._some(
                0.5, _MAIN_TEXT_MARKER + self._words(most=self._one_of(3, 60))
            )
            self._random.shuffle(parts)
        return template.format(" ".join(parts))

    def _insert(self) -> str:
        """Build main content or boilerplate to insert between two paragraphs."""
        if self._has_hints and self._happens(0.4):
            role = self._one_of(
                "advert", "advert", "sidebar", "notice", "byline", "colophon"
            )
            return self._one_of(
                self._form(), self._inline_aside(), *[self._aside(role)] * 4
            )
        if self._happens(0.15):
            return self._region("byline", self._links(2))
        item_template, count, max_words, wrapper = self._one_of(
            *_ARTICLE_INSERT_TEMPLATES
        )
        return wrapper.format(
            "".join(self._main(item_template, max_words) for _ in range(count))
        )

    def _article(self) -> str:
        headline = self._main(
            self._one_of(*["<h1>{}</h1>"] * 6, "<h2>{}</h2>", "<h1><a>{}</a></h1>"), 12
        )
        if self._has_hints and self._happens(0.2):
            headline = self._region("masthead", headline)
        paragraph_template = self._one_of(*["<p>{}</p>"] * 6, "<div>{}</div>", "{}<br>")
        parts = [self._some(0.8, headline)]
        for _ in range(self._one_of(1, 1, 2, 3, 4, 6, 9, 14, 24)):
            parts += [
                self._main(paragraph_template),
                self._insert() if self._happens(0.25) else "",
            ]
        return "".join(parts)

    def page(self) -> str:
        """Return the page's HTML. Some pages contain only the article, and some have no article."""
        article = self._article()
        boilerplate_rate = self._one_of(0, 0.2, 0.4, 0.4, 0.6, 0.6)
        if self._happens(0.9 if boilerplate_rate else 0.4):
            article = self._region(
                "content",
                article + self._some(boilerplate_rate / 3, self._comments(inside=True)),
            )
        bottom_regions = [
            self._comments(inside=False),
            self._form(),
            self._region("sidebar", self._links(8)),
        ]
        bottom_regions += map(self._aside, ("sidebar", "advert", "notice"))
        self._random.shuffle(bottom_regions)
        content = self._some(boilerplate_rate / 3, self._aside("sidebar"))
        content += self._some(0.94 if self._has_hints else 1, article) + self._some(
            boilerplate_rate, *bottom_regions
        )
        if self._happens(0.4):
            content = (
                f"<main>{content}</main>"
                if self._has_elements
                else self._region("content", content)
            )

        brand = self._region(
            "masthead", self._words(self._one_of(*_BRAND_TEMPLATES), 6)
        )
        top_regions = (
            self._aside("notice"),
            brand,
            self._region("menu", self._links(2)),
            self._aside("advert"),
        )
        body = (
            self._some(1.5 * boilerplate_rate, *top_regions)
            + content
            + self._some(boilerplate_rate / 2, self._region("menu", self._links(2)))
        )
        body += self._some(1.5 * boilerplate_rate, self._aside("colophon"))
        if boilerplate_rate and _MAIN_TEXT_MARKER in body and self._happens(0.05):
            body = f"<form>{body}</form>"
        return f"<body>{body}</body>" if self._happens(0.75) else body


def generate_synthetic_pages(
    texts: Sequence[str], num_pages: int
) -> Iterator[LabelledPage]:
    """Yield `num_pages` pages with random layouts, deterministic for given `texts`. Any text may appear in any role."""
    word_lists = [
        words
        for text in texts
        if (words := html.escape(text.replace(_MAIN_TEXT_MARKER, "")).split())
    ]
    # Pad very small samples with filler texts of varying length.
    word_lists += [
        [*map(str, range(n, 2 * n)), "." * (n % 2)]
        for n in range(1, _MIN_TEXTS - len(word_lists))
    ]
    for seed in range(num_pages):
        blocks = parse_leaf_blocks(_SyntheticPageBuilder(word_lists, seed).page())
        clean_blocks = [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ]
        yield LabelledPage(
            clean_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks]
        )

"""Tokenize a web page into block-level start tags, end tags and the text blocks between them.

A token is identified by its content and its ancestor path, so the same tag or phrase under different paths
gives different tokens. The tokenizer runs in linear time and accepts any input.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from xxhash import xxh64_intdigest

OPEN, CLOSE, TEXT = 0, 1, 2
ROOT = 0
_MAX_WRAPPER_DEPTH = 64

ARTICLE_TAGS = frozenset({"article", "main"})
CONTAINER_TAGS = ARTICLE_TAGS | {
    "center",
    "div",
    "form",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    _BOILERPLATE_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li".split(),
    "ol p pre summary tfoot th thead ul".split(),
)
# Elements whose content is never readable page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "button iframe noscript object script select style svg template textarea title".split()
}
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_CELL_TAGS = ("td", "th")
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": ("tr", *_CELL_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# References far beyond the maximum code point. Python raises an error on integers with thousands of digits.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[a-z]+")
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
# Words in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice promo related "
    "share sidebar social sponsored".split()
)


@dataclass(slots=True)
class Token:
    """A page token. ``chars`` counts the non-boilerplate characters in its subtree; ``link_chars``, those in links."""

    key: int
    kind: int
    parent: Token | None
    content: str
    furniture: bool = False
    chars: int = 0
    link_chars: int = 0


def tokenize_page(source: str) -> list[Token]:
    """Return the page's tokens in document order. Unclosed elements are closed automatically."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(source, pos):
        if markup.start() > pos:
            parser.add_text(source[pos : markup.start()])
        closing, tag, attributes = markup.groups()
        pos, tag = markup.end(), (tag or "").lower()
        if tag in _BLOCK_TAGS:
            parser.close(tag) if closing else parser.open(tag, attributes)
        elif tag == "a":
            parser.in_link = not closing
        elif tag == "br":
            parser.add_text(" ")
        elif (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            pos = _SKIPPED_TAG_END_PATTERNS[tag].search(source, pos).end()
    parser.add_text(source[pos:])
    return parser.finish()


def _extract_attribute_words(attributes: str) -> list[str]:
    """Extract the words in the class, id and role attributes.

    Digits and modifiers are dropped because they vary between pages and don't identify the element.
    """
    return _NAME_WORD_PATTERN.findall(
        _MODIFIER_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).lower()
        )
    )


class _PageParser:
    def __init__(self) -> None:
        self.in_link = False
        self._tokens: list[Token] = []
        self._open = [Token(ROOT, OPEN, None, "")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(
            html.unescape(
                _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        )
        if self.in_link:
            self._link_chars += len(self._pieces[-1])

    def open(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1].content == "p" or self._open[
            -1
        ].content in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close_innermost()
        if tag == "hr":
            return
        names = _extract_attribute_words(attributes) if attributes else []
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag not in ARTICLE_TAGS and not _BOILERPLATE_NAMES.isdisjoint(names)
        )
        self._open.append(self._add(OPEN, tag, " ".join([tag, *names]), self._open[-1]))
        self._open[-1].furniture = is_boilerplate
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self._end_block()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def finish(self) -> list[Token]:
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()
        for token in self._tokens:
            token.furniture = token.furniture or token.parent.furniture
        for token in reversed(self._tokens):
            if token.furniture:
                token.chars = token.link_chars = 0
            token.parent.chars += token.chars
            token.parent.link_chars += token.link_chars
        return self._tokens

    def _add(self, kind: int, content: str, signature: str, parent: Token) -> Token:
        token = Token(
            xxh64_intdigest(signature.encode(), parent.key + kind) >> 1,
            kind,
            parent,
            content,
        )
        self._tokens.append(token)
        return token

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.content] -= 1
        self._tokens.append(Token(element.key ^ 1, CLOSE, element.parent, ""))
        # Ancestors of <main> or of an article's <h1> are not boilerplate, regardless of tag or attributes.
        if element.content == "main" or (
            element.content == "h1" and self._open_tags["article"]
        ):
            for ancestor in self._open[-_MAX_WRAPPER_DEPTH:]:
                ancestor.furniture = False
        return element.content

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._add(TEXT, text, text, self._open[-1])
                block.chars, block.link_chars = len(text), min(
                    self._link_chars, len(text)
                )
            self._pieces, self._link_chars = [], 0

"""Tokenize an HTML page into a sequence of tags and text runs in linear time, even if the markup is malformed."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

WORDS, LINKED_WORDS = "words", "linked words"

# HTML tags, grouped by how they affect text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
ROOT_TAGS = frozenset(["html", "body"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {name: {name} for name in ("a", "li", "option")} | dict.fromkeys(
    ("dd", "dt"), {"dd", "dt"}
)
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | {
    "tr": {"td", "th", "tr"}
}
# Form controls, and media elements whose inner text is only fallback content.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label select svg video".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |!(?=--).*?(?:-->|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Token(NamedTuple):
    """A tag, whose ``kind`` is its name in angle brackets, or the text between two tags.

    ``block`` is the index of the text block. ``element`` is the index of the tag's element, or of the text's parent.
    """

    kind: str
    block: int
    element: int
    text: str = ""
    n_words: int = 0


class Element(NamedTuple):
    """An HTML element, indexed in document order with the page root at 0. ``labels`` holds its classes, id and roles."""

    parent: int
    tag: str
    labels: tuple[str, ...]


class Page(NamedTuple):
    title: str
    elements: list[Element]
    tokens: list[Token]


def parse_page(html: str) -> Page:
    """Parse HTML into tags and decoded text, skipping scripts, styles, comments, form controls and hidden elements."""
    parser, title, pos = _PageParser(), "", 0
    while match := _MARKUP.search(html, pos):
        parser.text(html[pos : match.start()])
        pos = match.end()
        closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            parser.end(name)
        elif name not in RAW_TEXT_TAGS:
            parser.start(name, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE).search(
                html, pos
            )
            if name == "title" and end_tag and not title:
                title = _decode_entities(html[pos : end_tag.start()])
            pos = end_tag.end() if end_tag else len(html)
    parser.text(html[pos:])
    return Page(title, parser.elements, parser.tokens)


class _PageParser:
    def __init__(self):
        self.tokens: list[Token] = []
        self.elements = [Element(0, "", ())]
        self._hidden = [False]
        self._open = [0]
        self._block = 0
        self._n_open: Counter[str] = Counter()

    def text(self, raw: str) -> None:
        if raw and not self._hidden[parent := self._open[-1]]:
            text = _decode_entities(raw)
            kind = LINKED_WORDS if self._n_open["a"] else WORDS
            self.tokens.append(
                Token(kind, self._block, parent, text, len(text.split()))
            )

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS and name != "br":
            self._close("p")
        while (innermost := self.elements[self._open[-1]].tag) in IMPLIED_END_TAGS.get(
            name, ()
        ):
            self._close(innermost)
        attr_values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        index, parent = len(self.elements), self._open[-1]
        self.elements.append(Element(parent, name, self._labels(name, attr_values)))
        self._hidden.append(
            self._hidden[parent]
            or name in NON_CONTENT_TAGS
            or name not in ROOT_TAGS
            and _is_hidden(attr_values)
        )
        self._tag(name, index)
        if name not in VOID_TAGS and not (
            attributes.endswith("/") and attributes[-2:-1] in " \"'"
        ):
            self._open.append(index)
            self._n_open[name] += 1

    def end(self, name: str) -> None:
        self._tag(name, self._close(name) or self._open[-1])

    def _tag(self, name: str, element: int) -> None:
        self._block += name in BLOCK_TAGS
        if not self._hidden[element]:
            self.tokens.append(Token(f"<{name}>", self._block, element))

    def _close(self, name: str) -> int | None:
        """Close the innermost open ``name`` element and its unclosed descendants. Return its index, or None."""
        while self._n_open[name]:
            index = self._open.pop()
            self._n_open[self.elements[index].tag] -= 1
            if self.elements[index].tag == name:
                return index
        return None

    def _labels(self, name: str, attr_values: dict[str, str]) -> tuple[str, ...]:
        # Classes on the root describe the whole page, and those inside code are for syntax highlighting.
        if name in ROOT_TAGS or self._n_open["pre"] or self._n_open["code"]:
            return ()
        if name == "header" and not any(
            self._n_open[section] for section in ("article", "main", "section")
        ):
            # The implicit ARIA role of a page-level header.
            attr_values.setdefault("role", "banner")
        keys = ("class", "role") if name in HEADING_TAGS else ("class", "role", "id")
        return tuple(
            label
            for key in keys
            if key in attr_values
            for label in attr_values[key].split()
        )


def _decode_entities(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer conversion limit.
        return unescape(re.sub(r"&#\d{100,};?", "�", raw))


def _is_hidden(attr_values: dict[str, str]) -> bool:
    return (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
    )

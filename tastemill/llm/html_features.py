"""Named features for each token of an HTML page, with weights learned from labelled pages.

*Name features* come from the tags, classes, ids and roles of a token's ancestors. *Structural features* encode the
token's kind, its enclosing block's tag, and whether it is in the page's *core*: the smallest element that contains both
the headline and a sufficient share of the body text. Features are not hard filters; each only shifts the log-odds that
a token is content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

from tastemill.llm.html_tokens import BLOCK_TAGS, LINKED_WORDS, WORDS, Element, Page

ANY_WORDS = "text"
ANY_TAG = "tag"
WORDS_IN_CORE = "text in core"
TAG_IN_CORE = "tag in core"
AROUND_CORE_SUFFIX = " around core"
# Keep only the nearest ancestor names per token, so that cost stays linear on deeply nested pages.
MAX_ANCESTOR_NAMES = 48
CORE_SHARE = 0.25

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
SECTIONS = frozenset(
    "article aside dialog footer form header main menu nav section".split()
)
# Tags used within body text, and tags that structure it.
TEXT_TAGS = frozenset(
    """<abbr> <b> <blockquote> <br> <cite> <code> <em> <h1> <h2> <h3> <h4> <h5> <h6> <i> <mark> <p> <pre> <q> <s>
    <small> <strong> <sub> <sup> <u> <wbr>""".split()
)
STRUCTURE_TAGS = frozenset(
    "<dd> <dl> <dt> <figcaption> <figure> <font> <img> <li> <ol> <section> <span> <ul>".split()
)
# Common class, id and role names of the boilerplate around an article.
BOILERPLATE_WORDS = """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_FEATURES = [
    f"in <{tag}>" for tag in ("aside", "dialog", "footer", "menu", "nav")
]
_BOILERPLATE_FEATURES += [f"name {word}" for word in BOILERPLATE_WORDS]
# A form or a wrapper such as "has-sidebar" can enclose the whole page, so these get no prior when they enclose the core.
_POSSIBLE_BOILERPLATE_FEATURES = [
    "in <form>",
    *(f"ending {word}" for word in BOILERPLATE_WORDS),
]
_ALL_BOILERPLATE_FEATURES = frozenset(
    [*_BOILERPLATE_FEATURES, *_POSSIBLE_BOILERPLATE_FEATURES]
)

# Initial log-odds for training. Features that never occur in the labelled pages keep these values.
PRIOR_WEIGHTS = {
    **dict.fromkeys(
        [
            *_BOILERPLATE_FEATURES,
            *_POSSIBLE_BOILERPLATE_FEATURES,
            *(name + AROUND_CORE_SUFFIX for name in _BOILERPLATE_FEATURES),
        ],
        -8.0,
    ),
    **dict.fromkeys(sorted(TEXT_TAGS), 5.0),
    **dict.fromkeys(sorted(STRUCTURE_TAGS), 3.0),
    ANY_WORDS: -1.5,
    WORDS: 3.5,
    ANY_TAG: -1.5,
    TAG_IN_CORE: 5.0,
}

Features = tuple[str, ...]


def prior_scale(feature: str) -> float:
    """Return the scale of a weight's prior. It is tighter for tag and block types, which generalise least across sites."""
    return (
        0.5
        if feature in (WORDS, LINKED_WORDS) or feature.startswith(("<", "text of <"))
        else 4.0
    )


class Layout:
    """The name features of a page's elements and the distribution of its body text."""

    def __init__(self, page: Page):
        self.page = page
        self._own_names = [
            tuple(_element_name_features(element)) for element in page.elements
        ]
        self.suspect, self._block_of = [False], [0]
        for index, (parent, tag, _) in enumerate(page.elements[1:], 1):
            self.suspect.append(
                self.suspect[parent]
                or not _ALL_BOILERPLATE_FEATURES.isdisjoint(self._own_names[index])
            )
            self._block_of.append(
                index if tag in BLOCK_TAGS else self._block_of[parent]
            )

    def features(
        self, ignore_semantics: bool = False
    ) -> Iterator[tuple[Features, Features]]:
        """Yield the name features and structural features of each token.

        With ``ignore_semantics``, omit name features and treat every section as a ``div``.
        """

        def format_tag(tag: str) -> str:
            return "<div>" if ignore_semantics and tag in SECTIONS else f"<{tag}>"

        elements = self.page.elements
        in_core = self.inside(self._core)
        name_features = [()] * len(elements) if ignore_semantics else self._names()
        for kind, _, element, text, _ in self.page.tokens:
            if text:
                structural = (
                    ANY_WORDS,
                    kind,
                    f"text of {format_tag(elements[self._block_of[element]].tag)}",
                )
                yield name_features[element], (
                    (*structural, WORDS_IN_CORE) if in_core[element] else structural
                )
            elif in_core[element]:
                # Omit name features so that an inline advert interrupts the content without ending it.
                yield (), (ANY_TAG, format_tag(kind[1:-1]), TAG_IN_CORE)
            else:
                yield name_features[element], (ANY_TAG, format_tag(kind[1:-1]))

    def inside(self, container: int) -> list[bool]:
        """Return a mask over the elements that selects ``container`` and its descendants."""
        mask = [container == 0]
        for index, element in enumerate(self.page.elements[1:], 1):
            mask.append(index == container or mask[element.parent])
        return mask

    def common_ancestor(self, first: int, second: int) -> int:
        while first != second:
            first, second = (
                min(first, second),
                self.page.elements[max(first, second)].parent,
            )
        return first

    @cached_property
    def masses(self) -> list[float]:
        """The weighted body-text word count of each element, including its descendants."""
        word_counts = list(self._block_masses)
        for index in range(len(word_counts) - 1, 0, -1):
            word_counts[self.page.elements[index].parent] += word_counts[index]
        return word_counts

    @cached_property
    def _block_masses(self) -> list[float]:
        """The unlinked word count of each non-heading block, down-weighted outside paragraphs and in likely boilerplate."""
        word_counts = [0.0] * len(self.page.elements)
        for kind, _, element, _, n_words in self.page.tokens:
            block = self._block_of[element]
            if kind == WORDS and (tag := self.page.elements[block].tag) not in HEADINGS:
                word_counts[block] += (
                    n_words
                    * (1 if tag == "p" else 0.05)
                    * (0.001 if self.suspect[element] else 1)
                )
        return word_counts

    @cached_property
    def _core(self) -> int:
        elements = self.page.elements
        heading_words = defaultdict(list)
        for token in self.page.tokens:
            if (
                token.n_words
                and elements[block := self._block_of[token.element]].tag in HEADINGS
            ):
                heading_words[block] += token.text.split()
        title_words = set(self.page.title.split())

        def headline_sort_key(heading: int) -> tuple:
            return (
                self.suspect[heading],
                -len(heading_words[heading])
                * title_words.issuperset(heading_words[heading]),
                elements[heading].tag,
            )

        longest_block = max(range(len(elements)), key=self._block_masses.__getitem__)
        headline = min(heading_words, key=headline_sort_key, default=longest_block)
        core = elements[
            (
                longest_block
                if self.suspect[headline] > self.suspect[longest_block]
                else headline
            )
        ].parent
        # Without an h1 as an anchor, the core must cover nearly all of the text to locate the end of the content.
        min_share = CORE_SHARE if elements[headline].tag == "h1" else 1 - CORE_SHARE / 4
        while core and self.masses[core] < min_share * self.masses[0]:
            core = elements[core].parent
        return core

    def _names(self) -> list[Features]:
        core_path, element = set(), self._core
        while element:
            core_path.add(element)
            element = self.page.elements[element].parent
        names: list[Features] = [()]
        for index, (parent, _, _) in enumerate(self.page.elements[1:], 1):
            own_names = [
                name + AROUND_CORE_SUFFIX * (index in core_path)
                for name in self._own_names[index]
            ]
            names.append(
                tuple(dict.fromkeys([*own_names, *names[parent]]))[:MAX_ANCESTOR_NAMES]
                if own_names
                else names[parent]
            )
        return names


def _element_name_features(element: Element) -> Iterator[str]:
    if element.tag in SECTIONS:
        yield f"in <{element.tag}>"
    for label in element.labels:
        parts = [part.lower() for part in _NAME_PART.findall(label)]
        if parts:
            yield f"name {'-'.join(parts)}"
        if len(parts) > 1:
            yield from (f"ending {parts[-1]}", *(f"part {part}" for part in parts[:-1]))

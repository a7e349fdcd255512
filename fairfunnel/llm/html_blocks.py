"""Parse a web page into text blocks, dropping those that its markup identifies as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

import xxhash

# Block-level tags for prose structure and for page layout. Both kinds end a text block.
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
# Elements without an end tag, and those whose text is not shown as part of the page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Keywords that only describe position or presentation, and those that mark boilerplate even inside an article.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn buttons container form icons inner item items left links list main outer "
    "panel posts right section site slot thread top unit wrap wrapper".split()
)
_NON_ARTICLE_WORDS = frozenset(
    "ad ads advert advertisement adverts byline comment comments replies sidebar sponsored".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's state or topic, not its purpose.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_SUFFIX = re.compile(r"(?<=[-_])\d+\b")

# Matches a comment, raw text element, tag or declaration. Each may be unterminated at the end of the
# input, so nothing is scanned twice. The standard library's parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,}+;?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element containing the blocks from ``first`` to ``end`` (exclusive).

    Elements at the same position in a site's template share a ``slot``. ``box`` is the nearest layout
    element, and ``article`` and ``main`` are the nearest with that tag or role; each may be the element itself.
    ``is_suspect`` is set if its own or an ancestor's class or id contains any boilerplate keyword.
    """

    tag: str
    first: int
    end: int = 0
    slot: int = 0
    box: Element | None = None
    article: Element | None = None
    main: Element | None = None
    is_suspect: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries."""

    number: int
    words: list[str]
    element: Element
    n_chars: int
    link_share: float


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))


@lru_cache(maxsize=4096)
def _match_boilerplate_names(
    names: str, within_text: bool
) -> tuple[frozenset[str], bool]:
    """Return the boilerplate markers in class and id names, and whether any boilerplate keyword appears at all.

    A name is classified by its last non-layout word: "comment-list" is a marker, while "related-work" and
    "share-enabled" only contain a keyword. With ``within_text``, all non-layout words must be ``_NON_ARTICLE_WORDS``.
    """
    markers, all_words = set(), set()
    for name in _DESCRIPTIVE_CLASS.sub("", names).split():
        words = [
            word.lower() for word in _NAME_WORD.findall(name) if not word.isdigit()
        ]
        semantic_words = [word for word in words if word not in _LAYOUT_WORDS]
        all_words.update(words)
        if not within_text or _NON_ARTICLE_WORDS.issuperset(semantic_words):
            markers |= _BOILERPLATE_WORDS.intersection(semantic_words[-1:])
    return frozenset(
        markers and markers | all_words & {"content"}
    ), not all_words.isdisjoint(_BOILERPLATE_WORDS)


def _get_boilerplate_markers(
    tag: str, attributes: dict[str, str], within_text: bool
) -> tuple[set[str], bool]:
    markers = {tag} & _BOILERPLATE_TAGS
    is_suspect = False
    if "class" in attributes or "id" in attributes or "role" in attributes:
        name_markers, is_suspect = _match_boilerplate_names(
            f"{attributes.get('class', '')} {attributes.get('id', '')}", within_text
        )
        markers |= name_markers | {attributes.get("role")} & _BOILERPLATE_ROLES
    return markers, is_suspect


class _BlockParser:
    """Collects text blocks in a single pass, implicitly closing unclosed elements as a browser would."""

    def __init__(self) -> None:
        root = Element("", 0)
        root.box = root
        self.blocks: list[Block] = []
        self.furniture: list[tuple[Element, set[str]]] = []
        self.landmarks: list[Element] = []
        # Stack of open tags: (tag, nearest block element, whether text is skipped, whether it is inside a link).
        self._open: list[tuple[str, Element, bool, bool]] = [("", root, False, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked: list[str] = []

    def read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._text(html[position:])
        while len(self._open) > 1:
            self._end_tag(self._open[-1][0])
        self._end_block()
        self._open[0][1].end = len(self.blocks)

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attribute_text.endswith("/"):
            if tag in ("br", "hr") and not self._open[-1][2]:
                self._end_block()
            return
        attributes = {
            name.lower(): value.lstrip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        is_block = tag in _PROSE_TAGS or tag in _LAYOUT_TAGS
        while is_block and (
            (open_tag := self._open[-1][1].tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end_tag(open_tag)
        _, element, skip_text, in_link = self._open[-1]
        markers, is_suspect = set(), False
        if tag not in ("html", "body") and not (
            self._n_open["pre"] or self._n_open["code"]
        ):
            markers, is_suspect = _get_boilerplate_markers(
                tag, attributes, within_text=bool(element.article) or not is_block
            )
        if is_block and not skip_text:
            element = self._start_element(tag, attributes, element, markers)
            element.is_suspect |= is_suspect
        skip_text = (
            skip_text or _is_hidden(tag, attributes) or bool(markers and not is_block)
        )
        self._open.append(
            (tag, element, skip_text, in_link or tag == "a" and "href" in attributes)
        )
        self._n_open[tag] += 1

    def _start_element(
        self, tag: str, attributes: dict[str, str], parent: Element, markers: set[str]
    ) -> Element:
        label = attributes.get("class") or (
            tag in _LAYOUT_TAGS and attributes.get("id")
        )
        signature = f"<{tag} {_NUMERIC_SUFFIX.sub('', label)}>" if label else f"<{tag}>"
        self._end_block()
        element = Element(
            tag,
            len(self.blocks),
            0,
            parent.slot,
            parent.box,
            parent.article,
            parent.main,
        )
        element.is_suspect = parent.is_suspect
        if label or tag in _LAYOUT_TAGS:
            # Unlike Python's built-in hash(), xxhash is deterministic across executors.
            element.slot = (
                xxhash.xxh3_64_intdigest(signature.encode(), parent.slot) >> 1
            )
        if tag in _LAYOUT_TAGS:
            element.box = element
        if tag == "article" or attributes.get("role") == "article":
            element.article = element
        if tag == "main" or attributes.get("role") == "main":
            element.main = element
        if tag in ("article", "h1", "main"):
            self.landmarks.append(element)
        if markers:
            self.furniture.append((element, markers))
        return element

    def _end_tag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, element, _, _ = self._open[-1]
            if element is not self._open[-2][1]:
                self._end_block()
                element.end = len(self.blocks)
            self._n_open[closed_tag] -= 1
            self._open.pop()

    def _text(self, text: str) -> None:
        _, _, skip_text, in_link = self._open[-1]
        if text and not skip_text:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            if in_link:
                self._linked.append(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            n_chars = sum(map(len, words))
            n_link_chars = sum(map(len, "".join(self._linked).split()))
            self.blocks.append(
                Block(
                    len(self.blocks),
                    words,
                    self._open[-1][1],
                    n_chars,
                    n_link_chars / n_chars,
                )
            )
        self._pieces, self._linked = [], []


def _is_content_wrapper(
    element: Element,
    markers: set[str],
    text_ratio: float,
    first_landmarks: dict[str, Element],
) -> bool:
    """Return whether an element marked as boilerplate, such as "content-sidebar-wrap", also wraps the main content."""
    contained_tags = {
        tag
        for tag, landmark in first_landmarks.items()
        if element.first <= landmark.first and landmark.end <= element.end
    }
    if "main" in contained_tags or contained_tags >= {"article", "h1"}:
        return True
    if element.tag == "form":
        return text_ratio > 0.5 and contained_tags == first_landmarks.keys()
    has_strong_marker = element.tag in _BOILERPLATE_TAGS or markers & {
        "comment",
        "comments",
    }
    return (
        bool(contained_tags)
        and not has_strong_marker
        and ("content" in markers or text_ratio > 0.5)
    )


def read_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks, excluding menus, adverts, comments and other boilerplate.

    Within an article's own header, only the ``h1`` headline is kept.
    """
    parser = _BlockParser()
    parser.read(html)
    blocks = parser.blocks
    char_offsets = [0, *accumulate(block.n_chars for block in blocks)]
    first_landmarks = {
        element.tag: element
        for element in reversed(parser.landmarks)
        if element.first < element.end
    }
    boilerplate_deltas = [0] * (len(blocks) + 1)
    header_deltas = [0] * (len(blocks) + 1)
    for element, markers in parser.furniture:
        text_ratio = (char_offsets[element.end] - char_offsets[element.first]) / max(
            char_offsets[-1], 1
        )
        if not _is_content_wrapper(element, markers, text_ratio, first_landmarks):
            deltas = (
                header_deltas
                if markers == {"header"} and element.article
                else boilerplate_deltas
            )
            deltas[element.first] += 1
            deltas[element.end] -= 1
    depths = zip(
        blocks, accumulate(boilerplate_deltas), accumulate(header_deltas), strict=False
    )
    return [
        block
        for block, in_boilerplate, in_header in depths
        if not in_boilerplate and (not in_header or block.element.tag == "h1")
    ]

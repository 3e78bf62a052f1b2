"""Parse possibly malformed HTML into a flat list of elements in linear time."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Standard HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps elements with optional end tags to the open elements they implicitly close.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Unterminated markup consumes the rest of the page, which avoids backtracking.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    |<(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |<!--(?:-?>|.*?(?:--!?>|\Z))
    |<[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# ARIA roles that make a generic container equivalent to the element of the same name.
_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])role\s*+=\s*+["']?(article|main)(?![\w-])""", re.IGNORECASE
)

# Sentinels inserted between text nodes. Parsers drop NUL characters, so these cannot collide with page text.
BLOCK_EDGE, LINE_BREAK = "\0|", "\0/"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning `Page.texts[start:stop]`. Its counts initially exclude descendants."""

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    stop: int | None = None
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes.lower()


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors, ending with the body."""
    while element:
        yield element
        element = element.parent


class Page:
    """A parsed page: `elements` in document order (body first) and decoded `texts` with block and line sentinels."""

    def __init__(self, markup: str) -> None:
        self.elements = [Element("body", "", None, 0)]
        self.texts: list[str] = []
        self._open = self.elements[:]
        self._open_blocks = ["body"]
        self._open_tags = Counter()
        markup = markup.replace("\0", "").removeprefix("\N{BYTE ORDER MARK}")
        for text, _, closing_slash, tag, attributes in _TOKEN_PATTERN.findall(markup):
            if text:
                self.texts.append(_decode_entities(text))
                self._open[-1].chars += len(self.texts[-1].strip())
            elif (tag := tag.lower()) in ("", "html", "head", "body"):
                continue
            elif tag == "br":
                self.texts.append(LINE_BREAK)
            elif closing_slash:
                self._end(tag)
            else:
                self._start(tag, attributes)
        for element in self.elements:
            if element.tag in ("div", "section") and (
                role := _ROLE_PATTERN.search(element.attributes)
            ):
                element.tag = role[1].lower()

    def text_of(self, element: Element) -> str:
        texts = self.texts[element.start : element.stop]
        return "".join(
            text for text in texts if text not in (BLOCK_EDGE, LINE_BREAK)
        ).strip()

    def blank(self, element: Element) -> None:
        span = slice(element.start, element.stop)
        self.texts[span] = [""] * len(self.texts[span])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                if self._open_blocks[-1] == implied_end_tag:
                    self._end(implied_end_tag)
            self.texts.append(BLOCK_EDGE)
        elif tag == "a":
            self._end(tag)
        element = Element(tag, attributes, self._open[-1], len(self.texts))
        self.elements.append(element)
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            element.stop = element.start
            return
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        if tag in HEADING_TAGS and self._open_blocks[-1] in HEADING_TAGS:
            tag = self._open_blocks[-1]
        while self._open_tags[tag]:
            element = self._open.pop()
            element.stop = len(self.texts)
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self._open_blocks.pop()
            if element.tag == tag:
                break
        if tag in _BLOCK_TAGS:
            self.texts.append(BLOCK_EDGE)


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, and no valid code point is that long.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )

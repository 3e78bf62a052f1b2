"""Remove boilerplate identified by a page's markup: menus, notices, adverts, forms and reader comments."""

import re
from dataclasses import dataclass

from tillroll.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, and keywords in class, id and role attributes, that indicate non-article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object search select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer
    gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Markers that also appear on page-level layout wrappers, and names that identify an article.
_LAYOUT_MARKERS = frozenset("form sidebar widget".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Tags that change how markers on their descendants are interpreted.
_CONTEXT_TAGS = frozenset("article code h1 main pre".split())

# Names that contain a boilerplate keyword but are false positives, e.g. `tag-cookies`, `has-sidebar` and `post-header`.
_MODIFIER_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?:(?:tag|category|has|no|with|without)[-_]\S*
    |(?:article|content|entry|post|story)[-_]+header
    |comments[-_](?:open|closed|enabled|disabled))""",
    re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*.?true",
    re.IGNORECASE,
)
_HOME_LINK_PATTERN = re.compile(
    r"""\shref\s*+=\s*+["']?(?:/|https?://[^\s/"']++/?)(?:["'\s]|\Z)""", re.IGNORECASE
)
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")

# A form with at least this many characters and most of the page's text is treated as a page wrapper.
_MIN_CONTENT_FORM_CHARS = 500


@dataclass(slots=True)
class _SubtreeStats:
    """Statistics for an element and its descendants. `loose` counts characters outside headings and articles."""

    chars: int
    loose: int
    titles: int
    has_main: bool
    has_article: bool
    has_titled_article: bool = False


def remove_boilerplate_elements(page: Page) -> list[Element]:
    """Blank boilerplate text in place and return the remaining elements. Article wrappers are kept even if marked."""
    body, *descendants = page.elements
    subtree_stats = _compute_subtree_stats(page)
    paragraph_parents = {
        element.parent for element in descendants if element.tag == "p"
    } - {body}
    contexts = {body: frozenset()}
    for element in descendants:
        if element.parent not in contexts:
            continue
        context = contexts[element.parent]
        stats = subtree_stats[element]
        names = _get_element_names(element)
        markers = _get_boilerplate_markers(
            element, "" if context & {"code", "pre"} else names, context
        )
        is_in_content = bool(context & {"article", "main"})
        is_article_header = markers == {"header"} and (
            is_in_content or (stats.titles and element.parent in paragraph_parents)
        )
        is_boilerplate = (
            markers
            and not is_article_header
            and not _wraps_article(markers, stats, subtree_stats[body], is_in_content)
        )
        if is_boilerplate or (
            "titled article" in context and _contains_only_comments(stats)
        ):
            page.blank(element)
            continue
        contexts[element] = context | ({element.tag} & _CONTEXT_TAGS)
        if _ARTICLE_NAMES.intersection(names.split()):
            contexts[element] |= {"article"}
        if element.tag == "article" and stats.titles and element in paragraph_parents:
            contexts[element] |= {"titled article"}
    return list(contexts)


def _compute_subtree_stats(page: Page) -> dict[Element, _SubtreeStats]:
    subtree_stats = {
        node: _SubtreeStats(
            node.chars,
            node.chars,
            int(node.tag == "h1"),
            node.tag == "main",
            node.tag == "article",
        )
        for node in page.elements
    }
    for element in reversed(page.elements[1:]):
        stats = subtree_stats[element]
        parent_stats = subtree_stats[element.parent]
        if element.tag == "article" or element.tag in HEADING_TAGS:
            stats.loose = 0
        stats.has_titled_article |= stats.titles > 0 and element.tag in (
            "article",
            "main",
        )
        parent_stats.chars += stats.chars
        parent_stats.loose += stats.loose
        parent_stats.titles += stats.titles
        parent_stats.has_main |= stats.has_main
        parent_stats.has_article |= stats.has_article
        parent_stats.has_titled_article |= stats.has_titled_article
    return subtree_stats


def _wraps_article(
    markers: set[str],
    stats: _SubtreeStats,
    page_stats: _SubtreeStats,
    is_in_content: bool,
) -> bool:
    has_most_text = 2 * stats.chars > page_stats.chars
    if has_most_text and (stats.titles or stats.has_main):
        return True
    if is_in_content or not markers <= _LAYOUT_MARKERS:
        return False
    if page_stats.titles:
        return stats.has_titled_article and stats.titles == page_stats.titles
    return has_most_text and (
        stats.has_article
        or (markers == {"form"} and stats.chars >= _MIN_CONTENT_FORM_CHARS)
    )


def _contains_only_comments(stats: _SubtreeStats) -> bool:
    """Return whether a subtree has only nested articles, which are treated as comments, and their section headings."""
    return stats.has_article and not stats.titles and not stats.loose


def _get_element_names(element: Element) -> str:
    """Return the element's classes, id and role. Heading ids are skipped: they are anchors that repeat the text."""
    attributes = _NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
    return " ".join(
        value.strip("\"'")
        for key, value in attributes
        if key.lower() != "id" or element.tag not in HEADING_TAGS
    )


def _get_boilerplate_markers(
    element: Element, names: str, context: frozenset[str]
) -> set[str]:
    markers = {element.tag} & _BOILERPLATE_TAGS
    if element.attributes:
        words = re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_NAME_PATTERN.sub("", names))
        markers |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
        if _HIDDEN_STYLE_PATTERN.search(element.attributes) or re.search(
            r"\shidden\b", _QUOTED_VALUE_PATTERN.sub("", element.attributes)
        ):
            markers.add("hidden")
        if (
            context == {"h1"}
            and not element.parent.chars
            and _HOME_LINK_PATTERN.search(element.attributes)
        ):
            markers.add("site name")
    return markers

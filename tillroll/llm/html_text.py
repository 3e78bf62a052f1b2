"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, penalized by the fraction of characters and tags that belong to links.
Articles consist of many dense siblings, so the element with the highest sum of child densities is selected. The minimum
density on its path to the body is the threshold that other parts of the page must meet to be included.

Density cannot distinguish a long comment or cookie notice from a paragraph, so boilerplate is first removed based on
markup and structure. Pages are processed independently, in a single pass with no shuffle.
"""

import math
import re

from pyspark.sql import DataFrame

from tillroll.llm.arrays import per_text
from tillroll.llm.html_furniture import remove_boilerplate_elements
from tillroll.llm.html_shapes import (
    is_comment_heading,
    find_notices,
    find_comment_threads,
)
from tillroll.llm.html_tree import (
    BLOCK_EDGE,
    HEADING_TAGS,
    LINE_BREAK,
    Element,
    Page,
    iter_self_and_ancestors,
)
from tillroll.llm.rows import with_struct_fields

# Tags that can contain an article, and tags that can contain a menu.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_GROUP_TAGS = _CONTAINER_TAGS | {"dl", "ol", "table", "ul"}

# Boilerplate removal drops most links. Without a floor on the link ratio, density would not scale with text length.
_MIN_LINK_SHARE = 0.2
# Minimum length of a sibling relative to the article, and the density sum multiplier for a container with the title.
_MIN_PART_RATIO = 0.25
_TITLE_BOOST = 3
# A sibling without links is long enough at this many characters, regardless of the article's length.
_PARAGRAPH_CHARS = 200
# Maximum link frequency of a sibling relative to the article. Teasers and comments exceed it.
_MAX_LINK_RATIO = 2
# An `article` without a title is a teaser if more than this fraction of its text is link text.
_TEASER_LINK_SHARE = 0.1

_PARAGRAPH_BREAK_PATTERN = re.compile(
    rf"{re.escape(BLOCK_EDGE)}|{LINE_BREAK}(?:\s*+{LINE_BREAK})++"
)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with each full page's main content: its blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block, including a single `<br>`, collapses to one space.
    Null, empty and boilerplate-only pages yield an empty string. Ties go to the first element. Rows with null or
    duplicate ids are kept, and empty input yields empty output. An existing `text` column is overwritten.
    """
    extracted = per_text(
        lambda markups: [[main_text(markup) for markup in markups.to_pylist()]],
        "text string",
        html_col,
    )
    return with_struct_fields(pages, extracted)


def main_text(markup: str) -> str:
    page = Page(markup)
    elements = remove_boilerplate_elements(page)
    elements = _remove_subtrees(
        page, elements, {*find_comment_threads(page, elements), *find_notices(elements)}
    )
    _compute_densities(elements)
    content = BLOCK_EDGE.join(
        "".join(page.texts[element.start : element.stop])
        for element in _select_content_elements(page, elements)
    )
    blocks = (
        " ".join(block.replace(LINE_BREAK, " ").split())
        for block in _PARAGRAPH_BREAK_PATTERN.split(content)
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(element: Element, body: Element) -> float:
    """Return characters per tag, weighted by a log factor that penalizes links. Zero denominators are treated as 1."""
    if not element.chars:
        return 0.0
    chars, tags = element.chars, max(element.tags, 1)
    weighted_link_chars = (
        chars / max(chars - element.link_chars, 1) * element.link_chars
    )
    expected_link_chars = max(body.link_chars / body.chars, _MIN_LINK_SHARE) * chars
    inverse_link_ratio = (
        chars / max(element.link_chars, 1) * tags / max(element.link_tags, 1)
    )
    return (
        chars
        / tags
        * math.log(
            inverse_link_ratio,
            math.log(weighted_link_chars + expected_link_chars + math.e),
        )
    )


def _remove_subtrees(
    page: Page, elements: list[Element], roots: set[Element]
) -> list[Element]:
    """Clear the text of the subtrees at `roots` and return the remaining elements."""
    removed = set()
    for element in elements:
        if element.parent in removed:
            removed.add(element)
        elif element in roots:
            removed.add(element)
            page.blank(element)
    return [element for element in elements if element not in removed]


def _compute_densities(elements: list[Element]) -> None:
    """Aggregate counts over each subtree, then compute densities and density sums in place."""
    # Treat a container's direct text as an additional child.
    text_nodes = [
        Element("", "", node, 0, chars=node.chars)
        for node in elements
        if node.chars and node.tag in _CONTAINER_TAGS
    ]
    for element in reversed(elements[1:]):
        parent, is_link = element.parent, element.is_link
        if is_link:
            element.link_chars = element.chars
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.link_tags += element.link_tags + is_link
    for element in elements + text_nodes:
        element.density = composite_density(element, elements[0])
        if element.parent:
            element.parent.density_sum += element.density


def _select_content_elements(page: Page, elements: list[Element]) -> list[Element]:
    """Return the outermost content elements in document order, clearing nested menus below the density threshold."""
    title = _find_title(elements)
    path = list(iter_self_and_ancestors(_find_densest_container(elements, title)))
    threshold = min(element.density for element in path)
    article = _find_enclosing_article(path, title)
    title_path = set(iter_self_and_ancestors(title))
    boundary = next(
        (
            element
            for element in iter_self_and_ancestors(article)
            if element.tag in ("article", "main")
        ),
        None,
    )
    boundary_ancestors = set(
        iter_self_and_ancestors(boundary.parent if boundary else None)
    )
    first_text_child = {
        element.parent: element for element in reversed(elements) if element.chars
    }

    def is_comment_section(element: Element) -> bool:
        while element.tag not in HEADING_TAGS and element in first_text_child:
            element = first_text_child[element]
        return is_comment_heading(page, element)

    def continues_article(element: Element) -> bool:
        if element.attributes and (element.tag, element.attributes) == (
            article.tag,
            article.attributes,
        ):
            return element.density >= threshold
        if element.parent in boundary_ancestors:
            return element is title and boundary.tag == "main"
        if element in title_path:
            return True
        if article in title_path and (
            element.start < article.start or is_comment_section(element)
        ):
            return False
        return _resembles_article(element, article) and element.density >= threshold

    selected_roots = []
    included = set()
    on_path = set(path)
    for element in elements:
        is_path_sibling = element.parent in on_path and element not in on_path
        if element.parent in included:
            is_menu = (
                element.tag in _GROUP_TAGS
                and element.link_tags > 1
                and element.link_chars > 0.75 * element.chars
            )
            if is_menu and element.density < threshold:
                page.blank(element)
            else:
                included.add(element)
        elif element is article or (is_path_sibling and continues_article(element)):
            selected_roots.append(element)
            included.add(element)
    return selected_roots


def _resembles_article(candidate: Element, article: Element) -> bool:
    min_chars = min(
        _MIN_PART_RATIO * article.chars,
        math.inf if candidate.link_tags else _PARAGRAPH_CHARS,
    )
    is_long = (
        candidate.tags > 0 or candidate.tag == "p"
    ) and candidate.chars >= min_chars
    return (
        is_long
        and candidate.link_tags * article.chars
        <= _MAX_LINK_RATIO * (article.link_tags + 1) * candidate.chars
    )


def _find_densest_container(elements: list[Element], title: Element | None) -> Element:
    """Return the container with the highest density sum, within the page's declared content if there is any.

    Unmarked comments can outscore an article, so containers associated with the title get a boost.
    """
    boosts = {title.parent: _TITLE_BOOST} if title and title.parent else {}
    boosts |= {
        element: _TITLE_BOOST**2
        for element in iter_self_and_ancestors(title)
        if element.tag == "article"
    }
    declared_content = _find_declared_content(elements, title)
    for element in elements:
        boosts.setdefault(element, boosts.get(element.parent, 1))
        if element.parent in declared_content:
            declared_content.add(element)
    containers = (element for element in elements if element.tag in _CONTAINER_TAGS)
    return max(
        containers,
        key=lambda element: (
            element in declared_content,
            element.density_sum * boosts[element],
        ),
    )


def _find_declared_content(
    elements: list[Element], title: Element | None
) -> set[Element]:
    """Return the page's only `article` unless it may be a teaser, otherwise its `main`. Skip title-only elements."""
    candidates = [
        element for element in elements if element.chars > (title.chars if title else 0)
    ]
    articles = {element for element in candidates if element.tag == "article"}
    if len(articles) == 1 and sum(element.tag == "h1" for element in elements) <= 1:
        (article,) = articles
        if (
            article in iter_self_and_ancestors(title)
            if title
            else article.link_chars <= _TEASER_LINK_SHARE * article.chars
        ):
            return articles
    return {element for element in candidates if element.tag == "main"}


def _find_enclosing_article(path: list[Element], title: Element | None) -> Element:
    """Expand the densest element, which may be one section, to its article if the markup or title identifies one."""
    articles = (element for element in path if element.tag == "article")
    title_path = set(iter_self_and_ancestors(title))
    fallbacks = (
        element
        for element in path[:-1]
        if element.tag == "main" or (title and title.parent is element)
    )
    return max(
        articles, key=lambda element: element in title_path, default=None
    ) or next(fallbacks, path[0])


def _find_title(elements: list[Element]) -> Element | None:
    """Return the `h1` with the most non-link text, or its outermost wrapper that contains no other text."""
    headings = (
        element for element in elements if element.tag == "h1" and element.chars
    )
    title = max(
        headings,
        key=lambda heading: (heading.chars - heading.link_chars, heading.chars),
        default=None,
    )
    while title and title.parent and title.parent.chars == title.chars:
        title = title.parent
    return title

"""Detect boilerplate from DOM structure when the markup does not label it: comment threads and short notices.

Both are prose, so they have the same text density as an article and can outscore a short one.
"""

import re
from collections import Counter, defaultdict

from tillroll.llm.html_tree import HEADING_TAGS, Element, Page, iter_self_and_ancestors

# Tags used for a comment's container, its leading author name and its body.
_ENTRY_TAGS = frozenset("article div li section".split())
_AUTHOR_TAGS = frozenset("a b cite small span strong time".split())
_COMMENT_BODY_TAGS = frozenset("blockquote div p".split())
# Matches comment thread headings in English, German, French and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments?|replies|responses?|kommentare?|commentaires?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)

# Length limits, in characters.
_MAX_AUTHOR_CHARS = 80
_MAX_NOTICE_CHARS = 500


def find_comment_threads(page: Page, elements: list[Element]) -> list[Element]:
    """Find containers that follow an article paragraph and hold only similar entries, each starting with an author.

    Interviews have the same structure, so a comment heading is required inside an article or among paragraphs.
    """
    children, char_counts = _get_children_and_char_counts(elements)

    def has_author_and_body(entry: Element) -> bool:
        if entry.tag not in _ENTRY_TAGS or not any(
            child.tag in _COMMENT_BODY_TAGS for child in children[entry][1:]
        ):
            return False
        author = children[entry][0]
        has_author_tag = author.tag not in HEADING_TAGS and any(
            node.tag in _AUTHOR_TAGS for node in [author, *children[author][:1]]
        )
        return (
            has_author_tag
            and char_counts[author] <= _MAX_AUTHOR_CHARS
            and not page.text_of(author).endswith("?")
        )

    def has_comment_heading(container: Element) -> bool:
        first_child = children[container][0]
        return char_counts[first_child] <= _MAX_AUTHOR_CHARS and is_comment_heading(
            page, first_child
        )

    entry_counts = Counter()
    landmark_counts = _count_subtree_tags(elements, "h1", "main")
    for element in reversed(elements[1:]):
        entries = [
            child for child in children[element] if child.tag not in HEADING_TAGS
        ]
        if element.chars or landmark_counts[element]:
            continue
        if len(entries) == 1 and entry_counts[entries[0]]:
            entry_counts[element] = entry_counts[entries[0]]
        elif (
            all(map(has_author_and_body, entries))
            and len({(entry.tag, children[entry][0].tag) for entry in entries}) == 1
        ):
            entry_counts[element] = len(entries)

    threads, follows_paragraph = [], False
    content_elements = {
        node.parent
        for node in elements
        if node.tag == "p" and node.parent.tag != "body"
    }
    for element in elements[1:]:
        if element.tag == "article" or element.parent in content_elements:
            content_elements.add(element)
        if element.tag in ("h1", "p") and char_counts[element]:
            follows_paragraph = element.tag == "p"
        elif (
            follows_paragraph
            and entry_counts[element]
            and (
                has_comment_heading(element)
                or (entry_counts[element] > 1 and element not in content_elements)
            )
        ):
            threads.append(element)
        elif entry_counts[element]:
            content_elements.add(element)
    return threads


def find_notices(elements: list[Element]) -> list[Element]:
    """Find short containers with a link and at most one paragraph that sit beside the article or one of its ancestors.

    The article is the parent of the page's only `h1`, and must also have a paragraph as a direct child.
    """
    titles = [element for element in elements if element.tag == "h1"]
    if len(titles) != 1 or not any(
        node.tag == "p" and node.parent is titles[0].parent for node in elements
    ):
        return []
    (children, char_counts), article = (
        _get_children_and_char_counts(elements),
        titles[0].parent,
    )
    link_counts = _sum_over_subtrees(
        elements, {node: 1 for node in elements if node.is_link}
    )
    paragraph_counts = _count_subtree_tags(elements, "p")
    landmark_counts = _count_subtree_tags(elements, "article", "h2", "main")

    def is_notice(container: Element) -> bool:
        is_continuation = (
            container.attributes and container.attributes == article.attributes
        )
        is_short = (
            char_counts[container] <= _MAX_NOTICE_CHARS
            and paragraph_counts[container] <= 1
        )
        return (
            container.tag in ("div", "section")
            and is_short
            and link_counts[container] > 0
            and not (is_continuation or landmark_counts[container])
        )

    article_and_ancestors = set(iter_self_and_ancestors(article))
    return [
        child
        for ancestor in iter_self_and_ancestors(article.parent)
        for child in children[ancestor]
        if child not in article_and_ancestors and is_notice(child)
    ]


def is_comment_heading(page: Page, element: Element) -> bool:
    """Return whether the element is a comment thread heading, such as "Comments (3)"."""
    return element.tag in HEADING_TAGS and bool(
        _COMMENT_HEADING_PATTERN.fullmatch(page.text_of(element))
    )


def _get_children_and_char_counts(
    elements: list[Element],
) -> tuple[dict[Element, list[Element]], Counter]:
    """Return each element's children that contain text, and the character count of its subtree."""
    children = defaultdict(list)
    char_counts = _sum_over_subtrees(
        elements, {element: element.chars for element in elements}
    )
    for element in elements[1:]:
        if char_counts[element]:
            children[element.parent].append(element)
    return children, char_counts


def _count_subtree_tags(elements: list[Element], *tags: str) -> Counter:
    return _sum_over_subtrees(
        elements, {element: 1 for element in elements if element.tag in tags}
    )


def _sum_over_subtrees(elements: list[Element], values: dict[Element, int]) -> Counter:
    totals = Counter(values)
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals

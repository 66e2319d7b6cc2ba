"""Boilerplate detection for web pages, based on tags, element names and headings."""

import re
from collections import defaultdict

from railcast.llm.markup import HEADING_TAGS, Element, Page

BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)

# Boilerplate keywords in element names. The first list matches substrings, the second only whole words.
BOILERPLATE_SUBSTRINGS = (
    "adsbygoogle advert banner breadcrumb comment complementary consent contentinfo cookie copyright disclaimer "
    "disqus footer header masthead menu navbar navigation newsletter notice pagination popup promo recommend related "
    "sidebar sponsor subscribe toolbar topbar topnav widget"
).split()
BOILERPLATE_WORDS = (
    "ad ads adv alert aside dialog discussion foot gdpr modal nav pager replies reply responses share sharing side "
    "signup social teaser teasers"
).split()

# Keywords in element names that indicate an article container.
ARTICLE_WORDS = "article|entry|post|story"

# Comment section headings in English, German, French and Spanish. A heading may also include a comment count.
COMMENT_HEADINGS = "(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios"

_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"{'|'.join(BOILERPLATE_SUBSTRINGS)}|(?<![a-z])(?:{'|'.join(BOILERPLATE_WORDS)})(?![a-z])"
)
# Names such as "has-sidebar" or "tag-cookies" describe an article and do not indicate boilerplate.
_FALSE_POSITIVE_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*|commentary|comments[-_](?:open|closed)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_COMMENT_HEADING_PATTERN = re.compile(
    rf"[\W\d]*+(?:{COMMENT_HEADINGS})[\W\d]*+", re.IGNORECASE
)


def find_boilerplate(page: Page) -> set[Element]:
    """Return all boilerplate elements and their descendants, except headings in an article's own header."""
    # In syntax-highlighted code, names such as "comment" are token types.
    code_spans = page.within(
        el
        for el in page.elements[1:]
        if el.parent.tag in ("code", "pre") and el.tag == "span"
    )
    candidates = {
        element
        for element in page.elements
        if element not in code_spans and _is_boilerplate_candidate(element)
    }
    candidates = (
        candidates - _find_article_wrappers(page, candidates)
        | _find_comment_sections(page)
        | _find_nested_articles(page)
    )
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for element in page.elements:
        parent = element.parent
        if parent in in_article or element.is_called(f"{ARTICLE_WORDS}|main|section"):
            in_article.add(element)
        if (
            parent in in_article_header
            and element.tag in HEADING_TAGS
            and element not in candidates
        ):
            continue
        if element in candidates or parent in boilerplate:
            boilerplate.add(element)
            is_article_header = (
                parent in in_article
                and parent not in boilerplate
                and element.is_called("header")
            )
            if (
                is_article_header
                or parent in in_article_header
                and element not in candidates
            ):
                in_article_header.add(element)
    return boilerplate


def _is_boilerplate_candidate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or not attributes:
        return element.tag in BOILERPLATE_TAGS
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return True
    names = (
        element.names.replace("header", "")
        if element.tag in ("thead", "tr", "th")
        else element.names
    )
    # A heading's ID is usually a slug of its text, so it does not indicate the element's role.
    return element.tag not in HEADING_TAGS and bool(
        _BOILERPLATE_NAME_PATTERN.search(_FALSE_POSITIVE_PATTERN.sub("", names))
    )


def _find_article_wrappers(page: Page, candidates: set[Element]) -> set[Element]:
    """Return the boilerplate candidates that contain the article, such as a page-wide form or an unclosed menu."""
    possible_wrappers = [el for el in candidates if _may_wrap_article(el)]
    if not possible_wrappers:
        return set()
    main_counts, title_counts = (
        page.sums((el, 1) for el in page.elements if el.tag == tag)
        for tag in ("main", "h1")
    )
    titled_articles = {
        el for el in page.elements if el.tag == "article" and title_counts[el.number]
    }
    sole_article_counts = page.sums(
        (el, 1) for el in titled_articles if len(titled_articles) == 1
    )
    if not title_counts[0]:
        title_counts = page.sums((el, 1) for el in _find_fallback_title(page))
    text_lengths = page.sums((run[0], len(run[1].strip())) for run in page.runs if run)
    return {
        el
        for el in possible_wrappers
        if el in titled_articles
        or main_counts[el.number]
        or sole_article_counts[el.number]
        or (title_counts[el.number] and 2 * text_lengths[el.number] > text_lengths[0])
    }


def _may_wrap_article(candidate: Element) -> bool:
    if not {"comment", "comments"}.isdisjoint(candidate.names.split()):
        return False
    is_generic_container = (
        candidate.tag == "form" or candidate.tag not in BOILERPLATE_TAGS
    ) and not candidate.is_called("header")
    return is_generic_container or not candidate.has_end_tag


def _find_fallback_title(page: Page) -> list[Element]:
    """Return the page's first heading if its parent's name indicates content and not boilerplate."""
    first_heading = [el for el in page.elements if el.tag in HEADING_TAGS][:1]
    return [
        el
        for el in first_heading
        if el.parent.is_called(f"{ARTICLE_WORDS}|content")
        and not _is_boilerplate_candidate(el.parent)
    ]


def _find_comment_sections(page: Page) -> set[Element]:
    """Return subheadings such as "3 comments" and following siblings, up to the next same- or higher-level heading."""
    heading_texts = defaultdict(list)
    for element, text in filter(None, page.runs):
        if (
            element.block.tag in HEADING_TAGS
            and element.block.tag != "h1"
            and not element.in_link
        ):
            heading_texts[element.block].append(text)
    comment_headings = {
        el
        for el, parts in heading_texts.items()
        if _COMMENT_HEADING_PATTERN.fullmatch("".join(parts))
    }
    comment_elements, level_by_parent = set(), {}
    for element in page.elements if comment_headings else ():
        if element in comment_headings:
            level_by_parent[element.parent] = element.tag
        elif element.tag in HEADING_TAGS and element.tag <= level_by_parent.get(
            element.parent, ""
        ):
            del level_by_parent[element.parent]
        if element.parent in level_by_parent:
            comment_elements.add(element)
    return comment_elements


def _find_nested_articles(page: Page) -> set[Element]:
    """Return articles nested after an outer article's title and first paragraph, the HTML convention for comments."""
    nested_articles = set()
    article_by_element = {}
    seen_tags = defaultdict(set)
    for element in page.elements:
        outer_article = article_by_element.get(element.parent)
        article_by_element[element] = (
            element if element.tag == "article" else outer_article
        )
        if (
            outer_article
            and element.tag == "article"
            and {"h1", "p"} <= seen_tags[outer_article]
        ):
            nested_articles.add(element)
        elif outer_article and not (
            element.tag == "p" and element.parent.is_called("header")
        ):
            seen_tags[outer_article].add(element.tag)
    return nested_articles

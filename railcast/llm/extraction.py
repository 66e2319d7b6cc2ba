"""Main-text extraction from web pages by scoring each page's DOM tree.

Boilerplate such as menus, ads and comments is removed first. Each remaining paragraph is scored by length and comma
count, and its score propagates to its ancestors with a lower weight at each level. Element scores are then
discounted by link density. The top-scoring element is kept, along with any siblings that continue its content.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from railcast.llm.columns import text_or_empty
from railcast.llm.furniture import ARTICLE_WORDS, find_boilerplate
from railcast.llm.markup import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page
from railcast.llm.tasks import map_text_batches

# Keywords in element names that indicate an article container.
CONTENT_WORDS = f"{ARTICLE_WORDS}|content|main"

# Tags that appear among an article's paragraphs, and tags treated as menus when they consist mostly of links.
TEXT_TAGS = frozenset("blockquote dl figure ol p pre table ul".split())
MENU_TAGS = frozenset("body div dl ol section table ul".split())

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Extra weight for a container's direct paragraphs if its name indicates content or it contains the title.
CONTENT_SCORE_MULTIPLIER = 2
ARTICLE_BONUS = 25

SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MIN_PROSE_LENGTH = 80

MENU_LINK_DENSITY = 0.6
PROSE_LINK_DENSITY = 0.25


def extract_main_text(
    pages: DataFrame, keep_cols: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return ``keep_cols`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Blocks are emitted in document order, one per line, with character references decoded and whitespace collapsed.
    The text is empty if the page is null, empty or has no article; a truncated page yields the text available.
    Every input row produces an output row, including duplicates and rows with nulls in other columns. Other columns
    are ignored, and empty input gives empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(
            [extract_page_text(html) for html in batch["html"].to_pylist()], pa.string()
        )
        return pa.record_batch({"kept": batch["kept"], "text": texts})

    input_df = pages.select(
        struct(*keep_cols).alias("kept"), text_or_empty("html").alias("html")
    )
    schema = f"{input_df.select('kept').schema.toDDL()}, text string"
    return map_text_batches(input_df, extract_batch, schema, "html").select(
        "kept.*", "text"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    paragraphs = _extract_paragraphs(page, find_boilerplate(page))
    if not paragraphs:
        return ""
    scores = _ElementScores(page, paragraphs)
    content_roots = scores.chosen()
    content_elements = set()
    for element in page.elements:
        if (
            element in content_roots or element.parent in content_elements
        ) and not scores.is_menu(element):
            content_elements.add(element)
    return "\n".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.block in content_elements
    )


@dataclass(slots=True)
class _Paragraph:
    block: Element
    text: str
    linked: int

    @property
    def points(self) -> float:
        comma_count = self.text.count(",") + self.text.count("，")
        return min(len(self.text) / 25, 1) + min(len(self.text) // 100, 3) + comma_count

    @property
    def is_prose(self) -> bool:
        return len(
            self.text
        ) >= MIN_PROSE_LENGTH and self.linked <= PROSE_LINK_DENSITY * len(self.text)


class _ElementScores:
    """Text length, link text length and content score for every element of a page."""

    def __init__(self, page: Page, paragraphs: list[_Paragraph]):
        self._page, self._elements = page, page.elements
        self._length = page.sums((p.block, len(p.text)) for p in paragraphs)
        self._linked = page.sums((p.block, p.linked) for p in paragraphs)
        self._titles = page.sums(
            (p.block, 1) for p in paragraphs if p.block.tag == "h1"
        )
        self._in_headings = page.sums(
            (p.block, len(p.text)) for p in paragraphs if p.block.tag in HEADING_TAGS
        )
        self._prose = page.sums((p.block, 1) for p in paragraphs if p.is_prose)
        self._points = Counter()
        self._own_points = Counter()
        for paragraph in paragraphs:
            score = paragraph.points
            ancestor = self._container(paragraph)
            self._own_points[ancestor] += score
            for weight in ANCESTOR_WEIGHTS:
                self._points[ancestor] += weight * score
                if (ancestor := ancestor.parent) is None:
                    break

    def is_menu(self, element: Element) -> bool:
        """Return whether the element is mostly links, contains no prose and is not the page's only title."""
        if (
            element.tag not in MENU_TAGS
            or self._link_density(element) <= MENU_LINK_DENSITY
        ):
            return False
        return not self._prose[element.number] and not (
            self._titles[0] == 1 and self._is_title(element)
        )

    def chosen(self) -> set[Element]:
        """Return the top-scoring element, expanded to its article or wrapper, and the siblings that continue it."""
        top_candidate = self._top()
        best = self._widen(top_candidate)
        siblings = [
            el
            for el in self._elements
            if el.parent is best.parent and self._length[el.number]
        ]
        siblings = [
            el
            for el in siblings
            if el is not best and self._link_density(el) <= PROSE_LINK_DENSITY
        ]
        if not siblings or best.tag in ("article", "main"):
            return {
                best,
                *(
                    el
                    for el in siblings
                    if el.tag == "h1" and not self._titles[best.number]
                ),
            }

        sibling_prose_length = sum(
            self._length[el.number] for el in siblings if el.tag == "p"
        )
        has_sibling_prose = (
            sibling_prose_length >= MIN_PROSE_LENGTH
            or best.tag in TEXT_TAGS - {"table"}
        )
        lacks_title = (
            self._titles[best.parent.number]
            and not self._titles[best.number]
            and best.parent.tag != "body"
        )
        is_section = lacks_title and (
            best.parent.tag == "main" or best.parent.is_called(ARTICLE_WORDS)
        )
        # Count only a sibling's direct paragraphs, which excludes comment or teaser lists that wrap each item.
        threshold = max(
            MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * self._points[top_candidate]
        )
        return {best} | {
            el
            for el in siblings
            if self._own_points[el]
            >= (min(threshold, self._points[el] / 2) if is_section else threshold)
            or _are_similar_sections(el, best)
            or (
                el.tag in HEADING_TAGS
                and (has_sibling_prose or el.number < best.number)
            )
            or (el.tag in TEXT_TAGS and has_sibling_prose)
            or (
                lacks_title
                and self._is_title(el)
                and not self._in_headings[best.number]
            )
        }

    def _top(self) -> Element:
        """Return the top-scoring element, restricted to the article or main element containing all titles, if any."""
        containers = [
            el
            for el in self._elements
            if el.tag in ("article", "main") and self._has_body(el)
        ]
        scope = self._page.within(
            [el for el in containers if 0 < self._titles[el.number] == self._titles[0]][
                -1:
            ]
        )
        articles = [
            el
            for el in self._elements
            if el.tag == "article" and self._length[el.number]
        ]
        primary_articles = {
            el for el in articles if len(articles) == 1 or self._titles[el.number]
        }
        candidates = [el for el in self._points if el in scope] or self._points
        return max(
            candidates,
            key=lambda el: self._score(el, ARTICLE_BONUS * (el in primary_articles)),
        )

    def _has_body(self, element: Element) -> bool:
        return self._length[element.number] > self._in_headings[element.number]

    def _is_title(self, element: Element) -> bool:
        return self._titles[element.number] > 0 and not self._has_body(element)

    def _container(self, paragraph: _Paragraph) -> Element:
        block = paragraph.block
        if block.tag == "div" and len(paragraph.text) == self._length[block.number]:
            # Many pages use divs as paragraphs.
            return block if block.is_called(CONTENT_WORDS) else block.parent
        return block.parent if block.tag in PARAGRAPH_TAGS else block

    def _link_density(self, element: Element) -> float:
        return self._linked[element.number] / max(self._length[element.number], 1)

    def _score(self, element: Element, bonus: float) -> float:
        is_content = self._titles[element.number] > 0 or element.is_called(
            CONTENT_WORDS
        )
        raw_score = (
            self._points[element]
            + CONTENT_SCORE_MULTIPLIER * is_content * self._own_points[element]
            + bonus
        )
        return raw_score * (1 - self._link_density(element))

    def _widen(self, element: Element) -> Element:
        """Return the article enclosing ``element``, or else its outermost wrapper that adds no text."""
        ancestor = element
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        while (
            element.parent
            and self._length[element.parent.number] == self._length[element.number]
        ):
            element = element.parent
        return ancestor or element


def _are_similar_sections(left: Element, right: Element) -> bool:
    """Return whether both are sections with no class, or share a tag and classes apart from extras such as "last"."""
    fewer_classes, more_classes = sorted(
        (set(el.attributes.get("class", "").split()) for el in (left, right)), key=len
    )
    return left.tag == right.tag and (
        fewer_classes <= more_classes
        if fewer_classes
        else not more_classes and left.tag == "section"
    )


def _extract_paragraphs(page: Page, boilerplate: set[Element]) -> list[_Paragraph]:
    paragraphs, runs = [], []
    for run in page.runs:
        if run:
            if run[0] not in boilerplate:
                runs.append(run)
        elif runs:
            if text := " ".join("".join(part for _, part in runs).split()):
                link_length = sum(
                    len(" ".join(part.split()))
                    for element, part in runs
                    if element.in_link
                )
                paragraphs.append(_Paragraph(runs[0][0].block, text, link_length))
            runs = []
    return paragraphs

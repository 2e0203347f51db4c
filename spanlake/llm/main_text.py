"""Article extraction from web pages by scoring DOM elements.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with decreasing
weight. An element's score is discounted by its link density. The top-scoring element is kept,
together with any siblings that score well or look like prose.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.batches import blocks
from spanlake.llm.columns import sanitize_text
from spanlake.llm.page_tree import HEADING_TAGS, Element, TextBlock, parse_page

# Tags, and keywords in an id, class or role, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr header hidden "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# These tags hold a paragraph or part of an article, so their score goes to the enclosing container.
_CONTENT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)

_MIN_PARAGRAPH_CHARS = 25
_COMMAS = ",\N{FULLWIDTH COMMA}\N{IDEOGRAPHIC COMMA}\N{ARABIC COMMA}"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for an `article` tag, and multipliers for an article-like name and for containing the title.
_ARTICLE_BONUS = 25
_NAME_FACTOR = 1.5
_TITLE_FACTOR = 1.9
_MIN_SIBLING_SCORE_RATIO = 0.2
_BLOCK_BYTES = 4 << 20


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and its `n_chars` for every row of `pages`.

    Text blocks are joined in document order with a single newline; a line break also ends a block. Character
    references are decoded, and whitespace within a block is collapsed to one space. A page with null `html` or
    only boilerplate (menus, notices, etc.) yields an empty string. Malformed HTML is parsed as a browser would.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, _BLOCK_BYTES, "html"):
            texts = pa.array(
                (extract_article_text(html.as_py()) for html in batch["html"]),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    sanitized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    articles = sanitized_pages.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, text_blocks = parse_page(html)
    boilerplate = _find_boilerplate(elements, text_blocks)
    text_blocks = [block for block in text_blocks if block.element not in boilerplate]
    text_chars, link_chars = _count_text_and_link_chars(elements, text_blocks)
    link_density = {
        element: link_chars[element] / length
        for element, length in text_chars.items()
        if length
    }
    direct_scores = _score_paragraphs(text_blocks)
    scores = _score_elements(
        direct_scores,
        link_density,
        {block.element.parent for block in text_blocks if block.element.tag == "h1"},
    )
    if not any(scores.values()):
        return ""
    top_candidate = _expand_to_article(max(scores, key=scores.get), text_chars)
    article_elements = {top_candidate} | _find_article_siblings(
        top_candidate, direct_scores, text_chars, link_density, text_blocks
    )
    for element in elements:
        is_link_list = (
            element.tag in ("div", "section", "table", "ul", "ol")
            and link_density.get(element, 0) > 0.6
        )
        if element.parent in article_elements and not is_link_list:
            article_elements.add(element)
    return "\n".join(
        block.text for block in text_blocks if block.element in article_elements
    )


def _tokenize_names(element: Element) -> set[str]:
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(element.names)}


def _has_article_hint(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or not _ARTICLE_KEYWORDS.isdisjoint(
        _tokenize_names(element)
    )


def _count_text_and_link_chars(
    elements: list[Element], text_blocks: list[TextBlock]
) -> tuple[Counter, Counter]:
    """Count the total characters and the link characters in each element's subtree."""
    text_chars, link_chars = Counter(), Counter()
    for block in text_blocks:
        text_chars[block.element] += len(block.text)
        link_chars[block.element] += block.linked
    for element in reversed(elements[1:]):
        text_chars[element.parent] += text_chars[element]
        link_chars[element.parent] += link_chars[element]
    return text_chars, link_chars


def _find_boilerplate(
    elements: list[Element], text_blocks: list[TextBlock]
) -> set[Element]:
    """Return the elements with a boilerplate tag or keyword, along with their descendants.

    These hints are ignored on wrappers, such as a form around the page: elements that contain the `h1` or `main` and
    either hold most of the text or have an article hint. An article's own headings are not boilerplate either.
    """
    text_chars, _ = _count_text_and_link_chars(elements, text_blocks)
    wrapper_candidates = set()
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in wrapper_candidates:
            wrapper_candidates |= {element, element.parent}

    def is_wrapper(element: Element) -> bool:
        return element in wrapper_candidates and (
            _has_article_hint(element)
            or 2 * text_chars[element] > text_chars[elements[0]]
        )

    boilerplate = set()
    header_elements = set()
    article_elements = set()
    for element in elements[1:]:
        hints = (_tokenize_names(element) & _BOILERPLATE_KEYWORDS) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if element.tag in HEADING_TAGS:
            hints.discard("header")
        if element.parent in article_elements or _has_article_hint(element):
            article_elements.add(element)
        if element.parent in boilerplate:
            if element.parent in header_elements and not hints:
                header_elements.add(element)
            if not (element in header_elements and element.tag in HEADING_TAGS):
                boilerplate.add(element)
        elif hints == {"header"} and element in article_elements:
            boilerplate.add(element)
            header_elements.add(element)
        elif hints and ("header" in hints or not is_wrapper(element)):
            boilerplate.add(element)
    return boilerplate


def _score_paragraphs(text_blocks: list[TextBlock]) -> Counter:
    """Sum the paragraph scores by nearest container. Short paragraphs contribute very little."""
    scores = Counter()
    for block in text_blocks:
        container = block.element
        while container.tag in _CONTENT_TAGS:
            container = container.parent
        scores[container] += min(len(block.text) / 100, 3)
        if len(block.text) - block.linked >= _MIN_PARAGRAPH_CHARS:
            scores[container] += 1 + sum(map(block.text.count, _COMMAS))
    return scores


def _score_elements(
    direct_scores: Counter,
    link_density: dict[Element, float],
    title_parents: set[Element],
) -> dict[Element, float]:
    """Score each element from its descendant paragraphs, discounted by its link density."""
    base_scores = Counter()
    for ancestor, direct_score in direct_scores.items():
        for weight in _ANCESTOR_WEIGHTS:
            base_scores[ancestor] += direct_score * weight
            if not (ancestor := ancestor.parent):
                break

    def compute_score(element: Element) -> float:
        factor = (
            _TITLE_FACTOR
            if element in title_parents
            else _NAME_FACTOR if _has_article_hint(element) else 1
        )
        return (
            base_scores[element] * factor + _ARTICLE_BONUS * (element.tag == "article")
        ) * (1 - link_density[element])

    return {element: compute_score(element) for element in base_scores}


def _expand_to_article(candidate: Element, text_chars: Counter) -> Element:
    """Expand the candidate to its enclosing `article`, or otherwise through wrappers that add no text."""
    ancestor = candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while (
        candidate.parent
        and text_chars[candidate.parent] == text_chars[candidate]
        and not _has_article_hint(candidate)
    ):
        candidate = candidate.parent
    return candidate


def _find_article_siblings(
    top_candidate: Element,
    direct_scores: Counter,
    text_chars: Counter,
    link_density: dict[Element, float],
    text_blocks: list[TextBlock],
) -> set[Element]:
    """Return the siblings that belong to the article: headings, paragraphs, and similar or high-scoring elements.

    A high-scoring element must have most of its text in one container, which excludes lists of comments or teasers.
    """
    min_score = max(10, _MIN_SIBLING_SCORE_RATIO * max(direct_scores.values()))
    high_scoring = set()
    for container in (
        element for element, score in direct_scores.items() if score >= min_score
    ):
        ancestor = container
        while ancestor and 3 * text_chars[container] > 2 * text_chars[ancestor]:
            high_scoring.add(ancestor)
            ancestor = ancestor.parent
    is_single_paragraph = any(
        len(block.text) == text_chars[top_candidate] for block in text_blocks
    )
    sentence_elements = {
        block.element for block in text_blocks if block.text.endswith((".", "!", "?"))
    }

    def belongs_to_article(sibling: Element) -> bool:
        if sibling.tag == "h1":
            return True
        is_similar = (sibling.tag, _tokenize_names(sibling)) == (
            top_candidate.tag,
            _tokenize_names(top_candidate),
        )
        if top_candidate.tag in _ARTICLE_TAGS:
            return is_similar and sibling in high_scoring
        if sibling.tag in _CONTENT_TAGS or (is_similar and is_single_paragraph):
            return (
                sibling.tag in HEADING_TAGS
                or text_chars[sibling] > 80
                or sibling in sentence_elements
            )
        return sibling in high_scoring or (
            is_similar
            and (
                top_candidate.tag == "section"
                or sibling.names == top_candidate.names != ""
            )
        )

    siblings = (
        element for element in link_density if element.parent is top_candidate.parent
    )
    return {
        sibling
        for sibling in siblings
        if link_density[sibling] < 0.25 and belongs_to_article(sibling)
    }

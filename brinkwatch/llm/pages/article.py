"""Extract the article text from a page that has been matched to its host's wrapper.

The wrapper describes the content of each slot across the host's pages. Constant text is treated as template, unless it
is a heading or label for variable prose. Slots that are mostly links are treated as navigation, and repeated records
that follow an article and start with a byline as reader comments. Semantic markup such as `<nav>` or `class="ad"` is
also used to detect boilerplate. The article is the container that holds most of the remaining prose.
"""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from brinkwatch.llm.pages.markup import (
    CONTAINERS,
    HEADINGS,
    LANDMARKS,
    TEXT_KEY,
    Node,
    contains_landmark,
    walk,
)
from brinkwatch.llm.pages.wrappers import Term, text_hash

MIN_CONSTANT_PAGES = 3
MAX_LINK_DENSITY = 0.6
MAX_BYLINE_CHARS = 40
DOMINANT_SHARE = 0.6
# Prose is weighted up near a headline or in an article element, and down when it is split across repeated records.
LANDMARK_WEIGHT = 4
RECORD_WEIGHT = 0.25
_LABEL_TAGS = HEADINGS | {"caption", "dt", "summary", "th"}
# Matches a question or a number (e.g. a step number) in the position where a comment would have its author.
_NON_BYLINE_PATTERN = re.compile(r"\?$|^(?:\w+ )?\d{1,3}\b[.:)]?(?:$|(?<=[.:)]) )")


class _Prose(NamedTuple):
    """A node and its prose subtree, with the typical text length on this host and whether it contains a landmark."""

    node: Node
    parts: list["_Prose"]
    chars: float
    landmark: bool

    @property
    def weight(self) -> float:
        return self.chars * (LANDMARK_WEIGHT if self.landmark else 1)


def _count_non_link_chars(node: Node) -> int:
    return sum(
        len(descendant.text) - descendant.link_chars for descendant in walk(node)
    )


def _first_text_node(node: Node) -> Node | None:
    return next(
        (descendant for descendant in walk(node) if descendant.key == TEXT_KEY), None
    )


def _is_link_heavy(term: Term) -> bool:
    return term.link_chars > MAX_LINK_DENSITY * term.chars


class _ArticleExtractor:
    def __init__(self, page: Node, terms: dict[Node, Term]):
        self.page, self.terms = page, terms
        self._constants = {term: set(term.constants) for term in set(terms.values())}
        self._labels: set[Node] = set()
        self._record_openings = {
            _first_text_node(node) for node in walk(page) if self._is_record(node)
        }
        has_distinct_articles = self._articles_differ()
        self._constant_from = (
            max(MIN_CONSTANT_PAGES, terms[page].count / 2)
            if has_distinct_articles
            else float("inf")
        )

    def _is_constant(self, text: Node) -> bool:
        constants = self._constants[self.terms[text]]
        return bool(constants) and text_hash(text) in constants

    def _texts(self, node: Node) -> Iterator[tuple[Node, Node]]:
        """Yield (text node, parent) pairs, skipping boilerplate and navigation."""
        for child in node.children:
            if child.key != TEXT_KEY:
                yield from (
                    self._texts(child)
                    if not child.furniture or self._frames_page(child)
                    else ()
                )
            elif not _is_link_heavy(self.terms[child]):
                yield child, node

    def _articles_differ(self) -> bool:
        """Return whether the host has distinct articles. If all pages are duplicates, constant text is no signal.

        A changing date or counter is not enough: either the headline must vary, or the amount of variable text must
        exceed the longest constant text.
        """
        articles = (
            node
            for node in walk(self.page)
            if node.tag == "article" and not self._is_record(node)
        )
        texts = [pair for article in articles for pair in self._texts(article)] or list(
            self._texts(self.page)
        )
        constant_texts = {text for text, _ in texts if self._is_constant(text)}
        if any(
            parent.tag == "h1" and text not in constant_texts for text, parent in texts
        ):
            return True
        slots = {self.terms[text] for text, _ in texts if text not in constant_texts}
        avg_chars = sum(slot.chars / slot.pages for slot in slots)
        variable_chars = avg_chars - sum(
            len(text.text) for text in constant_texts if self.terms[text] in slots
        )
        return variable_chars > max(
            (len(text.text) for text in constant_texts), default=0
        )

    def _frames_page(self, node: Node) -> bool:
        """Return whether a node wraps the main content, even if it is named "sidebar-left", a form or unclosed."""
        tags = {descendant.tag for descendant in walk(node)}
        may_wrap_content = (
            contains_landmark(node, tags)
            or node.tag == "form"
            and not tags.isdisjoint(("article", "p"))
        )
        return may_wrap_content and 2 * _count_non_link_chars(
            node
        ) > _count_non_link_chars(self.page)

    def _is_record(self, node: Node) -> bool:
        return node.tag in ("article", "div", "li") and self.terms[node].recurs

    def _opens_with_byline(self, node: Node) -> bool:
        if (
            len({child.key for child in node.children if child.tag not in ("ol", "ul")})
            < 2
        ):
            return False
        first_text = _first_text_node(node)
        if (
            first_text is None
            or _NON_BYLINE_PATTERN.search(first_text.text)
            or any(block.tag in HEADINGS for block in walk(node))
        ):
            return False
        return (
            self.terms[first_text].chars
            <= MAX_BYLINE_CHARS * self.terms[first_text].count
        )

    def _before_comments(self, node: Node, in_article: bool) -> list[Node]:
        """Return the children, excluding reader comments: records with a byline after the last paragraph or heading.

        Inside an article element, records count as article content, and only a nested article can be a comment.
        """
        children = node.children
        prose_end = max(
            (i + 1 for i, child in enumerate(children) if self._is_own_prose(child)),
            default=0,
        )

        def is_comment(child: Node) -> bool:
            is_candidate = self._is_record(child) and (
                child.tag == "article" or not in_article
            )
            return is_candidate and self._opens_with_byline(child)

        return children[:prose_end] + [
            child for child in children[prose_end:] if not is_comment(child)
        ]

    def _is_own_prose(self, node: Node) -> bool:
        is_text_block = (node.tag == "p" or node.tag in HEADINGS) and not node.furniture
        return is_text_block and any(
            not self._is_constant(text) for text, _ in self._texts(node)
        )

    def prose(
        self, node: Node, parent: Node | None = None, in_article: bool = False
    ) -> _Prose | None:
        term = self.terms[node]
        if node.key == TEXT_KEY:
            is_template = term.pages >= self._constant_from and self._is_constant(node)
            if parent.tag != "h1":
                may_be_label = (
                    parent.tag in _LABEL_TAGS or node in self._record_openings
                )
                if _is_link_heavy(term) or is_template and not may_be_label:
                    return None
                if is_template:
                    self._labels.add(node)
            return _Prose(
                node,
                [],
                0 if is_template else (term.chars - term.link_chars) / term.count,
                False,
            )
        if node.furniture and not self._frames_page(node):
            return None
        is_record, in_article = (
            self._is_record(node),
            in_article or node.tag == "article",
        )
        children = self._before_comments(node, in_article)
        parts = [
            part for child in children if (part := self.prose(child, node, in_article))
        ]
        if not parts:
            return None
        # Scale up to the host's average child count, so a short article is found in the same place as long ones.
        key_counts = Counter(part.node.key for part in parts)
        chars = sum(
            p.chars
            * max(1, self.terms[p.node].count / term.count / key_counts[p.node.key])
            for p in parts
        )
        has_landmark = (
            chars > 0
            and node.tag in LANDMARKS
            and not is_record
            or any(part.landmark for part in parts)
        )
        return _Prose(
            node,
            parts,
            0 if node.tag == "h1" else chars * (RECORD_WEIGHT if is_record else 1),
            has_landmark,
        )

    def headline(self, body: Node) -> list[Node]:
        """Return the text nodes of the first h1 in the body, or else of the last non-constant h1 before it."""
        body_h1 = next((node for node in walk(body) if node.tag == "h1"), None)
        if body_h1:
            return [node for node in walk(body_h1) if node.key == TEXT_KEY]
        headline_texts: list[Node] = []
        for node in walk(self.page):
            if node is body:
                break
            if node.tag == "h1":
                headline_texts = [
                    n
                    for n in walk(node)
                    if n.key == TEXT_KEY and not self._is_constant(n)
                ] or headline_texts
        return headline_texts

    def without_stray_labels(self, selected: set[Node]) -> list[Node]:
        """Return the selected text nodes in document order. A constant label is kept only if the next text is kept."""
        result, is_next_kept = [], False
        for text in reversed(
            [node for node in walk(self.page) if node.key == TEXT_KEY]
        ):
            if is_next_kept := text in selected and (
                is_next_kept or text not in self._labels
            ):
                result.append(text)
        return result[::-1]


def _find_article_body(prose: _Prose) -> _Prose:
    """Descend while a single container holds most of the prose and none of its siblings is article content."""
    while prose.node.tag != "article":
        containers = [part for part in prose.parts if part.node.tag in CONTAINERS]
        best = max(containers, key=lambda part: part.weight, default=None)
        if (
            best is None
            or sum(part.node.key == best.node.key for part in containers) > 1
        ):
            break
        has_sibling_prose = any(
            part.node.tag in ("h1", "p") and (part.chars or part.landmark)
            for part in prose.parts
        )
        is_dominant = best.weight >= DOMINANT_SHARE * sum(
            part.weight for part in prose.parts
        )
        if has_sibling_prose and not best.landmark or not is_dominant:
            break
        prose = best
    return prose


def _iter_prose_nodes(prose: _Prose) -> Iterator[Node]:
    yield prose.node
    for part in prose.parts:
        yield from _iter_prose_nodes(part)


def extract_article_text(page: Node, terms: dict[Node, Term]) -> str:
    """Return the article's text blocks, including the headline, in document order and separated by blank lines."""
    extractor = _ArticleExtractor(page, terms)
    prose = extractor.prose(page)
    if prose is None:
        return ""
    body = _find_article_body(prose)
    selected = set(_iter_prose_nodes(body))
    if not any(node.tag == "h1" for node in selected):
        selected.update(extractor.headline(body.node))
    return "\n\n".join(text.text for text in extractor.without_stray_labels(selected))

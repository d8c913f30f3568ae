"""Parse HTML into a well-formed tree of block elements and text. Inline tags, scripts, styles and controls are dropped."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

TEXT_KEY = "#text"
MAX_DEPTH = 100
_PRESERVED_SUBTREE_HEIGHT = 32
_LEADING_CONTENT_DEPTH = 3

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
LANDMARKS = frozenset(["article", "h1", "main"])
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_LIST_TAGS = frozenset("dd dl dt li ol ul".split())
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote details fieldset figcaption figure hgroup p pre summary".split()
)
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | _BOILERPLATE_TAGS
    | _LIST_TAGS
    | _TEXT_BLOCK_TAGS
    | {"caption", "tfoot", "th", "thead"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment comments complementary
    contentinfo disqus footer masthead nav navbar newsletter pager pagination popup promo sidebar signup sponsored
    subscribe toolbar topbar""".split()
)
# Words that can indicate boilerplate but also name article content, as in "related-work" or "share-price".
_AMBIGUOUS_WORDS = frozenset(
    """alert banner consent cookie cookies copyright dialog foot gdpr header menu modal navigation notice related
    replies reply search share sharing side social sponsor widget""".split()
)
# Words that describe position or layout and say nothing about the content.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box btn button buttons container content form icon icons inline inner item
    left link links list main media page panel post posts right section site slot stories this tools top wrap
    wrapper""".split()
)
# Names with these prefixes describe a state or topic rather than the element's role in the page.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "topic-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HINT_ATTRIBUTE_PATTERN = re.compile(r"\b(?:class|id|role|style)\s*=|hidden", re.I)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}$")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Node:
    """A block element with its children, or a text node.

    Nodes with the same role in the template share a `key`. `furniture` flags boilerplate and hidden elements.
    """

    __slots__ = ("tag", "key", "furniture", "children", "text", "link_chars")

    def __init__(
        self,
        tag: str,
        key: str,
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.key = key
        self.furniture = is_boilerplate
        self.text = text
        self.link_chars = link_chars
        self.children: list[Node] = []


def walk(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(reversed(node.children))


def contains_landmark(node: Node, tags: set[str]) -> bool:
    """Return whether the tags inside an element suggest that it contains the article, regardless of its class or id."""
    return (
        "main" in tags or "h1" in tags and (node.tag in CONTAINERS or "article" in tags)
    )


def _is_boilerplate_name(name: str, keywords: frozenset[str]) -> bool:
    """Return whether a name contains one of `keywords`, or has only boilerplate or ambiguous words besides layout words."""
    words = {
        word.lower() for word in _NAME_WORD_PATTERN.findall(name) if not word.isdigit()
    } - _LAYOUT_WORDS
    only_boilerplate = bool(words) and words - _BOILERPLATE_WORDS <= _AMBIGUOUS_WORDS
    return not name.startswith(_DESCRIPTIVE_PREFIXES) and (
        only_boilerplate or not keywords.isdisjoint(words)
    )


def _build_element(tag: str, attributes: str, in_prose: bool) -> Node:
    """Build the node for a start tag. `in_prose` means the element is an article, is inside one, or is inline."""
    if not _HINT_ATTRIBUTE_PATTERN.search(attributes):
        return Node(tag, tag, tag in _BOILERPLATE_TAGS)
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # The id of a heading or paragraph is an anchor derived from its text, not part of the template.
    names = f"{attrs.get('class', '')} {attrs.get('role', '')}".split()
    if tag not in HEADINGS and tag != "p" and attrs.get("id"):
        names.append(attrs["id"])
    keywords = (
        _BOILERPLATE_WORDS
        if in_prose or tag == "section"
        else _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
    )
    has_boilerplate_name = any(_is_boilerplate_name(name, keywords) for name in names)
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_boilerplate = bool(has_boilerplate_name or hidden or tag in _BOILERPLATE_TAGS)
    key = ".".join(
        [tag, *sorted({_SERIAL_NUMBER_PATTERN.sub("", name) for name in names})]
    )
    return Node(
        "main" if attrs.get("role") == "main" else tag,
        key + "!" * is_boilerplate,
        is_boilerplate,
    )


class _TreeBuilder:
    """Tree builder that closes unclosed elements, ignores unmatched end tags and concatenates text between block tags."""

    def __init__(self):
        self.root = Node("html", "html")
        self._open: list[tuple[str, Node | None]] = [("", self.root)]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._open_tags: dict[str, int] = defaultdict(int)
        self.too_deep = False

    def _push(self, tag: str, node: Node | None) -> None:
        self.too_deep |= len(self._open) > MAX_DEPTH
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def add_text(self, raw_text: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(unescape(raw_text))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = next(
                    node for _, node in reversed(self._open) if node is not None
                )
                parent.children.append(
                    Node(
                        TEXT_KEY,
                        TEXT_KEY,
                        False,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self.end_text()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
                self._in_link = False
        parent = self._open[-1][1]
        if tag == "br":
            self.add_text(" ")
        elif tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            pass
        elif parent is not None and tag in _BLOCK_TAGS:
            parent.children.append(
                _build_element(
                    tag, attributes, tag == "article" or self._open_tags["article"] > 0
                )
            )
            self._push(tag, parent.children[-1])
        elif (
            parent is None
            or tag in _CONTROL_TAGS
            or attributes
            and _build_element(tag, attributes, True).furniture
        ):
            if not attributes.endswith("/"):
                self._push(tag, None)
        elif tag == "a":
            is_heading_anchor = "#" in attributes and self._open[-1][0] in HEADINGS
            self._in_link = "href" in attributes.lower() and not is_heading_anchor

    def end(self, tag: str) -> None:
        if tag == "a" or tag in ("p", "li", "td"):
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self.end_text()
        elif self._open[-1][1] is not None:
            return
        matching_tags = HEADINGS if tag in HEADINGS else (tag,)
        if any(map(self._open_tags.get, matching_tags)):
            while self._pop() not in matching_tags:
                pass


def _flatten_deep_nesting(root: Node) -> None:
    """Replace elements nested deeper than `MAX_DEPTH` with their children, except boilerplate and the innermost levels."""
    heights, char_counts, landmarks = {}, {}, {}
    for node in reversed(list(walk(root))):
        heights[node] = 1 + max(map(heights.get, node.children), default=0)
        char_counts[node] = (
            len(node.text) - node.link_chars + sum(map(char_counts.get, node.children))
        )
        landmarks[node] = ({node.tag} & LANDMARKS).union(
            *map(landmarks.get, node.children)
        )

    def flatten(parent: Node, in_boilerplate: bool) -> Node:
        stack, parent.children = parent.children[::-1], []
        while stack:
            node = stack.pop()
            has_main_content = (
                contains_landmark(node, landmarks[node])
                and 2 * char_counts[node] > char_counts[root]
            )
            if heights[node] <= _PRESERVED_SUBTREE_HEIGHT:
                parent.children.append(node)
            elif node.furniture and not has_main_content and not in_boilerplate:
                parent.children.append(flatten(node, True))
            else:
                stack.extend(reversed(node.children))
        return parent

    level = [root]
    for _ in range(MAX_DEPTH):
        level = [child for node in level for child in node.children]
    for node in level:
        flatten(node, False)


def _key_anonymous_containers(node: Node) -> None:
    """Disambiguate containers without a class or id by appending their leading content's key to their own."""
    for child in node.children:
        if child.children:
            _key_anonymous_containers(child)
            if child.key in CONTAINERS:
                first = child.children[0]
                leading_key = (
                    "#link" if 2 * first.link_chars > len(first.text) else first.key
                )
                child.key = ">".join(
                    [child.key, *leading_key.split(">")[:_LEADING_CONTENT_DEPTH]]
                )


def tokenize(html: str) -> Node:
    """Parse any string into a tree of bounded depth, preserving all text blocks and their boilerplate status."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_ENDS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
            pos = end_match.end() if end_match else len(html)
    builder.add_text(html[pos:])
    builder.end_text()
    if builder.too_deep:
        _flatten_deep_nesting(builder.root)
    _key_anonymous_containers(builder.root)
    return builder.root

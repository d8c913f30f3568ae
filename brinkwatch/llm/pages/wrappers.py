"""Wrappers: union-free regular expressions over page tokens, inferred by alignment (after Crescenzi et al. 2001).

A wrapper is built from one page and generalised with each additional page. Differing texts become a slot, tags found
on only one side become optional, and the span between occurrences of a tag collapses into a repeated group. Keys are
therefore unique among siblings, so a wrapper stays as small as its template and parses a page without backtracking.
Aligning two wrappers works the same as aligning a wrapper and a page, so tasks can infer them independently and merge them.

A term is identified by its key path from the root, and its statistics can be aggregated across pages, so they can also
be stored separately from the tree.
"""

import json
from collections import deque
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field

import xxhash

from brinkwatch.llm.pages.markup import TEXT_KEY, Node

TermStats = tuple[int, int, int, int, Collection[int], bool]


@dataclass(eq=False)
class Term:
    """An element containing a sequence of groups, or a text, with statistics over `count` occurrences on `pages` pages.

    `constants` holds the hashes of the texts found at this position on all of those pages. A repeated text term can mix
    constant and varying texts, for example when a fixed notice appears among an article's paragraphs.
    `recurs` is true if any page has the term in a repeated group, regardless of the order in which pages were aligned.
    """

    key: str
    groups: list["Group"] = field(default_factory=list)
    count: int = 1
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constants: Collection[int] = ()
    recurs: bool = False

    @property
    def totals(self) -> TermStats:
        return (
            self.count,
            self.pages,
            self.chars,
            self.link_chars,
            sorted(self.constants),
            self.recurs,
        )


@dataclass(eq=False)
class Group:
    """A single member `a` or, if repeated, any number of members `(a? b? ...)+`."""

    members: dict[str, Term]
    optional: bool = False
    repeated: bool = False


def _merge_group(group: Group, other: Group) -> None:
    for key, member in other.members.items():
        group.members[key] = (
            align(group.members[key], member) if key in group.members else member
        )


def _folded(groups: list[Group]) -> list[Group]:
    """Collapse each span between two occurrences of a key into one repeated group."""
    if len(groups) < 2:
        return groups
    collapsed, index_by_key = [], {}
    for group in groups:
        start = min([index_by_key.get(key, len(collapsed)) for key in group.members])
        collapsed.append(group)
        index_by_key.update(dict.fromkeys(group.members, start))
        for other in collapsed[start + 1 :]:
            index_by_key.update(dict.fromkeys(other.members, start))
            _merge_group(collapsed[start], other)
            collapsed[start].optional &= other.optional
            collapsed[start].repeated = True
        del collapsed[start + 1 :]
    return collapsed


def _align_groups(left: deque[Group], right: deque[Group]) -> Iterator[Group]:
    remaining_right_keys = {key for group in right for key in group.members}
    while left or right:
        if left and right and not left[0].members.keys().isdisjoint(right[0].members):
            group, other = left.popleft(), right.popleft()
            remaining_right_keys.difference_update(other.members)
            _merge_group(group, other)
            group.optional |= other.optional
            group.repeated |= other.repeated
        else:
            group = (
                left
                if left and remaining_right_keys.isdisjoint(left[0].members)
                else right
            ).popleft()
            remaining_right_keys.difference_update(group.members)
            group.optional = True
        yield group


def align(wrapper: Term, sample: Term) -> Term:
    """Generalise `wrapper` in place to also accept everything `sample` does. `sample` is consumed and must not be reused."""
    wrapper.count += sample.count
    wrapper.pages += sample.pages
    wrapper.recurs |= sample.recurs
    if wrapper.key == TEXT_KEY:
        wrapper.chars += sample.chars
        wrapper.link_chars += sample.link_chars
        wrapper.constants = wrapper.constants and set(wrapper.constants).intersection(
            sample.constants
        )
    else:
        wrapper.groups = _folded(
            list(_align_groups(deque(wrapper.groups), deque(sample.groups)))
        )
    return wrapper


def text_hash(node: Node) -> int:
    return xxhash.xxh3_64_intdigest(node.text.encode()) - (1 << 63)


def _node_to_term(node: Node) -> Term:
    if node.key == TEXT_KEY:
        return Term(TEXT_KEY, chars=len(node.text), link_chars=node.link_chars)
    return Term(
        node.key,
        _folded([Group({child.key: _node_to_term(child)}) for child in node.children]),
    )


def build_page_wrapper(page: Node) -> Term:
    """Build the wrapper for a single page."""
    wrapper = _node_to_term(page)
    stack = list(wrapper.groups)
    while stack:
        group = stack.pop()
        for member in group.members.values():
            member.recurs, member.pages, member.constants = group.repeated, 1, set()
            stack += member.groups
    for node, term in match(wrapper, page).items():
        if node.key == TEXT_KEY:
            term.constants.add(text_hash(node))
    return wrapper


def _bind_node(term: Term, node: Node, bindings: dict[Node, Term]) -> bool:
    bindings[node] = term
    children, pos = node.children, 0
    for group in term.groups:
        start = pos
        while (
            pos < len(children)
            and children[pos].key in group.members
            and (group.repeated or pos == start)
        ):
            if not _bind_node(
                group.members[children[pos].key], children[pos], bindings
            ):
                return False
            pos += 1
        if pos == start and not group.optional:
            return False
    return pos == len(children)


def match(wrapper: Term, page: Node) -> dict[Node, Term] | None:
    """Map each node of the page to its matching term, or return None if the page does not match the wrapper."""
    bindings: dict[Node, Term] = {}
    return bindings if _bind_node(wrapper, page, bindings) else None


def _iter_child_terms(term: Term) -> Iterable[Term]:
    return (member for group in term.groups for member in group.members.values())


def size(term: Term) -> int:
    return 1 + sum(map(size, _iter_child_terms(term)))


def index_terms_by_path(wrapper: Term, host: str) -> dict[str, Term]:
    """Index every term by a 128-bit hash of the host and the term's key path."""
    terms, stack = {}, [(host, wrapper)]
    while stack:
        parent_path, term = stack.pop()
        path = xxhash.xxh3_128_hexdigest(f"{parent_path}/{term.key}".encode())
        terms[path] = term
        stack += [(path, member) for member in _iter_child_terms(term)]
    return terms


def apply_host_stats(
    wrapper: Term, host: str, host_stats: dict[str, TermStats]
) -> Term:
    """Overwrite a page wrapper's statistics in place with those of its host.

    A page with an unknown term is treated as new, so its own statistics are merged with the host's.
    """
    terms = index_terms_by_path(wrapper, host)
    is_new = not terms.keys() <= host_stats.keys()
    for path in terms.keys() & host_stats.keys():
        term = terms[path]
        host_term = Term(term.key, [], *host_stats[path])
        if is_new:
            align(host_term, Term(term.key, [], *term.totals))
        (
            term.count,
            term.pages,
            term.chars,
            term.link_chars,
            term.constants,
            term.recurs,
        ) = host_term.totals
    return wrapper


def pattern(term: Term) -> str:
    """Format the wrapper as a human-readable pattern, such as `<ul>(<li>#slot</li>)+</ul>(<p>#constant</p>)?`."""
    if term.key == TEXT_KEY:
        return "#constant" if term.constants and term.count == term.pages else "#slot"
    parts = []
    for group in term.groups:
        members = [pattern(member) for member in group.members.values()]
        body = (
            members[0]
            if len(members) == 1
            else "".join(f"({member})?" for member in members)
        )
        quantifier = ["", "?", "+", "*"][group.optional + 2 * group.repeated]
        parts.append(f"({body}){quantifier}" if quantifier else body)
    name = term.key.partition(">")[0].rstrip("!")
    return f"<{name}>{''.join(parts)}</{name}>"


def to_json(wrapper: Term) -> str:
    def serialize(term: Term) -> list:
        groups = [
            [group.optional, group.repeated, *map(serialize, group.members.values())]
            for group in term.groups
        ]
        return [term.key, *term.totals, *groups]

    return json.dumps(serialize(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    def deserialize(values: list) -> Term:
        groups = [
            Group({m[0]: deserialize(m) for m in members}, optional, repeated)
            for optional, repeated, *members in values[7:]
        ]
        return Term(values[0], groups, *values[1:7])

    return deserialize(json.loads(text))

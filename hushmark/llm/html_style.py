"""The subset of the CSS cascade that controls text visibility and layout.

Selectors are stored in a trie and matched left to right. An element is tested only against the trie nodes that are
reachable from its ancestors and preceding siblings and indexed by one of its own names, so matching stays cheap for
large style sheets.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, repeat

from hushmark.llm.html_media import Viewport
from hushmark.llm.html_selectors import (
    CHILD,
    DESCENDANT,
    LATER,
    NEXT,
    CompoundSelector,
    parse_selectors,
    iter_subjects,
)
from hushmark.llm.html_tree import Element

HIDING_DECLARATIONS = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_BRACE = re.compile(r""""[^"\n]*+"|'[^'\n]*+'|([{}])""")


class _SelectorTrieNode:
    """A selector prefix with its declarations and its child nodes, indexed by combinator and by a required name."""

    def __init__(self) -> None:
        self.declares: dict[str, tuple] = {}
        self.onward: dict[str, dict[str, dict[CompoundSelector, _SelectorTrieNode]]] = (
            {}
        )

    def extend(self, combinator: str, compound: CompoundSelector) -> _SelectorTrieNode:
        by_name = self.onward.setdefault(combinator, {})
        for name in compound.names:
            if compound in by_name.get(name, ()):
                return by_name[name][compound]
        index_key = min(
            compound.names,
            key=lambda name: (
                name == "*",
                name[0] not in "#.[",
                len(by_name.get(name, ())),
            ),
        )
        return by_name.setdefault(index_key, {}).setdefault(
            compound, _SelectorTrieNode()
        )


class Cascade:
    """The state of a page's style rules within the scope of one element."""

    def __init__(
        self,
        ancestor_nodes: frozenset[_SelectorTrieNode],
        parent_nodes: Iterable[_SelectorTrieNode] = (),
    ) -> None:
        self._by_ancestors = ancestor_nodes
        self._by_parent = parent_nodes

    @classmethod
    def of(cls, style_sheets: list[tuple[str, str]], viewport: Viewport) -> Cascade:
        """Build a cascade from ``(media queries, style sheet)`` pairs.

        A rule with an unsupported selector or condition may not apply, so it can show content but never hide it.
        """
        root = _SelectorTrieNode()
        for rule_index, (selectors, declarations, conditions_met) in enumerate(
            _iter_applicable_rules(style_sheets, viewport)
        ):
            for selector in parse_selectors(selectors):
                node = root
                for combinator, compound in selector.steps:
                    node = node.extend(combinator, compound)
                for declaration_index, (name, value, important) in enumerate(
                    declarations
                ):
                    if (conditions_met and selector.is_exact) or (
                        name,
                        value,
                    ) not in HIDING_DECLARATIONS:
                        precedence = (
                            bool(important),
                            False,
                            selector.specificity,
                            rule_index,
                            declaration_index,
                        )
                        node.declares[name] = max(
                            node.declares.get(name, ()), (precedence, name, value)
                        )
        return cls(frozenset([root] if root.onward else []))

    def styled(
        self, children: list[Element | str]
    ) -> Iterator[tuple[Element | str, Mapping[str, str], Cascade]]:
        """Yield each child with its resolved style and the cascade for its own children.

        Precedence is decided by ``!important``, then inline style, then specificity, then the latest declaration.
        """
        matches = self._matches(children) if self._by_ancestors else repeat(())
        for child in children:
            nodes, inline_style = (
                ((), None)
                if isinstance(child, str)
                else (next(matches), child.attributes.get("style"))
            )
            if not (nodes or inline_style or self._by_parent):
                yield child, {}, self
                continue
            declarations = [
                declaration for node in nodes for declaration in node.declares.values()
            ]
            for declaration_index, (name, value, important) in enumerate(
                _DECLARATION.findall((inline_style or "").lower())
            ):
                declarations.append(
                    ((bool(important), True, (), 0, declaration_index), name, value)
                )
            new_ancestor_nodes = {
                node for node in nodes if DESCENDANT in node.onward
            } - self._by_ancestors
            child_cascade = Cascade(
                (
                    self._by_ancestors | new_ancestor_nodes
                    if new_ancestor_nodes
                    else self._by_ancestors
                ),
                _filter_by_combinator(CHILD, nodes),
            )
            yield child, {
                name: value for _, name, value in sorted(declarations)
            }, child_cascade

    def _matches(
        self, children: list[Element | str]
    ) -> Iterator[list[_SelectorTrieNode]]:
        active_nodes = {
            DESCENDANT: self._by_ancestors,
            CHILD: self._by_parent,
            NEXT: (),
            LATER: set(),
        }
        for subject in iter_subjects(children):
            indexes = (
                node.onward[combinator]
                for combinator, nodes in active_nodes.items()
                for node in nodes
            )
            candidates = (
                index[name].items()
                for index in indexes
                for name in index.keys() & subject.names
            )
            matched_nodes = [
                node
                for compound, node in chain.from_iterable(candidates)
                if compound.matches(subject)
            ]
            active_nodes[NEXT] = _filter_by_combinator(NEXT, matched_nodes)
            active_nodes[LATER].update(_filter_by_combinator(LATER, matched_nodes))
            yield matched_nodes


def _filter_by_combinator(
    combinator: str, nodes: Iterable[_SelectorTrieNode]
) -> list[_SelectorTrieNode]:
    return [node for node in nodes if combinator in node.onward]


def _iter_applicable_rules(
    style_sheets: list[tuple[str, str]], viewport: Viewport
) -> Iterator[tuple[str, list[tuple], bool]]:
    """Yield the selectors and declarations of each rule that may apply, and whether its conditions are known to hold."""
    for media, sheet in style_sheets:
        sheet, position = _COMMENT.sub("", sheet), 0
        # Stack of open blocks: each entry holds the block's prelude and whether its rules apply.
        blocks = [("", viewport.meets(media))]
        for brace in (token for token in _BRACE.finditer(sheet) if token[1]):
            text = sheet[position : brace.start()]
            position = brace.end()
            prelude = text.rpartition(";")[2].strip() if brace[1] == "{" else ""
            if (
                len(blocks) > 1
                and blocks[-2][1] is not False
                and (declarations := _DECLARATION.findall(text.lower()))
            ):
                yield blocks[-1][0], declarations, bool(blocks[-2][1])
            if brace[1] == "{":
                block_applies = _evaluate_at_rule(prelude.lower(), viewport)
                parent_applies = blocks[-1][1]
                blocks.append(
                    (
                        prelude,
                        (
                            False
                            if False in (block_applies, parent_applies)
                            else block_applies and parent_applies
                        ),
                    )
                )
            elif len(blocks) > 1:
                blocks.pop()


def _evaluate_at_rule(prelude: str, viewport: Viewport) -> bool | None:
    if prelude.startswith("@media"):
        return viewport.meets(prelude.removeprefix("@media"))
    return prelude.startswith("@layer") or None

"""Parse and match CSS selectors for a static page, where no element is hovered, focused or visited."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from hushmark.llm.html_tree import Element

DESCENDANT = " "
CHILD = ">"
NEXT = "+"
LATER = "~"

_NAME = r"(?:[\w-]|\\.)++"
_SELECTOR_TOKEN = re.compile(
    rf"""\s*+(?P<combinator>[>+~])\s*+|(?P<gap>\s++)|(?P<name>\*|[.#]?{_NAME})
    |\[\s*+(?P<attribute>{_NAME})\s*+(?:(?P<operator>[~|^$*]?=)\s*+(?P<value>{_NAME}|"[^"]*+"|'[^']*+')\s*+)?
        (?P<flag>[iI]?)\s*+\]
    |(?P<pseudo>::?{_NAME})(?:\((?P<argument>(?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+)\))?""",
    re.VERBOSE,
)
_NTH = re.compile(r"(?:([+-]?)([0-9]{0,9})(n))?([+-]?[0-9]{1,9})?")
_POSITION = re.compile(r":(first|last|only|nth|nth-last)-(child|of-type)")
# Interactive states that never match, plus pseudo-elements that allow the legacy single-colon syntax.
_INTERACTIVE_PSEUDO_CLASSES = {
    ":active",
    ":focus",
    ":focus-visible",
    ":focus-within",
    ":hover",
    ":target",
    ":visited",
}
_INTERACTIVE_PSEUDO_CLASSES |= {":after", ":before", ":first-letter", ":first-line"}
_PSEUDO_CLASS_ALIASES = {
    ":root": "html",
    ":link": "[href]",
    ":checked": "[checked]",
    ":disabled": "[disabled]",
}
_ATTRIBUTE_OPERATORS = {
    "=": lambda actual, expected: actual == expected,
    "~=": lambda actual, expected: expected in actual.split(),
    "|=": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^=": lambda actual, expected: expected and actual.startswith(expected),
    "$=": lambda actual, expected: expected and actual.endswith(expected),
    "*=": lambda actual, expected: expected and expected in actual,
}


class Subject(NamedTuple):
    """An element with the simple selectors it matches (``names``) and its 1-based sibling positions (``places``).

    Positions are in the order ``:nth-child``, ``:nth-last-child``, ``:nth-of-type``, ``:nth-last-of-type``.
    """

    element: Element
    names: set[str]
    places: tuple[int, int, int, int]


def iter_subjects(children: list[Element | str]) -> Iterator[Subject]:
    """Yield a ``Subject`` for each child element in document order, skipping text nodes."""
    elements = [child for child in children if not isinstance(child, str)]
    total_by_tag = Counter(element.tag for element in elements)
    seen_by_tag = Counter()
    for index, element in enumerate(elements):
        tag, attributes = element.tag, element.attributes
        names = {
            "*",
            tag,
            *(f"[{name}]" for name in attributes),
            *map("[%s=%s]".__mod__, attributes.items()),
        }
        names.update(
            map(".".__add__, attributes.get("class", "").split()),
            [f"#{attributes.get('id', '')}"],
        )
        seen_by_tag[tag] += 1
        positions = (
            index + 1,
            len(elements) - index,
            seen_by_tag[tag],
            total_by_tag[tag] - seen_by_tag[tag] + 1,
        )
        yield Subject(
            element, names if element.children else names | {":empty"}, positions
        )


class CompoundSelector(NamedTuple):
    """Conditions on one element: required ``names``, such as ``p``, ``.note`` or ``[role=menu]``, plus ``tests``."""

    names: frozenset[str]
    tests: tuple[_AttributeMatcher | _NthMatcher | _AnyOfMatcher, ...]

    def matches(self, subject: Subject) -> bool:
        """Return whether the element satisfies every condition."""
        return self.names <= subject.names and all(
            matcher.matches(subject) for matcher in self.tests
        )


class Selector(NamedTuple):
    """A left-to-right sequence of ``(combinator, compound)`` steps. ``is_exact`` is False if a part is unsupported."""

    steps: tuple[tuple[str, CompoundSelector], ...]
    specificity: tuple[int, int, int]
    is_exact: bool


class _AttributeMatcher(NamedTuple):
    name: str
    operator: str
    value: str
    ignores_case: bool

    def matches(self, subject: Subject) -> bool:
        operands = subject.element.attributes[self.name], self.value
        return bool(
            _ATTRIBUTE_OPERATORS[self.operator](
                *(map(str.lower, operands) if self.ignores_case else operands)
            )
        )


class _NthMatcher(NamedTuple):
    counted: int
    step: int
    first: int

    def matches(self, subject: Subject) -> bool:
        distance = subject.places[self.counted] - self.first
        return distance == 0 or (distance * self.step > 0 and distance % self.step == 0)


class _AnyOfMatcher(NamedTuple):
    compounds: tuple[CompoundSelector, ...]
    is_negated: bool

    def matches(self, subject: Subject) -> bool:
        return (
            any(compound.matches(subject) for compound in self.compounds)
            != self.is_negated
        )


def parse_selectors(text: str) -> list[Selector]:
    """Parse a selector list, skipping invalid selectors. Nested commas, as in ``:not(a, b)``, are not separators."""
    split_offsets, depth = [-1], 0
    for token in re.finditer(r"\\.|[(\[\]),]", text):
        depth = max(depth + (token[0] in "([") - (token[0] in ")]"), 0)
        if token[0] == "," and not depth:
            split_offsets.append(token.start())
    parsed = (
        _SelectorParser().read(text[comma + 1 : end].strip())
        for comma, end in pairwise([*split_offsets, len(text)])
    )
    return [selector for selector in parsed if selector]


class _SelectorParser:
    """Parser for a single selector."""

    def __init__(self) -> None:
        self.names: set[str] = set()
        self.tests: list[_AttributeMatcher | _NthMatcher | _AnyOfMatcher] = []
        self.specificity, self.is_exact = [0, 0, 0], True

    def read(self, text: str) -> Selector | None:
        steps, combinator, position = [], DESCENDANT, 0
        text += " "
        while token := _SELECTOR_TOKEN.match(text, position):
            position = token.end()
            if not (token["combinator"] or token["gap"]):
                self.names.add("*")
                self._add(token)
            elif self.names:
                steps.append(
                    (
                        combinator,
                        CompoundSelector(frozenset(self.names), tuple(self.tests)),
                    )
                )
                combinator, self.names, self.tests = (
                    token["combinator"] or DESCENDANT,
                    set(),
                    [],
                )
            else:
                return None
        is_complete = (
            position == len(text) and combinator == DESCENDANT and not self.names
        )
        return (
            Selector(tuple(steps), tuple(self.specificity), self.is_exact)
            if is_complete
            else None
        )

    def _add(self, token: re.Match) -> None:
        if name := token["name"]:
            self.names.add(
                re.sub(r"\\(.)", r"\1", name if name[0] in ".#" else name.lower())
            )
            self.specificity["#.".find(name[0])] += name != "*"
        elif name := (token["attribute"] or "").lower():
            value = (token["value"] or "").strip("'\"")
            is_exact_match = token["operator"] == "=" and not token["flag"]
            self.names.add(f"[{name}={value}]" if is_exact_match else f"[{name}]")
            self.specificity[1] += 1
            if token["operator"] and not is_exact_match:
                self.tests.append(
                    _AttributeMatcher(
                        name, token["operator"], value, bool(token["flag"])
                    )
                )
        elif (name := token["pseudo"].lower()) in (":not", ":is", ":where"):
            self._add_list(name, parse_selectors(token["argument"] or ""))
        else:
            self.specificity[1] += 1
            self._add_state(name, "".join((token["argument"] or "").lower().split()))

    def _add_list(self, name: str, selectors: list[Selector]) -> None:
        if name != ":where":
            max_specificity = max(
                (selector.specificity for selector in selectors), default=(0, 0, 0)
            )
            self.specificity = list(map(sum, zip(self.specificity, max_specificity)))
        if selectors and all(
            selector.is_exact and len(selector.steps) == 1 for selector in selectors
        ):
            self.tests.append(
                _AnyOfMatcher(
                    tuple(selector.steps[0][1] for selector in selectors),
                    name == ":not",
                )
            )
        else:
            self.is_exact = False

    def _add_state(self, name: str, argument: str) -> None:
        position_match = _POSITION.fullmatch(name)
        nth_match = _NTH.fullmatch(
            {"odd": "2n+1", "even": "2n"}.get(argument, argument)
        )
        if position_match and nth_match:
            sign, step, has_step, offset = nth_match.groups("")
            step, offset = int(sign + (step or "1")) if has_step else 0, (
                int(offset or 0) if argument else 1
            )
            directions = (
                (0, 1)
                if position_match[1] == "only"
                else (position_match[1].endswith("last"),)
            )
            self.tests += (
                _NthMatcher(
                    2 * (position_match[2] == "of-type") + from_end, step, offset
                )
                for from_end in directions
            )
        elif (
            name in _INTERACTIVE_PSEUDO_CLASSES
            or name in _PSEUDO_CLASS_ALIASES
            or name == ":empty"
            or name.startswith("::")
        ):
            self.names.add(_PSEUDO_CLASS_ALIASES.get(name, name))
        else:
            self.is_exact = False

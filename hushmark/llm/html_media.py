"""Evaluate CSS media queries against a fixed viewport."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass

_PIXELS_PER_UNIT = {
    "": 1,
    "px": 1,
    "em": 16,
    "rem": 16,
    "pt": 96 / 72,
    "in": 96,
    "cm": 96 / 2.54,
    "mm": 96 / 25.4,
}
_LENGTH = re.compile(rf"([0-9]*+\.?[0-9]++|[0-9]++)({'|'.join(_PIXELS_PER_UNIT)})")
_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}
# Media feature values reported by a typical desktop browser.
_DESKTOP_MEDIA_FEATURES = {
    "hover": "hover",
    "pointer": "fine",
    "prefers-color-scheme": "light",
    "prefers-reduced-motion": "no-preference",
    "scripting": "enabled",
}


@dataclass(frozen=True)
class Viewport:
    """Viewport dimensions in CSS pixels."""

    width: int = 1280
    height: int = 800

    def meets(self, queries: str) -> bool | None:
        """Return whether any query in a media query list matches, or None if that depends on an unsupported term."""
        return _three_valued_or(map(self._meets_one, queries.lower().split(",")))

    def _meets_one(self, query: str) -> bool | None:
        query = " ".join(query.split()).removeprefix("only ")
        clauses = (
            re.split(r"\band\b", clause)
            for clause in re.split(r"\bor\b", query.removeprefix("not "))
        )
        is_match = _three_valued_or(
            _three_valued_not(
                _three_valued_or(
                    _three_valued_not(self._has(term.strip())) for term in terms
                )
            )
            for terms in clauses
        )
        return _three_valued_not(is_match) if query.startswith("not ") else is_match

    def _has(self, term: str) -> bool | None:
        if term.isalpha() or not term:
            return term in ("", "all", "screen")
        if not re.fullmatch(r"\([^()]*+\)", term):
            return None
        feature = term[1:-1].replace(" ", "").replace("device-", "")
        name, _, value = feature.partition(":")
        discrete_features = {
            **_DESKTOP_MEDIA_FEATURES,
            "orientation": "landscape" if self.width > self.height else "portrait",
        }
        if name in discrete_features:
            return value in ("", discrete_features[name])
        range_op = {"min-": ">=", "max-": "<="}.get(name[:4])
        tokens = re.split(
            "([<>]=?|=)",
            f"{name[4:]}{range_op}{value}" if range_op else feature.replace(":", "="),
        )
        operands = list(map(self._pixels, tokens[::2]))
        if None in operands:
            return None
        return all(
            _COMPARISON_OPERATORS[op](left, right)
            for left, op, right in zip(operands, tokens[1::2], operands[1:])
        )

    def _pixels(self, text: str) -> float | None:
        length_match = _LENGTH.fullmatch(text)
        return (
            float(length_match[1]) * _PIXELS_PER_UNIT[length_match[2]]
            if length_match
            else vars(self).get(text)
        )


def _three_valued_or(values: Iterable[bool | None]) -> bool | None:
    values = set(values)
    return True if True in values else None if None in values else False


def _three_valued_not(value: bool | None) -> bool | None:
    return None if value is None else not value

"""Slow, obvious versions of the computations, character by character and case by case, to test the jobs against."""

from __future__ import annotations

import itertools
import math
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Collection, Iterable

from tests.support import read_stored_rows

# The first and last code point of each emoji range.
EMOJI = [
    (0x200D, 0x200D),
    (0x2600, 0x27BF),
    (0xFE00, 0xFE0F),
    (0x1F1E6, 0x1F1FF),
    (0x1F300, 0x1F64F),
    (0x1F680, 0x1F77F),
    (0x1F900, 0x1F9FF),
    (0x1FA70, 0x1FAFF),
]
_TONES = ["", *map(chr, (0x300, 0x301, 0x303, 0x309, 0x323))]
ALPHABET = {*string.digits, *string.ascii_lowercase, "đ"} | {
    unicodedata.normalize("NFC", vowel + tone)
    for vowel in "aăâeêioôơuưy"
    for tone in _TONES
}


def words(text: str | None, skip: str | None = None) -> list[str]:
    """The cleaned words of a text, with one stage left out if asked."""
    rest = text or ""
    rest = rest if skip == "nfc" else unicodedata.normalize("NFC", rest)
    rest = rest if skip == "lower" else rest.lower()
    if skip != "links":
        rest = "".join(
            _strip_url("".join(run)) for _, run in itertools.groupby(rest, str.isspace)
        )
    kept, at = [], 0
    while at < len(rest):
        tag_end = rest.find(">", at) if rest[at] == "<" and skip != "tags" else -1
        is_emoji = skip != "emoji" and any(
            first <= ord(rest[at]) <= last for first, last in EMOJI
        )
        kept.append(" " if tag_end > at + 1 or is_emoji else rest[at])
        at = tag_end + 1 if tag_end > at + 1 else at + 1
    runs = ("".join(run) for _, run in itertools.groupby(kept))
    return "".join(
        run if len(run) < 3 or skip == "runs" else run[0] for run in runs
    ).split()


def _strip_url(token: str) -> str:
    searched = token[:-1].encode().lower().decode()
    starts = [
        searched.find(opening)
        for opening in ("http://", "https://", "www.")
        if opening in searched
    ]
    return token[: min(starts)] + " " if starts else token


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """Each token with its start and end."""
    found, at = [], 0
    for is_gap, characters in itertools.groupby(text or "", str.isspace):
        run = "".join(characters)
        if not is_gap:
            found.append((run, at, at + len(run)))
        at += len(run)
    return found


def normalize_tokens(text: str | None) -> list[str]:
    """The forms of all tokens of a text, each token cleaned alone."""
    return [
        "".join(filter(ALPHABET.__contains__, word))
        for token in (text or "").split()
        for word in words(token)
    ]


def mask_terms(text: str | None, terms: Collection[str]) -> str:
    """The text with its listed tokens replaced by stars."""
    characters = list(text or "")
    for token, start, end in reversed(spans(text)):
        if set(normalize_tokens(token)) & set(terms):
            characters[start:end] = "***"
    return "".join(characters)


def ngrams(
    cleaned_words: Iterable[str], smallest: int = 2, largest: int = 4
) -> Counter:
    """The n-gram counts of cleaned words."""
    counts = Counter()
    sizes = range(smallest, largest + 1)
    for padded in (f" {word} " for word in cleaned_words):
        counts.update(
            [padded[at : at + n] for n in sizes for at in range(len(padded) + 1 - n)]
            or [padded]
        )
    return counts


def fit_weights(
    comments: Iterable[tuple[str, int]],
    features: Callable[[str], Counter] | None = None,
    alpha: float = 1.0,
) -> dict[str, float]:
    """The log-odds of each feature of labelled texts; by default of their n-grams."""
    counts = Counter(), Counter()
    for text, label in comments:
        counts[label].update(features(text) if features else ngrams(words(text)))
    vocabulary = {*counts[0], *counts[1]}
    clean, toxic = (of_class.total() + alpha * len(vocabulary) for of_class in counts)
    return {
        ngram: math.log((counts[1][ngram] + alpha) / toxic)
        - math.log((counts[0][ngram] + alpha) / clean)
        for ngram in vocabulary
    }


def score(cleaned_words: Iterable[str], weights: dict[str, float]) -> float:
    """The summed weights of cleaned words."""
    return math.fsum(
        weights.get(ngram, 0.0) for ngram in ngrams(cleaned_words).elements()
    )


def average_precision(cases: Collection[tuple[float, int]]) -> float:
    """The mean, over toxic cases, of the toxic share among the cases that score at least as high."""
    above = (
        [label for other, label in cases if other >= own]
        for own, is_toxic in cases
        if is_toxic
    )
    shares = [sum(labels) / len(labels) for labels in above]
    return sum(shares) / len(shares) if shares else 0.0


def f1(cases: Collection[tuple[float, int]], cut: float) -> float:
    """F1 of the toxic class when scores from ``cut`` up are called toxic."""
    called = [label for own, label in cases if own >= cut]
    return 2 * sum(called) / max(len(called) + sum(label for _, label in cases), 1)


def parse_csv_records(text: str) -> list[list[str]] | None:
    """The non-empty records of a CSV file, or None if its quoting is unsound."""
    rest = text.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = []
    while rest or fields:
        field, is_quoted = "", rest.startswith('"')
        while rest.startswith('"'):
            inside, closing, rest = rest[1:].partition('"')
            if not closing:
                return None
            field += inside + '"' * rest.startswith('"')
        while rest and not rest.startswith((",", "\n", "\r\n")):
            if is_quoted or rest[0] == '"':
                return None
            field, rest = field + rest[0], rest[1:]
        fields.append(field)
        if not rest.startswith(","):
            records += [fields] if is_quoted or fields != [""] else []
            fields = []
        rest = rest.removeprefix("\r")[1:]
    return records


def comments(folder: str, split: str) -> dict[int, tuple[str, int]]:
    """The text and binary label of each usable comment of one split."""
    names = {"dev", "valid", "validation"} if split == "dev" else {split}
    return {
        row["comment_id"]: (row["free_text"] or "", int(row["label_id"] > 0))
        for row in read_stored_rows(folder, "labelled_comments")
        if row["split"] in names and row["label_id"] in (0, 1, 2)
    }


def messages(folder: str) -> list[dict]:
    """Each chat message once."""
    return list(
        {
            row["message_id"]: row for row in read_stored_rows(folder, "chat_messages")
        }.values()
    )


def terms(folder: str, list_name: str) -> set[str]:
    """The non-empty terms of one list."""
    return {
        row["term"]
        for row in read_stored_rows(folder, "lexicon_terms")
        if row["list_name"] == list_name
    } - {""}


def model(folder: str) -> dict[str, float]:
    """The weights fitted on the train split."""
    return fit_weights(comments(folder, "train").values())


def score_dev_cases(folder: str) -> list[tuple[float, int]]:
    """The margin and label of each dev comment."""
    weights = model(folder)
    return [
        (score(words(text), weights), label)
        for text, label in comments(folder, "dev").values()
    ]

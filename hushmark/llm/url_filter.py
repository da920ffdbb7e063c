"""Allow or block URLs using site rules, falling back to a weighted vocabulary when no rule matches."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, regexp_extract, size, translate, when

from hushmark.llm.batches import share, sanitize_text, with_computed_columns
from hushmark.operators.frames import temp_column_name

ALLOW, BLOCK = "allow", "block"

# Terms that on their own indicate pornography, gambling, pharmacy spam or pirated software.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)
# Terms common on those sites and in advertising and link spam, but benign on their own. Everyday words such as "free"
# and "win" are excluded because they often co-occur in benign URLs.
SOFT_TERMS = (
    "adult",
    "sex",
    "sexy",
    "nude",
    "escort",
    "webcam",
    "dating",
    "bet",
    "bets",
    "betting",
    "poker",
    "slots",
    "jackpot",
    "lottery",
    "bonus",
    "cheap",
    "pills",
    "pharmacy",
    "payday",
    "loans",
    "replica",
    "crack",
    "torrent",
    "ads",
    "click",
    "popup",
    "spam",
    "backlinks",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_RESULT_SCHEMA = "rule STRING, verdict STRING, strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>, n_term_hits INT"


@dataclass(frozen=True)
class UrlVocabulary:
    """Soft terms have weight 1 and strict terms ``block_weight``, the total over distinct terms at which a URL is blocked."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    block_weight: int = 2


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: UrlVocabulary = UrlVocabulary(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms``, ``n_term_hits`` and ``weight``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. The path follows, up to
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` maps a host and path prefix, such as ``example.org/news/``, to ``allow`` or ``block``. A rule matches that
    prefix on the host and its subdomains. The longest matching rule applies, with ties broken by the longer host. If
    none matches, ``rule`` is null and the vocabulary determines the verdict: terms match anywhere in the
    percent-decoded, lower-cased URL unless adjacent to a letter. A null URL is therefore allowed.
    """
    classifier = share(pages.sparkSession, _UrlClassifier(rules or {}, vocabulary))

    def match_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> Iterable:
        rows = zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist())
        return zip(
            *(
                (*classifier.value.rule(host, path), *classifier.value.terms(url))
                for url, host, path in rows
            )
        )

    temp_url_col = temp_column_name()
    pages = pages.withColumn(temp_url_col, sanitize_text(url_col))
    host = translate(
        regexp_extract(temp_url_col, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(temp_url_col, _HOST_AND_PATH_PATTERN, 2)}
    )
    matched = with_computed_columns(
        parsed,
        _MATCH_RESULT_SCHEMA,
        match_batch,
        col(temp_url_col),
        col("host"),
        col("path"),
    ).drop(temp_url_col)
    weight = size("strict_terms") * vocabulary.block_weight + size("soft_terms")
    fallback_verdict = when(weight >= vocabulary.block_weight, BLOCK).otherwise(ALLOW)
    return matched.withColumns(
        {"weight": weight, "verdict": coalesce("verdict", fallback_verdict)}
    )


class _UrlClassifier:
    """Matches rules indexed by host, and terms with an Aho-Corasick automaton. A term on both lists is strict."""

    def __init__(self, rules: Mapping[str, str], vocabulary: UrlVocabulary) -> None:
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            if not host or verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"A rule needs a host and '{ALLOW}' or '{BLOCK}', not {rule!r}: {verdict!r}."
                )
            self.rules.setdefault(host.lower(), []).append(
                (slash + path, rule, verdict)
            )
        self.most_labels = max((host.count(".") + 1 for host in self.rules), default=0)
        self.automaton = ahocorasick.Automaton()
        for is_strict, terms in ((False, vocabulary.soft), (True, vocabulary.strict)):
            for term in filter(None, map(str.lower, terms)):
                self.automaton.add_word(term, (term, is_strict))
        self.automaton.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.rsplit(".", self.most_labels)
        host_rules = (
            rule
            for start in range(len(labels))
            for rule in self.rules.get(".".join(labels[start:]), ())
        )
        matches = [
            (rule, verdict)
            for prefix, rule, verdict in host_rules
            if path.startswith(prefix)
        ]
        return max(matches, key=lambda match: len(match[0]), default=(None, None))

    def terms(self, url: str) -> tuple[list[str], list[str], int]:
        text = f" {unquote(url).lower()} "
        strict, soft, n_hits = set(), set(), 0
        for end_index, (term, is_strict) in (
            self.automaton.iter(text, 1, len(text) - 1) if len(self.automaton) else ()
        ):
            if (
                not text[end_index - len(term)].isalpha()
                and not text[end_index + 1].isalpha()
            ):
                (strict if is_strict else soft).add(term)
                n_hits += 1
        return sorted(strict), sorted(soft), n_hits

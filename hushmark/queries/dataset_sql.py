"""Shared DuckDB SQL fragments: text expressions, subqueries and CTEs.

The statements are straightforward reference implementations, without the optimizations that make the Spark jobs scale.
They expect every table to be registered as a view of the same name.
"""

from __future__ import annotations

_SPACE = r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_EMOJI = (
    r"\x{200D}\x{2600}-\x{27BF}\x{FE00}-\x{FE0F}\x{1F1E6}-\x{1F1FF}"
    r"\x{1F300}-\x{1F64F}\x{1F680}-\x{1F77F}\x{1F900}-\x{1F9FF}\x{1FA70}-\x{1FAFF}"
)
# Digits, a-z, d with stroke (U+0111), and each Vietnamese vowel with no tone mark or one of the five tone marks.
_VIETNAMESE = """'0-9a-zđ' || nfc_normalize(array_to_string(flatten(
    [[vowel || mark FOR mark IN ['', chr(768), chr(769), chr(771), chr(777), chr(803)]]
     FOR vowel IN string_split('aăâeêioôơuưy', '')]), ''))"""

TOKEN = f"[^{_SPACE}]+"
SHIPPED_THRESHOLD = "0.9854087012828842::DOUBLE"

# SQL template for each cleaning stage, with TEXT as the input placeholder. DuckDB lowercases one character at a time,
# so dotted I and final sigma are handled explicitly. Its regexes have no backreferences, so repeated characters are
# collapsed by comparing each character with its neighbours.
STAGES = {
    "nfc": "nfc_normalize(TEXT)",
    "lower": r"lower(regexp_replace(replace(TEXT, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))",
    "links": rf"regexp_replace(TEXT, '([hH][tT][tT][pP][sS]?://|[wW]{{3}}\.){TOKEN}', ' ', 'g')",
    "tags": "regexp_replace(TEXT, '<[^>]+>', ' ', 'g')",
    "emoji": f"regexp_replace(TEXT, '[{_EMOJI}]', ' ', 'g')",
    "runs": """list_transform([string_split(TEXT, '')], lambda cs: coalesce(array_to_string(list_filter(cs,
        lambda c, i: NOT (i > 1 AND c = cs[i - 1] AND (c IS NOT DISTINCT FROM cs[i + 1] OR (i > 2 AND c = cs[i - 2])))
        ), ''), ''))[1]""",
    "spaces": f"trim(regexp_replace(TEXT, '[{_SPACE}]+', ' ', 'g'), ' ')",
}


def cleaned(text: str, skip: str | None = None) -> str:
    """Return an expression that applies every cleaning stage except ``skip`` to ``text``."""
    text = f"coalesce({text}, '')"
    for stage, template in STAGES.items():
        if stage != skip:
            text = template.replace("TEXT", text)
    return text


def tokens(text: str) -> str:
    """Return an expression that splits ``text`` on whitespace into tokens (words, if the text is cleaned)."""
    return f"regexp_extract_all(coalesce({text}, ''), '{TOKEN}')"


def strip_to_alphabet(text: str, alphabet: str = _VIETNAMESE) -> str:
    """Return an expression that keeps only spaces and ``alphabet`` characters in already cleaned text."""
    return f"regexp_replace({text}, '[^ ' || {alphabet} || ']', '', 'g')"


def token_forms(token: str, alphabet: str = _VIETNAMESE) -> str:
    """Return an expression for the list of a token's normalized forms."""
    return f"string_split({strip_to_alphabet(cleaned(token), alphabet)}, ' ')"


def sigmoid(margin: str) -> str:
    """Return an expression that converts a margin to a probability."""
    return f"(1 / (1 + exp(least(-({margin}), 709))))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a division expression that evaluates to 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def count_where(condition: str) -> str:
    """Return an aggregate expression that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def ngrams(source: str, words: str = tokens(cleaned("text")), largest: int = 4) -> str:
    """Return a subquery that explodes ``source`` to one row per character n-gram in ``words``, dropping ``text``."""
    return f"""(
        SELECT * EXCLUDE (padded, size, i), substring(padded, i, size) AS ngram FROM (
            SELECT *, unnest(range(1, length(padded) - size + 2)) AS i FROM (
                SELECT *, unnest(range(2, {largest} + 1)) AS size FROM (
                    SELECT * EXCLUDE (text), ' ' || unnest({words}) || ' ' AS padded FROM {source}))))"""


def count_ngrams_by_class(occurrences: str) -> str:
    """Return a subquery that counts the occurrences of each ``ngram`` per class."""
    return f"""(
        SELECT ngram, {count_where("label = 0")} AS n_clean, {count_where("label = 1")} AS n_toxic
        FROM {occurrences} GROUP BY ngram)"""


def log_odds(counts: str, alpha: float = 1.0) -> str:
    """Return a subquery that adds a smoothed log-odds ``weight`` to the class counts."""
    toxic_log_prob, clean_log_prob = (
        f"ln(({count_col} + {alpha}::DOUBLE) / (sum({count_col}) OVER () + {alpha}::DOUBLE * count(*) OVER ()))"
        for count_col in ("n_toxic", "n_clean")
    )
    return f"(SELECT *, {toxic_log_prob} - {clean_log_prob} AS weight FROM {counts})"


def score_texts(
    source: str, weights: str = "weights", occurrences: str | None = None
) -> str:
    """Return a subquery that adds ``margin``, ``p_toxic`` and ``blocked`` (at the shipped threshold) to ``source``.

    ``occurrences`` is an optional subquery that extracts features from the ``texts`` CTE.
    Weights are summed as decimals so the result is independent of row order.
    """
    return f"""(
        WITH texts AS (SELECT DISTINCT md5_number(text) AS text_id, text FROM {source}),
        sums AS (
            SELECT text_id, sum(weight::DECIMAL(18, 15))::DOUBLE AS summed
            FROM {occurrences or ngrams("texts")} JOIN {weights} USING (ngram) GROUP BY text_id)
        SELECT s.*, coalesce(summed, 0) AS margin, {sigmoid("margin")} AS p_toxic, p_toxic >= {SHIPPED_THRESHOLD} AS blocked
        FROM {source} s LEFT JOIN sums ON md5_number(s.text) = text_id)"""


def spans(source: str, key_col: str) -> str:
    """Return a subquery with each token's position, character offsets and preceding whitespace (``gap``)."""
    return f"""(
        SELECT {key_col}, token_no::INT AS token_no, regexp_extract(segment, '{TOKEN}') AS word,
            regexp_extract(segment, '^[{_SPACE}]*') AS gap,
            (sum(length(segment)) OVER (PARTITION BY {key_col} ORDER BY token_no))::INT AS end_pos,
            (end_pos - length(word))::INT AS start_pos
        FROM (
            SELECT {key_col}, unnest(segments) AS segment, generate_subscripts(segments, 1) AS token_no
            FROM (SELECT {key_col}, regexp_extract_all(text, '[{_SPACE}]*{TOKEN}') AS segments FROM {source})))"""


def token_scores(
    source: str, weights: str = "weights", is_cleaned: bool = False
) -> str:
    """Return a subquery with the ``score`` of each distinct ``word`` in ``source``."""
    occurrences = ngrams("texts", "[text]") if is_cleaned else None
    distinct_words = f"(SELECT DISTINCT word AS text FROM {source})"
    return f"(SELECT text AS word, margin AS score FROM {score_texts(distinct_words, weights, occurrences)})"


def select_lexicon_terms(list_name: str) -> str:
    """Return a subquery that selects the non-empty terms in the named list."""
    return f"(SELECT term FROM lexicon_terms WHERE list_name = '{list_name}' AND term <> '')"


def match_terms(
    source: str,
    key_col: str,
    terms: str = select_lexicon_terms("active"),
    alphabet: str = _VIETNAMESE,
) -> str:
    """Return a subquery that extends ``spans`` with each token's leftmost matching ``term`` (null if unmatched)."""
    return f"""(
        WITH cut AS {spans(source, key_col)},
        candidates AS (
            SELECT word, unnest(forms) AS form, generate_subscripts(forms, 1) AS i
            FROM (SELECT word, {token_forms("word", alphabet)} AS forms FROM (SELECT DISTINCT word FROM cut)))
        SELECT * FROM cut LEFT JOIN (
            SELECT word, arg_min(form, i) AS term FROM candidates WHERE form IN {terms} GROUP BY word) USING (word))"""


def censor_texts(
    source: str,
    key_col: str,
    terms: str = select_lexicon_terms("active"),
    alphabet: str = _VIETNAMESE,
) -> str:
    """Return a subquery that adds masked ``display`` text, highlighted ``html`` and ``n_hits`` to ``source``."""
    escaped = "word"
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
        ("''", "&#x27;"),
    ):
        escaped = f"replace({escaped}, '{character}', '{entity}')"
    trailing_space = f"regexp_extract(coalesce(text, ''), '[{_SPACE}]*$')"
    return f"""(
        SELECT s.*, concat(shown, {trailing_space}) AS display, concat(marked, {trailing_space}) AS html, coalesce(n, 0) AS n_hits
        FROM {source} s LEFT JOIN (
            SELECT {key_col}, count(term) AS n,
                string_agg(gap || if(term IS NULL, word, '***'), '' ORDER BY token_no) AS shown,
                string_agg(gap || if(term IS NULL, safe, '<mark>' || safe || '</mark>'), '' ORDER BY token_no) AS marked
            FROM (SELECT *, {escaped} AS safe FROM {match_terms(source, key_col, terms, alphabet)}) GROUP BY {key_col}
        ) USING ({key_col}))"""


def moderated(source: str, key_col: str) -> str:
    """Return a subquery that scores and censors ``source``, setting ``flagged`` on blocked or masked rows."""
    return f"""(
        WITH decided AS {score_texts(source)}
        SELECT *, blocked OR n_hits > 0 AS flagged FROM {censor_texts("decided", key_col)})"""


def pr_curve_points(cases: str, group_cols: str, score_col: str = "score") -> str:
    """Return a subquery with the precision-recall curve points of each group."""
    return f"""(
        SELECT *, tp / (tp + fp) AS precision, {safe_divide("tp", "all_toxic")} AS recall,
            2 * precision * recall / (precision + recall + 1e-9) AS f1
        FROM (
            SELECT {group_cols}, {score_col} AS threshold, count(*) AS n, sum(label) AS toxic,
                (sum(sum(label)) OVER down)::BIGINT AS tp, (sum(sum(1 - label)) OVER down)::BIGINT AS fp,
                sum(sum(label)) OVER (PARTITION BY {group_cols}) AS all_toxic
            FROM {cases} GROUP BY {group_cols}, {score_col}
            WINDOW down AS (PARTITION BY {group_cols} ORDER BY {score_col} DESC)))"""


def best_f1_points(points: str, group_cols: str) -> str:
    """Return a subquery that selects the point with the highest F1 in each group."""
    return f"(SELECT * FROM {points} QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY f1 DESC, threshold) = 1)"


def confusion_metrics(predicted: str) -> str:
    """Return aggregate expressions for the confusion matrix counts, precision, recall and F1."""
    return f"""
        {count_where(f"label = 1 AND ({predicted})")} AS tp, {count_where(f"label = 0 AND ({predicted})")} AS fp,
        {count_where("label = 1")} - tp AS fn, {count_where("label = 0")} - fp AS tn,
        {safe_divide("tp", "tp + fp")} AS precision, {safe_divide("tp", "tp + fn")} AS recall,
        {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""


def flag_counts(size: str) -> str:
    """Return aggregate expressions for the total, blocked, masked and flagged row counts and the flag rate.

    ``size`` is the column alias for the total.
    """
    return f"""
        count(*) AS {size}, {count_where("blocked")} AS n_blocked, {count_where("n_hits > 0")} AS n_masked,
        {count_where("flagged")} AS n_flagged, n_flagged / {size} AS flag_rate"""


PR_AUC = safe_divide("sum(toxic * precision)", "sum(toxic)")
UTC_DAY = "make_timestamp(epoch_us(received_at))::DATE"
STANDARD_SPLIT = "if(split IN ('validation', 'valid'), 'dev', split)"
OFFICIAL_SPLITS = "(VALUES ('train'), ('dev'), ('test')) official(split)"

MESSAGES = "messages AS (SELECT DISTINCT * FROM chat_messages)"

CORPUS = f"""
corpus AS (
    SELECT comment_id, {STANDARD_SPLIT} AS split, free_text, coalesce(free_text, '') AS text, label_id,
        (label_id > 0)::INT AS label
    FROM labelled_comments WHERE {STANDARD_SPLIT} IN ('train', 'dev', 'test') AND label_id IN (0, 1, 2)),
train AS (SELECT comment_id, text, label FROM corpus WHERE split = 'train'),
dev AS (SELECT comment_id, split, text, label_id, label FROM corpus WHERE split = 'dev')"""

MODEL = f"{CORPUS}, counts AS {count_ngrams_by_class(ngrams('train'))}, weights AS {log_odds('counts')}"

TUNED_MODEL = f"""{MODEL},
scored_dev AS {score_texts("dev")},
dev_curve AS {pr_curve_points("scored_dev", "split", "margin")},
locked AS (SELECT threshold FROM {best_f1_points("dev_curve", "split")})"""

MODERATED = f"{MODEL}, {MESSAGES}, moderated AS {moderated('messages', 'message_id')}"

VERDICTS = """
verdicts AS (
    SELECT message_id, first(upheld ORDER BY decided_at DESC, decision_id DESC) AS upheld
    FROM moderator_decisions WHERE upheld IS NOT NULL GROUP BY message_id)"""

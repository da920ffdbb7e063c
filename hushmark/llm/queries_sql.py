"""The corpus queries in DuckDB SQL, as far as SQL can state them. Each gives some or all of its query's columns."""

# Each turn's text, in order, per conversation; before any formatting.
CHAT_DIGESTS = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS everything,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS answers
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(answers) AS loss_chars,
    sha256(answers) AS loss_sha256
FROM joined
"""

# The longest site rule that fits each URL.
URL_RULES = r"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

QUALITY_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS a, unnest(words[2:]) AS b,
        unnest(words[3:]) AS c
    FROM texts
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

_PLAIN_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_DOCUMENT_WORDS = f"""
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)"""

# Trigram stupid backoff, each document under the counts of all the others.
LANGUAGE_MODEL_SCORES = f"""
WITH {_DOCUMENT_WORDS},
trigrams AS (
    SELECT doc_id, place, lag(word, 2) OVER in_order AS a, lag(word) OVER in_order AS b, word AS c
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
counted AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM trigrams
),
scored AS (
    SELECT doc_id, n1, least(place, 3) - CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 ELSE 1 END AS steps_back,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_order WHEN n2 > 0 THEN n2 / lag(n1) OVER in_order
            ELSE greatest(n1, 0.5::DOUBLE) / n0 END AS ratio
    FROM counted WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (steps_back > 0) AS n_backoffs,
    count(*) FILTER (n1 = 0) AS n_unknown, coalesce(sum(log10(ratio * pow(0.4, steps_back))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH {_DOCUMENT_WORDS},
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size, words[start:start + size - 1] AS run
    FROM items, unnest(range(1, len(words) - size + 2)) starts(start) WHERE size > 0
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
        AS next_words
    FROM words
),
runs AS (SELECT doc_id, place, size, next_words[:size] AS run FROM ahead, (SELECT DISTINCT size FROM windows)),
found AS (
    SELECT doc_id, count(DISTINCT place + step) AS n, list_sort(list(DISTINCT item)) AS leaked
    FROM runs JOIN windows USING (size, run), unnest(range(size)) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(leaked), 0) AS n_items,
    sha256(coalesce(array_to_string(leaked, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

# Bytes are handled as pairs of hex digits.
REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes FROM documents),
pages AS (
    SELECT doc_id, page, least(n_bytes - page, 200) AS size, substr(digits, 2 * page + 1, 500) AS digits
    FROM texts, unnest(range(0, n_bytes, 200)) starts(page)
),
places AS (SELECT doc_id, page + step AS place, substr(digits, 2 * step + 1, 100) AS ahead
    FROM pages, unnest(range(size)) steps(step)),
judged AS (SELECT *, length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats FROM places),
covered AS (
    SELECT doc_id, place, ahead[:2] AS byte,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
),
marked AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id, n_bytes
"""

BENCHMARK_SEARCH = f"""
WITH {_DOCUMENT_WORDS},
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM words),
postings AS (
    SELECT doc_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM words GROUP BY doc_id, word
),
asked AS (SELECT item_id, unnest({_PLAIN_WORDS}) AS word FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM asked JOIN postings USING (word), corpus GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

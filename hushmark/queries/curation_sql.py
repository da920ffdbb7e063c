"""DuckDB statements for the lexicon curation queries."""

from hushmark.queries import dataset_sql as sql

_EVIDENCE = """
    count(DISTINCT comment_id) FILTER (label = 0) AS n_clean, count(DISTINCT comment_id) FILTER (label = 1) AS n_toxic,
    n_toxic / nullif(n_clean + n_toxic, 0) AS toxic_share"""

LEXICON_TERM_REPORT = f"""
WITH {sql.CORPUS},
entries AS (
    SELECT *, term <> '' AND {sql.token_forms("term")} = [term] AS well_formed
    FROM (SELECT list_name, term, count(*) AS n_entries FROM lexicon_terms GROUP BY list_name, term)),
held AS (
    SELECT comment_id, label, nullif(unnest({sql.token_forms("word")}), '') AS term
    FROM (SELECT comment_id, label, unnest({sql.tokens("text")}) AS word FROM train))
SELECT list_name, term, n_entries, well_formed, {_EVIDENCE}
FROM entries LEFT JOIN held USING (term) GROUP BY list_name, term, n_entries, well_formed"""

HIGH_SCORING_UNLISTED_WORDS = f"""
WITH {sql.MODEL},
uses AS (SELECT comment_id, label, unnest({sql.tokens(sql.cleaned("text"))}) AS word FROM dev)
SELECT word, score, {_EVIDENCE}
FROM uses JOIN {sql.token_scores("uses", is_cleaned=True)} USING (word)
WHERE score >= 5 AND {sql.strip_to_alphabet("word")} NOT IN {sql.select_lexicon_terms("active")}
GROUP BY word, score"""

LEXICON_SPELLINGS = f"""
WITH {sql.MESSAGES}
SELECT term, word, count(*) AS occurrences, count(DISTINCT message_id) AS n_messages,
    count(DISTINCT session_id) AS n_sessions, min(received_at) AS first_seen
FROM {sql.match_terms("messages", "message_id")} JOIN messages USING (message_id)
WHERE term IS NOT NULL GROUP BY term, word"""

LEXICON_CHANGE_IMPACT = f"""
WITH {sql.CORPUS},
held AS (
    SELECT comment_id, label, unnest({sql.token_forms("word")}) AS term
    FROM (SELECT comment_id, label, unnest({sql.tokens("text")}) AS word FROM train)),
on_lists AS (
    SELECT *, term IN {sql.select_lexicon_terms("active")} AS is_active, term IN {sql.select_lexicon_terms("proposed")} AS is_proposed FROM held)
SELECT term, if(is_proposed, 'newly_masked', 'no_longer_masked') AS effect, {_EVIDENCE}
FROM (
    SELECT * FROM on_lists WHERE is_active OR is_proposed
    QUALIFY bool_or(is_active) OVER (PARTITION BY comment_id) <> bool_or(is_proposed) OVER (PARTITION BY comment_id))
GROUP BY term, effect"""

SPACED_LETTER_EVASIONS = f"""
WITH {sql.MESSAGES},
letters AS (
    SELECT *, token_no - row_number() OVER (PARTITION BY message_id ORDER BY token_no) AS run
    FROM (SELECT *, array_to_string({sql.token_forms("word")}, '') AS letter FROM {sql.spans("messages", "message_id")})
    WHERE length(letter) = 1),
closed_up AS (
    SELECT message_id, string_agg(letter, '' ORDER BY token_no) AS word
    FROM letters GROUP BY message_id, run)
SELECT term, count(*) AS n_messages, count(*) FILTER (n_hits = 0) AS n_unmasked
FROM (SELECT DISTINCT message_id, term FROM closed_up JOIN {sql.select_lexicon_terms("active")} ON contains(word, term))
JOIN {sql.censor_texts("messages", "message_id")} USING (message_id)
WHERE length(term) > 1 GROUP BY term"""

"""DuckDB statements for the scoring, moderation and review queries."""

from hushmark.queries import dataset_sql as sql

_WORD_COUNTS = f"""
uses AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest({sql.tokens("text")}) AS word FROM messages) GROUP BY word)"""

_EXPLAINED = f"""{sql.MODERATED},
marked AS {sql.match_terms("messages", "message_id")},
explained AS (SELECT * FROM marked JOIN {sql.token_scores("marked")} USING (word))"""

SCORE_MESSAGES = f"""
WITH {sql.MODEL}, {sql.MESSAGES}
SELECT message_id, margin, p_toxic, blocked FROM {sql.score_texts("messages")}"""

SCORE_TOKENS = f"""
WITH {sql.MODEL}, {sql.MESSAGES}, {_WORD_COUNTS}
SELECT * FROM uses JOIN {sql.token_scores("uses")} USING (word)"""

SEED_WEIGHT_SCORES = f"""
WITH {sql.MESSAGES}, {_WORD_COUNTS},
fallback AS (SELECT term AS text, 1 AS weight FROM {sql.select_lexicon_terms("fallback")}),
seeds AS (SELECT DISTINCT * FROM {sql.ngrams("fallback")})
SELECT * FROM uses JOIN {sql.token_scores("uses", "seeds")} USING (word)"""

MODERATE_MESSAGES = f"WITH {sql.MODERATED} SELECT message_id, display, p_toxic, blocked, n_hits, flagged FROM moderated"

EXPLAIN_MESSAGES = f"""
WITH {_EXPLAINED}
SELECT message_id, p_toxic, blocked, coalesce(spans, []) AS spans
FROM moderated LEFT JOIN (
    SELECT message_id,
        list(struct_pack(word, start_pos, end_pos, score, toxic := term IS NOT NULL) ORDER BY token_no) AS spans
    FROM explained GROUP BY message_id) USING (message_id)"""

REVIEW_PANELS = f"""
WITH {_EXPLAINED}
SELECT message_id, CASE WHEN n_hits = 0 THEN 'classifier' WHEN blocked THEN 'both' ELSE 'lexicon' END AS reason,
    round_even(100 * p_toxic, 0)::INT AS percent_toxic, display, html, coalesce(words, []) AS masked_words
FROM moderated LEFT JOIN (
    SELECT message_id, list(word ORDER BY score DESC, token_no) AS words
    FROM explained WHERE term IS NOT NULL GROUP BY message_id) USING (message_id)
WHERE flagged"""

RANK_FLAGGED_WORDS = f"""
WITH {_EXPLAINED}
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY explained.score DESC, token_no))::INT AS place,
    word, start_pos, round_even(score, 3) AS score
FROM explained WHERE term IS NOT NULL"""

DECISIVE_WORDS = f"""
WITH {sql.MODEL}, {sql.MESSAGES},
placed AS (
    SELECT message_id, margin, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM (SELECT *, {sql.tokens(sql.cleaned("text"))} AS words FROM {sql.score_texts("messages")} WHERE blocked)),
steps AS (
    SELECT *, margin - sum(score) OVER (PARTITION BY message_id ORDER BY score DESC, i) AS remaining
    FROM placed JOIN {sql.token_scores("placed", is_cleaned=True)} USING (word))
SELECT message_id, margin, count(*) AS n_removed, list(word ORDER BY score DESC, i) AS words,
    min(remaining) AS margin_after
FROM steps WHERE {sql.sigmoid("remaining + score")} >= {sql.SHIPPED_THRESHOLD} GROUP BY message_id, margin"""

SESSION_HISTORY = f"""
WITH {sql.MODERATED}
SELECT session_id, row_number() OVER turns AS turn_no, message_id, display, flagged,
    (sum(flagged::INT) OVER turns)::BIGINT AS flagged_so_far
FROM moderated WHERE session_id IS NOT NULL
WINDOW turns AS (PARTITION BY session_id ORDER BY received_at, message_id)"""

DAILY_REVIEW_QUEUE = f"""
WITH {sql.MODERATED}
SELECT {sql.UTC_DAY} AS utc_day,
    (row_number() OVER (PARTITION BY utc_day ORDER BY margin DESC, message_id))::INT AS place,
    message_id, session_id, margin, n_hits, display
FROM moderated WHERE flagged QUALIFY place <= 20"""

MODERATOR_OVERTURN_RATES = f"""
WITH {sql.MODERATED}, {sql.VERDICTS},
terms AS (
    SELECT message_id, term FROM {sql.match_terms("messages", "message_id")} WHERE term IS NOT NULL
    UNION SELECT message_id, '' FROM messages)
SELECT CASE WHEN n_hits = 0 THEN 'classifier' WHEN blocked THEN 'both' ELSE 'lexicon' END AS reason, term,
    count(*) AS n_flagged, count(upheld) AS n_decided, count(*) FILTER (NOT upheld) AS n_overturned,
    n_overturned / nullif(n_decided, 0) AS overturn_rate
FROM moderated JOIN terms USING (message_id) LEFT JOIN verdicts USING (message_id)
WHERE flagged GROUP BY reason, term"""

REBUILD_AND_SERVE = f"""
WITH {sql.TUNED_MODEL}, {sql.MESSAGES}
SELECT message_id, margin, threshold, margin >= threshold AS blocked, display,
    margin >= threshold OR n_hits > 0 AS flagged
FROM (SELECT *, (FROM locked) AS threshold FROM {sql.moderated("messages", "message_id")})"""

MODERATOR_DISAGREEMENT = """
WITH rulings AS (
    SELECT DISTINCT * FROM moderator_decisions
    WHERE upheld IS NOT NULL AND message_id IN (SELECT message_id FROM chat_messages)),
rechecked AS (
    SELECT list(upheld::INT ORDER BY decided_at, decision_id) AS votes, len(votes) AS n, list_sum(votes) AS n_upheld
    FROM rulings GROUP BY message_id HAVING count(*) > 1),
pairs AS (
    SELECT a.upheld <> b.upheld AS differ
    FROM rulings a JOIN rulings b ON a.message_id = b.message_id AND a.decision_id < b.decision_id)
SELECT (SELECT count(DISTINCT message_id) FROM rulings) AS n_decided, count(*) AS n_rechecked,
    coalesce(sum(n), 0)::BIGINT AS n_rulings, count(*) FILTER (n_upheld NOT IN (0, n)) AS n_disputed,
    count(*) FILTER (votes[1] <> votes[-1]) AS n_reversed, n_disputed / nullif(n_rechecked, 0) AS dispute_rate,
    (SELECT avg(differ::INT) FROM pairs) AS pair_disagreement,
    sum(greatest(n_upheld, n - n_upheld)) / sum(n) AS accuracy_ceiling
FROM rechecked"""

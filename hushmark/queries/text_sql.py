"""DuckDB statements for the cleaning, tokenization and masking queries."""

from hushmark.queries import dataset_sql as sql

_CENSORED = sql.censor_texts("messages", "message_id")

NORMALIZE_MESSAGES = f"""
WITH {sql.MESSAGES}
SELECT *, len({sql.tokens("cleaned")}) AS n_words
FROM (SELECT message_id, {sql.cleaned("text")} AS cleaned FROM messages)"""

_STAGE_CTES = ", ".join(
    f"stage_{stage_no} AS (SELECT text AS earlier, {template} AS text FROM stage_{stage_no - 1})"
    for stage_no, template in enumerate(sql.STAGES.values(), start=1)
)
_STAGE_COUNT_ROWS = " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) FILTER (text <> earlier) AS n_changed,
        count(*) FILTER (NOT regexp_matches(text, '{sql.TOKEN}')) AS n_blank,
        coalesce(sum(length(text)), 0)::BIGINT AS chars_after FROM stage_{stage_no}"""
    for stage_no, stage in enumerate(sql.STAGES, start=1)
)
CLEANING_STAGE_COUNTS = f"""
WITH {sql.MESSAGES}, stage_0 AS (SELECT coalesce(text, '') AS text FROM messages), {_STAGE_CTES}
{_STAGE_COUNT_ROWS}"""

TOKEN_SPANS = f"""
WITH {sql.MESSAGES}
SELECT message_id, token_no, word, start_pos, end_pos FROM {sql.spans("messages", "message_id")}"""

LEXICON_MATCH = f"""
WITH {sql.MESSAGES}
SELECT message_id, token_no, word, start_pos, end_pos, term
FROM {sql.match_terms("messages", "message_id")} WHERE term IS NOT NULL"""

CENSOR_MESSAGES = f"WITH {sql.MESSAGES} SELECT message_id, display, n_hits AS n_masked FROM {_CENSORED}"

HIGHLIGHT_MESSAGES = (
    f"WITH {sql.MESSAGES} SELECT message_id, html, n_hits AS n_marked FROM {_CENSORED}"
)

REMASK_HISTORY = f"""
WITH {sql.MESSAGES}
SELECT message_id, later.display, later.n_hits AS n_masked, earlier.n_hits AS n_masked_before,
    later.display <> earlier.display AS changed
FROM {_CENSORED} earlier
JOIN {sql.censor_texts("messages", "message_id", sql.select_lexicon_terms("proposed"))} later USING (message_id)"""

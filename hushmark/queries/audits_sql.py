"""DuckDB statements for the audit queries."""

from hushmark.queries import dataset_sql as sql

_MODERATED_CASES = sql.moderated("hard_cases", "case_id")
_OUTCOME = "if(label = 1, 'missed', 'over_blocked') AS outcome"
_DEV_TOKENS = f"""
dev_spans AS {sql.spans("dev", "comment_id")},
dev_tokens AS (SELECT * FROM dev_spans JOIN {sql.token_scores("dev_spans")} USING (word))"""

RELEASE_GATE = f"""
WITH {sql.MODEL}
SELECT tier, count(*) AS n_cases, count(*) FILTER (label IN (0, 1)) AS n_judged,
    count(*) FILTER (
        label IN (0, 1) AND (blocked::INT <> label OR (tier = 'must_pass' AND (n_hits > 0)::INT <> label))) AS n_wrong,
    tier <> 'must_pass' OR n_wrong = 0 AS passed
FROM {_MODERATED_CASES} GROUP BY tier"""

ERROR_AUDIT = f"""
WITH {sql.MODEL}
SELECT case_id, {_OUTCOME}, text, note, tier, p_toxic
FROM {sql.score_texts("hard_cases")} WHERE label IN (0, 1) AND blocked::INT <> label"""

OBFUSCATION_CATCH_RATES = f"""
WITH {sql.MODEL}
SELECT trim(lower(coalesce(note, '')), ' ') AS technique, label, {sql.flag_counts("n_cases")}
FROM {_MODERATED_CASES} WHERE label IN (0, 1) GROUP BY technique, label"""

DEV_ERRORS_EXPLAINED = f"""
WITH {sql.TUNED_MODEL}, {_DEV_TOKENS}
SELECT comment_id, {_OUTCOME}, margin, word, start_pos, score AS word_score
FROM scored_dev LEFT JOIN dev_tokens USING (comment_id)
WHERE (margin >= (FROM locked))::INT <> label
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY if(label = 1, score, -score), token_no) = 1"""

POLICY_COMPARISON = f"""
WITH {sql.TUNED_MODEL}
SELECT policy, count(*) FILTER (flags AND label = 1) AS toxic_flagged,
    count(*) FILTER (flags AND label = 0) AS clean_flagged, {sql.safe_divide("toxic_flagged", "sum(label)")} AS recall,
    {sql.safe_divide("clean_flagged", "sum(1 - label)")} AS clean_flag_rate
FROM (
    SELECT label, unnest(['classifier', 'lexicon', 'hybrid']) AS policy,
        unnest([is_high, n_hits > 0, is_high OR n_hits > 0]) AS flags
    FROM (SELECT *, margin >= (FROM locked) AS is_high FROM {sql.censor_texts("scored_dev", "comment_id")}))
GROUP BY policy"""

TOKEN_CUTOFF_SWEEP = f"""
WITH {sql.MODEL}, {_DEV_TOKENS},
per_comment AS (
    SELECT cutoff, label, count(word) AS n_tokens, count(*) FILTER (score >= cutoff) AS n_masked
    FROM (SELECT *, unnest([4, 5])::DOUBLE AS cutoff FROM dev) LEFT JOIN dev_tokens USING (comment_id)
    GROUP BY cutoff, label, comment_id)
SELECT cutoff,
    {sql.safe_divide("sum(n_masked) FILTER (label = 0)", "sum(n_tokens) FILTER (label = 0)")} AS clean_words_masked,
    coalesce(avg((n_masked > 0)::INT) FILTER (label = 0), 0) AS clean_comments_touched,
    coalesce(avg((n_masked > 0)::INT) FILTER (label = 1), 0) AS toxic_comments_caught
FROM per_comment GROUP BY cutoff"""

LEXICON_FALSE_MASK_RATE = f"""
WITH {sql.CORPUS}, harmless AS (SELECT * FROM corpus WHERE label = 0)
SELECT split, count(word) AS n_tokens, count(term) AS n_masked, {sql.safe_divide("n_masked", "n_tokens")} AS false_mask_rate
FROM {sql.OFFICIAL_SPLITS} LEFT JOIN harmless USING (split)
LEFT JOIN {sql.match_terms("harmless", "comment_id")} USING (comment_id)
GROUP BY split"""

FLAG_RATES_BY_SEVERITY_AND_LENGTH = f"""
WITH {sql.MODEL}
SELECT label_id, list_max([0] || [1::BIGINT << k FOR k IN range(32) IF 1::BIGINT << k <= size]) AS length_band,
    {sql.flag_counts("n_comments")}
FROM (SELECT *, len({sql.tokens("text")}) AS size FROM {sql.moderated("dev", "comment_id")})
GROUP BY label_id, length_band"""

PROBABILITY_RELIABILITY = f"""
WITH {sql.TUNED_MODEL}
SELECT band::INT AS band, count(label) AS n_comments, count(*) FILTER (label = 1) AS n_toxic,
    count(*) FILTER (abs(margin) > 37) AS n_saturated, avg(p_toxic) AS mean_p, avg(label) AS toxic_share
FROM range(10) bands(band) LEFT JOIN scored_dev ON band / 10 <= p_toxic AND (p_toxic < (band + 1) / 10 OR band = 9)
GROUP BY band"""

# The shape column is the word with every letter replaced by "a".
MINE_HARD_CASES = rf"""
WITH train AS (
    SELECT comment_id, free_text AS text, (label_id > 0)::INT AS label,
        {sql.tokens(sql.cleaned("text", "runs"))} AS words
    FROM labelled_comments WHERE split = 'train' AND label_id IN (0, 1, 2)),
words AS (
    SELECT comment_id, text, label, words[i] AS word, string_split(word, '') AS cs,
        regexp_replace(word, '\pL', 'a', 'g') AS shape, regexp_replace(words[i + 1], '\pL', 'a', 'g') AS next_shape
    FROM train, unnest(range(1, len(words) + 1)) places(i)),
notes AS (
    SELECT *, unnest([
        if(shape = 'a' AND next_shape = 'a', 'spaced', NULL),
        if(regexp_matches(shape, '(^|[^a])a\.a([^a]|$)'), 'dotted', NULL),
        if(len(list_filter(cs, lambda c, j: c = cs[j + 1] AND c = cs[j + 2] AND shape[j] = 'a')) > 0,
            'elongated', NULL),
        if(regexp_full_match(regexp_replace(word, '\PL', '', 'g'), '[b-dđf-hj-np-tv-xz]{{2,}}'), 'abbreviated', NULL),
        if(contains(shape, 'a*') OR contains(shape, '*a'), 'starred', NULL),
        if(regexp_matches(shape, 'a[0-9]|[0-9]a'), 'digits', NULL)]) AS note
    FROM words)
SELECT DISTINCT comment_id, note, text, label FROM notes WHERE note IS NOT NULL"""

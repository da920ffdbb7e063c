"""DuckDB statements for the daily traffic queries that return exact results."""

from hushmark.queries import dataset_sql as sql

VOCABULARY_DRIFT = f"""
WITH {sql.MODEL}, {sql.MESSAGES},
coverage AS (
    SELECT message_id, count(*) AS n, count(weight) AS known
    FROM {sql.ngrams("(SELECT message_id, text FROM messages)")} LEFT JOIN weights USING (ngram) GROUP BY message_id)
SELECT {sql.UTC_DAY} AS utc_day, count(*) AS n_messages, coalesce(sum(n), 0)::BIGINT AS n_ngrams,
    coalesce(sum(n - known), 0)::BIGINT AS n_unknown, {sql.safe_divide("n_unknown", "n_ngrams")} AS unknown_share,
    count(*) FILTER (coalesce(known, 0) = 0) AS n_no_signal, count(*) FILTER (blocked) AS n_blocked
FROM {sql.score_texts("messages")} LEFT JOIN coverage USING (message_id) GROUP BY utc_day"""

THRESHOLD_TRAFFIC_IMPACT = f"""
WITH {sql.TUNED_MODEL}, {sql.MESSAGES},
rules AS (
    SELECT 'shipped' AS rule, ln({sql.SHIPPED_THRESHOLD} / (1 - {sql.SHIPPED_THRESHOLD})) AS threshold
    UNION ALL SELECT 'best_f1', threshold FROM locked
    UNION ALL (
        SELECT 'precision_floor', threshold FROM dev_curve WHERE precision >= 0.8
        ORDER BY recall DESC, threshold LIMIT 1))
SELECT {sql.UTC_DAY} AS utc_day, choice.rule, choice.threshold, count(*) AS n_messages,
    count(*) FILTER (margin >= choice.threshold) AS n_blocked, n_blocked / n_messages AS block_rate
FROM (SELECT *, unnest((SELECT list(rules) FROM rules)) AS choice FROM {sql.score_texts("messages")})
GROUP BY utc_day, choice.rule, choice.threshold"""

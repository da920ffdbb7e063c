"""DuckDB statements for the feature and Naive Bayes queries."""

from hushmark.queries import dataset_sql as sql

_VOCABULARY = f"""
vocabulary AS (
    SELECT ngram, row_number() OVER (ORDER BY ngram) - 1 AS feature_index, count(*) AS term_count,
        count(DISTINCT comment_id) AS doc_count
    FROM {sql.ngrams("train")} GROUP BY ngram)"""
_PRIOR = "(SELECT ln(sum(label) / sum(1 - label)) FROM train)"
_LOG_PROB_CLEAN = "ln((n_clean + 1) / (sum(n_clean) OVER () + count(*) OVER ()))"
_LOG_PROB_TOXIC = "ln((n_toxic + 1) / (sum(n_toxic) OVER () + count(*) OVER ()))"

CHAR_NGRAMS = f"""
SELECT comment_id, ngram, count(*) AS tf
FROM {sql.ngrams("(SELECT comment_id, free_text AS text FROM labelled_comments)")} GROUP BY comment_id, ngram"""

BUILD_VOCABULARY = f"WITH {sql.CORPUS}, {_VOCABULARY} SELECT * FROM vocabulary"

DOC_TERM_COUNTS = f"""
WITH {sql.CORPUS}, {_VOCABULARY},
held_out AS (SELECT comment_id, split, text FROM corpus WHERE split <> 'train'),
per_comment AS (SELECT comment_id, ngram, count(*) AS tf FROM {sql.ngrams("held_out")} GROUP BY comment_id, ngram)
SELECT comment_id, split,
    coalesce(list(feature_index ORDER BY feature_index) FILTER (feature_index IS NOT NULL), []) AS feature_indexes,
    coalesce(list(tf ORDER BY feature_index) FILTER (feature_index IS NOT NULL), []) AS counts,
    coalesce(sum(tf) FILTER (feature_index IS NULL), 0)::BIGINT AS n_unknown
FROM held_out LEFT JOIN per_comment USING (comment_id) LEFT JOIN vocabulary USING (ngram)
GROUP BY comment_id, split"""

FIT_COMPLEMENT_NB = f"""
WITH {sql.MODEL}
SELECT ngram, -{_LOG_PROB_TOXIC} AS log_prob_clean, -{_LOG_PROB_CLEAN} AS log_prob_toxic, 0::DOUBLE AS bias FROM counts"""

FIT_MULTINOMIAL_NB = f"""
WITH {sql.MODEL}
SELECT ngram, {_LOG_PROB_CLEAN} AS log_prob_clean, {_LOG_PROB_TOXIC} AS log_prob_toxic, {_PRIOR} AS bias FROM counts"""

NGRAM_LOG_ODDS = f"WITH {sql.MODEL} SELECT * FROM weights"

TOP_TOXIC_NGRAMS = f"""
WITH {sql.MODEL}
SELECT (row_number() OVER (ORDER BY (n_toxic + 1) / (n_clean + 1) DESC, ngram))::INT AS place, *
FROM weights QUALIFY place <= 20"""

MODEL_STORE = f"""
WITH {sql.MODEL}
SELECT ngram, weight, 'complement' AS variant, 1::DOUBLE AS alpha, 2 AS ngram_min, 4 AS ngram_max, 0::DOUBLE AS bias
FROM weights"""

TRAIN_AND_SELECT = f"""
WITH {sql.TUNED_MODEL},
cases AS (
    SELECT *, margin + bias AS score FROM (
        SELECT label, margin, unnest(['complement', 'multinomial']) AS model, unnest([0, {_PRIOR}]) AS bias
        FROM scored_dev)),
results AS (
    SELECT * FROM (SELECT model, {sql.PR_AUC} AS pr_auc FROM {sql.pr_curve_points("cases", "model")} GROUP BY model)
    JOIN (SELECT model, bias, {sql.confusion_metrics("score >= 0")} FROM cases GROUP BY model, bias) USING (model)),
shortfall AS (SELECT max(pr_auc) - max(pr_auc) FILTER (model = 'complement') FROM results)
SELECT model, bias, (SELECT count(*) FROM weights) AS vocabulary_size, pr_auc, f1 AS f1_toxic,
    (model = 'complement') = ((FROM shortfall) <= 1e-9) AS is_leader,
    (model = 'complement') = ((FROM shortfall) <= 0.01) AS is_primary
FROM results"""

COMPARISON_REPORT = f"""
WITH compared AS ({TRAIN_AND_SELECT})
SELECT 'results.' || model || unnest(['.pr_auc', '.f1_toxic']) AS path, unnest([pr_auc, f1_toxic]) AS figure
FROM compared
UNION ALL SELECT unnest(['stored_model.vocabulary_size', 'tie_broken']), unnest([vocabulary_size, (NOT is_leader)::INT])
FROM compared WHERE is_primary
UNION ALL VALUES ('settings.alpha', 1), ('settings.f1_cut', 0), ('settings.tie_margin', 0.01),
    ('settings.features.ngram_min', 2), ('settings.features.ngram_max', 4)"""

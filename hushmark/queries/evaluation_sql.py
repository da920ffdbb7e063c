"""DuckDB statements for the precision-recall curve, threshold and evaluation queries."""

from hushmark.queries import dataset_sql as sql

_CASES = f"""{sql.CORPUS},
cases AS (
    SELECT scorer, comment_id, score, split, label
    FROM (SELECT DISTINCT * FROM outside_scores WHERE NOT isnan(score)) JOIN corpus USING (comment_id)),
points AS {sql.pr_curve_points("cases", "scorer, split")},
dev_points AS (SELECT * FROM points WHERE split = 'dev'),
best AS {sql.best_f1_points("dev_points", "scorer")},
decided AS (
    SELECT scorer, comment_id, score, threshold, score >= threshold AS blocked, label
    FROM cases JOIN best USING (scorer) WHERE cases.split = 'test')"""

_MAJORITY = "(SELECT coalesce(avg(label) > 0.5, false)::INT FROM train)"

_EVALUATION = f"""{sql.TUNED_MODEL},
held_out AS (
    SELECT *, (FROM locked) AS cut, {_MAJORITY} AS majority
    FROM {sql.score_texts("(SELECT * FROM corpus WHERE split <> 'train')")}),
areas AS (SELECT split, {sql.PR_AUC} AS pr_auc FROM {sql.pr_curve_points("held_out", "split", "margin")} GROUP BY split),
lines AS (
    SELECT 'model' AS predictor, split, cut AS threshold, pr_auc, {sql.confusion_metrics("margin >= cut")}
    FROM held_out JOIN areas USING (split) GROUP BY split, cut, pr_auc
    UNION ALL
    SELECT 'baseline', split, NULL, NULL, {sql.confusion_metrics("majority = 1")} FROM held_out GROUP BY split)"""

PR_CURVE = f"WITH {_CASES} SELECT scorer, threshold, tp, fp, precision, recall, f1 FROM dev_points"

CLASS_METRICS = f"WITH {_CASES} SELECT scorer, split, {sql.confusion_metrics('score >= 0.5')} FROM cases GROUP BY scorer, split"

AVERAGE_PRECISION = f"""
WITH {_CASES}
SELECT scorer, split, sum(n)::BIGINT AS n_cases, sum(toxic)::BIGINT AS n_toxic, {sql.PR_AUC} AS pr_auc
FROM points GROUP BY scorer, split"""

BEST_F1_THRESHOLD = (
    f"WITH {_CASES} SELECT scorer, threshold, precision, recall, f1 FROM best"
)

PRECISION_FLOOR_THRESHOLD = f"""
WITH {_CASES}
SELECT scorer, threshold IS NOT NULL AS reachable, threshold, precision, recall
FROM (SELECT DISTINCT scorer FROM outside_scores) LEFT JOIN (
    SELECT * FROM dev_points WHERE precision >= 0.8
    QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY recall DESC, threshold) = 1) USING (scorer)"""

APPLY_THRESHOLD = f"WITH {_CASES} SELECT * FROM decided"

CONFUSION_MATRIX = f"""
WITH {_CASES}
SELECT scorer, label, predicted, count(comment_id) AS n
FROM (SELECT scorer, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted FROM best)
LEFT JOIN (SELECT *, blocked::INT AS predicted FROM decided) USING (scorer, label, predicted)
GROUP BY scorer, label, predicted"""

SELECT_SCORER = f"""
WITH {_CASES},
results AS (
    SELECT scorer, pr_auc, f1 AS f1_toxic
    FROM (SELECT scorer, {sql.PR_AUC} AS pr_auc FROM dev_points GROUP BY scorer)
    JOIN (SELECT scorer, {sql.confusion_metrics("score >= 0.5")} FROM cases WHERE split = 'dev' GROUP BY scorer)
    USING (scorer)),
leader AS (
    SELECT * FROM results WHERE pr_auc >= (SELECT max(pr_auc) FROM results) - 1e-12
    ORDER BY scorer <> 'incumbent', scorer LIMIT 1)
SELECT *, bool_or(scorer = 'incumbent' AND NOT is_leader AND gap <= 0.01) OVER () AS tie_broken,
    if(tie_broken, scorer = 'incumbent', is_leader) AS is_primary
FROM (
    SELECT *, (SELECT pr_auc FROM leader) - pr_auc AS gap, scorer = (SELECT scorer FROM leader) AS is_leader
    FROM results)"""

MAJORITY_BASELINE = f"""
WITH {sql.CORPUS}
SELECT split, majority_label, {sql.confusion_metrics("majority_label = 1")}, {sql.safe_divide("tp + tn", "count(label)")} AS accuracy
FROM (SELECT unnest(['dev', 'test']) AS split, {_MAJORITY} AS majority_label) LEFT JOIN corpus USING (split)
GROUP BY split, majority_label"""

TUNE_AND_EVALUATE = f"WITH {_EVALUATION} SELECT * FROM lines"

EVALUATION_REPORT = f"""
WITH {_EVALUATION},
candidate AS (SELECT * FROM dev_curve WHERE precision >= 0.8 ORDER BY recall DESC, threshold LIMIT 1)
SELECT 'operating_threshold' AS path, {sql.sigmoid("threshold")} AS figure FROM locked
UNION ALL SELECT 'pr_auc.' || split, pr_auc FROM areas
UNION ALL SELECT if(predictor = 'model', 'model', 'majority_baseline') || '_toxic_class.' || split || '.'
    || unnest(['precision', 'recall', 'f1']), unnest([precision, recall, f1]) FROM lines
UNION ALL SELECT 'precision_floor_candidate.floor', 0.8
UNION ALL SELECT 'precision_floor_candidate.reachable', count(*) FROM candidate
UNION ALL SELECT 'precision_floor_candidate.' || unnest(['threshold', 'precision', 'recall']),
    unnest([{sql.sigmoid("threshold")}, precision, recall]) FROM candidate"""

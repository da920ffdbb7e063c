"""DuckDB statements for the experiments. Unlike the Spark jobs, they fit each variant independently."""

from __future__ import annotations

from hushmark.queries import dataset_sql as sql


def _build_experiment_sql(
    columns: str, weights: str, occurrences: str | None = None
) -> str:
    """Build a single-row subquery whose ``columns`` may reference the CTEs ``fitted``, ``judged``, ``points`` and ``best``."""
    return f"""(
        WITH fitted AS {weights},
        judged AS {sql.score_texts("dev", "fitted", occurrences)},
        points AS {sql.pr_curve_points("judged", "split", "margin")},
        best AS {sql.best_f1_points("points", "split")}
        SELECT {columns})"""


_METRIC_COLUMNS = f"(SELECT count(*) FROM fitted) AS vocabulary_size, (SELECT {sql.PR_AUC} FROM points) AS pr_auc"


def _build_grid_point_sql(ngram_min: int, ngram_max: int, alpha: float) -> str:
    counts = f"(SELECT * FROM all_sizes WHERE length(ngram) BETWEEN {ngram_min} AND {ngram_max})"
    columns = f"{ngram_min} AS ngram_min, {ngram_max} AS ngram_max, {alpha}::DOUBLE AS alpha, {_METRIC_COLUMNS}"
    return _build_experiment_sql(
        columns, sql.log_odds(counts, alpha), sql.ngrams("texts", largest=ngram_max)
    )


def _build_ablation_sql(skipped_stage: str) -> str:
    tokens = sql.tokens(sql.cleaned("text", skip=skipped_stage))
    weights = sql.log_odds(sql.count_ngrams_by_class(sql.ngrams("train", tokens)))
    return _build_experiment_sql(
        f"'{skipped_stage}' AS skipped_stage, {_METRIC_COLUMNS}",
        weights,
        sql.ngrams("texts", tokens),
    )


def _build_pruned_model_sql(min_docs: int) -> str:
    changed_count = """(
        SELECT count(*) FROM judged JOIN scored_dev USING (comment_id) WHERE judged.blocked <> scored_dev.blocked)"""
    counts = f"(SELECT * FROM counts JOIN spread USING (ngram) WHERE doc_count >= {min_docs})"
    return _build_experiment_sql(
        f"{min_docs} AS min_docs, {_METRIC_COLUMNS}, {changed_count} AS n_verdicts_changed",
        sql.log_odds(counts),
    )


def _build_word_features_sql(source: str) -> str:
    return f"(SELECT * EXCLUDE (text), unnest({sql.tokens(sql.cleaned('text'))}) AS ngram FROM {source})"


def _build_feature_comparison_sql(feature_kind: str) -> str:
    build_features_sql = (
        _build_word_features_sql if feature_kind == "words" else sql.ngrams
    )
    columns = f"""'{feature_kind}' AS features, {_METRIC_COLUMNS}, (SELECT 2 * tp / (tp + fp + all_toxic) FROM best) AS dev_f1, (
        SELECT coalesce(avg((margin >= (SELECT threshold FROM best))::INT), 0)
        FROM {sql.score_texts("hard_cases", "fitted", build_features_sql("texts"))} WHERE label = 1) AS hard_case_recall"""
    return _build_experiment_sql(
        columns,
        sql.log_odds(sql.count_ngrams_by_class(build_features_sql("train"))),
        build_features_sql("texts"),
    )


_GRID_POINT_QUERIES = [
    _build_grid_point_sql(*ngram_range, alpha)
    for ngram_range in ((2, 3), (2, 4), (3, 5))
    for alpha in (0.1, 0.5, 1.0)
]

SETTINGS_GRID_SEARCH = f"""
WITH {sql.CORPUS}, all_sizes AS {sql.count_ngrams_by_class(sql.ngrams("train", largest=5))},
results AS ({" UNION ALL ".join(_GRID_POINT_QUERIES)})
SELECT *, row_number() OVER (
    ORDER BY pr_auc < (SELECT max(pr_auc) FROM results) - 1e-12, ngram_min, ngram_max, alpha) = 1 AS is_best
FROM results"""

CLEANING_ABLATION = f"""
WITH {sql.CORPUS}
{" UNION ALL ".join(_build_ablation_sql(stage) for stage in ("none", "nfc", "lower", "links", "tags", "emoji", "runs"))}"""

PRUNED_MODEL_CHECK = f"""
WITH {sql.TUNED_MODEL},
spread AS (SELECT ngram, count(DISTINCT comment_id) AS doc_count FROM {sql.ngrams("train")} GROUP BY ngram)
{" UNION ALL ".join(_build_pruned_model_sql(min_docs) for min_docs in (1, 2, 5, 20))}"""

WORD_MODEL_COMPARISON = f"WITH {sql.CORPUS} {_build_feature_comparison_sql('char_ngrams')} UNION ALL {_build_feature_comparison_sql('words')}"

SHADOW_MODEL_COMPARISON = f"""
WITH {sql.TUNED_MODEL}, {sql.MESSAGES}, lighter AS {sql.log_odds("counts", 0.1)},
relocked AS {_build_experiment_sql("threshold FROM best", "(FROM lighter)")}
SELECT message_id, if(later.margin >= (FROM relocked), 'newly_blocked', 'newly_allowed') AS shift,
    earlier.margin AS current_margin, later.margin AS candidate_margin
FROM {sql.score_texts("messages")} earlier JOIN {sql.score_texts("messages", "lighter")} later USING (message_id)
WHERE (earlier.margin >= (FROM locked)) <> (later.margin >= (FROM relocked))"""

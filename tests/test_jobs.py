"""What the batch jobs store, and how they fail and resume. All texts are made up for the tests."""

import json
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.feature import Binarizer, Normalizer
from pyspark.sql.functions import col, lit

from hushmark import (
    ArtifactError,
    DataError,
    GateError,
    Lexicon,
    load_model,
    load_threshold,
    save_model,
)
from hushmark.operators.audits import evaluate_hard_cases
from hushmark.operators.frames import create_small_df
from hushmark.plans import evaluation, rebuild, serving, training
from hushmark.queries.moderation_sql import REBUILD_AND_SERVE
from hushmark.sources import inputs, tables
from hushmark.sources.tables import Table
from tests import brute_force
from tests.support import assert_same_rows, run_sql, make_messages_df

HARD_CASES_SCHEMA = "case_id BIGINT, text STRING, label INT, note STRING, tier STRING"


def read_report(folder, name):
    return json.loads(Path(folder, name).read_text(encoding="utf-8"))


def stop(*_):
    raise InterruptedError


def test_training_and_tuning_write_all_artifacts(spark, awkward, tmp_path):
    model_dir = f"{tmp_path}/model"
    report_dir = f"{tmp_path}/reports"
    training.train_and_select(awkward.comments, model_dir, report_dir)
    model = load_model(spark, model_dir)
    comparison = read_report(report_dir, "model_comparison.json")
    assert (
        model.model_id
        == awkward.model.model_id
        == comparison["stored_model"]["model_id"]
    )
    assert (comparison["leader"], comparison["winner"], comparison["tie_broken"]) == (
        "complement",
        "complement",
        False,
    )
    assert set(comparison["results"]) == {"complement", "multinomial"}
    assert (
        Table(spark, f"{report_dir}/unusable_for_training")
        .read()
        .select("reason")
        .distinct()
        .count()
        == 3
    )

    metrics = {
        row[:2]: row
        for row in evaluation.tune_and_evaluate(
            awkward.comments, model_dir, report_dir
        ).collect()
    }
    dev_metrics = metrics["model", "dev"]
    test_metrics = metrics["model", "test"]
    threshold = load_threshold(spark, model_dir, model)
    assert (threshold.margin, threshold.model_id) == (
        dev_metrics.threshold,
        model.model_id,
    )
    operating_point_df = (
        Table(spark, f"{report_dir}/dev_curve")
        .read()
        .filter("is_operating_point")
        .select("threshold", "tp", "fp")
    )
    assert_same_rows(
        operating_point_df, [(threshold.margin, dev_metrics.tp, dev_metrics.fp)]
    )
    expected_confusion = [
        (1, 1, test_metrics.tp),
        (0, 1, test_metrics.fp),
        (1, 0, test_metrics.fn),
        (0, 0, test_metrics.tn),
    ]
    assert_same_rows(
        Table(spark, f"{report_dir}/test_confusion").read(), expected_confusion
    )
    audit = read_report(report_dir, "metrics.json")["audit"]
    assert str(threshold.locked_on) in audit and repr(threshold.probability) in audit


def test_jobs_fail_on_an_empty_split_or_in_strict_mode(awkward, model_folder, tmp_path):
    model_dir = f"{tmp_path}/model"
    report_dir = f"{tmp_path}/reports"
    with pytest.raises(DataError, match="'dev'"):
        training.train_and_select(
            awkward.comments.filter("split = 'train'"), model_dir, report_dir
        )
    with pytest.raises(DataError, match="Unusable comment"):
        training.train_and_select(awkward.comments, model_dir, report_dir, strict=True)
    with pytest.raises(DataError, match="'test'"):
        evaluation.tune_and_evaluate(
            awkward.comments.filter("split <> 'test'"), model_folder, report_dir
        )
    with pytest.raises(ArtifactError, match="No model found"):
        evaluation.tune_and_evaluate(awkward.comments, model_dir, report_dir)


def test_custom_classifier_can_be_saved_tuned_and_served(spark, awkward, tmp_path):
    model_dir = f"{tmp_path}/model"
    report_dir = f"{tmp_path}/reports"
    stages = [
        Normalizer(inputCol="features", outputCol="unit"),
        LinearSVC(featuresCol="unit", maxIter=5, regParam=1.0),
    ]
    training.train_custom(
        awkward.comments,
        model_dir,
        report_dir,
        {"svm": Pipeline(stages=stages)},
        awkward.terms("fallback"),
    )
    report = read_report(report_dir, "model_comparison.json")
    assert [
        report["winner"],
        report["stored_model"]["variant"],
        *report["results"],
    ] == ["svm"] * 3
    assert report["stored_model"]["vocabulary_size"] == len(
        brute_force.model(awkward.folder)
    )
    baseline_pr_auc = brute_force.average_precision(
        brute_force.score_dev_cases(awkward.folder)
    )
    assert report["naive_bayes_yardstick"]["pr_auc"] == pytest.approx(baseline_pr_auc)
    metrics_df = evaluation.tune_and_evaluate(awkward.comments, model_dir, report_dir)
    test_metrics_df = metrics_df.filter("predictor = 'model' AND split = 'test'")
    assert test_metrics_df.first().f1 > 0.6
    messages_df = make_messages_df(spark, ["zab vux grok", "lam"])
    moderated_df = serving.moderate_backlog(
        messages_df, model_dir, awkward.lexicon(), f"{tmp_path}/out", spans="all"
    )
    toxic_row, clean_row = sorted(moderated_df.collect())
    assert (toxic_row.blocked, toxic_row.display, clean_row.flagged) == (
        True,
        "*** vux grok",
        False,
    )
    assert (toxic_row.spans[0].score, clean_row.spans[0].score) == (9.0, 0.0)


@pytest.mark.parametrize("kind", ["multinomial", "presence", "svm"])
def test_token_scores_use_classifier_ngram_weights(spark, awkward, tmp_path, kind):
    presence_stages = [
        Binarizer(inputCol="features", outputCol="present"),
        NaiveBayes(featuresCol="present"),
    ]
    classifiers = {
        "multinomial": NaiveBayes(),
        "presence": Pipeline(stages=presence_stages),
        "svm": LinearSVC(maxIter=5),
    }
    training.train_custom(
        awkward.comments,
        f"{tmp_path}/model",
        f"{tmp_path}/reports",
        {kind: classifiers[kind]},
    )
    model = load_model(spark, f"{tmp_path}/model")
    (row,) = model.with_margins(
        make_messages_df(spark, ["zarbo lam"]), ["message_id"], per_token=True
    ).collect()
    assert row.token_scores[0] > 0 > row.token_scores[1]
    assert kind == "presence" or row.margin == pytest.approx(
        sum(row.token_scores) + model.bias
    )
    if kind == "multinomial":
        assert row.token_scores[0] == pytest.approx(
            brute_force.score(["zarbo"], brute_force.model(awkward.folder))
        )


def test_retrained_model_is_promoted_only_when_better(spark, tmp_path):
    rows = [
        ("train", "lam", 0),
        ("train", "zab", 1),
        ("dev", "lam", 0),
        ("dev", "zab", 2),
        ("dev", "vux lam", 1),
    ]
    comments_df = create_small_df(
        spark, [(i, *row) for i, row in enumerate(rows)], inputs.COMMENTS_SCHEMA
    )
    messages_df = make_messages_df(spark, ["vux " * 9])
    model_dir = f"{tmp_path}/model"
    upheld_df = spark.sql(
        "SELECT 1L decision_id, 0L message_id, now() decided_at, true upheld"
    )
    for decisions_df, winner, n_train in [
        (upheld_df.limit(0), "current", 2),
        *[(upheld_df.union(upheld_df), "retrained", 3)] * 2,
    ]:
        comparison_df = training.retrain_from_decisions(
            comments_df,
            messages_df.union(messages_df),
            decisions_df,
            model_dir,
            str(tmp_path),
        )
        current, retrained = sorted(comparison_df.collect())
        (primary,) = (row for row in (current, retrained) if row.is_primary)
        assert (
            primary.model,
            read_report(tmp_path, "model_comparison.json")["winner"],
        ) == (winner, winner)
        assert (retrained.n_train, current[1:-1] == retrained[1:-1]) == (
            n_train,
            winner == "current",
        )
        model = load_model(spark, model_dir)
        assert (
            model.vocabulary_size,
            load_threshold(spark, model_dir, model).margin,
        ) == primary[2:5:2]


def test_select_scorer_scales_to_many_scorers(spark, tmp_path):
    comments_df = create_small_df(
        spark, [(0, "dev", "", 0), (1, "dev", "", 1)], inputs.COMMENTS_SCHEMA
    )
    score_expr = "if(id = 2 * 77 + 1, 0.9D, 0.5D) AS score"
    scores_df = spark.range(2 * 100_001).selectExpr(
        "id % 2 AS comment_id", "concat('s', id div 2) AS scorer", score_expr
    )
    comparison_df = evaluation.select_scorer(
        scores_df, comments_df, str(tmp_path), preferred="s5"
    )
    assert (
        comparison_df.count(),
        [row.scorer for row in comparison_df.filter("is_primary").collect()],
    ) == (100_001, ["s77"])
    report = read_report(tmp_path, "scorer_comparison.json")
    assert (report["winner"], list(report["results"])) == ("s77", ["s5", "s77"])


def test_moderate_backlog_requires_model_and_threshold_and_is_idempotent(
    spark, awkward, model_folder, tmp_path
):
    messages_df = make_messages_df(spark, ["zab", None])
    output_dir = f"{tmp_path}/out"
    with pytest.raises(ArtifactError, match="No model found"):
        serving.moderate_backlog(
            messages_df, f"{tmp_path}/model", awkward.lexicon(), output_dir
        )
    save_model(awkward.model, f"{tmp_path}/model")
    with pytest.raises(ArtifactError, match="No threshold found"):
        serving.moderate_backlog(
            messages_df, f"{tmp_path}/model", awkward.lexicon(), output_dir
        )
    for _ in range(2):
        assert (
            serving.moderate_backlog(
                messages_df.union(messages_df),
                model_folder,
                awkward.lexicon(),
                output_dir,
            ).count()
            == 2
        )


def test_release_gate_raises_only_on_must_pass_failures(
    spark, awkward, model_folder, tmp_path
):
    cases = [
        (1, "zab zab", 1, "plain", "must_pass"),
        (2, "lam", 1, "irony", "watch"),
        (3, None, None, None, "stress"),
    ]

    def run_gate(rows):
        cases_df = create_small_df(spark, rows, HARD_CASES_SCHEMA)
        return evaluation.release_gate(
            cases_df, model_folder, awkward.lexicon(), str(tmp_path), strict=True
        )

    assert_same_rows(
        run_gate(cases),
        [
            ("must_pass", 1, 1, 0, True),
            ("watch", 1, 1, 1, True),
            ("stress", 1, 0, 0, True),
        ],
    )
    with pytest.raises(GateError, match="1 of 2 cases in tier 'must_pass'"):
        run_gate([*cases, (4, "vux vux", 1, "unlisted", "must_pass")])
    failed_df = Table(spark, f"{tmp_path}/wrong_cases").read().select("note", "blocked")
    assert_same_rows(failed_df, [("irony", False), ("unlisted", True)])


def test_hard_case_checks_detect_shifted_spans_and_missing_masks(spark, awkward):
    case_df = create_small_df(
        spark, [(1, "😡 zab", 1, None, "watch")], HARD_CASES_SCHEMA
    )
    explained_df = awkward.moderator().explain(case_df, ["case_id"])

    def run_checks(df):
        return evaluate_hard_cases(df).select("spans_fit", "masks_fit").first()

    assert run_checks(explained_df) == (True, True)
    assert run_checks(explained_df.withColumn("text", lit("😡😡 zab"))) == (False, True)
    assert run_checks(explained_df.withColumn("display", col("text"))) == (True, False)


def test_remasking_writes_only_affected_messages_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    updated_lexicon = Lexicon.of(spark, ["vux", "grok"])
    messages_df = make_messages_df(spark, ["zab vux", "grok", None])
    serving.store_masked_history(messages_df, Lexicon.of(spark, ["zab", "grok"]), path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables.files, "write_json", stop)
        serving.remask_history(spark, updated_lexicon, path)
    assert (
        serving.masked_history_table(spark, path).read().filter("changed").count() == 0
    )

    expected = [
        (0, "zab ***", 1, 1, True),
        (1, "***", 1, 1, False),
        (2, "", 0, 0, False),
    ]
    for _ in range(2):
        history_df = serving.remask_history(spark, updated_lexicon, path)
        assert_same_rows(
            history_df.select(
                "message_id", "display", "n_masked", "n_masked_before", "changed"
            ),
            expected,
        )
    assert [
        spark.read.parquet(folder).count()
        for folder in serving.masked_history_table(spark, path).folders()
    ] == [3, 1, 0]


def test_rebuild_resumes_from_failed_stage_and_rejects_stale_threshold(
    awkward, tmp_path, monkeypatch
):
    pipeline = rebuild.RebuildPipeline(
        awkward.comments, awkward.deliveries(), awkward.lexicon(), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(evaluation, "save_threshold", stop)
        pipeline.run()
    assert pipeline.completed_stages() == ["export", "train"]

    with monkeypatch.context() as patch:
        patch.setattr(rebuild, "train_and_select", stop)
        moderated_df = pipeline.run()
    expected = run_sql(REBUILD_AND_SERVE, awkward.folder)
    assert_same_rows(moderated_df.select(*expected.column_names), expected)

    subset_pipeline = rebuild.RebuildPipeline(
        awkward.comments.filter("comment_id > 100"),
        pipeline.messages,
        pipeline.lexicon,
        pipeline.folder,
    )
    subset_pipeline.run_stage("export")
    subset_pipeline.run_stage("train")
    with pytest.raises(ArtifactError, match="tuned for model"):
        subset_pipeline.run_stage("moderate")
    assert subset_pipeline.completed_stages() == ["export", "train"]

"""Model evaluation jobs: threshold tuning, external scorer selection and release gating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from hushmark.errors import GateError
from hushmark.operators import audits
from hushmark.operators.corpus import SPLITS, canonical_corpus
from hushmark.operators.curves import PRECISION_FLOOR
from hushmark.operators.disguises import detect_obfuscations
from hushmark.operators.holdout import evaluate_model
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.metrics import (
    COMPARISON_PROBABILITY,
    confusion_matrix,
    scored_cases,
)
from hushmark.operators.selection import evaluate_candidates, select_finalists
from hushmark.plans.preparation import load_validated_corpus
from hushmark.runtime import materialize
from hushmark.sources.artifacts import load_model, load_moderator, save_threshold
from hushmark.sources.files import write_json
from hushmark.sources.tables import Table

METRICS_REPORT = "metrics.json"
SCORER_REPORT = "scorer_comparison.json"
SCORER_RESULTS = "scorer_results"


def tune_and_evaluate(
    comments: DataFrame,
    model_folder: str,
    report_folder: str,
    floor: float = PRECISION_FLOOR,
    strict: bool = False,
) -> DataFrame:
    """Tune the saved model's threshold on dev, save it with the model, and report dev and test metrics.

    Writes ``metrics.json``, the dev curve with the operating point marked, and the test confusion matrix.
    """
    spark = comments.sparkSession
    model = load_model(spark, model_folder)
    corpus = load_validated_corpus(
        comments,
        f"{report_folder}/unusable_for_evaluation",
        required=SPLITS,
        strict=strict,
    )
    evaluation = evaluate_model(model, corpus, floor)
    results = evaluation.to_frame()
    test_results = results.filter(
        (col("predictor") == "model") & (col("split") == "test")
    )
    Table(spark, f"{report_folder}/dev_curve").replace(evaluation.dev_curve)
    Table(spark, f"{report_folder}/test_confusion").replace(
        confusion_matrix(test_results)
    )
    write_json(spark, f"{report_folder}/{METRICS_REPORT}", evaluation.to_report())
    save_threshold(spark, evaluation.threshold, model_folder)
    return results


def select_scorer(
    scores: DataFrame,
    comments: DataFrame,
    report_folder: str,
    preferred: str = "incumbent",
) -> DataFrame:
    """Select a classifier based on the given dev ``scores`` and write the comparison as JSON.

    ``scorer_comparison.json`` records the choice between the top-ranked and the preferred scorer. The JSON table
    ``scorer_results`` in the same folder has one row per scorer.
    """
    spark = scores.sparkSession
    dev_cases = scored_cases(scores, canonical_corpus(comments, ["dev"]))
    metrics = materialize(
        evaluate_candidates(dev_cases, "scorer", COMPARISON_PROBABILITY)
    )
    selection = select_finalists(metrics, preferred, COMPARISON_PROBABILITY)
    results = Table(
        spark, f"{report_folder}/{SCORER_RESULTS}", file_format="json"
    ).replace(selection.mark(metrics))
    write_json(
        spark,
        f"{report_folder}/{SCORER_REPORT}",
        {**selection.to_report(), "all_results": SCORER_RESULTS},
    )
    return results


def mine_hard_cases(comments: DataFrame, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with obfuscated training comments, one row per comment and obfuscation type.

    The original text is preserved, and non-toxic comments are included because unusual spelling does not imply abuse.
    The table has the columns that ``release_gate`` expects. ``tier`` is ``watch`` because the cases are unreviewed.
    """
    cases = detect_obfuscations(
        canonical_corpus(comments, ["train"]).select("comment_id", "text", "label")
    )
    gate_cols = {"case_id": xxhash64("comment_id", "note"), "tier": lit("watch")}
    return Table(comments.sparkSession, output).replace(cases.withColumns(gate_cols))


def release_gate(
    hard_cases: DataFrame,
    model_folder: str,
    lexicon: Lexicon,
    report_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Moderate every hard case, write the failing cases, and return a pass/fail summary per tier.

    Raises ``GateError`` if spans or masks are inconsistent with the text, or if ``strict`` is set and a tier fails.
    """
    spark = hard_cases.sparkSession
    explained = load_moderator(spark, model_folder, lexicon).explain(
        hard_cases, ["case_id"]
    )
    evaluated = materialize(audits.evaluate_hard_cases(explained).drop("spans"))
    if (
        invalid_case := evaluated.filter(~(col("spans_fit") & col("masks_fit")))
        .orderBy("case_id")
        .first()
    ):
        raise GateError(
            f"The {'masks' if invalid_case.spans_fit else 'spans'} of case {invalid_case.case_id} do not fit its text."
        )

    Table(spark, f"{report_folder}/wrong_cases").replace(
        evaluated.filter("wrong").select(
            *hard_cases.columns, "p_toxic", "blocked", "n_hits", "display"
        )
    )
    tier_summary = Table(spark, f"{report_folder}/tiers").replace(
        audits.summarize_tiers(evaluated)
    )
    if strict and (failed := tier_summary.filter(~col("passed")).first()):
        raise GateError(
            f"No release: {failed.n_wrong} of {failed.n_judged} cases in tier {failed.tier!r} are wrong."
        )
    return tier_summary

"""Error analysis of the standard model and the active lexicon on hard cases and the dev split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators import audits
from hushmark.operators.corpus import COMMENT_KEY
from hushmark.operators.frames import join_derived
from hushmark.operators.holdout import labelled_margins, tune_threshold
from hushmark.operators.model import Threshold
from hushmark.plans import evaluation
from hushmark.queries.dataset import Dataset
from hushmark.runtime import materialize

_CASE_KEY = ("case_id",)


def release_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the model and lexicon pass the release gate for each tier of hard cases."""
    data = Dataset(spark, folder)
    return evaluation.release_gate(
        data.hard_cases(), data.store_model(), data.lexicon(), data.scratch("gate")
    )


def mine_hard_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return obfuscated training comments, toxic or not, as hard cases tagged with the obfuscation type."""
    data = Dataset(spark, folder)
    cases = evaluation.mine_hard_cases(data.comments, data.scratch("cases"))
    return cases.select("comment_id", "note", "text", "label")


def error_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's false negatives and false positives on the hard cases, with their notes."""
    data = Dataset(spark, folder)
    predictions = Threshold.shipped().decide(
        data.model.with_margins(data.hard_cases(), _CASE_KEY)
    )
    return audits.classifier_errors(predictions).select(
        "case_id", "outcome", "text", "note", "tier", "p_toxic"
    )


def obfuscation_catch_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report which obfuscation types evade the classifier, the lexicon or both."""
    data = Dataset(spark, folder)
    return audits.obfuscation_catch_rates(
        data.moderator().moderate(data.hard_cases(), _CASE_KEY)
    )


def dev_errors_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Return each misclassified dev comment with the word that contributed most to the error."""
    data = Dataset(spark, folder)
    attributions = audits.attribute_errors_to_tokens(
        audits.classifier_errors(_dev_at_tuned_threshold(data)), data.model.weights
    )
    return attributions.select(
        "comment_id", "outcome", "margin", "word", "start_pos", "word_score"
    )


def policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare flagging policies on dev: classifier only, lexicon only, and either."""
    data = Dataset(spark, folder)
    return audits.policy_comparison(data.lexicon().match(_dev_at_tuned_threshold(data)))


def token_cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the over-masking that each word score cutoff would cause on dev."""
    data = Dataset(spark, folder)
    return audits.token_cutoff_sweep(data.corpus("dev"), data.model.weights)


def lexicon_false_mask_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of words in non-toxic comments that the lexicon masks."""
    data = Dataset(spark, folder)
    return audits.lexicon_false_mask_rate(data.corpus(), data.lexicon())


def flag_rates_by_severity_and_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dev flag rates by annotated severity and by length."""
    data = Dataset(spark, folder)
    return audits.flag_rates_by_severity_and_length(
        data.moderator().moderate(data.corpus("dev"), COMMENT_KEY)
    )


def probability_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure calibration on dev by comparing predicted probabilities with observed toxic rates."""
    data = Dataset(spark, folder)
    return audits.probability_reliability(
        labelled_margins(data.model, data.corpus("dev"))
    )


def _dev_at_tuned_threshold(data: Dataset) -> DataFrame:
    dev = data.corpus("dev").select("comment_id", "text", "label")
    margins = materialize(labelled_margins(data.model, dev))
    return join_derived(
        dev,
        tune_threshold(data.model, margins).decide(margins.drop("label")),
        COMMENT_KEY,
    )

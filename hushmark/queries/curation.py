"""Queries that support lexicon curation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators import curation
from hushmark.operators.spelling import spelling_families
from hushmark.queries.dataset import Dataset


def lexicon_term_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each term in each list is well formed and how many training comments contain it."""
    data = Dataset(spark, folder)
    return curation.term_report(data.table("lexicon_terms"), data.corpus("train"))


def high_scoring_unlisted_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words in the dev split that score as toxic but are not masked by the active lexicon."""
    data = Dataset(spark, folder)
    return curation.high_scoring_unlisted_words(
        data.corpus("dev"), data.lexicon(), data.model.weights
    )


def lexicon_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spelling variants that match each lexicon term in the chat messages."""
    data = Dataset(spark, folder)
    return curation.matched_spelling_variants(
        data.messages("session_id", "received_at"), data.lexicon()
    )


def greedy_lexicon_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select proposed terms to add to the lexicon, ranked by incremental coverage."""
    data = Dataset(spark, folder)
    return curation.select_terms_greedily(
        data.corpus("train"), data.lexicon(), data.terms("proposed")
    )


def lexicon_spelling_families(spark: SparkSession, folder: str) -> DataFrame:
    """Map misspellings in the chat messages to their lexicon terms."""
    data = Dataset(spark, folder)
    return spelling_families(data.messages(), data.lexicon(), data.model.weights)


def lexicon_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per term, the training comments masked or unmasked by switching from the active to the proposed list."""
    data = Dataset(spark, folder)
    return curation.change_impact(
        data.corpus("train"), data.lexicon(), data.lexicon("proposed")
    )


def spaced_letter_evasions(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each lexicon term evades masking because its letters are separated by spaces."""
    data = Dataset(spark, folder)
    return curation.spaced_out_terms(data.messages(), data.lexicon())

"""Queries that apply toxicity scoring and masking to long documents and web pages in other languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hushmark.functions.cleaning import ANY_LETTER_OR_NUMBER
from hushmark.functions.numeric import sigmoid
from hushmark.operators.frames import join_derived
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.model import Model
from hushmark.operators.naive_bayes import NaiveBayes
from hushmark.operators.ordering import top_k
from hushmark.operators.text import normalize
from hushmark.queries.dataset import Dataset

# English insults that are masked in documents.
INSULTS = (
    "clown",
    "disgusting",
    "idiot",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


def triage_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-scoring documents for review, using a model trained on the labelled documents."""
    data = Dataset(spark, folder)
    margins_df = _train_document_model(data).margins(
        data.table("documents", spread_by="doc_id"), ["doc_id"]
    )
    scored_df = margins_df.join(_read_labels(data), "doc_id", "left").select(
        "doc_id",
        "margin",
        sigmoid(col("margin")).alias("p_toxic"),
        col("label").isNotNull().alias("trained_on"),
    )
    return top_k(scored_df, "margin", ties_by="doc_id", k=20)


def score_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the markup from each scraped page and score it with the document model."""
    data = Dataset(spark, folder)
    pages_df = data.table("pages", spread_by="page_id")
    scored_df = join_derived(
        normalize(pages_df, "html"),
        _train_document_model(data).margins(pages_df, ["page_id"], "html"),
        ["page_id"],
    )
    return scored_df.select(
        "page_id",
        "cleaned",
        "n_words",
        "margin",
        sigmoid(col("margin")).alias("p_toxic"),
    )


def censor_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mask English insults in each document, using all Unicode letters and numbers as the matching alphabet."""
    documents_df = Dataset(spark, folder).table("documents", spread_by="doc_id")
    censored_df = Lexicon.of(spark, INSULTS, ANY_LETTER_OR_NUMBER).censor(documents_df)
    return censored_df.select("doc_id", "display", col("n_hits").alias("n_masked"))


def _read_labels(data: Dataset) -> DataFrame:
    return (
        data.table("labels")
        .filter(col("toxic").isin(0, 1))
        .select("doc_id", col("toxic").alias("label"))
    )


def _train_document_model(data: Dataset) -> Model:
    return NaiveBayes(
        data.table("documents", spread_by="doc_id").join(_read_labels(data), "doc_id")
    ).model()

"""Access to the tables in a data folder and to the default model, threshold and lexicon."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators.corpus import SPLITS, canonical_corpus
from hushmark.operators.frames import drop_exact_duplicates
from hushmark.operators.lexicon import Lexicon, get_terms_by_list
from hushmark.operators.metrics import scored_cases
from hushmark.operators.model import Model, Threshold
from hushmark.operators.moderation import Moderator
from hushmark.operators.naive_bayes import NaiveBayes
from hushmark.runtime import new_scratch_path
from hushmark.sources.artifacts import save_model
from hushmark.sources.inputs import read_input


@dataclass(frozen=True)
class Dataset:
    """A folder with one ``<name>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, spread_by: str | None = None) -> DataFrame:
        """Read a table, with ``spread_by`` as an optional repartitioning key."""
        return read_input(self.spark, self.path(name), spread_by)

    def scratch(self, purpose: str) -> str:
        """Return a new scratch path for a query's intermediate output."""
        return new_scratch_path(self.spark, purpose)

    def deliveries(self, *columns: str) -> DataFrame:
        """Return the ID, text and extra ``columns`` of the raw chat messages, including duplicates."""
        return self.table("chat_messages").select("message_id", "text", *columns)

    def messages(self, *columns: str) -> DataFrame:
        """Return the deduplicated chat messages."""
        return drop_exact_duplicates(self.deliveries(*columns), "message_id")

    @cached_property
    def comments(self) -> DataFrame:
        """The raw labelled comments, partitioned for parallel text processing."""
        return self.table("labelled_comments", spread_by="comment_id")

    def corpus(self, *splits: str) -> DataFrame:
        """Return the valid comments in the given splits (all three by default)."""
        return canonical_corpus(self.comments, splits or SPLITS)

    def scored_cases(self, *splits: str) -> DataFrame:
        """Return valid external scores joined with each comment's split and label."""
        labels_df = canonical_corpus(self.table("labelled_comments"), splits or SPLITS)
        return scored_cases(self.table("outside_scores"), labels_df)

    def hard_cases(self) -> DataFrame:
        """Read the manually curated hard test cases."""
        return self.table("hard_cases", spread_by="case_id")

    def terms(self, list_name: str) -> DataFrame:
        """Return the terms in the named lexicon list."""
        return get_terms_by_list(self.table("lexicon_terms"), list_name)

    def lexicon(self, list_name: str = "active") -> Lexicon:
        """Build a ``Lexicon`` from the named term list."""
        return Lexicon(self.terms(list_name))

    @cached_property
    def naive_bayes(self) -> NaiveBayes:
        """Naive Bayes fitted on the train split with the default settings."""
        return NaiveBayes(self.corpus("train"))

    @cached_property
    def model(self) -> Model:
        """The default model, Complement Naive Bayes."""
        return self.naive_bayes.model()

    def moderator(self) -> Moderator:
        """Build a ``Moderator`` from the default model, shipped threshold and active lexicon."""
        return Moderator(self.model, Threshold.shipped(), self.lexicon())

    def store_model(self) -> str:
        """Save the default model and shipped threshold to a scratch folder and return its path."""
        model_path = self.scratch("model")
        save_model(self.model, model_path, Threshold.shipped())
        return model_path

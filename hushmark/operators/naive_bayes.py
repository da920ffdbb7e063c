"""Naive Bayes fitted with two aggregations: token counts by class, then n-gram counts over the distinct tokens.

With two classes, the multinomial and complement (Rennie et al., ICML 2003) variants have the same weight per
n-gram and differ only in their bias, so one pass over the training data fits both.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, log, struct, when

from hushmark.errors import DataError
from hushmark.functions.cleaning import Cleaning
from hushmark.functions.features import Features
from hushmark.functions.numeric import total
from hushmark.operators.corpus import class_counts
from hushmark.operators.frames import alias_columns, sum_by
from hushmark.operators.lookup import SUPPORT, LookupTable, TableStats, count_by_support
from hushmark.operators.model import Model
from hushmark.operators.pieces import (
    PIECE_COLUMNS,
    cleaned_piece,
    explode_features,
    explode_pieces,
)
from hushmark.operators.weights import Weights
from hushmark.runtime import repartition_for_fan_out, materialize

VARIANTS = ("complement", "multinomial")
ALPHA = 1.0


class NgramTotals(NamedTuple):
    """Total n-gram occurrences in clean and toxic comments, and the number of distinct n-grams."""

    clean: int
    toxic: int
    vocabulary_size: int


@dataclass(frozen=True)
class WeightSpec:
    """Settings for deriving weights from a count table: smoothing, an n-gram filter (``keep``) and count columns."""

    alpha: float = ALPHA
    keep: Column | None = None
    clean: str = "n_clean"
    toxic: str = "n_toxic"

    def __post_init__(self) -> None:
        if self.alpha <= 0:
            raise ValueError(f"Smoothing must be positive, got {self.alpha}.")

    def totals(self) -> Column:
        """Build the aggregate that computes the fields of ``NgramTotals``."""
        clean = self._kept(col(self.clean))
        toxic = self._kept(col(self.toxic))
        return struct(total(clean), total(toxic), count(clean))

    def log_odds(self, totals: NgramTotals) -> Column:
        """Return toxic minus clean log-probability per retained n-gram. Equal count ratios give identical weights."""
        smoothing = self.alpha * max(totals.vocabulary_size, 1)
        offset = math.log((totals.clean + smoothing) / (totals.toxic + smoothing))
        return self._kept(
            log((col(self.toxic) + self.alpha) / (col(self.clean) + self.alpha))
            + offset
        )

    def _kept(self, value: Column) -> Column:
        return value if self.keep is None else when(self.keep, value)


def count_pieces_by_class(
    train: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Count each distinct piece's occurrences per class, and repartition for the downstream fan-out."""
    return repartition_for_fan_out(
        explode_pieces(train, ["label"], cleaning)
        .groupBy(*PIECE_COLUMNS)
        .agg(*class_counts())
    )


def count_ngrams_by_class(
    piece_counts: DataFrame, features: Features = Features()
) -> DataFrame:
    """Count each ``ngram`` per class. Each distinct piece is cleaned and split into n-grams only once."""
    cleaned = piece_counts.select(
        "n_clean", "n_toxic", cleaned_piece(features.cleaning).alias("cleaned")
    )
    return add_up_counts(explode_features(cleaned, features))


def add_up_counts(counts: DataFrame) -> DataFrame:
    """Sum every count column per ``ngram``. Also merges counts from separate batches of comments."""
    return sum_by(counts.filter(col("ngram").isNotNull()), "ngram")


def class_sizes(train: DataFrame) -> tuple[int, int]:
    """Return the numbers of clean and toxic comments. Raises ``DataError`` if either class is empty."""
    n_clean, n_toxic = train.agg(*class_counts()).first()
    if not (n_clean and n_toxic):
        raise DataError(
            f"Training needs both classes, but there are {n_clean} clean and {n_toxic} toxic comments."
        )
    return n_clean, n_toxic


class NgramCounts:
    """Sufficient statistics for Naive Bayes: a stored table of ``ngram``, ``n_clean`` and ``n_toxic``, with totals."""

    def __init__(
        self,
        table: DataFrame,
        features: Features = Features(),
        piece_counts: DataFrame | None = None,
    ) -> None:
        self.table = table
        self.features = features
        self._pieces = piece_counts
        aggregates = (
            WeightSpec().totals(),
            TableStats.aggregate(table, "ngram"),
            count_by_support("n_clean + n_toxic"),
        )
        totals, stats, self._support_counts = table.agg(*aggregates).first()
        self.totals = NgramTotals(*totals)
        self._facts = TableStats(*stats)

    def extended(self, train: DataFrame) -> NgramCounts:
        """Return these counts merged with those of new labelled texts, without rescanning the earlier texts."""
        piece_counts = materialize(count_pieces_by_class(train, self.features.cleaning))
        table = materialize(
            add_up_counts(
                self.table.unionByName(
                    count_ngrams_by_class(piece_counts, self.features)
                )
            )
        )
        return NgramCounts(
            table,
            self.features,
            None if self._pieces is None else self._pieces.unionByName(piece_counts),
        )

    def log_odds(self, alpha: float = ALPHA) -> DataFrame:
        """Return the counts with each n-gram's ``weight``. Positive weights favour the toxic class."""
        return self.table.withColumn("weight", WeightSpec(alpha).log_odds(self.totals))

    def weights(self, columns: Mapping[str, Column]) -> Weights:
        """Build scoring weights, with one weight column per named expression over the counts."""
        rows = self.table.select(
            "ngram",
            (col("n_clean") + col("n_toxic")).alias(SUPPORT),
            *alias_columns(columns),
        )
        return self.with_shortcuts(
            LookupTable(rows, "ngram", self._facts, total_support=sum(self.totals[:2]))
        )

    def with_shortcuts(self, table: LookupTable) -> Weights:
        """Build weights from ``table``, with precomputed scores for the most frequent training tokens.

        The table's support must come from these counts.
        """
        return self.add_shortcuts(
            Weights(replace(table, support_counts=self._support_counts), self.features)
        )

    def add_shortcuts(self, weights: Weights) -> Weights:
        """Precompute scores of the most frequent training tokens for weights from any source, such as seed words."""
        n_occurrences = col("n_clean") + col("n_toxic")
        if self._pieces is None:
            return weights
        return weights.with_shortcuts(
            self._pieces.withColumn("n", n_occurrences), sum(self.totals[:2])
        )

    def model(self, alpha: float = ALPHA) -> Model:
        """Build the complement model, which requires only the counts."""
        return Model(
            "complement",
            self.weights({"weight": WeightSpec(alpha).log_odds(self.totals)}),
            alpha=alpha,
        )

    def estimate_all(
        self, specs: Mapping[str, WeightSpec]
    ) -> tuple[Weights, dict[str, NgramTotals]]:
        """Return a weight column per spec and each spec's totals over its own n-grams, in one pass over the counts."""
        totals_row = self.table.agg(*(spec.totals() for spec in specs.values())).first()
        totals = {name: NgramTotals(*fields) for name, fields in zip(specs, totals_row)}
        return (
            self.weights(
                {name: spec.log_odds(totals[name]) for name, spec in specs.items()}
            ),
            totals,
        )


class NaiveBayes:
    """Complement and multinomial Naive Bayes, fitted on rows with ``text`` and a binary ``label``."""

    def __init__(self, train: DataFrame, features: Features = Features()) -> None:
        self._train = train
        piece_counts = materialize(count_pieces_by_class(train, features.cleaning))
        self.counts = NgramCounts(
            materialize(count_ngrams_by_class(piece_counts, features)),
            features,
            piece_counts,
        )
        require_trainable(train, self.counts.totals)

    def bias(self, variant: str) -> float:
        """Return the margin of a text with no known n-grams. The complement variant ignores class priors."""
        if variant not in VARIANTS:
            raise ValueError(
                f"Unknown variant {variant!r}; choose one of {list(VARIANTS)}."
            )
        return self._prior_log_odds if variant == "multinomial" else 0.0

    def model(self, variant: str = "complement", alpha: float = ALPHA) -> Model:
        """Return the fitted model for ``variant``."""
        return replace(
            self.counts.model(alpha), variant=variant, bias=self.bias(variant)
        )

    def log_probabilities(self, variant: str, alpha: float = ALPHA) -> DataFrame:
        """Return each n-gram's per-class log-probabilities for ``variant``, along with the bias.

        The complement variant represents each class by the n-gram's negated log-probability in the other class.
        """
        totals = self.counts.totals
        clean = log(
            (col("n_clean") + alpha) / (totals.clean + alpha * totals.vocabulary_size)
        )
        toxic = log(
            (col("n_toxic") + alpha) / (totals.toxic + alpha * totals.vocabulary_size)
        )
        if variant == "complement":
            clean, toxic = -toxic, -clean
        columns = {
            "log_prob_clean": clean,
            "log_prob_toxic": toxic,
            "bias": lit(self.bias(variant)),
        }
        return self.counts.table.select("ngram", *alias_columns(columns))

    @cached_property
    def _prior_log_odds(self) -> float:
        n_clean, n_toxic = class_sizes(self._train)
        return math.log(n_toxic / n_clean)


def require_trainable(train: DataFrame, totals: NgramTotals) -> None:
    """Raise if ``train`` is missing a class or has no n-grams. It is rescanned only when a class total is zero."""
    if not (totals.clean and totals.toxic):
        class_sizes(train)
    if not totals.vocabulary_size:
        raise DataError(
            "The training comments hold no n-gram: every text is empty after cleaning."
        )

"""A fitted model, and the threshold that turns its margins into block decisions.

All ranking and decisions use the margin (log-odds). Probabilities are reported but saturate to exactly 1.0 at a
margin of about 37, which typical abusive messages exceed.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hushmark.errors import ArtifactError
from hushmark.functions.features import Features
from hushmark.functions.numeric import sigmoid
from hushmark.operators.frames import join_derived
from hushmark.operators.weights import PiecePredicate, Weights

# Default probability threshold for blocking a message, used until a threshold has been tuned for the current model.
SHIPPED_PROBABILITY = 0.9854087012828842


@dataclass(frozen=True)
class Model:
    """A linear classifier: a text's margin is ``bias`` plus the ``weight`` of every n-gram occurrence."""

    variant: str
    weights: Weights
    bias: float = 0.0
    alpha: float | None = None

    # False in subclasses whose margin is not the sum of the weights.
    is_additive: ClassVar[bool] = True

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the model's tables belong to."""
        return self.weights.table.rows.sparkSession

    @property
    def features(self) -> Features:
        """The cleaning and n-gram settings the model was trained with."""
        return self.weights.features

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct features in the model's vocabulary."""
        return self.weights.table.facts.n_rows

    @property
    def model_id(self) -> str:
        """A fingerprint of the model's settings and fitted parameters."""
        return hashlib.sha256(
            json.dumps(self.describe(), sort_keys=True).encode()
        ).hexdigest()[:16]

    def describe(self) -> dict:
        """Return the model's metadata, excluding its tables, as a JSON-serializable dict."""
        return {
            "variant": self.variant,
            "alpha": self.alpha,
            "bias": self.bias,
            "features": self.features.to_dict(),
            "weights": self.weights.table.facts._asdict(),
        }

    def margins(
        self, rows: DataFrame, keys: Sequence[str], text_col: str = "text"
    ) -> DataFrame:
        """Return ``keys`` and each text's ``margin``. ``keys`` identify a row and may include other narrow columns."""
        return self.weights.sum_texts(rows, keys, text_col).select(
            *keys, (col("weight") + self.bias).alias("margin")
        )

    def with_margins(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        per_token: bool = False,
        predicate: PiecePredicate | None = None,
    ) -> DataFrame:
        """Apply ``Weights.with_sums`` and replace each text's ``text_score`` with its ``margin``."""
        scored = self.weights.with_sums(rows, keys, per_token, predicate)
        if self.is_additive:
            return scored.withColumn("margin", col("text_score") + self.bias).drop(
                "text_score"
            )
        return join_derived(scored.drop("text_score"), self.margins(rows, keys), keys)


@dataclass(frozen=True)
class Threshold:
    """The minimum margin at which a text is blocked. If ``model_id`` is set, it is valid only for that model."""

    margin: float
    selection_rule: str
    model_id: str | None = None
    locked_on: date = field(default_factory=date.today)

    @classmethod
    def shipped(cls) -> Threshold:
        """Return the default threshold, which is not tied to a model."""
        return cls(probability_to_margin(SHIPPED_PROBABILITY), "shipped default")

    @property
    def probability(self) -> float:
        """The threshold expressed as a probability."""
        return margin_to_probability(self.margin)

    def blocks(self, margin: Column) -> Column:
        """Return the block decision: true when ``margin`` is at or above the threshold."""
        return margin >= self.margin

    def decide(self, margins: DataFrame) -> DataFrame:
        """Add ``p_toxic`` and ``blocked`` to rows with a ``margin``."""
        return margins.withColumns(
            {"p_toxic": sigmoid(col("margin")), "blocked": self.blocks(col("margin"))}
        )

    def require_fits(self, model: Model) -> None:
        """Raise if the threshold was tuned for another model, since margins are not comparable across models."""
        if self.model_id not in (None, model.model_id):
            raise ArtifactError(
                f"The threshold was tuned for model {self.model_id}, not for model {model.model_id}. Tune it again."
            )


def margin_to_probability(margin: float) -> float:
    """Convert a margin to a probability using an overflow-safe sigmoid."""
    odds = math.exp(-abs(margin))
    return (1.0 if margin >= 0 else odds) / (1.0 + odds)


def probability_to_margin(probability: float) -> float:
    """Convert a probability to a margin (log-odds)."""
    if not 0.0 < probability < 1.0:
        raise ValueError(
            f"A probability threshold must lie strictly between 0 and 1, got {probability}."
        )
    return math.log(probability) - math.log1p(-probability)

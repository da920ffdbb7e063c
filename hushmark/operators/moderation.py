"""The moderation policy: mask lexicon words, and flag messages that the classifier blocks or the lexicon matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, count_if, lit, when

from hushmark.functions.numeric import safe_divide
from hushmark.functions.reuse import built_once
from hushmark.functions.tokens import tokenize_with_offsets
from hushmark.operators.frames import require_columns
from hushmark.operators.lexicon import PER_TOKEN_COLUMNS, Lexicon
from hushmark.operators.model import Model, Threshold
from hushmark.runtime import repartition_for_fan_out, materialize

MESSAGE_KEY = ("message_id",)


@dataclass(frozen=True)
class Moderator:
    """Moderates messages using a frozen model, its threshold and a lexicon."""

    model: Model
    threshold: Threshold
    lexicon: Lexicon

    def __post_init__(self) -> None:
        self.threshold.require_fits(self.model)

    def moderate(self, rows: DataFrame, keys: Sequence[str] = MESSAGE_KEY) -> DataFrame:
        """Add ``display``, ``n_hits``, ``margin``, ``p_toxic``, ``blocked`` and ``flagged``. No row is dropped.

        ``keys`` must be non-null and uniquely identify a row. Input already partitioned by them, for example after
        ``drop_exact_duplicates``, is reshuffled only to split a large input across more tasks.
        """
        return self._judge(rows, keys).drop(*PER_TOKEN_COLUMNS)

    def explain(
        self,
        rows: DataFrame,
        keys: Sequence[str] = MESSAGE_KEY,
        only_flagged: bool = False,
    ) -> DataFrame:
        """Add the ``moderate`` columns plus ``spans``: each token's ``word``, offsets, ``score`` and lexicon hit flag.

        Tokens are scored individually while the margin uses the whole text, so the two can differ when a tag contains
        whitespace. Spans are more expensive than the decision; with ``only_flagged``, unflagged rows get null spans.
        """
        if not only_flagged:
            explained = self._judge(rows, keys, per_token=True).withColumn(
                "spans", _spans()
            )
            return explained.drop(*PER_TOKEN_COLUMNS, "token_scores")
        moderated = materialize(self.moderate(rows, keys))
        explained = self.explain(
            repartition_for_fan_out(
                moderated.filter("flagged").select(*rows.columns), *keys
            ),
            keys,
        )
        return explained.unionByName(
            moderated.filter(~col("flagged")), allowMissingColumns=True
        )

    def _judge(
        self, rows: DataFrame, keys: Sequence[str], per_token: bool = False
    ) -> DataFrame:
        require_columns(rows, *keys, "text")
        scored = self.model.with_margins(rows, keys, per_token, self.lexicon.has_hit)
        decisions = self.threshold.decide(
            self.lexicon.censor(scored, only_if=col("may_match")).drop("may_match")
        )
        return decisions.withColumn("flagged", col("blocked") | (col("n_hits") > 0))


@built_once
def _spans() -> Column:
    hits = when(col("n_hits") > 0, col("hits")).otherwise(
        array_repeat(lit(False), F.size("token_scores"))
    )
    return tokenize_with_offsets("text", score=col("token_scores"), toxic=hits)


def flag_counts(
    moderated: DataFrame, group_cols: Sequence[Column | str], size: str
) -> DataFrame:
    """Compute each group's row count (aliased to ``size``), ``n_blocked``, ``n_masked`` and ``n_flagged``."""
    return moderated.groupBy(*group_cols).agg(
        count("*").alias(size),
        count_if("blocked").alias("n_blocked"),
        count_if(col("n_hits") > 0).alias("n_masked"),
        count_if("flagged").alias("n_flagged"),
    )


def with_flag_rate(counts: DataFrame, size: str) -> DataFrame:
    """Add ``flag_rate`` to the result of ``flag_counts``."""
    return counts.withColumn("flag_rate", safe_divide("n_flagged", size))

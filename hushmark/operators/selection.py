"""Model selection by dev set average precision, with a tolerance for sampling noise."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hushmark.operators.curves import ranking_summary
from hushmark.operators.frames import create_small_df

# Smaller differences in average precision are within the sampling error of a typical dev set.
TIE_MARGIN = 0.01
EQUALITY_TOLERANCE = 1e-12


class CandidateMetrics(NamedTuple):
    """Dev set metrics. Average precision drives selection; F1 at the fixed threshold is informational."""

    pr_auc: float
    f1_toxic: float


@dataclass(frozen=True)
class ModelSelection:
    """Select the candidate with the highest average precision, or ``preferred`` if it is within ``tie_margin``."""

    results: dict[str, CandidateMetrics]
    preferred: str
    cut: float
    tie_margin: float = TIE_MARGIN
    equal_within: float = EQUALITY_TOLERANCE

    @property
    def leader(self) -> str | None:
        """The top-scoring candidate, or None if there are none. Ties go to ``preferred``, then the first by name."""
        max_pr_auc = max(
            (metrics.pr_auc for metrics in self.results.values()), default=0.0
        )
        tied = [
            name
            for name, metrics in self.results.items()
            if max_pr_auc - metrics.pr_auc <= self.equal_within
        ]
        return self.preferred if self.preferred in tied else min(tied, default=None)

    @property
    def tie_broken(self) -> bool:
        """Whether the preferred candidate wins without being the leader."""
        is_behind = self.preferred in self.results and self.preferred != self.leader
        return (
            is_behind
            and self.results[self.leader].pr_auc - self.results[self.preferred].pr_auc
            <= self.tie_margin
        )

    @property
    def winner(self) -> str | None:
        """The candidate to deploy."""
        return self.preferred if self.tie_broken else self.leader

    def to_frame(self, spark: SparkSession, name_col: str) -> DataFrame:
        """Return one row per candidate with its metrics, its ``gap`` to the leader and the selection flags."""
        rows = [(name, *metrics) for name, metrics in self.results.items()]
        return self.mark(
            create_small_df(
                spark, rows, f"{name_col} STRING, pr_auc DOUBLE, f1_toxic DOUBLE"
            )
        )

    def mark(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``gap`` and the selection flags to the output of ``evaluate_candidates``."""
        name = col(metrics_df.columns[0])
        leader_pr_auc = self.results[self.leader].pr_auc if self.results else 0.0
        flags = {"is_leader": name == self.leader, "tie_broken": lit(self.tie_broken)}
        return metrics_df.withColumns(
            {
                "gap": leader_pr_auc - col("pr_auc"),
                **flags,
                "is_primary": name == self.winner,
            }
        )

    def to_report(self, **settings: object) -> dict:
        """Return an audit record of the selection, including any extra ``settings`` used to build the candidates."""
        rule = {
            "metric": "pr_auc",
            "f1_cut": self.cut,
            "tie_margin": self.tie_margin,
            "preferred": self.preferred,
        }
        return {
            "date": date.today().isoformat(),
            "settings": {**rule, **settings},
            "results": {
                name: metrics._asdict() for name, metrics in self.results.items()
            },
            "leader": self.leader,
            "winner": self.winner,
            "tie_broken": self.tie_broken,
        }


def evaluate_candidates(
    dev_cases: DataFrame, candidate_col: str, cut: float
) -> DataFrame:
    """Compute the ``CandidateMetrics`` columns for each value of ``candidate_col`` from the cases it scored."""
    summary = ranking_summary(dev_cases, [candidate_col], cut=cut)
    return summary.select(candidate_col, "pr_auc", col("f1_at_cut").alias("f1_toxic"))


def collect_candidate_metrics(metrics_df: DataFrame) -> dict[str, CandidateMetrics]:
    """Collect metrics to the driver, keyed by name. Intended for candidates that the caller listed explicitly."""
    return {
        name: CandidateMetrics(*values)
        for name, *values in sorted(metrics_df.collect())
    }


def select_finalists(
    metrics_df: DataFrame, preferred: str, cut: float
) -> ModelSelection:
    """Select from any number of evaluated candidates, collecting only the leader and the preferred one."""
    name = col(metrics_df.columns[0])
    max_pr_auc = metrics_df.agg(F.max("pr_auc")).first()[0] or 0.0
    leader = (
        metrics_df.filter(max_pr_auc - col("pr_auc") <= EQUALITY_TOLERANCE)
        .orderBy(name != preferred, name)
        .limit(1)
    )
    finalists = collect_candidate_metrics(
        leader.union(metrics_df.filter(name == preferred))
    )
    # The equality tolerance was already applied above, so only exact ties count among the finalists.
    return ModelSelection(finalists, preferred, cut, equal_within=0)

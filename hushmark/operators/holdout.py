"""Held-out evaluation: tune and lock the threshold on dev before evaluating on test."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from hushmark.errors import DataError
from hushmark.operators.corpus import COMMENT_KEY
from hushmark.operators.curves import (
    PRECISION_FLOOR,
    pr_curve,
    ranking_summary,
    summarize_curve,
)
from hushmark.operators.frames import map_values, create_small_df
from hushmark.operators.metrics import (
    CELLS,
    METRICS,
    confusion_counts,
    majority_baseline,
    with_class_metrics,
)
from hushmark.operators.model import Model, Threshold, margin_to_probability

SELECTION_RULE = (
    "highest F1 of the toxic class on dev margins; ties go to the lowest margin"
)
HELD_OUT_SPLITS = ("dev", "test")


@dataclass(frozen=True)
class Evaluation:
    """The locked threshold and its evaluation metrics.

    ``lines`` holds metrics for the model and the majority baseline on dev and test. ``at_floor`` is the dev curve point
    with the highest recall that meets the precision ``floor``; it is reported as an alternative and never applied.
    """

    threshold: Threshold
    lines: list[Row]
    floor: float
    at_floor: Row | None
    dev_curve: DataFrame

    def to_frame(self) -> DataFrame:
        """Return the four metric rows as a DataFrame."""
        metric_fields = [f"{name} BIGINT" for name in CELLS] + [
            f"{name} DOUBLE" for name in METRICS
        ]
        schema = ", ".join(
            [
                "predictor STRING, split STRING, threshold DOUBLE, pr_auc DOUBLE",
                *metric_fields,
            ]
        )
        return create_small_df(self.dev_curve.sparkSession, self.lines, schema)

    def to_report(self) -> dict:
        """Return a nested, JSON-serializable report with both thresholds expressed as probabilities."""
        candidate = {"floor": self.floor, "reachable": self.at_floor is not None}
        if self.at_floor is not None:
            point = self.at_floor
            candidate.update(
                threshold=margin_to_probability(point.threshold),
                precision=point.precision,
                recall=point.recall,
            )
        threshold = self.threshold
        return {
            "model_id": threshold.model_id,
            "operating_threshold": threshold.probability,
            "threshold_selection_rule": threshold.selection_rule,
            "precision_floor_candidate": candidate,
            "pr_auc": {
                row.split: row.pr_auc for row in self.lines if row.predictor == "model"
            },
            "model_toxic_class": self._metrics_of("model"),
            "majority_baseline_toxic_class": self._metrics_of("baseline"),
            "audit": f"{threshold.locked_on}: locked {threshold.probability!r} on dev, then applied it to test",
        }

    def _metrics_of(self, predictor: str) -> dict:
        metric_rows = (row for row in self.lines if row.predictor == predictor)
        return {row.split: {name: row[name] for name in METRICS} for row in metric_rows}


def labelled_margins(model: Model, corpus: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each comment's key, ``label``, ``extra_cols`` (which should be narrow) and ``margin``."""
    return model.margins(corpus, [*COMMENT_KEY, "label", *extra_cols])


def tune_threshold(model: Model, dev_margins: DataFrame) -> Threshold:
    """Return the margin threshold that maximizes dev F1, tagged with the model's ID."""
    return threshold_from_summary(
        ranking_summary(dev_margins, score="margin").first(), model.model_id
    )


def candidate_thresholds(
    dev_margins: DataFrame, precision_floor: float = PRECISION_FLOOR
) -> dict[str, Threshold]:
    """Return the candidate thresholds: ``shipped``, ``best_f1`` and, if reachable, ``precision_floor``."""
    summary = ranking_summary(
        dev_margins, score="margin", floor=precision_floor
    ).first()
    candidates = {
        "shipped": Threshold.shipped(),
        "best_f1": threshold_from_summary(summary),
    }
    if summary.at_floor is not None:
        candidates["precision_floor"] = Threshold(
            summary.at_floor.threshold,
            f"most dev recall at precision {precision_floor}",
        )
    return candidates


def threshold_from_summary(
    summary: Row | None, model_id: str | None = None
) -> Threshold:
    """Return the threshold at the ``best`` point of a dev curve summary."""
    if summary is None or summary.best is None:
        raise DataError(
            "A threshold cannot be locked: the dev split has no usable comments."
        )
    return Threshold(summary.best.threshold, SELECTION_RULE, model_id)


def evaluate_model(
    model: Model, corpus: DataFrame, precision_floor: float = PRECISION_FLOOR
) -> Evaluation:
    """Tune the threshold and evaluate a frozen model. Held-out text is scored once; metrics come from the PR curve."""
    margins = labelled_margins(
        model, corpus.filter(col("split").isin(*HELD_OUT_SPLITS)), "split"
    )
    curve = pr_curve(margins, ["split"], "margin")
    summaries = {
        row.split: row
        for row in summarize_curve(curve, ["split"], precision_floor).collect()
    }
    threshold = threshold_from_summary(summaries.get("dev"), model.model_id)

    pr_auc = map_values(
        "split", {split: row.pr_auc for split, row in summaries.items()}
    )
    counts = confusion_counts(
        curve, ["split"], threshold.blocks(col("threshold")), pooled=True
    )
    model_metrics = with_class_metrics(counts).withColumns(
        {
            "predictor": lit("model"),
            "threshold": lit(threshold.margin),
            "pr_auc": pr_auc,
        }
    )
    baseline_metrics = majority_baseline(corpus).withColumn(
        "predictor", lit("baseline")
    )
    all_metrics = model_metrics.unionByName(baseline_metrics, allowMissingColumns=True)
    metric_rows = sorted(
        all_metrics.select(
            "predictor", "split", "threshold", "pr_auc", *CELLS, *METRICS
        ).collect()
    )

    is_operating_point = (col("threshold") == threshold.margin).alias(
        "is_operating_point"
    )
    dev_curve = curve.filter(col("split") == "dev").select(
        "threshold", "tp", "fp", *METRICS, is_operating_point
    )
    return Evaluation(
        threshold, metric_rows, precision_floor, summaries["dev"].at_floor, dev_curve
    )

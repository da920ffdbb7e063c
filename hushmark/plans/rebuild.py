"""End-to-end pipeline from a raw corpus to moderated messages, resumable at each stage."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators.lexicon import Lexicon
from hushmark.plans.evaluation import tune_and_evaluate
from hushmark.plans.preparation import export_splits
from hushmark.plans.serving import moderate_backlog
from hushmark.plans.training import train_and_select
from hushmark.sources import files
from hushmark.sources.split_csv import read_exported_splits
from hushmark.sources.tables import Table

STAGES = ("export", "train", "tune", "moderate")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildPipeline:
    """Pipeline that writes ``splits``, ``model``, ``reports`` and ``moderated`` under ``folder``.

    Each stage reads only persisted upstream output and is recorded in ``progress.json`` once its output is complete.
    """

    comments: DataFrame
    messages: DataFrame
    lexicon: Lexicon
    folder: str

    def run(self, resume: bool = True) -> DataFrame:
        """Run all stages and return the moderated messages. If ``resume`` is set, continue an incomplete run."""
        completed = self.completed_stages() if resume else []
        for stage in STAGES[len(completed) :] or STAGES:
            self.run_stage(stage)
        return Table(self._spark, f"{self.folder}/moderated").read()

    def run_stage(self, stage: str) -> None:
        """Run one stage and invalidate the downstream stages, since their input has changed."""
        if stage not in STAGES:
            raise ValueError(f"Unknown stage {stage!r}; choose one of {list(STAGES)}.")
        stage_index = STAGES.index(stage)
        completed_upstream = self.completed_stages()[:stage_index]
        self._record(completed_upstream)
        _log.info("Running stage %s in %s", stage, self.folder)
        self._execute(stage)
        if len(completed_upstream) == stage_index:
            self._record([*completed_upstream, stage])

    def completed_stages(self) -> list[str]:
        """Return the completed stages of the latest run, in order."""
        if not files.exists(self._spark, self._progress_path):
            return []
        return files.read_json(self._spark, self._progress_path, "progress record")[
            "completed"
        ]

    def _execute(self, stage: str) -> None:
        splits_folder, model_folder, report_folder = (
            f"{self.folder}/{name}" for name in ("splits", "model", "reports")
        )
        if stage == "export":
            export_splits(self.comments, splits_folder)
        elif stage == "train":
            train_and_select(
                read_exported_splits(self._spark, splits_folder),
                model_folder,
                report_folder,
            )
        elif stage == "tune":
            tune_and_evaluate(
                read_exported_splits(self._spark, splits_folder),
                model_folder,
                report_folder,
            )
        else:
            moderate_backlog(
                self.messages, model_folder, self.lexicon, f"{self.folder}/moderated"
            )

    def _record(self, completed: list[str]) -> None:
        files.write_json(self._spark, self._progress_path, {"completed": completed})

    @property
    def _spark(self) -> SparkSession:
        return self.comments.sparkSession

    @property
    def _progress_path(self) -> str:
        return f"{self.folder}/progress.json"

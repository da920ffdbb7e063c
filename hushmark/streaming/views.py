"""Materialized views that a stream updates incrementally, exactly once per micro-batch."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hushmark.errors import ArtifactError
from hushmark.runtime import changed_settings, materialize
from hushmark.sources import files
from hushmark.sources.tables import Table
from hushmark.streaming.seen_ids import SeenIds

Transform = Callable[[DataFrame], DataFrame]

_SETTINGS_FILE = "stream.json"


@dataclass(frozen=True)
class LiveView:
    """A materialized view stored as the table ``name`` in a stream's folder.

    ``summarize`` reduces a batch to the view rows it affects. ``combine`` merges those rows by key; it must be
    commutative and associative so that late data and batch boundaries do not change the result. Without it, the
    table is append-only. ``finish`` computes derived columns, such as rates, at read time.
    """

    name: str
    summarize: Transform
    combine: Transform | None = None
    finish: Transform | None = None

    def update(self, folder: str, batch: DataFrame, batch_id: int) -> None:
        """Append or upsert the batch's summarized rows, unless the batch is already committed."""
        self._table(batch.sparkSession, folder).add(self.summarize(batch), batch_id)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the view as of the last committed batch."""
        df = self._table(spark, folder).read()
        return df if self.finish is None else self.finish(df)

    def _table(self, spark: SparkSession, folder: str) -> Table:
        return Table(spark, f"{folder}/{self.name}", combine=self.combine)


def start_views(
    stream: DataFrame,
    folder: str,
    views: Sequence[LiveView],
    preprocess: Transform | None = None,
    follow: bool = False,
    settings: Mapping[str, object] | None = None,
    seen: SeenIds | None = None,
    get_batch_conf: Callable[[DataFrame], Mapping[str, str]] | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query that maintains ``views`` in ``folder``, which also holds its checkpoint.

    ``preprocess`` runs once per batch for all views. Unless ``follow`` is set, the query stops once it has caught up.
    Resuming requires the same views and ``settings``, since a view added later would miss earlier batches. If given,
    ``seen`` deduplicates rows across batches, and ``get_batch_conf`` returns the Spark settings for each batch.
    """
    layout = {
        "tables": sorted(view.name for view in views),
        "index columns": seen and [seen.key, seen.moment],
    }
    _pin_settings(stream.sparkSession, folder, {**layout, **(settings or {})})

    def update_views(batch: DataFrame, batch_id: int) -> None:
        with changed_settings(
            batch.sparkSession, get_batch_conf(batch) if get_batch_conf else {}
        ):
            df = batch if seen is None else seen.new_rows(folder, batch, batch_id)
            if preprocess is not None:
                df = preprocess(df) if len(views) == 1 else materialize(preprocess(df))
            for view in views:
                view.update(folder, df, batch_id)
        # Update the index last, so a batch replayed after a partial failure is not deduplicated against itself.
        if seen is not None:
            seen.add(folder, batch, batch_id)

    writer = stream.writeStream.foreachBatch(update_views).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return (writer if follow else writer.trigger(availableNow=True)).start()


def stream_settings(spark: SparkSession, folder: str) -> dict:
    """Return the settings that the stream in ``folder`` was first started with."""
    return files.read_json(spark, f"{folder}/{_SETTINGS_FILE}", "stream")


def _pin_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    if not files.exists(spark, f"{folder}/{_SETTINGS_FILE}"):
        files.write_json(spark, f"{folder}/{_SETTINGS_FILE}", settings)
    pinned_settings = stream_settings(spark, folder)
    for name, value in json.loads(json.dumps(settings)).items():
        if pinned_settings.get(name) != value:
            raise ArtifactError(
                f"The stream in {folder} was started with other {name}: {pinned_settings.get(name)}, not {value}. "
                "Resume it with those, or start a new stream in another folder."
            )

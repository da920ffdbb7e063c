"""Output tables with atomic overwrite, append and upsert.

Spark writes each change to a new folder, then the change is committed by swapping a small manifest that lists the
active folders. A plain overwrite would delete the old data before the new data is complete.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hushmark.errors import ArtifactError
from hushmark.sources import files

MANIFEST = "_table.json"
SUPERSEDED = ".superseded"


@dataclass(frozen=True)
class Table:
    """A single-writer table stored at ``path``.

    ``add`` appends unless upserts are configured. With ``key``, a new row replaces the existing row with the same
    key. With ``combine``, new and existing rows are merged by that function, for example by summing their counts.
    Upserts are merge-on-read and write only the affected rows. Every ``compact_after`` parts of the same
    generation are compacted into one, which keeps write amplification logarithmic. Appended parts are also
    compacted, until they reach ``full_part_bytes``.

    Use ``partition_by`` only for tables that are written exclusively with ``replace``.
    """

    spark: SparkSession
    path: str
    key: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_after: int = 8
    full_part_bytes: int = 2**30

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, f"{self.path}/{MANIFEST}")

    def folders(self) -> list[str]:
        """Return the active data folders. Any others under ``path`` are superseded or uncommitted."""
        return self._locations(self._manifest())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._manifest())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        manifest = {
            **self._layout(rows),
            "parts": [self._write(rows)],
            "last_batch": None,
        }
        files.write_json(self.spark, f"{self.path}/{MANIFEST}", manifest)
        return self._rows(manifest)

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append or upsert ``rows``. An already committed ``batch_id`` is skipped, so replays are idempotent.

        Only batch 0 may create the table: for a later batch, a missing table means that earlier batches were lost.
        """
        is_new = not batch_id and not self.exists()
        manifest = (
            {**self._layout(rows), "parts": [], "last_batch": None}
            if is_new
            else self._manifest()
        )
        if batch_id is not None:
            if (
                manifest["last_batch"] is not None
                and batch_id <= manifest["last_batch"]
            ):
                return
            manifest["last_batch"] = batch_id
        parts = manifest["parts"]
        parts.append(self._write(rows))
        while (
            len(to_compact := self._newest_generation(manifest)) >= self.compact_after
        ):
            compacted_part = self._write(
                self._rows({**manifest, "parts": to_compact}),
                to_compact[0]["generation"] + 1,
            )
            parts[:] = [
                *(part for part in parts if part not in to_compact),
                compacted_part,
            ]
        files.write_json(self.spark, f"{self.path}/{MANIFEST}", manifest)

    def set_superseded_aside(self) -> None:
        """Move unreferenced data folders into ``.superseded`` to hide them from tools that list files."""
        active_folders = {part["folder"] for part in self._manifest()["parts"]}
        for name in files.list_subfolders(self.spark, self.path):
            if name not in active_folders and re.fullmatch("data-[0-9a-f]{32}", name):
                files.move(
                    self.spark,
                    f"{self.path}/{name}",
                    f"{self.path}/{SUPERSEDED}/{name}",
                )

    def _manifest(self) -> dict:
        return files.read_json(self.spark, f"{self.path}/{MANIFEST}", "table")

    def _layout(self, rows: DataFrame) -> dict:
        return {
            "format": self.file_format,
            "options": dict(self.options),
            "schema": rows.schema.jsonValue(),
            "key": self.key,
            "combined": self.combine is not None,
        }

    def _locations(self, manifest: dict) -> list[str]:
        return [f"{self.path}/{part['folder']}" for part in manifest["parts"]]

    def _rows(self, manifest: dict) -> DataFrame:
        if manifest["combined"] and self.combine is None:
            raise ArtifactError(
                f"The table at {self.path} holds partial results; read it through its view."
            )
        schema = StructType.fromJson(manifest["schema"])
        key = manifest["key"]
        reader = (
            self.spark.read.format(manifest["format"])
            .options(**manifest["options"])
            .schema(schema)
        )
        if key:
            part_dfs = [reader.load(path) for path in self._locations(manifest)]
            return reduce(
                lambda old, new: new.unionByName(
                    old.join(new.select(key), key, "left_anti")
                ),
                part_dfs,
            )
        rows = reader.load(self._locations(manifest))
        return self.combine(rows) if self.combine else rows

    def _newest_generation(self, manifest: dict) -> list[dict]:
        parts = manifest["parts"]
        uses_upserts = manifest["key"] or manifest["combined"]
        latest_parts = [
            part for part in parts if part["generation"] == parts[-1]["generation"]
        ]
        return [
            part
            for part in latest_parts
            if uses_upserts or part["bytes"] < self.full_part_bytes
        ]

    def _write(self, rows: DataFrame, generation: int = 0) -> dict:
        folder = f"data-{uuid.uuid4().hex}"
        writer = rows.write.format(self.file_format).options(**self.options)
        writer.partitionBy(*self.partition_by).save(f"{self.path}/{folder}")
        n_bytes = files.get_storage_usage(self.spark, f"{self.path}/{folder}").n_bytes
        return {"folder": folder, "generation": generation, "bytes": n_bytes}

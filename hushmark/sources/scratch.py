"""Scratch storage for the intermediate tables of large multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushmark.runtime import changed_settings, new_scratch_path
from hushmark.sources import files

_WRITE_SETTINGS = {
    # Without this, a step's shuffle files are only cleaned up when the driver runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches at a few megabytes, whether rows hold full texts or a few numbers.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(2**16),
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.enable.dictionary": "false",
}


class ScratchStore:
    """Parquet tables in the shared folder that truncate lineage, survive executor loss and support column pruning.

    Shuffle files are cleaned up after each step and tables can be released, so a job's peak disk usage depends on its
    largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.purpose = spark, purpose
        self._folders: dict[DataFrame, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a new folder and return a DataFrame backed by the written files."""
        folder = new_scratch_path(self.spark, self.purpose)
        with changed_settings(df.sparkSession, _WRITE_SETTINGS):
            df.write.options(**_PARQUET_OPTIONS).parquet(folder)
        materialized_df = self.spark.read.schema(df.schema).parquet(folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``write``. They must not be read afterwards."""
        for df in dfs:
            fs, hadoop_path = files.get_fs_and_path(self.spark, self._folders.pop(df))
            fs.delete(hadoop_path, True)

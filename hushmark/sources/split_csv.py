"""Read and write a labelled corpus as UTF-8 CSV, with one file or folder per split."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_and,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    octet_length,
    shiftleft,
    size,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from hushmark.errors import DataError
from hushmark.functions import csv_text
from hushmark.functions.tokens import or_empty
from hushmark.operators import deliveries
from hushmark.operators.corpus import (
    SPLITS,
    binary_label,
    has_valid_label,
    require_official_splits,
    normalize_split_name,
)
from hushmark.operators.frames import require_columns, create_small_df
from hushmark.operators.lookup import LookupTable, TableStats
from hushmark.runtime import repartition_for_fan_out, materialize
from hushmark.sources import files
from hushmark.sources.csv_ranges import read_csv_files
from hushmark.sources.single_file import write_lines
from hushmark.sources.tables import Table

MISSING_FILE = "missing_file"
_STATUS_ERROR_MESSAGES = {
    MISSING_FILE: "does not exist",
    "no_header": "is empty",
    "malformed": "has an unclosed or stray quote, a record with too many fields, or bytes that are not UTF-8",
    "missing_text_column": "has no column free_text",
    "missing_label_column": "has no column label_id",
    "no_rows": "has no records",
    "bad_labels": "has a label_id other than 0, 1 or 2",
}

# A corpus below this size is read by only a few tasks, so it is repartitioned for downstream text processing.
_SMALL_CORPUS_BYTES = 2**27

EXPORTED_COLUMNS = ("comment_id", "free_text", "label_id")
_EXPORT_SCHEMA = "comment_id BIGINT, free_text STRING, label_id INT, split STRING"

# Standard CSV. Spark's defaults escape with backslashes, trim fields and end a record at any line break.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator preserves embedded CR and LF. Multi-line CSV is not splittable, so cap the file size.
_EXPORT_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "quoteAll": "true",
    "maxRecordsPerFile": "1000000",
}


def write_splits(comments: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder`` with all rows of ``comments``, partitioned by normalized split name.

    Files from previous exports are archived in the hidden ``.superseded`` folder.
    """
    require_columns(comments, "split", *EXPORTED_COLUMNS)
    # Split names come from the data. URL encoding makes them path-safe and leaves ordinary names unchanged.
    encoded_split = url_encode(normalize_split_name(col("split"))).alias("split")
    export_df = comments.select(*EXPORTED_COLUMNS, encoded_split).to(
        StructType.fromDDL(_EXPORT_SCHEMA)
    )
    export_table = _get_export_table(comments.sparkSession, folder)
    export_table.replace(export_df)
    export_table.set_superseded_aside()


def read_exported_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_splits`` with its declared schema. Null text is returned as an empty string."""
    split = or_empty(url_decode("split")).alias("split")
    text = or_empty("free_text").alias("free_text")
    return (
        _get_export_table(spark, folder)
        .read()
        .select("comment_id", split, text, "label_id")
    )


def _get_export_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        folder,
        partition_by=["split"],
        file_format="csv",
        options=_EXPORT_CSV_OPTIONS,
    )


def write_split_files(corpus: DataFrame, folder: str) -> None:
    """Write ``train.csv``, ``dev.csv`` and ``test.csv`` as single files of any size, sorted by ``comment_id``.

    Non-Spark tools and ``read_splits`` expect this layout. The files must not already exist.
    """
    require_columns(corpus, "split", *EXPORTED_COLUMNS)
    for split in SPLITS:
        sorted_df = corpus.filter(normalize_split_name(col("split")) == split).orderBy(
            "comment_id"
        )
        lines = sorted_df.select(
            csv_text.line(*map(col, EXPORTED_COLUMNS)).alias("line")
        )
        write_lines(lines, f"{folder}/{split}.csv", ",".join(EXPORTED_COLUMNS))


def write_delivery_folders(split_files: DataFrame, root: str) -> DataFrame:
    """Write delivered files to ``<root>/<delivery_id>/<split>.csv`` and return the distinct ``folder`` names.

    The latest file for each official split is written unchanged, even if invalid. Writes run on the executors and
    are idempotent, so task retries are safe.
    """
    spark = split_files.sparkSession
    split = normalize_split_name(col("split"))
    latest_df = deliveries.current_versions(
        split_files.withColumn("split", when(split.isin(*SPLITS), split))
    )
    root_uri = quote(files.qualify_path(spark, root), safe=":/@")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for delivery_id, split_name, content in zip(*batch.to_pydict().values()):
                arrow_fs.create_dir(f"{path}/{delivery_id}")
                if split_name is not None:
                    with arrow_fs.open_output_stream(
                        f"{path}/{delivery_id}/{split_name}.csv"
                    ) as stream:
                        stream.write(content)
            yield batch.select(["delivery_id"])

    contents = latest_df.select(
        col("delivery_id").cast("long"), "split", or_empty("csv_text").cast("binary")
    )
    hadoop_fs, root_path = files.get_fs_and_path(spark, root)
    hadoop_fs.mkdirs(root_path)
    written_ids = contents.mapInArrow(write_partition, "delivery_id BIGINT")
    return materialize(
        written_ids.select(col("delivery_id").cast("string").alias("folder")).distinct()
    )


class LoadedFolders(NamedTuple):
    """Load result. ``verdicts`` holds the ``status``, ``header`` and ``loaded`` flag per ``folder`` and ``split``.

    ``records`` holds the rows of the loaded folders, with ``record_no``, the standard columns and ``extra`` columns.
    """

    verdicts: DataFrame
    records: DataFrame


def load_folders(
    folders: DataFrame, root: str, splits: Sequence[str] = SPLITS
) -> LoadedFolders:
    """Read ``<root>/<folder>/<split>.csv`` for the distinct ``folder`` values, parsing each file with its own header.

    A file's status is either ``missing_file`` or the one ``inspect_files`` would assign. A folder is loaded only if
    all its files are valid. Large files are split across tasks, and small files are packed into one task.
    """
    return _load(
        folders.withColumn("prefix", concat("folder", lit("/"))),
        root,
        splits,
        recursive=True,
    )


def read_splits(
    spark: SparkSession, folder: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read ``train.csv``, ``dev.csv`` and ``test.csv`` as one corpus, or raise ``DataError`` listing invalid files.

    Each file is parsed with its own header and may be any size. The result has ``split``, ``free_text``, ``label_id``,
    a 1-based ``record_no`` per file, the standard ``text`` and binary ``label``, and any extra columns as strings.
    ``comment_id`` is taken from the files if every record has one, and otherwise derived from the record's position.
    """
    require_official_splits(splits)
    if not files.exists(spark, folder):
        raise DataError(f"The corpus folder {folder} does not exist.")
    result = _load(
        create_small_df(spark, [("", "")], "folder STRING, prefix STRING"),
        folder,
        splits,
        recursive=False,
    )
    file_info = sorted(result.verdicts.select("split", "status", "header").collect())
    errors = [
        f"{folder}/{split}.csv {_STATUS_ERROR_MESSAGES[status]} ({status})"
        for split, status, _ in file_info
        if status in _STATUS_ERROR_MESSAGES
    ]
    if errors:
        raise DataError(f"Nothing was loaded: {'; '.join(errors)}.")

    standard_cols = ["split", "record_no", "free_text", "label_id", "text", "label"]
    extra_cols = sorted(
        {
            name
            for _, _, header in file_info
            for name in header
            if name.lower() not in standard_cols
        }
    )
    corpus = result.records.select(*standard_cols, *map(_extra_column, extra_cols))
    comment_id = col("comment_id").try_cast("long")
    if (
        "comment_id" not in extra_cols
        or not corpus.filter(comment_id.isNull()).isEmpty()
    ):
        comment_id = shiftleft(
            array_position(lit(list(SPLITS)), col("split")), 48
        ) + col("record_no")
    corpus = corpus.withColumn("comment_id", comment_id)
    return (
        repartition_for_fan_out(corpus, "comment_id")
        if files.get_storage_usage(spark, folder).n_bytes < _SMALL_CORPUS_BYTES
        else corpus
    )


def read_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Read only ``<folder>/<split>.csv``. See ``read_splits``."""
    return read_splits(spark, folder, [split])


def _load(
    folders: DataFrame, root: str, splits: Sequence[str], recursive: bool
) -> LoadedFolders:
    require_official_splits(splits)
    listing, lines = read_csv_files(
        folders.sparkSession, root, [f"{split}.csv" for split in splits], recursive
    )
    headers = lines.filter("record_no = 0").select(
        "file", col("fields").alias("header")
    )
    expected_files = folders.withColumn("split", explode(lit(sorted(set(splits)))))
    expected_files = expected_files.select(
        "folder", "split", concat("prefix", "split", lit(".csv")).alias("file")
    )
    file_lookup = _build_file_lookup(
        expected_files.join(listing, "file", "left").join(headers, "file", "left")
    )

    def parse_records(lookup: LookupTable) -> DataFrame:
        joined_df = lookup.attach(lines.filter("record_no > 0")).filter(
            col("split").isNotNull()
        )
        return joined_df.withColumn(
            "record", deliveries.record(col("header"), col("fields"))
        )

    aggs = (
        count("*").alias("n_records"),
        count_if(size("fields") > size("header")).alias("n_too_wide"),
        count_if(~has_valid_label(col("record.label_id"))).alias("n_bad_labels"),
    )
    stats_df = file_lookup.rows.join(
        parse_records(file_lookup).groupBy("file").agg(*aggs), "file", "left"
    ).fillna(0)
    is_well_formed = col("is_sound") & (col("n_too_wide") == 0)
    status = deliveries.content_status(
        col("header"), is_well_formed, col("n_records"), col("n_bad_labels")
    )
    status = (
        when(col("is_sound").isNull(), MISSING_FILE).otherwise(status).alias("status")
    )
    all_valid = bool_and(col("status") == deliveries.ACCEPTED).over(
        Window.partitionBy("folder")
    )
    status_df = materialize(
        stats_df.select("file", "folder", "split", "header", status).withColumn(
            "loaded", all_valid
        )
    )

    valid_df = parse_records(
        replace(file_lookup, rows=status_df.filter("loaded"))
    ).select("folder", "split", "record_no", "record.*")
    standard_cols = {
        "text": or_empty("free_text"),
        "label": binary_label(col("label_id")),
    }
    return LoadedFolders(status_df.drop("file"), valid_df.withColumns(standard_cols))


def _build_file_lookup(metadata_df: DataFrame) -> LookupTable:
    metadata_df = materialize(metadata_df)
    row_bytes = avg(2 * octet_length(to_json(struct("folder", "header"))))
    stats, row_bytes = metadata_df.agg(
        TableStats.aggregate(metadata_df, "file"), ceil(row_bytes)
    ).first()
    return LookupTable(metadata_df, "file", TableStats(*stats), row_bytes or 0)


def _extra_column(name: str) -> Column:
    return get(F.filter("extra", lambda field: field["name"] == name), 0)[
        "value"
    ].alias(name)

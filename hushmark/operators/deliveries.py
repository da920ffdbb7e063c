"""Parse and validate labelled CSV files from annotators. Each row holds one file, parsed using its own header.

Parsing and validation are row-level expressions, so they need no shuffle and files are processed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    exists,
    get,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hushmark.functions import csv_text
from hushmark.functions.tokens import or_empty
from hushmark.operators.corpus import (
    SPLITS,
    binary_label,
    has_valid_label,
    normalize_split_name,
)
from hushmark.operators.frames import with_columns_no_inline, require_columns

ACCEPTED = "ok"


def inspect_files(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with the file's parsed ``records``, ``status``, ``n_records`` and ``n_bad_labels``.

    Each record holds ``free_text``, ``label_id`` and the name and value of every ``extra`` column. A malformed file
    has no records. The status is the first validation error, or ``ok``.
    """
    require_columns(files, "split", "csv_text")
    content = csv_text.content("csv_text")
    tokenized = with_columns_no_inline(
        files,
        _lines=csv_text.records(content),
        _sound=csv_text.has_valid_quotes(content),
    )

    lines = col("_lines")
    header = get("_lines", 0)
    well_formed = col("_sound") & ~exists(
        lines, lambda fields: size(fields) > size(header)
    )
    data_lines = when(well_formed, F.slice(lines, 2, size(lines))).otherwise(array())
    parsed = with_columns_no_inline(
        tokenized, records=transform(data_lines, lambda fields: record(header, fields))
    )

    split = normalize_split_name(col("split"))
    n_bad_labels = size(
        F.filter("records.label_id", lambda label_id: ~has_valid_label(label_id))
    )
    status = content_status(header, well_formed, size("records"), n_bad_labels)
    validation_cols = {
        "split": split,
        "status": when(split.isin(*SPLITS), status).otherwise("unknown_split"),
        "n_records": size("records").cast("long"),
        "n_bad_labels": n_bad_labels.cast("long"),
    }
    return parsed.withColumns(validation_cols).drop("csv_text", "_lines", "_sound")


def content_status(
    header: Column, well_formed: Column, n_records: Column, n_bad_labels: Column
) -> Column:
    """Return the first validation error in a file's content, or ``ok``. A headerless file counts as well formed."""
    return (
        when(~well_formed, "malformed")
        .when(header.isNull(), "no_header")
        .when(~array_contains(header, "free_text"), "missing_text_column")
        .when(~array_contains(header, "label_id"), "missing_label_column")
        .when(n_records == 0, "no_rows")
        .when(n_bad_labels > 0, "bad_labels")
        .otherwise(ACCEPTED)
    )


def record(header: Column, fields: Column) -> Column:
    """Map a record's fields by header name to a struct of ``free_text``, ``label_id`` and ``extra`` columns."""
    text_idx, label_idx = (
        (array_position(header, name) - 1).cast("int")
        for name in ("free_text", "label_id")
    )
    columns = zip_with(
        header,
        fields,
        lambda name, value: struct(name.alias("name"), value.alias("value")),
    )
    text = get(fields, text_idx)
    return struct(
        when(text != "", text).alias("free_text"),
        csv_text.to_int(get(fields, label_idx)).alias("label_id"),
        F.filter(columns, lambda _, idx: (idx != text_idx) & (idx != label_idx)).alias(
            "extra"
        ),
    )


def accepted_files(inspected: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return inspected.filter(col("status") == ACCEPTED).drop(
        "status", "n_records", "n_bad_labels"
    )


def refused_files(inspected: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the ``reason``. Any error rejects the entire file."""
    return (
        inspected.filter(col("status") != ACCEPTED)
        .drop("records")
        .withColumnRenamed("status", "reason")
    )


def explode_file_records(inspected: DataFrame) -> DataFrame:
    """Explode files into one row per record, keeping the file-level columns and adding a 1-based ``record_no``."""
    file_cols = [name for name in inspected.columns if name != "records"]
    exploded = inspected.select(
        *file_cols, posexplode("records").alias("_at", "_record")
    )
    return exploded.select(
        *file_cols, (col("_at") + 1).cast("long").alias("record_no"), "_record.*"
    )


def canonical_records(accepted: DataFrame) -> DataFrame:
    """Return the records of accepted files with the standard ``text`` and binary ``label`` columns added."""
    return explode_file_records(accepted).withColumns(
        {"text": or_empty("free_text"), "label": binary_label(col("label_id"))}
    )


def current_versions(files: DataFrame) -> DataFrame:
    """Return the most recently written file per delivery and split, breaking ties by the highest ``file_id``."""
    latest = max_by(struct("*"), struct("written_at", "file_id"))
    return (
        files.groupBy("delivery_id", "split")
        .agg(latest.alias("_file"))
        .select("_file.*")
    )

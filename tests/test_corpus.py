"""Checking, exporting and ingesting labelled comments. The comments and broken files are made up for the tests."""

import csv
import glob
import itertools
import json
import re
from pathlib import Path

import pytest

from hushmark import DataError, GateError, canonical_corpus
from hushmark.operators import deliveries
from hushmark.operators.corpus import unusable_comments, validate_corpus
from hushmark.operators.frames import create_small_df
from hushmark.operators.profiling import length_stats
from hushmark.plans.preparation import export_splits, ingest_split_files, profile_corpus
from hushmark.sources.inputs import COMMENTS_SCHEMA
from hushmark.sources.split_csv import read_split, read_splits
from hushmark.sources.tables import Table
from tests import brute_force
from tests.awkward_data import generate_malformed_csvs
from tests.support import assert_same_rows, make_labelled_df

COMMENTS_WITH_ERRORS = [
    (1, "train", None, 2),
    (2, "valid", "NA", 0),
    (3, "Train", "a", 1),
    (4, "train", "b", None),
    (5, "test", "c", 7),
]


def make_split_files_df(spark, contents):
    rows = [(file_id, 1, "train", content) for file_id, content in enumerate(contents)]
    return create_small_df(
        spark, rows, "file_id BIGINT, delivery_id BIGINT, split STRING, csv_text STRING"
    )


def test_every_comment_is_canonicalized_or_rejected(spark):
    comments_df = create_small_df(spark, COMMENTS_WITH_ERRORS, COMMENTS_SCHEMA)
    valid_df = canonical_corpus(comments_df).select(
        "comment_id", "split", "text", "label"
    )
    assert_same_rows(valid_df, [(1, "train", "", 1), (2, "dev", "NA", 0)])
    rejected_df = unusable_comments(comments_df).select("comment_id", "reason")
    assert_same_rows(
        rejected_df,
        [(3, "unknown_split"), (4, "null_label"), (5, "label_out_of_range")],
    )


def test_strict_mode_reports_errors_only_for_requested_splits(spark):
    comments_df = create_small_df(
        spark,
        [COMMENTS_WITH_ERRORS[0], COMMENTS_WITH_ERRORS[1], COMMENTS_WITH_ERRORS[4]],
        COMMENTS_SCHEMA,
    )
    assert canonical_corpus(comments_df, ["train", "dev"], strict=True).count() == 2
    with pytest.raises(DataError, match="'test' with label 7"):
        canonical_corpus(comments_df, strict=True)
    with pytest.raises(DataError, match=r"split 'test'.*\[7\]"):
        validate_corpus(comments_df, strict=True)


@pytest.mark.parametrize("check", [canonical_corpus, validate_corpus])
@pytest.mark.parametrize("column", ["free_text", "label_id"])
def test_error_names_missing_column(spark, check, column):
    with pytest.raises(DataError, match=f"Missing columns.*{column}"):
        check(
            create_small_df(spark, COMMENTS_WITH_ERRORS, COMMENTS_SCHEMA).drop(column)
        )


def test_missing_splits_are_reported_as_invalid(spark):
    expected = [
        (split, True, 0, 0, 0, 0, [], False) for split in ("train", "dev", "test")
    ]
    assert_same_rows(
        validate_corpus(create_small_df(spark, [], COMMENTS_SCHEMA)), expected
    )


def test_quartiles_are_interpolated_and_single_row_stddev_is_null(spark):
    corpus_df = make_labelled_df(
        spark, [("a", 0), ("ab", 0), ("abc", 0), ("abcd", 0), (None, 1)]
    )
    stats_df = (
        length_stats(corpus_df)
        .filter("measure = 'chars'")
        .select("label", "std_len", "p25", "p50", "p75")
    )
    assert_same_rows(
        stats_df, [(0, (5 / 3) ** 0.5, 1.75, 2.5, 3.25), (1, None, 0.0, 0.0, 0.0)]
    )


def test_profile_writes_reports_even_when_quality_gate_fails(spark, tmp_path):
    with pytest.raises(GateError, match="'train': 1.0"):
        profile_corpus(
            create_small_df(spark, COMMENTS_WITH_ERRORS, COMMENTS_SCHEMA),
            str(tmp_path),
            strict=True,
        )
    expected_counts = {
        "validation": 4,
        "preview": 2,
        "length_stats": 2,
        "top_ngrams": 0,
        "balance": 3,
    }
    assert {
        name: Table(spark, f"{tmp_path}/{name}").read().count()
        for name in expected_counts
    } == expected_counts
    assert (
        json.loads((tmp_path / "columns.json").read_text())["canonical"]["label"]
        == "int"
    )


def test_export_preserves_all_characters(spark, tmp_path):
    alphabet = '",\r\n\\ a\0#\N{BYTE ORDER MARK}'
    texts = [None, "NA", "null", "đ😡" * 50_000]
    texts += [
        "".join(characters)
        for size in range(5)
        for characters in itertools.product(alphabet, repeat=size)
    ]
    rows = [
        (i, ["train", "007", ""][i % 3], text, [None, -1][i % 2])
        for i, text in enumerate(texts)
    ]
    exported_df = export_splits(
        create_small_df(spark, rows, COMMENTS_SCHEMA), str(tmp_path)
    )
    assert_same_rows(
        exported_df,
        [
            (comment_id, split, text or "", label)
            for comment_id, split, text, label in rows
        ],
    )


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    export_splits(
        create_small_df(spark, COMMENTS_WITH_ERRORS, COMMENTS_SCHEMA), str(tmp_path)
    )
    rerun_df = export_splits(
        create_small_df(spark, [(9, "validation", 'đ,"b"\r\n', 1)], COMMENTS_SCHEMA),
        str(tmp_path),
    )
    assert rerun_df.count() == 1
    (part_path,) = glob.glob(f"{tmp_path}/**/*.csv", recursive=True)
    assert (
        "/split=dev/" in part_path
        and len(list(tmp_path.glob(".superseded/data-*"))) == 1
    )
    with Path(part_path).open(newline="", encoding="utf-8") as file:
        assert list(csv.DictReader(file)) == [
            {"comment_id": "9", "free_text": 'đ,"b"\r\n', "label_id": "1"}
        ]
    report = json.loads((tmp_path / "export.json").read_text())
    assert report == {
        "dev": {"rows": 1, "columns": ["comment_id", "free_text", "label_id"]}
    }


def test_delivered_file_records_match_reference_parser(spark):
    contents = [
        *generate_malformed_csvs(5000),
        "label_id\n2147483647\n2147483648\n+1\n 1\n1.0\n１\n" + "0" * 30 + '1\n"1\n"',
    ]
    expected = []
    for file_id, content in enumerate(contents):
        header, *records = brute_force.parse_csv_records(content) or [[]]
        if all(len(record) <= len(header) for record in records):
            for record_no, record in enumerate(records, 1):
                fields = dict(
                    reversed(list(itertools.zip_longest(header, record, fillvalue="")))
                )
                label = fields.get("label_id", "")
                is_int = (
                    re.fullmatch("-?[0-9]+", label) and -(2**31) <= int(label) < 2**31
                )
                expected.append(
                    (
                        file_id,
                        record_no,
                        fields.get("free_text") or None,
                        int(label) if is_int else None,
                    )
                )
    assert len(expected) > 1000
    records = deliveries.explode_file_records(
        deliveries.inspect_files(make_split_files_df(spark, contents))
    )
    assert_same_rows(
        records.select("file_id", "record_no", "free_text", "label_id"), expected
    )


def test_reads_large_file_with_large_field(spark):
    content = (
        "free_text,label_id\n"
        + '"a ""b""\n",1\n' * 100_000
        + '"'
        + '""x' * 100_000
        + '",0'
    )
    accepted_df = deliveries.accepted_files(
        deliveries.inspect_files(make_split_files_df(spark, [content]))
    )
    assert deliveries.canonical_records(accepted_df).count() == 100_001


def test_ingest_keeps_extra_columns_records_rejected_files_and_is_idempotent(
    spark, tmp_path
):
    files_df = make_split_files_df(
        spark, ["who,label_id,free_text\nann,2,a\n", "free_text,label_id\nb,0\nc,3\n"]
    )
    for _ in range(2):
        ingested_df = ingest_split_files(files_df, str(tmp_path))
    assert_same_rows(
        ingested_df.select("text", "label", "extra"), [("a", 1, [("who", "ann")])]
    )
    assert all("split=train" in path for path in ingested_df.inputFiles())
    assert_same_rows(
        Table(spark, f"{tmp_path}/refused").read().select("file_id", "reason"),
        [(1, "bad_labels")],
    )
    with pytest.raises(DataError, match="File 1 .*bad_labels"):
        ingest_split_files(files_df, str(tmp_path), strict=True)


def test_each_split_file_is_parsed_with_its_own_header(spark, tmp_path):
    contents = {
        "train": '\N{BYTE ORDER MARK}free_text,label_id\n"a,\n""b""",2\nNA,0\n',
        "dev": "label_id,free_text,who\r\n0, c\\ ,ann\r\n",
        "test": "free_text,label_id\n,1\n",
    }
    for split, content in contents.items():
        (tmp_path / f"{split}.csv").write_bytes(content.encode())
    corpus_df = read_splits(spark, str(tmp_path))
    expected = [
        ("train", 'a,\n"b"', 2, None),
        ("train", "NA", 0, None),
        ("dev", " c\\ ", 0, "ann"),
        ("test", None, 1, None),
    ]
    assert_same_rows(
        corpus_df.select("split", "free_text", "label_id", "who"), expected
    )
    assert corpus_df.select("comment_id").distinct().count() == 4
    assert_same_rows(
        corpus_df.filter("split = 'test'").select("text", "label"), [("", 1)]
    )


@pytest.mark.parametrize(
    "split, message",
    [("extra", "Unknown splits"), ("dev", "does not exist"), ("train", "label_id")],
)
def test_read_split_rejects_invalid_split(spark, tmp_path, split, message):
    (tmp_path / "train.csv").write_text("free_text,label\na,0\n")
    with pytest.raises(DataError, match=message):
        read_split(spark, str(tmp_path), split)


# The files are corrupted on purpose.
@pytest.mark.parametrize(
    "content, status",
    [
        (b"label_id,free_text\n1,hello, you zab\n", "malformed"),
        (b'label_id,free_text\n1,"open\n0,b\n0,c\n', "malformed"),
        (b"label_id,free_text\n1,caf\xe9\n", "malformed"),
        (b"", "no_header"),
        (b"label_id,free_text\n", "no_rows"),
        (b"label_id,free_text\nx,a\n", "bad_labels"),
    ],
)
def test_corrupt_file_fails_folder_load_and_is_named_in_error(
    spark, tmp_path, content, status
):
    folder = tmp_path / "a corpus, 100%"
    folder.mkdir()
    for split in ("train", "test"):
        (folder / f"{split}.csv").write_text("comment_id,free_text,label_id\n7,a,0\n")
    (folder / "dev.csv").write_bytes(content)
    with pytest.raises(DataError, match=rf"loaded: [^;]*dev.csv [^;]*\({status}\).$"):
        read_splits(spark, str(folder))
    assert read_split(spark, str(folder), "train").first().comment_id == 7


def test_truncated_error_reports_count_of_omitted_invalid_splits(spark):
    with pytest.raises(DataError, match="; 5 more splits are faulty"):
        validate_corpus(
            create_small_df(
                spark, [(i, f"part{i}", "a", 0) for i in range(12)], COMMENTS_SCHEMA
            ),
            strict=True,
        )

"""Test byte-range CSV reads against a character-by-character reference parser. The malformed files are synthetic."""

import csv
import random

import pytest

from hushmark import (
    ArtifactError,
    DataError,
    read_split,
    read_splits,
    write_split_files,
)
from hushmark.operators.frames import create_small_df
from hushmark.runtime import create_isolated_session
from hushmark.sources import csv_ranges
from hushmark.sources.csv_ranges import read_csv_files
from hushmark.sources.inputs import COMMENTS_SCHEMA
from hushmark.sources.split_csv import load_folders
from tests import brute_force
from tests.awkward_data import generate_malformed_csvs
from tests.support import assert_same_rows

BOM = "\N{BYTE ORDER MARK}"


def create_range_read_session(spark, range_bytes, batch_lines=10_000):
    settings = {
        "spark.sql.files.maxPartitionBytes": range_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    return create_isolated_session(spark, settings)


def generate_fuzz_texts(count):
    rng = random.Random(count)
    fragments = ['"', ",", "\n", "\r\n", "\r", "\n\n", "đ😡", " ", "\\", "\n7,fake,0\n"]
    return [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 40])))
        for _ in range(count)
    ]


def assert_matches_reference_parser(session, folder, contents):
    for i, content in enumerate(contents):
        (folder / f"{i}.csv").write_bytes(content.encode())
    files_df, records_df = read_csv_files(session, str(folder), ["*.csv"])
    expected_by_file = {
        f"{i}.csv": brute_force.parse_csv_records(content)
        for i, content in enumerate(contents)
    }
    assert_same_rows(
        files_df,
        [(name, records is not None) for name, records in expected_by_file.items()],
    )
    assert_same_rows(
        records_df,
        [
            (name, *row)
            for name, records in expected_by_file.items()
            for row in enumerate(records or [])
        ],
    )


def test_small_edge_case_files_match_reference_parser(spark, tmp_path):
    edge_cases = [
        f"{prefix}{text}"
        for prefix in ("", BOM, 2 * BOM)
        for text in ("", "\r", "a\r", "a\r\n", "a\n\r", '"a"\r')
    ]
    assert_matches_reference_parser(
        create_range_read_session(spark, 2**20, batch_lines=3),
        tmp_path,
        [*edge_cases, *generate_malformed_csvs(1500)],
    )


def test_handles_arbitrary_range_boundaries_including_inside_quotes(spark, tmp_path):
    quoted_fields = (
        '"' + text.replace('"', '""') + '"'
        for text in [*generate_fuzz_texts(25), "line\n" * 60]
    )
    content = BOM + "".join(
        f"{i},{field}" + ["\n", "\r\n", "\n\r\n"][i % 3]
        for i, field in enumerate(quoted_fields)
    )
    stray_quotes_csv = 'a,b"\n' + "c,d\n" * 50 + 'e",f\n'
    assert_matches_reference_parser(
        create_range_read_session(spark, 37),
        tmp_path,
        [content, stray_quotes_csv, 'a\n"open' + "\nb" * 50],
    )


def test_large_split_is_read_in_parallel_and_fails_on_malformed_last_record(
    spark, tmp_path, monkeypatch
):
    texts = [*generate_fuzz_texts(150_000), "long\n" * 300_000]
    scan_results = []
    original_scan = csv_ranges._scan
    with (tmp_path / "train.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                ("label_id", "free_text"),
                *((i % 3, text) for i, text in enumerate(texts)),
            ]
        )
    monkeypatch.setattr(
        csv_ranges,
        "_scan",
        lambda range_stats_df: scan_results.append(
            original_scan(range_stats_df).collect()
        )
        or original_scan(range_stats_df),
    )
    session = create_range_read_session(spark, 2**18)
    loaded_table = (
        read_split(session, str(tmp_path), "train").toArrow().sort_by("record_no")
    )
    assert loaded_table["text"].to_pylist() == texts and loaded_table[
        "record_no"
    ].to_pylist() == list(range(1, len(texts) + 1))
    assert len(scan_results[0]) > 15 and {row.parity for row in scan_results[0]} == {
        0,
        1,
    }

    with (tmp_path / "train.csv").open("a") as file:
        file.write("1,one,too many")
    with pytest.raises(DataError, match=r"train.csv .*\(malformed\)"):
        read_split(session, str(tmp_path), "train")


@pytest.mark.parametrize("is_mounted", [True, False])
def test_each_split_is_written_as_one_ordered_file(spark, tmp_path, is_mounted):
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.store{is_mounted:d}.link./data", tmp_path.as_uri()
    )
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    folder = f"{tmp_path if is_mounted else 'viewfs://store0/data'}/set [1]+"
    splits = ["train", "valid", "test"]
    rows = [
        (-i, splits[i % 3], text, i % 2)
        for i, text in enumerate([None, "NA", *generate_fuzz_texts(300)])
    ]
    write_split_files(create_small_df(session, rows, COMMENTS_SCHEMA), folder)

    assert sorted(path.name for path in (tmp_path / "set [1]+").glob("[!.]*")) == [
        "dev.csv",
        "test.csv",
        "train.csv",
    ]
    with (tmp_path / "set [1]+/dev.csv").open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file))[1:] == [
            [str(comment_id), text, str(label)]
            for comment_id, _, text, label in sorted(rows[1::3])
        ]
    loaded_df = read_splits(session, folder).select("comment_id", "text")
    assert_same_rows(loaded_df, [(row[0], row[2] or "") for row in rows])
    with pytest.raises(ArtifactError, match="already exists"):
        write_split_files(create_small_df(session, rows, COMMENTS_SCHEMA), folder)


def test_invalid_or_missing_folder_does_not_affect_other_folders(any_spark, tmp_path):
    contents = {
        "good": "free_text,label_id,who\nhi,2,ann\n",
        "bad": "free_text,label_id\nhi,3\n",
        "bad/good": '"',
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "dev.csv").write_text(content)
    folders_df = create_small_df(
        any_spark, zip(["good", "bad", "absent"]), "folder STRING"
    )
    status_df, records_df = load_folders(folders_df, str(tmp_path), ["dev"])
    expected = [
        ("good", "ok", True),
        ("bad", "bad_labels", False),
        ("absent", "missing_file", False),
    ]
    assert_same_rows(status_df.select("folder", "status", "loaded"), expected)
    assert_same_rows(
        records_df, [("good", "dev", 1, "hi", 2, [("who", "ann")], "hi", 1)]
    )

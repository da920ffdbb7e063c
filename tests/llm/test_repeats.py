"""Test prefix doubling against a direct sort of prefixes, and repeat removal against a brute-force window search."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hushmark.llm import anchors, queries, queries_sql, repeats
from hushmark.llm.packed_rows import RangeSort
from hushmark.llm.prefix_doubling import rank_suffixes
from hushmark.llm.repeats import remove_repeats
from hushmark.llm.texts import PackedTexts
from hushmark.operators.frames import create_small_df
from hushmark.sources.scratch import ScratchStore
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_fuzz_texts,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, cluster_like


def reference_remove_repeats(rows, length):
    """Yield the ID, byte length, removed byte count, removed spans and remaining bytes for each row."""
    rows, first_doc_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + length]] < doc_id
            ):
                removed_mask[offset : offset + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), int(removed_mask.sum()), spans, np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_reference(docs_df, rows, length=50, **options):
    deduplicated_df = remove_repeats(docs_df, length, **options).select(
        "doc_id", "n_bytes", "n_removed", "spans", "kept"
    )
    assert_same_rows(deduplicated_df, reference_remove_repeats(rows, length))


def generate_overlapping_texts(count, seed):
    """Concatenate overlapping slices of one source text to produce repeats with varied lengths and boundaries."""
    rng = random.Random(seed)
    source = generate_prose(150, seed) + "é中😀" * 20 + "ab" * 200
    starts_per_text = (
        [rng.randrange(len(source)) for _ in range(rng.randrange(5))]
        for _ in range(count)
    )
    return [
        "".join(
            source[start : start + rng.choice([15, 49, 50, 51, 90, 400])]
            for start in starts
        )
        for starts in starts_per_text
    ]


def test_repeats_match_sql(spark, corpus):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus), queries_sql.REPEATED_PASSAGES, corpus
    )


def test_suffix_ranks_match_prefix_sort_order(spark):
    texts = [
        text.encode() for text in (*generate_overlapping_texts(30, 1), "\0" * 9000)
    ]
    rows = [
        (text_id, start, text[start:end])
        for text_id, text in enumerate(texts)
        for start, end in ((0, 120), (60, None))
    ]
    passages_df = create_small_df(spark, rows, "text INT, start INT, content BINARY")
    ranked_rows = rank_suffixes(
        passages_df, ["text"], 41, ScratchStore(spark, "ranks"), task_rows=1024
    ).collect()
    ranked_prefixes = sorted(
        (rank, texts[text_id][offset : offset + 41])
        for text_id, offset, rank, _ in ranked_rows
    )
    rank_classes = [entry for entry, _ in groupby(ranked_prefixes)]
    assert [prefix for _, prefix in rank_classes] == sorted(
        {prefix for _, prefix in ranked_prefixes}
    )
    assert len(dict(rank_classes)) == len(rank_classes)
    prefix_counts = Counter(
        text[offset : offset + 41] for text in texts for offset in range(len(text) - 40)
    )
    assert (
        Counter({prefix: n for prefix, n in prefix_counts.items() if n > 1})
        <= Counter(p for _, p in ranked_prefixes)
        <= prefix_counts
    )


@pytest.mark.parametrize(
    ("length", "narrow"), [(50, True), (50, False), (16, True), (77, True)]
)
def test_repeat_removal_matches_reference_on_edge_case_rows(spark, length, narrow):
    texts = [
        *generate_overlapping_texts(150, length),
        *generate_fuzz_texts(60),
        *[generate_prose(40, 5)] * 150,
        "a" * 3000,
        "a" * 49,
        "a" * 700,
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    duplicate_text = generate_prose(60, 77)
    rows = [
        *zip(ids, texts),
        (None, texts[5]),
        (None, None),
        (600, duplicate_text),
        (600, duplicate_text),
        (600, f"x{duplicate_text}"),
        (601, duplicate_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(cluster_like(spark), rows),
        "id",
        "content",
        "row",
        "spans",
        "kept",
        "variant",
    )
    assert_matches_reference(docs_df, rows, length, narrow=narrow, task_rows=4096)


@pytest.mark.parametrize("narrow", [True, False])
def test_handles_very_long_texts_and_string_ids(spark, narrow):
    long_text = generate_prose(200_000, 3, 6)
    rows = [
        ("b", f"{long_text[-300_000:]} own end"),
        ("a", long_text),
        ("c", long_text[1_048_500:1_048_600]),
        ("d", long_text[:49]),
    ]
    assert_matches_reference(
        create_small_df(spark, rows, "doc_id STRING, text STRING"), rows, narrow=narrow
    )


def test_splitting_multibyte_character_yields_valid_text_and_preserves_other_columns(
    spark,
):
    shared_text = generate_prose(30, 1)
    deduplicated_df = remove_repeats(
        with_conflicting_columns(
            documents(spark, [f"é{shared_text}中", f"one ©{shared_text}丰 two"]),
            "id",
            "kept",
        )
    )
    first, second = sorted(deduplicated_df.collect())
    assert (first.clean_text, first.id, first["odd.name"], first.settings) == (
        first.text,
        "mine",
        "mine",
        {1: 2},
    )
    assert (second.kept, second.clean_text) == (b"one \xc2\xb0 two", "one  two")


def test_range_sort_splits_skewed_key_across_tasks(spark):
    skewed_df = spark.range(40_000).selectExpr("if(hash(id) > 0, 7, id) AS key", "id")
    range_sort = RangeSort(
        skewed_df,
        lambda batch, stride: [batch[::stride]],
        skewed_df.schema,
        ["key"],
        range_rows=2048,
    )
    range_sizes = (
        range_sort.per_range(
            lambda partition: pa.record_batch({"n": [len(partition.rows)]}), "n BIGINT"
        )
        .toArrow()["n"]
        .to_pylist()
    )
    assert sum(range_sizes) == 40_000 and max(range_sizes) < 3 * 2048


def test_only_candidate_duplicate_windows_are_kept_for_sorting(spark):
    rng = random.Random(4)
    short_repeat = rng.randbytes(44)
    long_repeat = rng.randbytes(60)
    phrases = enumerate([short_repeat, long_repeat] * 40)
    rows = [
        (doc_id, 0, rng.randbytes(70) + phrase + rng.randbytes(70))
        for doc_id, phrase in phrases
    ]
    segments = anchors.fold_copies(
        create_small_df(spark, rows, "id INT, start INT, content BINARY"),
        ["id"],
        50,
        2**20,
    )
    segments = segments.collect()
    windows = {
        (segment.id, segment.start + offset)
        for segment in segments
        for offset in range(segment.n_windows)
    }
    assert windows >= {
        (doc_id, start) for doc_id in range(1, 80, 2) for start in range(70, 81)
    }
    assert windows <= {
        (doc_id, start) for doc_id in range(1, 80, 2) for start in range(66, 85)
    }


@pytest.mark.parametrize("slice_bytes", [1, 700, 2**18])
def test_trimming_preserves_shared_windows_regardless_of_slice_size(
    monkeypatch, slice_bytes
):
    monkeypatch.setattr(anchors, "_TRIM_BYTES", slice_bytes)
    texts = [
        text.encode()
        for text in (
            *generate_overlapping_texts(60, 2),
            "",
            "a" * 700,
            "a" * 50,
            generate_prose(80, 9),
        )
    ]
    (runs,) = anchors._iter_anchor_runs(PackedTexts.of(texts), 50, 4)
    rows = [
        {
            "content": texts[text_id][start : start + size + 49],
            "n_windows": size,
            "start": start,
            "id": text_id,
        }
        for _, text_id, start, size in sorted(zip(*runs))
    ]

    def extract_windows(segments):
        return {
            (s["id"], s["start"] + offset, s["content"][offset : offset + 50])
            for s in segments
            for offset in range(s["n_windows"])
        }

    anchor_classes = np.unique_inverse(np.sort(runs.anchors)).inverse_indices
    trimmed_batches = anchors._trim_to_shared_windows(
        pa.RecordBatch.from_pylist(rows),
        anchor_classes,
        np.zeros(len(rows), bool),
        "id",
        50,
    )
    doc_freq = Counter(
        data
        for _, data in {(text_id, data) for text_id, _, data in extract_windows(rows)}
    )
    shared_windows = {
        window for window in extract_windows(rows) if doc_freq[window[2]] > 1
    }
    assert (
        shared_windows
        <= extract_windows(pa.Table.from_batches(trimmed_batches).to_pylist())
        < extract_windows(rows)
    )


def test_exact_duplicate_texts_are_removed_without_segmentation(spark, monkeypatch):
    text = generate_prose(200, 1)
    segmented_ids = set()

    def fold_copies_spy(passages_df, *args):
        segmented_ids.update(row.id for row in passages_df.collect())
        return anchors.fold_copies(passages_df, *args)

    monkeypatch.setattr(repeats, "fold_copies", fold_copies_spy)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, text),
        (3, f"own {text}"),
        (4, text),
        (None, text),
    ]
    rows += [
        (5, "a" * 49),
        (6, "a" * 49),
        (7, "b" * 50),
        (8, "b" * 50),
        (9, None),
        (10, None),
        (11, ""),
        (12, ""),
    ]
    rows += [(13, "c" * 304), (14, "c" * 304), (15, "d" * 305), (16, "d" * 305)]
    assert_matches_reference(make_documents_df(spark, rows), rows)
    assert segmented_ids >= {1, 3} and not segmented_ids & {2, 4, 8, 14, 16}


def test_rejects_window_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 16"):
        remove_repeats(documents(spark, []), 15)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.binary(max_size=9), st.integers(0, 90)), max_size=5),
    st.integers(16, 60),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    repeat_specs, length
):
    texts = [pattern * n for pattern, n in repeat_specs]
    anchor_by_window = {}
    windows = []
    for runs in anchors._iter_anchor_runs(PackedTexts.of(texts), length, length // 16):
        for anchor, text_id, start, size in zip(*runs):
            assert size < 2**anchors.RUN_BITS
            for offset in range(start, start + size):
                windows.append((text_id, offset))
                assert (
                    anchor_by_window.setdefault(
                        texts[text_id][offset : offset + length], anchor
                    )
                    == anchor
                )
    assert windows == [
        (text_id, offset)
        for text_id, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_final_join_shuffles_text_once_and_prunes_unused_columns(spark, tmp_path):
    shared_text = generate_prose(30, 1)
    rows = [
        (1, shared_text),
        (2, f"own {shared_text}"),
        (2, f"own {shared_text}"),
        (2, shared_text),
        (3, None),
        (4, ""),
        (None, shared_text),
    ]
    make_documents_df(spark, rows).selectExpr("*", "'x' AS unused").write.parquet(
        f"{tmp_path}/docs"
    )
    deduplicated_df = remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))
    result_columns = "doc_id", "n_bytes", "n_removed", "spans", "kept"
    assert_same_rows(
        deduplicated_df.select(*result_columns), reference_remove_repeats(rows, 50)
    )
    plan_node = (
        deduplicated_df.select(*result_columns, "text")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    while plan_node.nodeName() != "Join":
        plan_node = plan_node.child()
    shuffled_schema = plan_node.left().schema().catalogString()
    assert (
        "unused" not in shuffled_schema
        and shuffled_schema.count("string") + shuffled_schema.count("binary") == 1
    )

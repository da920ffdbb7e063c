"""Test suffix-automaton decontamination against a brute-force sliding-window search."""

import pickle
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hushmark.llm import queries, queries_sql
from hushmark.llm.decontamination import (
    OverlapThresholds,
    decontaminate,
    find_contamination,
)
from hushmark.llm.suffix_automaton import AutomatonBuilder
from hushmark.operators.frames import create_small_df
from hushmark.sources.scratch import ScratchStore
from tests.llm.support import (
    assert_matches_sql,
    collect_column_by_id,
    documents,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id BIGINT, text STRING")


def build_automaton(items):
    builder = AutomatonBuilder()
    for item in items:
        builder.add(*item)
    return builder.build()


def test_serialized_automaton_is_under_70_bytes_per_word():
    items = [
        (seed, generate_prose(100, seed).encode().split(), 10) for seed in range(500)
    ]
    assert len(pickle.dumps(build_automaton(items))) < 70 * 50_000


def test_overlap_matches_sql(spark, corpus):
    overlap_df = queries.benchmark_overlap(spark, corpus)
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, corpus)
    assert 0 < overlap_df.filter("contaminated").count() < overlap_df.count() / 2


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=9), st.integers(1, 6)), max_size=5
    ),
    st.text("aabbc"),
)
def test_automaton_finds_all_matching_windows_and_longest_match(item_specs, text):
    items = [
        (item_id, item, min(size, len(item)))
        for item_id, (item, size) in enumerate(item_specs)
    ]
    ranges, item_ids, longest_match = build_automaton(items).scan(text)
    substrings = {
        (start, end): text[start:end]
        for end in range(len(text) + 1)
        for start in range(end)
    }
    matches = [
        (item_id, *span, size)
        for item_id, item, size in items
        for span, substr in substrings.items()
        if substr in item
    ]
    windows = [
        (item_id, start, end)
        for item_id, start, end, size in matches
        if end - start == size
    ]
    assert {pos for span in ranges for pos in range(*span)} == {
        pos for _, *span in windows for pos in range(*span)
    }
    assert item_ids == {item_id for item_id, _, _ in windows}
    assert longest_match == max(
        (end - start for _, start, end, _ in matches), default=0
    )


def test_applies_length_and_coverage_thresholds(spark):
    items_df = benchmark(
        spark,
        [(1, BENCHMARK_ITEM), (None, "Short item"), (1, BENCHMARK_ITEM), (2, None)],
    )
    docs_df = documents(
        spark,
        [
            BENCHMARK_ITEM[4:],
            BENCHMARK_ITEM[8:],
            "a SHORT-item!",
            "short",
            "three four five six seven eight",
        ],
    )
    overlap_df = find_contamination(docs_df, items_df)
    assert (
        collect_column_by_id(overlap_df, "n_hit"),
        collect_column_by_id(overlap_df, "item_ids"),
    ) == ([10, 0, 2, 0, 0], [["1"], [], [""], [], []])
    assert collect_column_by_id(
        find_contamination(docs_df, items_df, OverlapThresholds(item_share=0.51)),
        "n_hit",
    ) == [10, 9, 2, 0, 6]


def test_multiple_automata_find_all_matches_without_persisting_text(spark, monkeypatch):
    texts = [generate_prose(25, seed, 1) for seed in range(3)]
    items = [*texts, f"{texts[0][-40:]} {texts[1][:40]}", "between"]
    contents = [
        " ".join(texts),
        *[f"{texts[2]} between {texts[0]}"] * 2,
        None,
        generate_prose(99, 9),
    ]
    docs_df = with_conflicting_columns(documents(spark, contents), "digest", "found")
    written_schemas = []
    original_write = ScratchStore.write
    monkeypatch.setattr(
        type(docs_df),
        "checkpoint",
        lambda *_: pytest.fail("The documents would be stored."),
    )
    monkeypatch.setattr(
        ScratchStore,
        "write",
        lambda *args: written_schemas.append(args[1].schema.json())
        or original_write(*args),
    )
    multi_pass_df = find_contamination(
        docs_df,
        benchmark(spark, enumerate(items)),
        OverlapThresholds(automaton_words=30),
    )
    assert len(written_schemas) >= 3 and "text" not in "".join(written_schemas)
    assert_same_rows(
        multi_pass_df, find_contamination(docs_df, benchmark(spark, enumerate(items)))
    )

    def get_windows(text, size):
        words = re.findall("[a-z]+", text or "")
        return [words[start : start + size] for start in range(len(words) - size + 1)]

    for text, n_hit, item_ids in multi_pass_df.select(
        "text", "n_hit", "item_ids"
    ).collect():
        item_specs = [
            (str(item_id), item, min(len(get_windows(item, 1)), 10))
            for item_id, item in enumerate(items)
        ]
        candidates = (
            (*spec, *window)
            for spec in item_specs
            for window in enumerate(get_windows(text, spec[2]))
        )
        hits = [
            (item_id, start, size)
            for item_id, item, size, start, window in candidates
            if window in get_windows(item, size)
        ]
        assert n_hit == len(
            {start + offset for _, start, size in hits for offset in range(size)}
        )
        assert item_ids == sorted({item_id for item_id, _, _ in hits})


def test_removes_contaminated_spans_and_preserves_other_data(spark):
    items_df = benchmark(spark, [(1, BENCHMARK_ITEM)])
    filler = generate_prose(200_000, 1)
    nested_text = (
        f"É {BENCHMARK_ITEM[:23]} {BENCHMARK_ITEM} {BENCHMARK_ITEM[24:]}, {filler}"
    )
    rows = [
        (1, nested_text),
        (2, f"{BENCHMARK_ITEM}!"),
        (None, None),
        (3, "clean  text"),
        (3, "clean  text"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_hit", "spans", "row", "clean_text"
    ).withColumn("n_chars", lit(7))
    cleaned_df = decontaminate(docs_df, items_df, length_col="n_chars")
    expected_text = f"É {BENCHMARK_ITEM[:23]} […] {BENCHMARK_ITEM[24:]}, {filler}"
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (1, expected_text, len(expected_text), "mine"),
        *((doc_id, text, 7, "mine") for doc_id, text in rows[2:]),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars", "n_hit"), expected)
    assert find_contamination(cleaned_df, items_df).filter("contaminated").isEmpty()
    assert decontaminate(docs_df, items_df.limit(0)).count() == len(rows)

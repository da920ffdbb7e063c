"""Tests that token counts match the tokenizers library."""

import json
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from hushmark import ArtifactError
from hushmark.llm import queries
from hushmark.llm.texts import PackedTexts
from hushmark.llm.token_counts import count_tokens
from hushmark.llm.transducers import CHUNK_BYTES, compose_state_maps, load_token_counter
from tests.llm.support import (
    collect_column_by_id,
    documents,
    generate_fuzz_texts,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_token_counts_match_reference_tokenizer(spark, corpus, count):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(corpus, "documents")
    }
    expected = [
        (doc_id, len(text.encode()), n := count(text), n > 1024)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, corpus), expected)


def test_transducer_counts_edge_cases_before_and_after_cache_reset(path, count):
    repetitive_texts = [
        " " + "a" * 20_001,
        "-" * 5000,
        "1234567" * 500,
        "'ll" * 100,
        "<|endoftext|>" * 9,
        "x's <|endoftext|>'s",
    ]
    texts = [
        *generate_fuzz_texts(1500)[1:],
        *repetitive_texts,
        *("e" * (CHUNK_BYTES + offset) for offset in (-1, 0, 1, CHUNK_BYTES)),
    ]
    counter = load_token_counter(path)
    expected = list(map(count, texts))
    for _ in range(2):
        assert (
            counter.count(PackedTexts.of([text.encode() for text in texts])).tolist()
            == expected
        )
        counter.transducer.forget()
    assert counter.count(PackedTexts.of([b"", b""])).tolist() == [0, 0]


def test_compose_state_maps_sums_along_successor_chains():
    assert compose_state_maps(
        np.array([1, 20, 300, 4000, 7]), np.array([3, 2, -1, 2, -1])
    ).tolist() == [
        4301,
        320,
        300,
        4300,
        7,
    ]


def test_splitting_long_texts_preserves_token_counts(spark, path, count):
    texts = generate_fuzz_texts(400, seed=2)
    counts_df = count_tokens(documents(spark, texts), path, part_chars=5)
    assert collect_column_by_id(counts_df, "n_tokens") == list(map(count, texts))


def test_splits_at_punctuation_but_not_inside_special_tokens(spark, path, tmp_path):
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    config["added_tokens"].append(
        {**config["added_tokens"][0], "id": 50257, "content": "[end of.turn]"}
    )
    extended_path = tmp_path / "tokenizer.json"
    extended_path.write_text(json.dumps(config), encoding="utf-8")
    tokenizer = Tokenizer.from_file(str(extended_path))
    texts = [
        "中文，かな。한글！" * 40,
        "f(a,b);x=it's+1;" * 40,
        "a[end of.turn]b<|endoftext|>" * 40,
    ]
    counts_df = count_tokens(documents(spark, texts), str(extended_path), part_chars=1)
    assert collect_column_by_id(counts_df, "n_tokens") == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_counts_per_row_with_null_ids_and_duplicates(spark, path, count):
    long_text = generate_prose(200_000, 1)
    emoji_text = "a😀" * 100_000
    rows = [
        (1, long_text),
        (1, long_text),
        (1, emoji_text),
        (None, long_text),
        (None, None),
        (2, "a"),
        (2, "a"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(
            make_documents_df(spark, rows), "row", "key", "n_tokens"
        ),
        path,
    )
    assert_same_rows(
        counts_df,
        [(doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ArtifactError, match="byte-level"):
        load_token_counter(queries.get_tokenizer_path("word_bpe_49k.json"))

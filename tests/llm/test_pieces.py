"""Test encoding and decoding against the sentencepiece library."""

import itertools
import random
import struct

import pytest
import sentencepiece

from hushmark import ArtifactError
from hushmark.llm import queries
from hushmark.llm.pieces import (
    find_boundary_states,
    decode_pieces,
    encode_pieces,
    max_plus_multiply,
)
from hushmark.operators.frames import create_small_df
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
def model():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def write_model(path, scores, byte_fallback=True, bpe=False, user_defined=()):
    """Write a synthetic SentencePiece model in protobuf wire format and return its path."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)),
    ]
    pieces += [(piece, score, 1) for piece, score in scores.items()] + [
        (piece, 0, 4) for piece in user_defined
    ]
    piece_messages = (
        encode_field(10, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in pieces
    )
    trainer_spec = encode_field(
        18, b"\x18%c\x98\x02%c" % (2 if bpe else 1, byte_fallback)
    )
    path.write_bytes(
        b"".join(encode_field(10, message) for message in piece_messages) + trainer_spec
    )
    return str(path)


def test_corpus_token_ids_match_sentencepiece_and_round_trip(spark, corpus, library):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(corpus, "documents")
    }
    token_ids = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(token_ids[doc_id]), token_ids[doc_id], "▁" not in text)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("chunk_bytes", [59, 256])
def test_chunk_boundaries_do_not_affect_token_ids(spark, model, library, chunk_bytes):
    long_runs = ["a" * 3001, " " * 1500, "ha" * 900, "中文" * 400, "😀" * 300]
    long_runs.append("".join(filter(str.isalpha, generate_prose(500, 1))))
    texts = [
        *generate_fuzz_texts(150),
        *long_runs,
        *("x" * size for size in range(chunk_bytes - 2, chunk_bytes + 3)),
    ]
    encoded_df = encode_pieces(
        documents(spark, texts), model, giant_bytes=0, chunk_bytes=chunk_bytes
    )
    assert collect_column_by_id(encoded_df, "token_ids") == library.encode(
        [text or "" for text in texts]
    )
    assert collect_column_by_id(encoded_df, "round_trips") == [
        "▁" not in (text or "") for text in texts
    ]


@pytest.mark.parametrize("giant_bytes", [0, 2**15])
def test_unigram_encoding_finds_most_likely_segmentation(spark, tmp_path, giant_bytes):
    rng = random.Random(2)
    pieces = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("ab", repeat=size)
    ]
    scores = {
        piece: -rng.randrange(256, 2048) / 256 for piece in (*pieces, "▁", "▁a", "b▁b")
    }
    path = write_model(tmp_path / "unigram.model", scores)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [
        "".join(rng.choices("ab é", [200, 200, 2, 1], k=size))
        for size in range(0, 900, 30)
    ]
    actual = collect_column_by_id(
        encode_pieces(
            documents(spark, texts), path, giant_bytes=giant_bytes, chunk_bytes=16
        ),
        "token_ids",
    )
    for actual_ids, expected_ids in zip(actual, tokenizer.encode(texts), strict=True):
        assert tokenizer.decode(actual_ids) == tokenizer.decode(expected_ids)
        assert sum(map(tokenizer.get_score, actual_ids)) == sum(
            map(tokenizer.get_score, expected_ids)
        )


def test_unigram_ties_prefer_longer_last_piece_and_are_deterministic_when_chunked(
    spark, tmp_path
):
    path = write_model(
        tmp_path / "ties.model",
        {piece: -len(piece) for piece in ("▁", "a", "b", "aa", "ab", "ba", "aab")},
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ["aaa", *("".join(rng.choices("aab", k=size)) for size in range(1, 200, 9))]
    docs_df = documents(spark, texts)
    unchunked_ids = collect_column_by_id(encode_pieces(docs_df, path), "token_ids")
    assert unchunked_ids == tokenizer.encode(texts) and tokenizer.id_to_piece(
        unchunked_ids[0]
    ) == ["▁", "a", "aa"]
    encoded_dfs = (
        encode_pieces(df, path, giant_bytes=20, chunk_bytes=16)
        for df in (docs_df, docs_df.repartition(5))
    )
    chunked_ids, repartitioned_ids = (
        collect_column_by_id(encoded_df, "token_ids") for encoded_df in encoded_dfs
    )
    assert chunked_ids == repartitioned_ids and tokenizer.decode(chunked_ids) == texts


@pytest.mark.parametrize("bpe", [False, True])
def test_consecutive_unknown_characters_merge_across_chunks_without_byte_fallback(
    spark, tmp_path, bpe
):
    scores = {"ab": -1.5, "▁a": -2.25, "▁ab": -2.5, "a": -3, "b": -4, "▁": -5}
    path = write_model(tmp_path / "plain.model", scores, byte_fallback=False, bpe=bpe)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [
        "é",
        "é",
        "ab ab",
        "中" * 200,
        "a😀😀b x",
        *(text or "" for text in generate_fuzz_texts(60)),
    ]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, texts), path, giant_bytes=40, chunk_bytes=16),
        path,
    )
    token_ids = tokenizer.encode(texts)
    decoded_texts = tokenizer.decode(tokenizer.encode(texts))
    expected = [
        (i, len(token_ids[i]), token_ids[i], decoded_texts[i] == text, decoded_texts[i])
        for i, text in enumerate(texts)
    ]
    assert_same_rows(decoded_df, expected)


def test_unigram_prefers_low_probability_piece_over_byte_fallback(spark, tmp_path):
    path = write_model(tmp_path / "rare.model", {"▁": -1, "a": -1, "ax": -8})
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        ["ax", "xax x"]
    )
    assert (
        collect_column_by_id(
            encode_pieces(documents(spark, ["ax", "xax x"]), path), "token_ids"
        )
        == expected
    )


def test_rejects_bpe_model_with_user_defined_symbols(spark, tmp_path):
    path = write_model(
        tmp_path / "symbols.model", {"▁": -1, "a": -2}, bpe=True, user_defined=["<sep>"]
    )
    with pytest.raises(ArtifactError, match="<sep>"):
        encode_pieces(documents(spark, []), path)


@pytest.mark.parametrize("n_chunks", range(1, 8))
def test_boundary_states_match_exhaustive_search(n_chunks):
    rng, states = random.Random(n_chunks), range(3)
    matrices = [
        {entry: {exit_: rng.random() for exit_ in states} for entry in states}
        for _ in range(n_chunks)
    ]

    def score_path(path):
        return sum(
            matrix[entry][exit_]
            for matrix, entry, exit_ in zip(matrices, path, path[1:])
        )

    assert tuple(find_boundary_states(matrices)) == max(
        itertools.product(states, repeat=n_chunks + 1), key=score_path
    )


def test_max_plus_multiply_is_associative():
    a = {0: {0: 1, 1: 5}}
    b = {0: {0: 7, 1: 1}, 1: {1: 2}}
    c = {0: {2: 0}, 1: {2: 4}}
    assert (
        max_plus_multiply(max_plus_multiply(a, b), c)
        == max_plus_multiply(a, max_plus_multiply(b, c))
        == {0: {2: 11}}
    )


def test_null_ids_duplicate_ids_and_duplicate_rows_are_encoded_independently(
    spark, model, library
):
    large_text = generate_prose(200_000, 1)
    medium_text = generate_prose(9000, 2)
    rows = [
        (1, large_text),
        (1, medium_text),
        (1, medium_text),
        (None, medium_text),
        (None, None),
        (2, "a"),
        (2, "a"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(
            make_documents_df(spark, rows), "row", "key", "token_ids"
        ),
        model,
        ("doc_id", "key"),
    )
    expected = [
        (doc_id, "mine", len(token_ids := library.encode(text or "")), token_ids, True)
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df, expected)


def test_decodes_valid_invalid_and_null_token_ids(spark, model, library):
    rng = random.Random(4)
    valid_sequences = [
        [],
        [1, 2],
        [1, 261, 2],
        [0, 261],
        [35, 261],
        *(rng.choices(range(259, 32000), k=9) for _ in range(50)),
    ]
    tokens_df = create_small_df(
        spark,
        enumerate([*valid_sequences, None, [-1, None, 32000], [258]]),
        "id INT, token_ids ARRAY<INT>",
    )
    expected = [
        *map(library.decode, valid_sequences),
        "",
        library.decode([0, 0, 0]),
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert (
        collect_column_by_id(
            decode_pieces(with_conflicting_columns(tokens_df, "decoded"), model),
            "decoded",
        )
        == expected
    )

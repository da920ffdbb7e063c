"""Test token alignment against a byte-level reference that runs the tokenizer libraries on unsplit texts."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hushmark.errors import ArtifactError
from hushmark.llm import queries
from hushmark.llm.alignment import (
    align_tokens,
    count_links,
    describe_groups,
    score_links,
)
from hushmark.llm.merge_path import find_overlaps
from hushmark.llm.tokenizer_files import load_tokenizer
from tests.llm.support import (
    documents,
    generate_fuzz_texts,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, cluster_like, read_stored_rows

PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
CODEPOINT_TO_BYTE = dict(
    zip(
        [*PRINTABLE, *range(256, 324)],
        [*PRINTABLE, *sorted(set(range(256)) - set(PRINTABLE))],
    )
)


def files():
    return queries.get_tokenizer_path(
        queries.BYTE_TOKENIZER
    ), queries.get_tokenizer_path(queries.PIECE_MODEL)


@cache
def libraries():
    a_tokenizer = tokenizers.Tokenizer.from_file(files()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(model_file=files()[1])


def align_by_bytes(a_sizes, b_sizes):
    """Return the index pairs of overlapping tokens and the cumulative token counts at each shared boundary."""
    byte_to_token = (
        [index for index, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(sizes), 1)}
        for sizes in (a_sizes, b_sizes)
    )
    return sorted(set(zip(*byte_to_token))), [
        (n, b_ends[end]) for end, n in a_ends.items() if end in b_ends
    ]


def reference_alignment(text):
    """Return the token IDs from tokenizers A and B, the serialized groups and the counts of linked ID pairs."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    a_ids = a_encoding.ids
    a_bytes = [
        bytes(CODEPOINT_TO_BYTE[ord(char)] for char in token)
        for token in a_encoding.tokens
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not (text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()):
        return [], [], [], Counter()
    links, boundaries = align_by_bytes(list(map(len, a_bytes)), list(map(len, b_bytes)))
    id_groups = (
        (a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *boundaries])
    )
    groups = ["|".join(",".join(map(str, ids)) for ids in group) for group in id_groups]
    return a_ids, b_ids, groups, Counter((a_ids[i], b_ids[j]) for i, j in links)


def compute_link_scores(links_per_doc):
    doc_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for links in links_per_doc:
        n_best = sum(
            n for pair, n in links.items() if doc_counts[pair] == max_counts[pair[0]]
        )
        yield links.total(), n_best, sum(
            n * doc_counts[pair] for pair, n in links.items()
        )


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)), st.integers(1, 9))
def test_finds_all_overlaps_and_shared_boundaries_for_any_chunk_size(
    a_boundaries, b_boundaries, lane_steps
):
    a_offsets, b_offsets = (
        np.array([0, *sorted(boundaries), 40])
        for boundaries in (a_boundaries, b_boundaries)
    )
    actual = find_overlaps(
        a_offsets, b_offsets, len(a_offsets) + len(b_offsets) - 2, lane_steps
    )
    assert (list(zip(*actual[:2])), list(zip(*actual[2:]))) == align_by_bytes(
        np.diff(a_offsets), np.diff(b_offsets)
    )


def test_alignment_query_matches_reference(spark, corpus):
    rows = read_stored_rows(corpus, "documents")
    aligned = [reference_alignment(row["text"]) for row in rows]
    expected = []
    for row, (a_ids, b_ids, groups, _), scores in zip(
        rows, aligned, compute_link_scores([links for *_, links in aligned])
    ):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append(
            (row["doc_id"], len(a_ids), len(b_ids), len(groups), *scores, digest)
        )
    assert_same_rows(queries.token_alignments(spark, corpus), expected)


@pytest.mark.parametrize("piece_steps", [7, 2**16])
def test_edge_case_rows_match_reference_with_one_or_many_tasks(spark, piece_steps):
    fuzz_texts = [
        text and text.replace("▁", "  ") for text in generate_fuzz_texts(300, 2)
    ]
    texts = [
        *fuzz_texts,
        "a ▁ b c d e f",
        "a ",
        " a",
        "a  b　  c\xa0  ",
        "中文" * 3000,
        generate_prose(piece_steps, 1),
    ]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, texts[6]),
        (None, texts[-2]),
        (None, texts[-2]),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(cluster_like(spark), rows), "key", "row", "links"
    )
    scored_df = score_links(
        describe_groups(align_tokens(docs_df, *files(), piece_steps=piece_steps))
    )
    aligned = [reference_alignment(text) for _, text in rows]
    expected = [
        (doc_id, a_ids, b_ids, ";".join(groups), *scores)
        for (doc_id, _), (a_ids, b_ids, groups, _), scores in zip(
            rows, aligned, compute_link_scores([a[3] for a in aligned])
        )
    ]
    assert_same_rows(scored_df.drop("a_ends", "b_ends"), expected)


def test_tied_pairs_are_all_marked_best(spark):
    counts = count_links(
        align_tokens(documents(spark, ["2020", "2020"]), *files())
    ).collect()
    assert len({row.a_id for row in counts}) == 1
    assert [(row.n_docs, row.is_best) for row in counts] == [(2, True)] * 3


def test_missing_or_corrupt_tokenizer_error_includes_file_name(tmp_path):
    (tmp_path / "damaged.model").write_text("made up for the test")
    for name in ("missing.json", "damaged.model"):
        with pytest.raises(ArtifactError, match=name):
            load_tokenizer(str(tmp_path / name))

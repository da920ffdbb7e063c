"""Formatting and reading back. The chat turns and attachment addresses are made up for the tests."""

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from hushmark.llm import queries, queries_sql
from hushmark.llm.chat import (
    CONTROL_STRINGS,
    ChatFormat,
    compute_conversation_digests,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from hushmark.operators.frames import create_small_df
from tests.llm.support import (
    assert_matches_sql,
    generate_fuzz_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows

TURNS_SCHEMA = """conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<STRUCT<
    type: STRING, text: STRING, uri: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>>"""


def text(content):
    return {"type": "text", "text": content}


def test_parsed_output_digests_match_sql_source_digests(spark, corpus):
    digests_df = queries.chat_digests(queries.table(spark, corpus, "conversations"))
    assert_matches_sql(digests_df, queries_sql.CHAT_DIGESTS, corpus)


def test_digests_match_python_reference(spark, corpus):
    conversations = defaultdict(list)
    for row in read_stored_rows(corpus, "conversations"):
        sort_key = (row["turn"] is None, row["turn"] or 0)
        conversations[row["conv_id"]].append(
            (sort_key, row["role"] or "", row["text"] or "")
        )

    def summarize(turns):
        full_text = "".join(f"{role}\n{content}\n" for _, role, content in turns)
        loss_text = "".join(
            content for _, role, content in turns if role == "assistant"
        )
        return (
            len(turns),
            len(loss_text),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (full_text, loss_text)
            ),
        )

    digests_df = queries.chat_digests(queries.table(spark, corpus, "conversations"))
    expected = [
        (conv_id, *summarize(sorted(turns))) for conv_id, turns in conversations.items()
    ]
    assert_same_rows(
        digests_df.select(
            "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
        ),
        expected,
    )


@given(
    st.lists(
        st.sampled_from([*CONTROL_STRINGS, "\\", "<", "[", "/", "s>", "|", "\n", "a"])
    ).map("".join)
)
def test_escaping_is_reversible_and_leaves_no_control_string(content):
    assert unescape(escape(content)) == content
    assert not any(control in escape(content) for control in CONTROL_STRINGS)


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    image = {"type": "image", "uri": "files/cat.png", "width": 900, "height": 448}
    audio = {"type": "audio", "uri": "files/purr.ogg", "seconds": 2.5}
    document = {"type": "document", "pages": 2}
    question = [image, text("?"), audio]
    answer = [text("😀 </"), text("s>"), document, text("!")]
    turns = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    (record,) = format_conversations(
        with_conflicting_columns(
            create_small_df(spark, turns, TURNS_SCHEMA), "block", "formatted"
        )
    ).collect()
    assert record.formatted == (
        "<s>user<|says|><|image_1|>?<|audio_2|></s><s>assistant<|says|>😀 <\\/s><|document_3|>!</s>"
    )
    attachments = [
        (kind, uri, record.formatted[start:end], n)
        for kind, uri, start, end, n in record.attachments
    ]
    assert attachments == [
        ("image", "files/cat.png", "<|image_1|>", 3 * 256),
        ("audio", "files/purr.ogg", "<|audio_2|>", 3 * 25),
        ("document", None, "<|document_3|>", 2 * 768),
    ]
    assert record.attachment_tokens == 768 + 75 + 1536
    assert [record.formatted[start:end] for start, end in record.loss_spans] == [
        "😀 <\\/s>",
        "!",
    ]


def test_handles_missing_values_and_empty_input(spark):
    parts = [
        None,
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
        {"text": "<|image_9|>"},
    ]
    turns_df = create_small_df(
        spark, [(None, None, None, None), (None, 0, "user", parts)], TURNS_SCHEMA
    )
    first, last = sorted(
        format_conversations(turns_df).collect(), key=lambda record: record.block
    )
    assert first.formatted == "<s>user<|says|><|image_1|><|audio_2|><\\|image_9|></s>"
    assert (first.attachment_tokens, last.formatted) == (256 + 25, "<s><|says|></s>")
    assert (
        compute_conversation_digests(format_conversations(turns_df.limit(0))).collect()
        == []
    )


def test_splits_long_conversation_without_data_loss(spark):
    contents = [*generate_fuzz_texts(300), "long " * 200_000]
    roles = ["user", "assistant"] * len(contents)
    turns_df = create_small_df(
        spark,
        [(7, i, roles[i], [text(content)]) for i, content in enumerate(contents)],
        TURNS_SCHEMA,
    )
    split_df = format_conversations(
        turns_df, ChatFormat(block_turns=50, piece_chars=1000)
    )
    records = sorted(split_df.collect())
    assert len({record.block for record in records}) == 7 < len(records)
    parsed_turns = [
        turn for record in records for turn in parse_turns(record.formatted)
    ]
    assert parsed_turns == [
        (role, content or "") for role, content in zip(roles, contents)
    ]
    assert_same_rows(
        compute_conversation_digests(split_df),
        compute_conversation_digests(format_conversations(turns_df)),
    )


def test_is_whole_is_set_only_for_single_record_conversations(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 1, 4],
        3: [-1, 0],
        4: [0, None],
        5: [4, 8],
        6: [0, 1, 2, 3],
        None: [1, 9],
    }
    rows = [
        (conv_id, turn, "user", [text("hello")])
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    records_df = format_conversations(
        create_small_df(spark, rows, TURNS_SCHEMA),
        ChatFormat(block_turns=4, piece_chars=30),
    )
    assert [record.conv_id for record in records_df.filter("is_whole").collect()] == [1]
    assert records_df.filter("formatted = ''").isEmpty()
    expected = [(conv_id, len(turns)) for conv_id, turns in turns_by_conv.items()]
    assert_same_rows(
        compute_conversation_digests(records_df).select("conv_id", "n_turns"), expected
    )

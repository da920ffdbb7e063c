"""Matching, masking and highlighting. The rude words are made up for the tests."""

import html

import pytest

from hushmark import ANY_LETTER_OR_NUMBER, DataError, Lexicon
from hushmark.operators import lexicon as lexicon_module
from hushmark.operators.frames import create_small_df
from hushmark.operators.lexicon import STARTER_SEEDS, STARTER_TERMS, create_term_table
from tests import brute_force
from tests.awkward_data import generate_fuzz_texts
from tests.support import assert_same_rows, in_order, make_messages_df

KEY = ["message_id"]
TERMS = ["zab", "grồk", "b"]

EXPECTED_MASKED_TEXTS = {
    None: "",
    "lam  zab \n tờ ": "lam  *** \n tờ ",
    "ZABBB! z.a.b": "*** ***",
    "ok<br>zab ok😡zab z\N{ZERO WIDTH SPACE}ab": "*** *** ***",
    "<i zab i>": "<i *** i>",
}
UNMASKED_TEXTS = ["zabu záb zabb ok,zab", "ｚａｂ", "😡😡😡", "*** http://zab", " \t"]


@pytest.fixture(params=[0, 5000], ids=["short", "long"])
def lexicon(request, any_spark):
    filler_terms = (f"unused{i}" for i in range(request.param))
    return Lexicon(
        create_term_table(
            any_spark, [*TERMS, "zab", "", "VUX", "vux ", "a\nz", *filler_terms]
        )
    )


def test_masking_examples(any_spark, lexicon):
    censored_df = lexicon.censor(
        make_messages_df(any_spark, [*EXPECTED_MASKED_TEXTS, *UNMASKED_TEXTS])
    )
    assert in_order(censored_df, "display") == [
        *EXPECTED_MASKED_TEXTS.values(),
        *UNMASKED_TEXTS,
    ]
    assert in_order(censored_df, "n_hits") == [0, 1, 2, 3, 1] + [0] * len(
        UNMASKED_TEXTS
    )


def test_matching_agrees_with_brute_force(any_spark, lexicon):
    texts = generate_fuzz_texts(3000)
    messages_df = make_messages_df(any_spark, texts)
    assert in_order(lexicon.censor(messages_df), "display") == [
        brute_force.mask_terms(text, TERMS) for text in texts
    ]
    expected_terms = [
        sorted(set(TERMS) & set(brute_force.normalize_tokens(text))) for text in texts
    ]
    assert in_order(lexicon.held_terms(messages_df), "held") == expected_terms
    expected_hits = [
        (message_id, position, *span, matches[0])
        for message_id, text in enumerate(texts)
        for position, span in enumerate(brute_force.spans(text), 1)
        if (
            matches := [
                form for form in brute_force.normalize_tokens(span[0]) if form in TERMS
            ]
        )
    ]
    assert_same_rows(lexicon.hit_spans(messages_df, KEY), expected_hits)


def test_highlighting_escapes_html_and_is_reversible(spark):
    texts = ["<b>zab</b> &amp; 'x' \"y\"", *generate_fuzz_texts(1000)]
    highlighted = in_order(
        Lexicon.of(spark, TERMS).highlight(make_messages_df(spark, texts)), "html"
    )
    assert (
        highlighted[0]
        == "<mark>&lt;b&gt;zab&lt;/b&gt;</mark> &amp;amp; &#x27;x&#x27; &quot;y&quot;"
    )
    stripped = [
        text.replace("<mark>", "").replace("</mark>", "") for text in highlighted
    ]
    assert stripped == [html.escape(text or "") for text in texts]


def test_mask_and_alphabet_are_configurable(spark):
    messages_df = make_messages_df(spark, ["ZAB! zabß"])
    assert in_order(
        Lexicon.of(spark, TERMS).censor(messages_df, mask="$1"), "display"
    ) == ["$1 $1"]
    assert in_order(
        Lexicon.of(spark, TERMS, ANY_LETTER_OR_NUMBER).censor(messages_df), "display"
    ) == ["*** zabß"]


def test_empty_lexicon_masks_nothing(spark):
    censored_df = Lexicon.of(spark, []).censor(
        make_messages_df(spark, ["zab ! ", None])
    )
    assert in_order(censored_df, "display") == ["zab ! ", ""]


def test_default_lexicon_matches_starter_terms_but_not_similar_words(spark):
    messages_df = make_messages_df(spark, [" ".join(STARTER_TERMS), "Nguyễn ngủ nguy"])
    assert in_order(Lexicon.of(spark).match(messages_df), "n_hits") == [
        len(STARTER_TERMS),
        0,
    ]
    assert set(STARTER_SEEDS) < set(STARTER_TERMS)


@pytest.mark.parametrize("n_rows", [1, 1001, 50_000])
def test_batch_and_streaming_masking_match_across_lexicon_sizes(
    spark, tmp_path, n_rows
):
    sized_lexicon = Lexicon.of(
        spark, ("zab" if i % 50 == 0 else f"w{i}" for i in range(n_rows))
    )
    messages_df = create_small_df(
        spark,
        [(1, "you ZAB"), (None, "zab w"), (None, "zabu")],
        "message_id BIGINT, text STRING",
    )
    messages_df.write.parquet(f"{tmp_path}/in")
    writer = sized_lexicon.censor(
        spark.readStream.schema(messages_df.schema).parquet(f"{tmp_path}/in")
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    for censored_df in (
        sized_lexicon.censor(messages_df),
        spark.read.parquet(f"{tmp_path}/out"),
    ):
        assert_same_rows(
            censored_df.select("message_id", "display"),
            [(1, "you ***"), (None, "*** w"), (None, "zabu")],
        )


def test_lexicon_size_limit_applies_after_deduplication(spark, monkeypatch):
    monkeypatch.setattr(lexicon_module, "MAX_LEXICON_BYTES", 5)
    assert Lexicon.of(spark, ["zab"] * 10).matchable == ["zab"]
    with pytest.raises(DataError, match="word list"):
        Lexicon.of(spark, ["zab", "vux"])

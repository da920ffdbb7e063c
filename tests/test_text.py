"""Cleaning, tokens and n-grams. All texts are made up for the tests."""

import sys
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hushmark import Cleaning, Features
from hushmark.functions.cleaning import OPTIONAL_STAGES, lower_case, token_forms
from hushmark.functions.tokens import tokens
from hushmark.operators.pieces import cleaned_piece, explode_pieces
from hushmark.operators.text import cleaning_stage_counts, token_spans
from hushmark.operators.vocabulary import build_vocabulary, term_counts
from tests import brute_force
from tests.awkward_data import generate_fuzz_texts
from tests.support import assert_same_rows, in_order, make_messages_df

EXAMPLES = {
    None: "",
    "": "",
    "Phở Bò Tái": "phở bò tái",
    "Ôi ĐẸPppp quááá 😡 http://x.example": "ôi đẹp quá",
    "goooal": "goal",
    "good": "good",
    "😡😡😡": "",
    "a\N{COMBINING GRAVE ACCENT}": "\xe0",
    "c*** 1000 www": "c* 10 w",
    "x<br>y &amp;": "x y &amp;",
    "a < b and c > d": "a d",
    "<a href=http://x>hi</a> ok": "<a href= ok",
    "ab😡cd": "ab cd",
    "httpsss://x": "https://x",
    "\ta\xa0\x1fb\n": "a b",
    "İ ΟΔΟΣ ΣΑ": "i\N{COMBINING DOT ABOVE} οδος σα",
}
CODE_POINTS = [chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF]


def test_cleaning_examples(spark):
    assert in_order(
        make_messages_df(spark, EXAMPLES), Cleaning().clean("text")
    ) == list(EXAMPLES.values())


def test_cleaning_matches_brute_force(spark):
    texts = generate_fuzz_texts(5000)
    expected = [" ".join(brute_force.words(text)) for text in texts]
    assert (
        in_order(make_messages_df(spark, texts), Cleaning().clean("text")) == expected
    )


def test_cleaning_and_token_normalization_match_brute_force_for_all_characters(spark):
    assigned_chars = [
        char
        for char in CODE_POINTS
        if char.isprintable() or char.isspace() or char < "\xff"
    ]
    texts = [
        "x".join(assigned_chars[i : i + 50]) for i in range(0, len(assigned_chars), 50)
    ]
    messages_df = make_messages_df(spark, texts)
    assert in_order(messages_df, Cleaning().clean("text")) == [
        " ".join(brute_force.words(text)) for text in texts
    ]
    actual = [
        " ".join(forms).split() for forms in in_order(messages_df, token_forms("text"))
    ]
    assert actual == [
        list(filter(None, brute_force.normalize_tokens(text))) for text in texts
    ]


def test_tokenizer_splits_exactly_on_unicode_whitespace(spark):
    text = "".join(
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code <= 0xDFFF
    )
    assert in_order(make_messages_df(spark, [text]), tokens("text")) == [text.split()]


@pytest.mark.parametrize(
    "cleaning",
    [
        Cleaning(),
        Cleaning(rule="replace(text, 'z a', 'x')"),
        *(Cleaning((stage,)) for stage in OPTIONAL_STAGES),
    ],
)
def test_piecewise_cleaning_matches_full_text_cleaning(spark, cleaning):
    def collect_words(df, cleaned_col):
        return sorted(
            (message_id, word)
            for message_id, text in df.select("message_id", cleaned_col).collect()
            for word in text.split()
        )

    messages_df = make_messages_df(spark, generate_fuzz_texts(3000))
    pieces_df = explode_pieces(messages_df, ["message_id"], cleaning)
    assert collect_words(pieces_df, cleaned_piece(cleaning)) == collect_words(
        messages_df, cleaning.clean("text")
    )


def test_url_removal_is_case_insensitive_without_lowercasing(spark):
    assert in_order(
        make_messages_df(spark, ["A HTTP://x Www.y B"]),
        Cleaning(("lower",)).clean("text"),
    ) == ["A B"]


def test_custom_rule_runs_before_whitespace_is_collapsed(spark):
    cleaning = Cleaning(rule="nullif(translate(text, '0_', 'o '), 'drop')")
    assert in_order(
        make_messages_df(spark, ["G0__0d_", "DROP"]), cleaning.clean("text")
    ) == ["go od", ""]


@pytest.mark.parametrize(
    "settings",
    [
        lambda: Cleaning(("spaces",)),
        lambda: Features(ngram_min=3, ngram_max=2),
        lambda: Features(kind="bytes"),
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        settings()


@pytest.mark.parametrize("sizes", [(2, 4), (1, 2), (3, 5), (4, 5), (6, 6)])
def test_ngram_counts_match_brute_force(spark, sizes):
    texts = generate_fuzz_texts(500)
    expected = [
        (message_id, *entry)
        for message_id, text in enumerate(texts)
        for entry in brute_force.ngrams(brute_force.words(text), *sizes).items()
    ]
    assert_same_rows(
        term_counts(
            make_messages_df(spark, texts), ["message_id"], Features(Cleaning(), *sizes)
        ),
        expected,
    )


def test_ngrams_are_padded_and_respect_word_boundaries(spark):
    (ngrams,) = in_order(
        make_messages_df(spark, ["a ab"]), Features().extract(col("text"))
    )
    assert Counter(ngrams) == Counter(
        [" a", "a ", " a ", " a", "ab", "b ", " ab", "ab ", " ab "]
    )


def test_vocabulary_is_indexed_in_code_point_order(any_spark):
    vocabulary_df = build_vocabulary(
        make_messages_df(any_spark, generate_fuzz_texts(300))
    )
    vocabulary = sorted(vocabulary_df.select("feature_index", "ngram").collect())
    assert [tuple(row) for row in vocabulary] == list(
        enumerate(sorted(row.ngram for row in vocabulary))
    )


def test_spans_match_brute_force(spark):
    texts = ["😡 ab", *generate_fuzz_texts(2000)]
    expected = [
        (message_id, position, *span)
        for message_id, text in enumerate(texts)
        for position, span in enumerate(brute_force.spans(text), 1)
    ]
    assert expected[:2] == [(0, 1, "😡", 0, 1), (0, 2, "ab", 2, 4)]
    assert_same_rows(
        token_spans(make_messages_df(spark, texts), ["message_id"]), expected
    )


def test_stage_counts_are_zero_for_empty_input(spark):
    assert [
        row[2:] for row in cleaning_stage_counts(make_messages_df(spark, [])).collect()
    ] == [(0, 0, 0)] * 7


def test_adversarial_texts_take_linear_time(spark, awkward):
    size = 400_000
    texts = [
        "<" * size,
        "> " + "<3 " * size,
        "a" * size,
        "x" + " \t" * size,
        "zêb" * size,
        "ê " * size,
        "<>" * size,
    ]
    moderator = awkward.moderator()
    start_time = time.monotonic()
    explained_df = moderator.explain(make_messages_df(spark, texts))
    assert in_order(explained_df, F.size("spans")) == [
        len(text.split()) for text in texts
    ]
    assert explained_df.agg(count("margin"), F.sum("n_hits")).first() == (len(texts), 0)
    assert time.monotonic() - start_time < 120


@pytest.mark.parametrize("language", ["tr", "az", "lt"])
def test_lower_case_is_locale_independent(spark, language):
    texts = [
        "IDIOT",
        "İZ",
        "ÌÍĨ",
        *(f"{letter}{chr(mark)}Σ" for letter in "IJĮ" for mark in (0x301, 0x307)),
    ]
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(language))
    try:
        assert in_order(make_messages_df(spark, texts), lower_case(col("text"))) == [
            text.lower() for text in texts
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_cached_expression_is_keyed_by_settings_and_reusable_across_dataframes_and_sessions(
    spark,
):
    cleaned_col = Cleaning().clean("text")
    assert (
        Cleaning().clean("text") is cleaned_col
        and Cleaning().clean(col("text")) is not cleaned_col
    )
    for session, text in ((spark, "Aaaa"), (spark.newSession(), "Bbbb")):
        result_df = make_messages_df(session, [text]).select(
            cleaned_col, Cleaning(skip=["lower"]).clean("text")
        )
        assert_same_rows(result_df, [(text[1], text[:2])])

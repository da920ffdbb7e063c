"""Disguises in comments, and contradictions between rulings. All texts are made up for the tests."""

import unicodedata

from hushmark.operators.decisions import summarize_disagreement
from hushmark.operators.disguises import detect_obfuscations
from hushmark.plans import evaluation
from tests.support import assert_same_rows, make_messages_df

EXPECTED_NOTES_BY_TEXT = {
    "Z.kkk!": "elongated abbreviated",
    "z.a.b": "dotted",
    "zab.ok =)))": "",
    "𝐚𝐚.𝐛 lam": "",
    "𝐚.𝐛": "dotted",
    "Đ\xa0m": "spaced",
    "à 😡 ê": "spaced",
    "lồồồ": "elongated",
    "z*b 2l 1000": "starred abbreviated digits",
    "http://x.y/a1 <b>": "",
    "b" * 200_000 + "a " + "1." * 100_000: "elongated",
    None: "",
}


def test_each_obfuscation_is_reported_once_for_composed_and_decomposed_unicode(spark):
    texts = [
        *EXPECTED_NOTES_BY_TEXT,
        *(
            text and unicodedata.normalize("NFD", text)
            for text in EXPECTED_NOTES_BY_TEXT
        ),
    ]
    expected = [
        (message_id, note)
        for message_id, notes in enumerate([*EXPECTED_NOTES_BY_TEXT.values()] * 2)
        for note in notes.split()
    ]
    assert_same_rows(
        detect_obfuscations(make_messages_df(spark, texts)).drop("text"), expected
    )


def test_release_gate_evaluates_mined_cases_in_watch_tier(
    awkward, model_folder, tmp_path
):
    cases_df = evaluation.mine_hard_cases(awkward.comments, f"{tmp_path}/cases")
    (tier_summary,) = evaluation.release_gate(
        cases_df, model_folder, awkward.lexicon(), f"{tmp_path}/gate", strict=True
    ).collect()
    assert (tier_summary.tier, tier_summary.n_judged) == ("watch", cases_df.count())


def test_disagreement_is_symmetric_and_returns_one_row_for_empty_input(awkward):
    messages_df = awkward.deliveries()
    decisions_df = awkward.table("moderator_decisions")
    flipped_df = decisions_df.union(decisions_df).withColumn(
        "upheld", ~decisions_df.upheld
    )
    assert_same_rows(
        summarize_disagreement(messages_df, flipped_df),
        summarize_disagreement(messages_df, decisions_df),
    )
    assert_same_rows(
        summarize_disagreement(messages_df.limit(0), decisions_df),
        [(0, 0, 0, 0, 0, None, None, None)],
    )
